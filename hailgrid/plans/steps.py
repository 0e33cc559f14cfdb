"""Individual steps of the core analyses, exposed as named queries for debugging.

When a ranking looks wrong, use these to inspect the rows after each read, filter and aggregation.
"""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.functions.grid import grid_text
from hailgrid.layouts import FARES, LOCATIONS, NIGHTLIFE, ROUTES, Layout
from hailgrid.operators import cleaning, features
from hailgrid.operators.aggregates import yearly_totals
from hailgrid.plans.analyses import (
    EXPENSIVE_ROUTES,
    NIGHTLIFE_SPOTS,
    POPULAR_LOCATIONS,
    POPULAR_ROUTES,
)
from hailgrid.rules import DEFAULT_RULES
from hailgrid.schema import (
    COORDINATE_COLUMNS,
    CELL,
    DROPOFF,
    ROUTE,
    TIME_PARTS,
    TRIP_COLUMNS,
)
from hailgrid.sinks.text import sink_monthly, sink_ranking, sink_totals
from hailgrid.sources.stored_text import scan_monthly, scan_numbered_lines, scan_totals
from hailgrid.sources.tables import read_trips, table_path
from hailgrid.sources.trip_csv import scan_trips_csv
from hailgrid.workspace import scratch_path

_FIELDS = ("line_id", *TRIP_COLUMNS)


def raw_trip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw line into its eight string fields."""
    return _read_raw_trips(spark, data_dir).select(*_FIELDS)


def lines_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of the raw lines, excluding header rows."""
    return cleaning.drop_header_rows(_read_raw_trips(spark, data_dir)).select(*_FIELDS)


def full_length_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of the raw lines, excluding blank and truncated rows."""
    return cleaning.drop_short_rows(_read_raw_trips(spark, data_dir)).select(*_FIELDS)


def raw_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's pickup time with the extracted year, month and hour."""
    trips = features.with_time_parts(_read_raw_trips(spark, data_dir))
    return trips.select("line_id", "pickup_datetime", *TIME_PARTS)


def lines_with_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed trips for the raw lines whose four coordinates are numeric."""
    records = cleaning.extract_trip_records(_read_raw_trips(spark, data_dir))
    return cleaning.cast_trips(records, required=COORDINATE_COLUMNS).select(*_FIELDS)


def trips_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips picked up in the default year."""
    return cleaning.filter_year(read_trips(spark, data_dir))


def trips_without_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with no zero or null coordinates."""
    return cleaning.filter_nonzero_coords(read_trips(spark, data_dir))


def trips_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with both endpoints in the city's bounding box."""
    return cleaning.filter_bbox(read_trips(spark, data_dir))


def trips_with_valid_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is in the valid range."""
    return cleaning.filter_fare_range(read_trips(spark, data_dir))


def night_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips picked up in the night window."""
    trips = features.with_time_parts(read_trips(spark, data_dir))
    return cleaning.filter_hour_window(trips).select(*TRIP_COLUMNS)


def trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route of each trip whose coordinates can be snapped to the grid."""
    route = grid_text(ROUTE, DEFAULT_RULES.route_decimals).alias("route")
    return features.with_route(read_trips(spark, data_dir)).select("trip_key", route)


def dropoff_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropoff location of each trip whose dropoff can be snapped to the grid."""
    location = grid_text(CELL, DEFAULT_RULES.location_decimals).alias("location")
    return features.with_location(read_trips(spark, data_dir), DROPOFF).select(
        "trip_key", location
    )


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each trip into a pickup row and a dropoff row."""
    endpoints = features.unpivot_endpoints(read_trips(spark, data_dir))
    return endpoints.select("trip_key", "endpoint", *features.POSITION)


def stored_monthly_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored monthly location counts, skipping malformed lines."""
    return scan_monthly(spark, table_path(data_dir, "monthly_lines"), LOCATIONS)


def stored_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored yearly maximum fares, skipping malformed lines."""
    return scan_totals(spark, table_path(data_dir, "total_lines"), FARES)


def total_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored monthly counts into yearly trip counts per route."""
    return _compute_yearly_totals(spark, data_dir, ROUTES)


def total_route_max_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly maximum fare per route from stored monthly maximums."""
    return _compute_yearly_totals(spark, data_dir, FARES)


def total_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored monthly counts into yearly counts per endpoint and location."""
    return _compute_yearly_totals(spark, data_dir, LOCATIONS)


def total_nightlife_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored monthly counts into yearly night dropoff counts per location."""
    return _compute_yearly_totals(spark, data_dir, NIGHTLIFE)


def direct_route_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five most popular routes directly from the typed trips."""
    return POPULAR_ROUTES.ranking(read_trips(spark, data_dir))


def direct_fare_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five most expensive routes directly from the typed trips."""
    return EXPENSIVE_ROUTES.ranking(read_trips(spark, data_dir))


def direct_location_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five busiest pickup and dropoff locations directly from the typed trips."""
    return POPULAR_LOCATIONS.ranking(read_trips(spark, data_dir))


def nightlife_monthly_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed trips' monthly night dropoff counts to twelve files and return the lines."""
    output = scratch_path(spark, "monthly-text")
    sink_monthly(
        NIGHTLIFE_SPOTS.monthly(read_trips(spark, data_dir)), output, NIGHTLIFE
    )
    return scan_numbered_lines(spark, output)


def location_totals_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed trips' yearly location totals as text and return the lines."""
    output = scratch_path(spark, "totals-text")
    sink_totals(
        POPULAR_LOCATIONS.totals(read_trips(spark, data_dir)), output, LOCATIONS
    )
    return spark.read.text(output).toDF("line")


def location_ranking_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed trips' location ranking to a file and return its lines, numbered in order."""
    output = scratch_path(spark, "ranking-text")
    sink_ranking(
        POPULAR_LOCATIONS.ranking(read_trips(spark, data_dir)), output, LOCATIONS
    )
    return scan_numbered_lines(spark, output).drop("file_index")


def _read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_trips_csv(spark, table_path(data_dir, "trip_lines"), origin=True)


def _compute_yearly_totals(
    spark: SparkSession, data_dir: str, layout: Layout
) -> DataFrame:
    return yearly_totals(
        scan_monthly(spark, table_path(data_dir, "monthly_lines"), layout), layout
    )
