"""Trip ingestion into tables partitioned by year and month for downstream partition pruning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hailgrid.functions.conditions import (
    has_route,
    holds,
    in_city,
    is_night,
    valid_fare,
)
from hailgrid.functions.grid import grid_text, snap
from hailgrid.operators.cleaning import parse_trips
from hailgrid.operators.columns import compute_once
from hailgrid.operators.features import with_time_parts
from hailgrid.rules import DEFAULT_RULES, Rules
from hailgrid.schema import COORDINATE_COLUMNS, DROPOFF, PICKUP, TIME_PARTS
from hailgrid.sinks.tables import write_table
from hailgrid.sources.tables import read_trips, table_path
from hailgrid.sources.trip_csv import scan_trips_csv
from hailgrid.storage import require_disjoint_paths
from hailgrid.workspace import scratch_path


def load_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load raw trip CSV into a typed table and return the written rows.

    Only headers and truncated lines are skipped. Unparseable fields become null because each
    analysis has its own required fields; trips without a year or month are also kept.
    """
    require_disjoint_paths(spark, source, output)
    return write_table(
        parse_trips(scan_trips_csv(spark, source)), output, ["year", "month"]
    )


def enrich_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive time parts, route, locations and per-analysis eligibility flags for each trip."""
    flagged = compute_once(
        with_time_parts(trips),
        routed=has_route(),
        starts_in=in_city(PICKUP, rules),
        ends_in=in_city(DROPOFF, rules),
    )
    has_valid_route = col("routed")
    pickup_in_city = col("starts_in")
    dropoff_in_city = col("ends_in")
    enriched = _with_place(
        flagged, "route", COORDINATE_COLUMNS, rules.route_decimals, has_valid_route
    )
    enriched = _with_place(
        enriched, "pickup_location", PICKUP, rules.location_decimals, pickup_in_city
    )
    enriched = _with_place(
        enriched, "dropoff_location", DROPOFF, rules.location_decimals, dropoff_in_city
    )
    eligibility = {
        "in_routes": has_valid_route,
        "in_fares": has_valid_route & valid_fare(rules),
        "in_locations": pickup_in_city & dropoff_in_city,
        "in_nightlife": dropoff_in_city & is_night(rules),
    }
    in_target_year = col("year") == rules.year
    return enriched.select(
        "trip_key",
        "fare_amount",
        *TIME_PARTS,
        "route",
        "pickup_location",
        "dropoff_location",
        *(
            holds(in_target_year & condition).alias(flag)
            for flag, condition in eligibility.items()
        ),
    )


def store_gridded_trips(
    trips: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the gridded trips for downstream analysis and return the written rows."""
    return write_table(enrich_trips(trips, rules), output, ["year", "month"])


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trip CSV into a typed table and return it."""
    return load_csv(
        spark, table_path(data_dir, "trip_lines"), scratch_path(spark, "trips")
    )


def gridded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its grid locations and per-analysis eligibility flags."""
    return store_gridded_trips(
        read_trips(spark, data_dir), scratch_path(spark, "gridded-trips")
    )


def _with_place(
    trips: DataFrame,
    output_col: str,
    coordinates: Sequence[str],
    decimals: int,
    is_valid: Column,
) -> DataFrame:
    snapped_cols = {
        f"{coordinate}_steps": snap(coordinate, decimals) for coordinate in coordinates
    }
    label = when(is_valid, grid_text(list(snapped_cols), decimals))
    return (
        compute_once(trips, **snapped_cols)
        .withColumn(output_col, label)
        .drop(*snapped_cols)
    )
