"""Approximate queries using sketches and samples, for when exact route counts are too expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from hailgrid.functions.conditions import in_city
from hailgrid.functions.grid import grid_text
from hailgrid.functions.measures import trip_count
from hailgrid.operators.cleaning import filter_fare_range
from hailgrid.operators.features import with_city_cell, with_route
from hailgrid.operators.sampling import stratified_sample
from hailgrid.operators.selection import (
    filter_city_trips_in_year,
    filter_trips_with_pickup_time,
    filter_trips_with_route,
    filter_trips_with_route_in_year,
)
from hailgrid.operators.sketches import (
    count_min_estimates,
    count_min_sketch,
    is_heavy_hitter_candidate,
)
from hailgrid.rules import DEFAULT_RULES, Rules
from hailgrid.schema import (
    COORDINATE_COLUMNS,
    CELL,
    PICKUP,
    ROUTE,
    TRIP_COLUMNS,
    WHOLE_YEAR,
)
from hailgrid.sinks.tables import write_table
from hailgrid.sources.tables import read_feed, read_trips
from hailgrid.workspace import scratch_path

# 2**14 HyperLogLog registers take 16 KB and have a standard error of 0.8%.
ROUTE_SKETCH_BITS = 14
HEAVY_ROUTE_SHARE = 0.002
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500
FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SAMPLE_FRACTION = 0.01


def estimate_distinct_routes(
    trips: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write monthly HyperLogLog sketches and estimate distinct routes per month and year."""
    routes = with_route(filter_trips_with_route(trips), rules.route_decimals)
    sketch = hll_sketch_agg(xxhash64(*ROUTE), ROUTE_SKETCH_BITS).alias("sketch")
    monthly = write_table(
        routes.groupBy("year", "month").agg(trip_count(), sketch), output
    )
    yearly = monthly.groupBy("year").agg(
        lit(WHOLE_YEAR).alias("month"),
        F.sum("trip_count").alias("trip_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    estimate = hll_sketch_estimate("sketch").alias("route_estimate")
    return monthly.unionByName(yearly).select("year", "month", "trip_count", estimate)


def find_heavy_routes(
    trips: DataFrame, share: float = HEAVY_ROUTE_SHARE, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find routes with more than ``share`` of the year's trips, using bounded memory.

    The first pass finds a bounded candidate set that includes every heavy hitter. The second counts
    the candidates exactly, and counts all other trips as a single group to compute the total.
    """
    routes = with_route(
        filter_trips_with_route_in_year(trips, rules), rules.route_decimals
    ).select(*ROUTE)
    flagged = routes.withColumn(
        "candidate", is_heavy_hitter_candidate(routes, ROUTE, share / 2)
    )
    candidates = flagged.selectExpr(
        *(f"IF(candidate, {name}, NULL) AS {name}" for name in ROUTE)
    )
    counts = candidates.groupBy(*ROUTE).agg(count("*").alias("trip_estimate"))
    with_total = counts.selectExpr(
        "*", "sum(trip_estimate) OVER () AS total_trips"
    ).dropna()
    return with_total.filter(col("trip_estimate") > col("total_trips") * share).select(
        grid_text(ROUTE, rules.route_decimals).alias("route"),
        "trip_estimate",
        "total_trips",
    )


def estimate_fare_quantiles(
    trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare per month and per year (as month 0)."""
    valid_trips = filter_fare_range(filter_trips_with_route(trips), rules)
    periods = valid_trips.withColumn(
        "month", expr(f"explode(array(month, {WHOLE_YEAR}))")
    )
    percentiles = percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    summaries = periods.groupBy("year", "month").agg(
        trip_count(), percentiles.alias("fares")
    )
    quantile_exprs = (
        f"fares[{index}] AS {name}" for index, name in enumerate(FARE_QUANTILES)
    )
    return summaries.selectExpr("year", "month", "trip_count", *quantile_exprs)


def store_pickup_sketch(
    trips: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write a count-min sketch of the year's pickups per location and return the stored table."""
    pickups = with_city_cell(
        filter_city_trips_in_year(trips, rules), PICKUP, rules.location_decimals
    )
    return write_table(count_min_sketch(pickups, CELL), output)


def look_up_pickups(
    sketch: DataFrame, trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate historical counts for the pickup locations in ``trips`` from a stored sketch."""
    city_trips = trips.filter(in_city(COORDINATE_COLUMNS, rules))
    pickups = with_city_cell(city_trips, PICKUP, rules.location_decimals)
    return count_min_estimates(sketch, pickups, CELL).select(
        grid_text(CELL, rules.location_decimals).alias("location"),
        col("estimate").alias("trip_estimate"),
        col("total").alias("total_trips"),
    )


def store_monthly_sample(
    trips: DataFrame, output: str, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Write a deterministic sample stratified by month. Weights sum to each month's trip count."""
    dated_trips = filter_trips_with_pickup_time(trips).select(
        *TRIP_COLUMNS, "year", "month"
    )
    return write_table(
        stratified_sample(dated_trips, ["year", "month"], fraction, seed), output
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per month and year, for sizing the exact jobs."""
    return estimate_distinct_routes(
        read_trips(spark, data_dir), scratch_path(spark, "sketches")
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all heavy-hitter routes without counting each route in the long tail."""
    return find_heavy_routes(read_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per month and year, to assess the fare cap and maximum fares."""
    return estimate_fare_quantiles(read_trips(spark, data_dir))


def approx_location_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate historical trip counts for the feed's pickup locations from a stored sketch."""
    sketch = store_pickup_sketch(
        read_trips(spark, data_dir), scratch_path(spark, "pickup-sketch")
    )
    return look_up_pickups(sketch, read_feed(spark, data_dir))


def sample_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample of each month, for fast approximate runs."""
    return store_monthly_sample(
        read_trips(spark, data_dir), scratch_path(spark, "sample")
    )
