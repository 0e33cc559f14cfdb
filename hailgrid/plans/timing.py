"""Time-series reports by location: peak demand, turnaround, ride pooling and anomalies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    dayofweek,
    expr,
    lag,
    max_by,
    sort_array,
)

from hailgrid.functions.grid import grid_text
from hailgrid.functions.measures import MICROS_PER_SECOND, epoch_micros, trip_count
from hailgrid.operators.features import endpoint_visits, with_city_cell, with_city_route
from hailgrid.operators.selection import filter_city_trips_in_year
from hailgrid.operators.timeline import with_rolling_sum, with_time_since_event
from hailgrid.rules import AREA_DECIMALS, BLOCK_DECIMALS, DEFAULT_RULES, Rules
from hailgrid.schema import CELL, PICKUP, ROUTE, TRIP_COLUMNS
from hailgrid.sources.tables import read_trips

PEAK_SECONDS = 3600
TURNAROUND_SECONDS = 7200
POOLING_SECONDS = 300
BASELINE_WEEKS = 4
ANOMALY_SCORE_THRESHOLD = 3.0


def find_peak_spans(
    trips: DataFrame, seconds: int = PEAK_SECONDS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the pickup count and start time of each location's busiest window of ``seconds``.

    Windows start at a pickup and are end-exclusive. Ties go to the earliest window.
    """
    pickups = with_city_cell(
        filter_city_trips_in_year(trips, rules), PICKUP, rules.location_decimals
    )
    time_series = _aggregate_by_pickup_time(pickups, CELL, "count(*) AS trips")
    rolling_counts = with_rolling_sum(
        time_series, CELL, "trips", "load", 0, seconds * MICROS_PER_SECOND - 1
    )
    stats_by_load = rolling_counts.groupBy(*CELL, "load").agg(
        F.sum("trips").alias("trips"), F.min("pickup_datetime").alias("first_start")
    )
    return (
        stats_by_load.groupBy(*CELL)
        .agg(
            grid_text(CELL, rules.location_decimals).alias("location"),
            F.sum("trips").alias("trip_count"),
            F.max("load").alias("peak_count"),
            max_by("first_start", "load").alias("peak_start"),
        )
        .drop(*CELL)
    )


def measure_turnarounds(
    trips: DataFrame, seconds: int = TURNAROUND_SECONDS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each location's pickups within ``seconds`` after a dropoff there, with the mean gap.

    Trips have no dropoff time, so the pickup time is used for both endpoints.
    """
    endpoints = endpoint_visits(
        filter_city_trips_in_year(trips, rules), rules.location_decimals
    )
    time_series = _aggregate_by_pickup_time(
        endpoints,
        CELL,
        "count_if(endpoint = 'PICKUP') AS pickups",
        "any(endpoint = 'DROPOFF') AS has_dropoff",
    )
    gaps = with_time_since_event(
        time_series, CELL, "has_dropoff", "gap", seconds * MICROS_PER_SECOND
    )
    matched_count_expr = "sum(IF(gap IS NULL, 0, pickups))"
    total_gap_expr = f"sum(gap / {MICROS_PER_SECOND} * pickups)"
    return (
        gaps.filter("pickups > 0")
        .groupBy(*CELL)
        .agg(
            grid_text(CELL, rules.location_decimals).alias("location"),
            F.sum("pickups").alias("pickup_count"),
            expr(f"{matched_count_expr} AS matched_count"),
            expr(
                f"try_divide({total_gap_expr}, {matched_count_expr}) AS mean_gap_seconds"
            ),
        )
        .drop(*CELL)
    )


def count_poolable_trips(
    trips: DataFrame,
    seconds: int = POOLING_SECONDS,
    decimals: int = BLOCK_DECIMALS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count trip pairs at most ``seconds`` apart, and the trips in any such pair, per corridor.

    Exact duplicates are dropped first. Pair counts are derived from a rolling count of trips, so
    the pairs are never materialized.
    """
    deduplicated = (
        filter_city_trips_in_year(trips, rules).select(*TRIP_COLUMNS).distinct()
    )
    time_series = _aggregate_by_pickup_time(
        with_city_route(deduplicated, decimals), ROUTE, "count(*) AS trips"
    )
    max_gap_micros = seconds * MICROS_PER_SECOND
    corridors = (
        with_rolling_sum(
            time_series, ROUTE, "trips", "nearby", max_gap_micros, max_gap_micros
        )
        .groupBy(*ROUTE)
        .agg(
            expr("sum(trips) AS trip_count"),
            expr("sum(trips * (nearby - 1)) div 2 AS pair_count"),
            expr("sum(IF(nearby > 1, trips, 0)) AS shareable_count"),
        )
    )
    corridor = grid_text(ROUTE, decimals).alias("corridor")
    return corridors.filter("trip_count > 1").select(corridor, "*").drop(*ROUTE)


def find_unusual_days(
    trips: DataFrame,
    weeks: int = BASELINE_WEEKS,
    min_score: float = ANOMALY_SCORE_THRESHOLD,
    decimals: int = AREA_DECIMALS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find days with a ``surge`` or ``drop`` in an area's pickups, suggesting events or data gaps.

    The baseline is the median count for the same weekday, up to ``weeks`` weeks before and after
    within the year, including days with no pickups. The score is the deviation from the baseline
    divided by the expected random variation, ``sqrt(baseline + 1)``.
    """
    pickups = with_city_cell(filter_city_trips_in_year(trips, rules), PICKUP, decimals)
    day = expr("CAST(pickup_datetime AS DATE) AS day")
    daily_counts = pickups.groupBy(*CELL, day).agg(trip_count())
    calendar_expr = (
        f"sequence(make_date({rules.year}, 1, 1), make_date({rules.year}, 12, 31))"
    )
    counts_by_cell = daily_counts.groupBy(*CELL).agg(
        expr("collect_list((day, trip_count)) AS busy")
    )
    zero_filled = counts_by_cell.selectExpr(
        *CELL,
        f"""inline(busy || transform(
            array_except({calendar_expr}, busy.day), idle -> (idle AS day, 0L AS trip_count)))""",
    )
    weekday_window = Window.partitionBy(*CELL, dayofweek("day")).orderBy("day")
    neighbor_counts = (
        lag("trip_count", n).over(weekday_window) for n in range(-weeks, weeks + 1) if n
    )
    with_neighbors = zero_filled.withColumn(
        "others", sort_array(array_compact(array(*neighbor_counts)))
    )
    median_expr = (
        "(get(others, (size(others) - 1) div 2) + get(others, size(others) div 2)) / 2"
    )
    scored = with_neighbors.withColumn("usual_count", expr(median_expr)).withColumn(
        "score", expr("(trip_count - usual_count) / sqrt(usual_count + 1)")
    )
    return scored.filter(F.abs("score") >= min_score).select(
        grid_text(CELL, decimals).alias("cell"),
        *("day", "trip_count", "usual_count", "score"),
        expr("IF(score > 0, 'surge', 'drop') AS kind"),
    )


def peak_hour_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window at each pickup location, to size its taxi stand."""
    return find_peak_spans(read_trips(spark, data_dir))


def stand_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how soon a pickup follows a dropoff, to identify taxi stands."""
    return measure_turnarounds(read_trips(spark, data_dir))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with the same pickup and dropoff blocks that start at most five minutes apart."""
    return count_poolable_trips(read_trips(spark, data_dir))


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days of the year when an area's pickups were far above or below its baseline."""
    return find_unusual_days(read_trips(spark, data_dir))


def _aggregate_by_pickup_time(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate by key and pickup time, collapsing simultaneous trips into one row."""
    aggregated = df.groupBy(*keys, "pickup_datetime").agg(*map(expr, agg_exprs))
    return aggregated.withColumn("micros", epoch_micros("pickup_datetime"))
