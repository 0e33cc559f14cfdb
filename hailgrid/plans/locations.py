"""Location reports covering trip volume, time-of-day patterns and monthly trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    row_number,
    try_divide,
    when,
)

from hailgrid.functions.conditions import is_night, same_place
from hailgrid.functions.grid import grid_text, mixed_grid_text
from hailgrid.functions.measures import valid_fare_or_null, day_or_night, trip_count
from hailgrid.operators.cleaning import filter_year
from hailgrid.operators.features import (
    POSITION,
    explode_precisions,
    endpoint_visits,
    unpivot_endpoints,
    with_city_cell,
    with_city_route,
)
from hailgrid.operators.ranking import (
    cumulative_count_distribution,
    top_k_of_few_groups,
)
from hailgrid.operators.selection import filter_city_dropoffs, filter_city_trips_in_year
from hailgrid.rules import BLOCK_DECIMALS, DEFAULT_RULES, Rules
from hailgrid.schema import CELL, DROPOFF, ORIGIN, PICKUP, WHOLE_YEAR
from hailgrid.sinks.tables import write_table
from hailgrid.sources.tables import read_trips
from hailgrid.workspace import scratch_path

HEATMAP_PRECISIONS = (2, 3, 4)
MONTHLY_TOP_K = 100


def count_same_place_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count trips that start and end at the same location, per location.

    These can indicate taxi stands, cancellations or stuck meters.
    """
    is_same_place = same_place()
    is_stationary = expr(
        "pickup_longitude = dropoff_longitude AND pickup_latitude = dropoff_latitude"
    )
    routes = with_city_route(
        filter_city_trips_in_year(trips, rules), rules.location_decimals
    )
    origin_stats = routes.groupBy(*ORIGIN).agg(
        count("*").alias("pickup_count"),
        count_if(is_same_place).alias("same_place_count"),
        count_if(is_stationary).alias("unmoved_count"),
        (count_if(is_same_place) / count("*")).alias("same_place_share"),
        avg(when(is_same_place, valid_fare_or_null(rules))).alias("mean_fare"),
    )
    location = grid_text(ORIGIN, rules.location_decimals).alias("location")
    return (
        origin_stats.filter("same_place_count > 0").select(location, "*").drop(*ORIGIN)
    )


def compare_night_shares(
    trips: DataFrame, decimals: int = BLOCK_DECIMALS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each dropoff cell's share of night trips and its ``lift`` over the citywide share."""
    dropoffs = filter_city_dropoffs(filter_year(trips, rules.year), rules)
    cells = (
        with_city_cell(dropoffs, DROPOFF, decimals)
        .groupBy(*CELL)
        .agg(trip_count(), count_if(is_night(rules)).alias("night_count"))
    )
    city_share = cells.selectExpr("sum(night_count) / sum(trip_count)").scalar()
    cell_share = expr("night_count / trip_count")
    return cells.select(
        grid_text(CELL, decimals).alias("cell"),
        "trip_count",
        "night_count",
        cell_share.alias("night_share"),
        try_divide(cell_share, city_share).alias("lift"),
    )


def build_heatmap(
    trips: DataFrame,
    precisions: Sequence[int] = HEATMAP_PRECISIONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count pickups and dropoffs by precision, cell and month, with yearly totals as month 0."""
    visits = unpivot_endpoints(filter_city_trips_in_year(trips, rules))
    group_cols = ["decimals", "endpoint", *CELL]
    snapped = explode_precisions(visits, POSITION, CELL, precisions)
    monthly = snapped.groupBy(*group_cols, "month").agg(trip_count())
    yearly = monthly.groupBy(*group_cols).agg(
        lit(WHOLE_YEAR).alias("month"), F.sum("trip_count").alias("trip_count")
    )
    cell = mixed_grid_text(CELL, precisions).alias("cell")
    return monthly.unionByName(yearly).select(
        "decimals", "month", "endpoint", cell, "trip_count"
    )


def store_heatmap(
    trips: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the heatmap, partitioned so a map can read one zoom level and period at a time."""
    return write_table(build_heatmap(trips, rules=rules), output, ["decimals", "month"])


def measure_net_flow(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) per location, split by day and night."""
    visits = endpoint_visits(
        filter_city_trips_in_year(trips, rules), rules.location_decimals
    )
    flows = visits.groupBy(day_or_night(rules).alias("period"), *CELL).agg(
        grid_text(CELL, rules.location_decimals).alias("location"),
        expr("count_if(endpoint = 'PICKUP') AS pickup_count"),
        expr("count_if(endpoint = 'DROPOFF') AS dropoff_count"),
    )
    return flows.drop(*CELL).withColumn(
        "net_inflow", expr("dropoff_count - pickup_count")
    )


def trace_monthly_trend(
    trips: DataFrame, decimals: int = BLOCK_DECIMALS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each pickup cell's monthly count, month-over-month change, running total and rank.

    Every cell gets twelve rows, one per month. Ties share a rank.
    """
    pickups = with_city_cell(filter_city_trips_in_year(trips, rules), PICKUP, decimals)
    counts = pickups.groupBy(*CELL, "month").agg(trip_count())
    distribution = cumulative_count_distribution(counts, within=["month"])
    cell_stats = (
        counts.join(distribution, ["month", "trip_count"])
        .groupBy(*CELL)
        .agg(
            expr(
                "map_from_entries(collect_list((month, (trip_count, rows_above)))) AS months"
            ),
            grid_text(CELL, decimals).alias("cell"),
        )
    )
    gap_filled = cell_stats.selectExpr(
        "*", "explode(sequence(1, 12)) AS month"
    ).withColumn("trip_count", expr("coalesce(months[month].trip_count, 0)"))
    cell_window = Window.partitionBy(*CELL).orderBy("month")
    return gap_filled.select(
        "cell",
        "month",
        "trip_count",
        (col("trip_count") - lag("trip_count").over(cell_window)).alias("change"),
        F.sum("trip_count").over(cell_window).alias("running_count"),
        expr("CAST(months[month].rows_above + 1 AS INT) AS rank"),
    )


def find_persistent_hotspots(
    trips: DataFrame, k: int = MONTHLY_TOP_K, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each location's total months and longest streak in the monthly top ``k``."""
    location_keys = ["endpoint", *CELL]
    visits = endpoint_visits(
        filter_city_trips_in_year(trips, rules), rules.location_decimals
    )
    monthly = visits.groupBy("month", *location_keys).agg(trip_count())
    labelled = monthly.withColumn("location", grid_text(CELL, rules.location_decimals))
    top_locations = top_k_of_few_groups(
        labelled, k, "trip_count", ["location"], ["month", "endpoint"]
    )
    # Gaps and islands: month minus row number is constant across consecutive months.
    streak_id = col("month") - row_number().over(
        Window.partitionBy(*location_keys).orderBy("month")
    )
    streaks = top_locations.withColumn("streak", streak_id).groupBy(
        *location_keys, "location", "streak"
    )
    streak_stats = (
        streaks.agg(count("*").alias("months"), F.min("rank").alias("rank"))
        .groupBy(*location_keys, "location")
        .agg(
            F.sum("months").cast("int").alias("months_in_top"),
            F.max("months").cast("int").alias("longest_streak"),
            F.min("rank").alias("best_rank"),
        )
    )
    yearly = monthly.groupBy(*location_keys).agg(
        F.sum("trip_count").alias("trip_count")
    )
    return streak_stats.join(yearly, location_keys).drop(*CELL)


def same_place_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations with trips that start and end at the same place."""
    return count_same_place_trips(read_trips(spark, data_dir))


def night_share_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's night share, to distinguish nightlife areas from those busy all day."""
    return compare_night_shares(read_trips(spark, data_dir))


def heatmap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return trip counts at three grid resolutions for a zoomable map."""
    return store_heatmap(read_trips(spark, data_dir), scratch_path(spark, "heatmap"))


def location_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inflow per location, showing taxi surpluses and shortages."""
    return measure_net_flow(read_trips(spark, data_dir))


def cell_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly pickup trend for each block."""
    return trace_monthly_trend(read_trips(spark, data_dir))


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each hotspot stays among the top monthly locations."""
    return find_persistent_hotspots(read_trips(spark, data_dir))
