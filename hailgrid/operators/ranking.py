"""Top-K and full-table rankings that avoid sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from hailgrid.layouts import Layout
from hailgrid.rules import DEFAULT_TOP_K
from hailgrid.schema import ENDPOINTS

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SHARDS_PER_GROUP = 256


def top_k(
    frame: DataFrame,
    k: int,
    measure: str,
    ties: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep the ``k`` rows with the highest measure per group, and add a unique ``rank``.

    Ties are broken by the ``ties`` columns, ascending. ``k <= 0`` returns no rows.

    Spark limits every partition to ``k`` rows per group before the shuffle. Above its window group
    limit threshold, the top ``k`` are first taken per shard, so no task ever sorts a whole group.
    """
    order_by = [desc(measure), *ties]
    if not within or k <= 0:
        frame = frame.orderBy(*order_by).limit(max(k, 0))
    elif k > int(frame.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        shard_window = Window.partitionBy(
            *within, pmod(xxhash64(measure, *ties), _SHARDS_PER_GROUP)
        )
        frame = frame.withColumn(
            "rank", row_number().over(shard_window.orderBy(*order_by))
        )
        frame = frame.filter(f"rank <= {k:d}")
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return frame.withColumn("rank", rank).filter(f"rank <= {k:d}")


def top_k_distinct_values(
    frame: DataFrame, k: int, measure: str, within: Sequence[str]
) -> DataFrame:
    """Return each group's top ``k`` distinct measure values, with ``rank, level_rows, rows_above``."""
    histogram = frame.groupBy(*within, measure).agg(count("*").alias("level_rows"))
    running_window = Window.partitionBy(*within).orderBy("rank")
    rows_above = F.sum("level_rows").over(running_window) - col("level_rows")
    return top_k(histogram, k, measure, [], within).withColumn("rows_above", rows_above)


def top_k_of_few_groups(
    frame: DataFrame, k: int, measure: str, ties: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Compute :func:`top_k` for an aggregate with a few large groups, such as calendar periods.

    A histogram of the measure gives each group's threshold, and one row per group is broadcast to
    filter out the rows below it. Reading the aggregate twice costs far less than formatting and
    sorting all of it.
    """
    top_values = top_k_distinct_values(frame, k, measure, within).filter(
        f"rows_above < {k:d}"
    )
    thresholds = top_values.groupBy(*within).agg(F.min(measure).alias("cut"))
    thresholds = thresholds.select(struct(*within).alias("cut_group"), "cut")
    joined = frame.join(broadcast(thresholds), struct(*within) == col("cut_group"))
    return top_k(
        joined.filter(f"{measure} >= cut").drop(*thresholds.columns),
        k,
        measure,
        ties,
        within,
    )


def top_k_by_count(
    totals: DataFrame, key_col: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank the top ``k`` routes or locations by trip count, breaking ties lexicographically."""
    return top_k(totals, k, "trip_count", [key_col]).select(
        "rank", key_col, "trip_count"
    )


def top_k_by_fare(totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank the top ``k`` routes by maximum fare, breaking ties lexicographically."""
    return top_k(totals, k, "max_fare", ["route"]).select("rank", "route", "max_fare")


def top_k_per_endpoint(totals: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank the ``k`` busiest pickup and the ``k`` busiest dropoff locations."""
    valid_totals = totals.filter(col("endpoint").isin(*ENDPOINTS))
    ranked = top_k(valid_totals, k, "trip_count", ["location"], within=["endpoint"])
    return ranked.select("endpoint", "rank", "location", "trip_count")


def rank_totals(totals: DataFrame, layout: Layout, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank yearly totals using the ranking function for their layout."""
    if layout.ranked_within:
        return top_k_per_endpoint(totals, k)
    if layout.measure == "max_fare":
        return top_k_by_fare(totals, k)
    return top_k_by_count(totals, layout.place, k)


def cumulative_count_distribution(
    counts: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows_above``, ``trips_above`` and ``all_trips`` per group and ``trip_count``.

    There are fewer than sqrt(2N) distinct counts if they sum to at most N. A trillion trips
    therefore give at most 1.4 million rows per group, which can be sorted in one task and
    broadcast back instead of running a window over all rows.
    """
    histogram = counts.groupBy(*within, "trip_count").agg(
        count("*").alias("level_rows"), F.sum("trip_count").alias("level_trips")
    )
    group_window = Window.partitionBy(*within)
    running_window = group_window.orderBy(desc("trip_count"))
    return histogram.select(
        *within,
        "trip_count",
        (F.sum("level_rows").over(running_window) - col("level_rows")).alias(
            "rows_above"
        ),
        (F.sum("level_trips").over(running_window) - col("level_trips")).alias(
            "trips_above"
        ),
        F.sum("level_trips").over(group_window).alias("all_trips"),
    )
