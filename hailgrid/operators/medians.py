"""Exact fare statistics per group, including medians.

Trips are pre-aggregated by key and fare, so even the largest group sorts one row per distinct fare
rather than one per trip: at most 200,000 rows for fares up to 2,000 at cent precision. When fare
cardinality is higher, each group is also range-partitioned by fare.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, expr, spark_partition_id

from hailgrid.workspace import materialize

MAX_FARES_PER_TASK = 1_000_000


def has_low_fare_cardinality(trips: DataFrame) -> bool:
    """Return whether one task can sort all distinct fares. On a table this scans a single column."""
    return (
        trips.select(approx_count_distinct("fare_amount")).first()[0]
        <= MAX_FARES_PER_TASK
    )


def fare_statistics(
    trips: DataFrame, keys: Sequence[str], low_cardinality: bool = False
) -> DataFrame:
    """Compute ``trip_count``, ``total_fare``, ``min_fare``, ``max_fare`` and median fares per key.

    ``lower_median`` and ``upper_median`` are equal for an odd count. Keys must not be null.
    ``low_cardinality`` (see :func:`has_low_fare_cardinality`) skips range partitioning.
    """
    fares = trips.groupBy(*keys, "fare_amount").agg(count("*").alias("times"))
    if low_cardinality:
        cumulative = _with_cumulative_counts(fares, keys, "fare_amount")
    else:
        cumulative = _with_cumulative_counts_by_range(fares, keys)
    return cumulative.groupBy(*keys).agg(
        expr("sum(times) AS trip_count"),
        expr("sum(fare_amount * times) AS total_fare"),
        expr("min(fare_amount) AS min_fare"),
        expr("min(IF(2 * reached >= n, fare_amount, NULL)) AS lower_median"),
        expr("min(IF(2 * reached > n, fare_amount, NULL)) AS upper_median"),
        expr("max(fare_amount) AS max_fare"),
    )


def _with_cumulative_counts(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add each group's sum of ``times`` as ``n``, and its running sum as ``reached``."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        F.sum("times").over(running_window).alias("reached"),
        F.sum("times").over(full_window).alias("n"),
    )


def _with_cumulative_counts_by_range(
    fares: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute :func:`_with_cumulative_counts` from running sums and offsets per fare range."""
    range_keys = [*keys, "fare_range"]
    partitioned = fares.repartitionByRange(*keys, "fare_amount")
    partitioned = materialize(
        partitioned.withColumn("fare_range", spark_partition_id())
    )
    range_counts = partitioned.groupBy(*range_keys).agg(F.sum("times").alias("times"))
    offsets = _with_cumulative_counts(range_counts, keys, "fare_range").selectExpr(
        *range_keys, "n", "reached - times AS before"
    )
    local_counts = _with_cumulative_counts(partitioned, range_keys, "fare_amount").drop(
        "n"
    )
    return local_counts.join(offsets, range_keys).withColumn(
        "reached", expr("before + reached")
    )
