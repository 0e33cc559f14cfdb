"""Per-key time windows that avoid self-joins and sorting all of a key's rows in one task.

The input is a table of ticks: one row per key and timestamp, with the timestamp in ``micros``.
Ticks are bucketed by time, and those near a boundary are replicated into the adjacent bucket, so
each bucket contains the full window for its own ticks. This spreads a hot key over as many tasks
as it has buckets while keeping results exact. Meters record whole seconds, so a bucket for a
one-hour window holds at most about 60,000 ticks, regardless of trip volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

# Bucket width as a multiple of the window length, so one tick in sixteen is replicated.
_SPANS_PER_BUCKET = 16


def with_rolling_sum(
    ticks: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    before: int,
    after: int,
) -> DataFrame:
    """Add a per-key rolling sum from ``before`` microseconds earlier to ``after`` later.

    Both bounds are inclusive. The result is the difference of two cumulative sums, which take
    constant time per row, whereas a sliding frame would be recomputed for every row.
    """
    window = _bucket_window(keys)
    sum_through_end = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, after)
    )
    sum_before_start = F.sum(value_col).over(
        window.rangeBetween(Window.unboundedPreceding, -before - 1)
    )
    total = sum_through_end - coalesce(sum_before_start, lit(0))
    return _drop_bucket_replicas(
        _explode_time_buckets(ticks, before, after).withColumn(output_col, total)
    )


def with_time_since_event(
    ticks: DataFrame, keys: Sequence[str], condition: str, output_col: str, max_gap: int
) -> DataFrame:
    """Add the microseconds since the key's latest strictly earlier tick matching ``condition``.

    The result is null if there is no such tick within ``max_gap`` microseconds.
    """
    preceding_window = _bucket_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    gap = col("micros") - expr(f"max(IF({condition}, micros, NULL))").over(
        preceding_window
    )
    with_gap = _drop_bucket_replicas(
        _explode_time_buckets(ticks, max_gap, 0).withColumn(output_col, gap)
    )
    return with_gap.withColumn(
        output_col, expr(f"IF({output_col} <= {max_gap:d}, {output_col}, NULL)")
    )


def _bucket_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "bucket").orderBy("micros")


def _explode_time_buckets(ticks: DataFrame, before: int, after: int) -> DataFrame:
    width = max(before + after, 1) * _SPANS_PER_BUCKET
    bucket_ids = (
        f"sequence((micros - {after:d}) div {width}, (micros + {before:d}) div {width})"
    )
    return ticks.selectExpr(
        "*", f"micros div {width} AS home", f"explode({bucket_ids}) AS bucket"
    )


def _drop_bucket_replicas(bucketed: DataFrame) -> DataFrame:
    return bucketed.filter("bucket = home").drop("bucket", "home")
