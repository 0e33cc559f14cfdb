"""Frequency sketches whose size is fixed regardless of key cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit

# With this depth and width, a count-min estimate exceeds the true count by more than 0.01% of
# all rows with a probability below (1 / (0.0001 * 65536)) ** 5, which is under 0.0001.
COUNT_MIN_DEPTH = 5
COUNT_MIN_WIDTH = 1 << 16


def is_heavy_hitter_candidate(
    df: DataFrame, keys: Sequence[str], support: float
) -> Column:
    """Return a predicate matching every key whose share of the rows exceeds ``support``.

    It may include false positives, but matches at most ``1 / support`` key hashes. These are found
    in one pass with Spark's mergeable frequent-items summary, whose guarantee does not depend on
    row order.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    hashes = (
        df.selectExpr(f"{key_hash} AS key_hash")
        .freqItems(["key_hash"], support)
        .first()[0]
    )
    if not hashes:
        return lit(False)
    return expr(f"{key_hash} IN ({', '.join(f'{value}L' for value in hashes)})")


def count_min_sketch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a count-min sketch as ``layer, slot, hits``. Merge sketches by summing ``hits``."""
    slots = df.select(_count_min_slots(keys))
    return slots.groupBy("layer", "slot").agg(count("*").alias("hits"))


def count_min_estimates(
    sketch: DataFrame, queries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each queried key's ``estimate`` (never an undercount) and the sketch's ``total``."""
    probes = queries.select(*keys).distinct().select(*keys, _count_min_slots(keys))
    counters = probes.join(broadcast(sketch), ["layer", "slot"], "left")
    total = sketch.filter("layer = 0").agg(expr("coalesce(sum(hits), 0)")).scalar()
    estimates = counters.groupBy(*keys).agg(expr("min(coalesce(hits, 0)) AS estimate"))
    return estimates.withColumn("total", total)


def _count_min_slots(keys: Sequence[str]) -> Column:
    slots = (
        f"CAST(pmod(xxhash64({layer}, {', '.join(keys)}), {COUNT_MIN_WIDTH}) AS INT)"
        for layer in range(COUNT_MIN_DEPTH)
    )
    return expr(f"posexplode(array({', '.join(slots)}))").alias("layer", "slot")
