"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, row_number, xxhash64

from hailgrid.functions.literals import double
from hailgrid.operators.joins import LookupTable

_FINGERPRINT_COLUMNS = ["fingerprint_a", "fingerprint_b"]
_BUCKETS_PER_DOUBLING = 4
_COPIES_PER_CHUNK = 1 << 16


def stratified_sample(
    rows: DataFrame, strata: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample ``ceil(n * fraction)`` of each stratum's ``n`` rows and add a ``weight`` column.

    Each row gets a sampling hash (``ticket``) of the seed, its content and its index among
    duplicates, and the rows with the lowest hashes are selected. Duplicates are therefore sampled
    independently, and the result does not depend on row order or partitioning. Only fingerprints
    are shuffled until the sample is selected. Strata must be non-null and low-cardinality, such as
    calendar months, because one row per stratum is broadcast.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    # Hash functions skip nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in rows.columns)
    fingerprinted = rows.withColumns(
        {
            name: expr(f"xxhash64('{name}', {hash_inputs})")
            for name in _FINGERPRINT_COLUMNS
        }
    )
    fingerprint_counts = fingerprinted.groupBy(*strata, *_FINGERPRINT_COLUMNS).agg(
        count("*").alias("copies")
    )
    hashed = _explode_copies(fingerprint_counts).withColumn(
        "ticket", xxhash64(lit(seed).cast("bigint"), *_FINGERPRINT_COLUMNS, "copy")
    )
    selected = _select_lowest_hashes(hashed, strata, fraction)
    sample_counts = selected.groupBy(*_FINGERPRINT_COLUMNS, "weight").agg(
        count("*").alias("copies")
    )
    sampled_rows = (
        LookupTable(sample_counts, _FINGERPRINT_COLUMNS)
        .join(fingerprinted)
        .dropDuplicates(_FINGERPRINT_COLUMNS)
    )
    return _explode_copies(sampled_rows).select(*rows.columns, "weight")


def _select_lowest_hashes(
    hashed: DataFrame, strata: Sequence[str], fraction: float
) -> DataFrame:
    """Select each stratum's quota of lowest hashes, using a histogram to find the cutoff bucket.

    Buckets get narrower near the expected cutoff hash. This keeps the bucket count low and the
    one bucket that needs sorting small, regardless of stratum size.
    """
    offset = f"(ticket - {double((fraction - 0.5) * 2**64)})"
    bucket = (
        f"floor(signum({offset}) * {_BUCKETS_PER_DOUBLING} * log2(1 + abs({offset})))"
    )
    hashed = hashed.withColumn("bucket", expr(f"nvl({bucket}, 0)"))
    stratum_window = Window.partitionBy(*strata)
    histogram = (
        hashed.groupBy(*strata, "bucket")
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(stratum_window.orderBy("bucket"))
                - col("count"),
                "size": F.sum("count").over(stratum_window),
            }
        )
    )
    # Use a decimal: in floating point, 700 * 0.01 is slightly above 7 and would round up to 8.
    quota = f"CAST(ceil(size * {Decimal(str(fraction)):f}BD) AS BIGINT)"
    cutoffs = histogram.filter(
        f"before < {quota} AND {quota} <= before + count"
    ).selectExpr(
        *strata,
        "bucket AS last_bucket",
        f"{quota} - before AS rest",
        f"size / {quota} AS weight",
    )
    candidates = hashed.join(broadcast(cutoffs), list(strata)).filter(
        "bucket <= last_bucket"
    )
    # Each hash below the cutoff bucket gets its own window partition, so it always ranks first.
    rank_window = Window.partitionBy(
        *strata, expr("IF(bucket < last_bucket, ticket, NULL)")
    )
    rank = row_number().over(rank_window.orderBy("ticket"))
    return candidates.withColumn("place", rank).filter("place <= rest")


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, indexed by ``copy``, splitting large groups across tasks."""
    chunk_size = _COPIES_PER_CHUNK
    small_groups = rows.filter(f"copies <= {chunk_size}").selectExpr(
        "*", "0L AS first_copy"
    )
    large_groups = rows.filter(f"copies > {chunk_size}").selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {chunk_size}L)) AS first_copy"
    )
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    chunks = small_groups.unionByName(
        large_groups.repartition(num_partitions, "first_copy")
    )
    copy_indices = f"sequence(first_copy, least(first_copy + {chunk_size}, copies) - 1)"
    return chunks.selectExpr("*", f"explode({copy_indices}) AS copy").drop(
        "copies", "first_copy"
    )
