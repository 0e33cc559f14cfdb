"""Salting of rows with identical id and text, so they can be distributed across tasks.

Hash partitioning on content cannot separate duplicates. A crawl without ids that contains the same
error page a billion times would send every copy to one task. Numbering the copies avoids this skew.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from hailgrid.llm.frames import ROW_BYTES, row_index_in_group, settle

MAX_DUPLICATE_BYTES = 4 << 20


class BucketedRows(NamedTuple):
    """Wrapped ``rows`` with ``identity`` and ``repeat`` columns, and their ``size`` in bytes."""

    rows: DataFrame
    size: int


def bucket_duplicates(
    rows: DataFrame, max_duplicate_bytes: int = MAX_DUPLICATE_BYTES
) -> BucketedRows:
    """Add an ``identity`` hash and a ``repeat`` salt to wrapped rows, and compute their total size.

    The hash covers every column except ``row``. Rows with the same hash and salt total at most
    ``max_duplicate_bytes``, excluding the first, and every identity has a row with salt 0. If all
    duplicate groups are already within the limit, every row gets 0 and no text is shuffled.
    """
    rows = rows.withColumn("identity", xxhash64(*rows.drop("row").columns))
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    sizes = rows.groupBy("identity").agg(
        F.sum(size).alias("total"), F.max(size).alias("one")
    )
    total_bytes, peak_duplicate_bytes = (
        sizes.selectExpr("sum(total)", "max(total - one)").fillna(0).first()
    )
    if peak_duplicate_bytes <= max_duplicate_bytes:
        return BucketedRows(rows.withColumn("repeat", lit(0).cast("long")), total_bytes)
    return BucketedRows(_index_duplicate_rows(rows), total_bytes)


def _index_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Number each document's rows from 0, adding a partition offset to the index within it.

    The partitions are materialised first, since a retried task might otherwise get different rows.
    """
    group_key = struct("doc_id", "identity", spark_partition_id().alias("split"))
    keyed_rows = settle(rows.withColumn("place", group_key))
    window = Window.partitionBy("place.doc_id", "place.identity").orderBy("place.split")
    offset = (F.sum("count").over(window) - col("count")).alias("earlier")
    offsets = keyed_rows.groupBy("place").count().select("place", offset)
    duplicate_index = (col("earlier") + row_index_in_group("place")).alias("repeat")
    return keyed_rows.join(offsets, "place").select(*rows.columns, duplicate_index)
