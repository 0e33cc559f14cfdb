"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import NumericType

from hailgrid.operators.sketches import is_heavy_hitter_candidate
from hailgrid.workspace import materialize

MAX_BROADCAST_BYTES = 64 << 20
HOT_KEY_SHARE = 0.001

_SALT_COLUMN = "lookup_salt"


class LookupTable:
    """A materialized table with one row per key, whose size determines the join strategy.

    A table within the size limit is broadcast. A larger one uses a sort-merge join in which every
    key with over 0.1% of the input rows is salted: its rows are spread over all partitions, and its
    lookup row is replicated for each salt. Either way the input appears in the query plan once.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = materialize(table)
        self.keys = list(keys)
        self.fits_broadcast = _estimate_size_bytes(self.table) <= MAX_BROADCAST_BYTES

    def join(
        self, rows: DataFrame, how: str = "inner", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``rows`` to the table: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        Detecting hot keys requires a scan of ``rows``. In a chain of joins, pass a cheaper DataFrame
        with the same keys as ``like`` to scan it instead.
        """
        if self.fits_broadcast:
            return rows.join(broadcast(self.table), self.keys, how)
        is_hot_key = is_heavy_hitter_candidate(
            rows if like is None else like, self.keys, HOT_KEY_SHARE
        )
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = when(is_hot_key, num_partitions).otherwise(1)
        salted = rows.withColumn(_SALT_COLUMN, spark_partition_id() % num_salts)
        replicated = self.table.withColumn(
            _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(
            replicated.hint("merge"), [*self.keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate size as 8 bytes per row and per field, plus the string length of non-numeric fields."""
    size_exprs = [str(8 * (len(table.columns) + 1))] + [
        f"nvl(octet_length(CAST({field.name} AS STRING)), 0)"
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return table.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").first()[0]
