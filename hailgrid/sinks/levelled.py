"""An incremental aggregate table with amortized update cost proportional to batch size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from hailgrid.operators.joins import LookupTable
from hailgrid.sinks.partitioned import PartitionedTable, partition_path
from hailgrid.workspace import cached, create_small_dataframe

FIRST_LEVEL_ROWS = 64
LEVEL_GROWTH = 8


class LevelledAggregateTable:
    """Per-key aggregates in an LSM-style table whose last partition column is ``level``.

    Each level has ``LEVEL_GROWTH`` times the capacity of the one below. A batch is upserted into
    the lowest level that can hold both it and all lower levels, which are compacted into that
    level. A row is therefore rewritten a few times per level rather than once per batch. A key can
    have a row in every level; :meth:`read` merges them.
    """

    def __init__(
        self,
        table: PartitionedTable,
        partition_by: Sequence[str],
        keys: Sequence[str],
        measures: Sequence[Column],
    ):
        self._table = table
        self._partition = partition_path(partition_by).alias("partition")
        self._keys = [*partition_by, *keys]
        self._measures = measures

    def read(self) -> DataFrame:
        """Return one row per key, aggregated across all levels."""
        return self._table.read().groupBy(*self._keys).agg(*self._measures)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has one row per key. Replaying the last batch is a no-op."""
        progress = self._table.progress()
        if progress.get("batch") == batch_id:
            return
        with cached(rows.select("*", self._partition)) as rows:
            levels, row_counts = [], {}
            for partition, count in rows.groupBy("partition").count().collect():
                projected_counts = _projected_level_row_counts(
                    progress, partition, count
                )
                levels.append((partition, len(projected_counts) - 1))
                row_counts |= projected_counts
            to_compact = [name for name in row_counts if progress.get(name)]
            stored = (
                self._table.read(to_compact).select("*", self._partition).drop("level")
            )
            merged = (
                stored.unionByName(rows)
                .groupBy(*self._keys, "partition")
                .agg(*self._measures)
            )
            targets = create_small_dataframe(
                stored.sparkSession, levels, "partition STRING, level INT"
            )
            with_level = LookupTable(targets, ["partition"]).join(
                merged if to_compact else rows
            )
            self._table.replace(
                with_level, {"batch": batch_id, **row_counts}, cleared=to_compact
            )


def _projected_level_row_counts(
    row_counts: Mapping[str, int], partition: str, count: int
) -> dict[str, int]:
    """Return input row counts per level after adding ``count`` rows, up to the target level."""
    projected_counts = {}
    while True:
        level_path = f"{partition}/level={len(projected_counts)}"
        count += row_counts.get(level_path, 0)
        if count <= FIRST_LEVEL_ROWS * LEVEL_GROWTH ** len(projected_counts):
            return projected_counts | {level_path: count}
        projected_counts[level_path] = 0
