"""Crash-safe partition updates for Parquet tables, without data loss or duplicates.

Spark cannot overwrite partitions that it is reading from and still recover from a partial failure.
New partitions are therefore written in full to ``_staged`` first. Then each old partition in turn
is truncated and its staged files are moved in. Finally, the table's progress is recorded in
``_progress.json``. Rows are written only once, and the next run completes an interrupted commit.
Any files left in ``_staged`` after a crash are overwritten by the next update, so they do not
accumulate. Parquet readers ignore both paths.

A table supports only one writer at a time. During a commit, readers may see a mix of old and new
partitions, including one that is incomplete.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from hailgrid.sinks.tables import overwrite_writer, overwrite_partitions, write_table
from hailgrid.storage import StoragePath
from hailgrid.workspace import cached, create_small_dataframe

# Job metadata describing the input committed to a table, such as the last batch ID.
Progress = Mapping[str, str | int]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_path(columns: Sequence[str]) -> Column:
    """Build a row's Hive-style partition path from the given partition columns."""
    parts = (
        f"'{name}=' || nvl(CAST({name} AS STRING), '{_NULL_PARTITION}')"
        for name in columns
    )
    return expr(" || '/' || ".join(parts))


class PartitionedTable:
    """A Parquet table partitioned by numbers or dates. Opening it completes an interrupted commit.

    Partitions are identified by their relative paths, such as ``year=2013/month=5``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._staged = self._root / "_staged"
        self._plan_file = self._staged / "_plan.json"
        self._progress_file = self._root / "_progress.json"
        self._partition_by = list(partition_by)
        self._empty = create_small_dataframe(spark, [], schema)
        self.recover()

    def recover(self) -> None:
        """Complete the latest update if its plan shows it was fully staged but not committed."""
        plan = self._plan_file.read_note()
        if plan is not None and plan["progress"]["version"] > self.progress().get(
            "version", 0
        ):
            self._publish(**plan)

    def progress(self) -> Progress:
        """Return the accumulated progress metadata, with the commit count as ``version``."""
        return self._progress_file.read_note() or {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any other files."""
        folders = (
            [self._root] if partitions is None else [self._root / p for p in partitions]
        )
        paths = [str(folder) for folder in folders if folder.exists()]
        if not paths:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", str(self._root)
        )
        return reader.parquet(*paths).select(*self._empty.columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows that :meth:`append` wrote for one batch."""
        partition_globs = [f"{name}=*" for name in self._partition_by[:-1]]
        return self.read(
            self._root.glob("/".join([*partition_globs, f"batch={batch_id:d}"]))
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition paths of the rows in ``df``."""
        partitions = df.select(*self._partition_by).distinct()
        return {
            name
            for (name,) in partitions.select(
                partition_path(self._partition_by)
            ).collect()
        }

    def create(self, df: DataFrame, progress: Progress) -> None:
        """Create or replace the table, discarding any existing rows and progress."""
        write_table(self._conformed(df), str(self._root), self._partition_by)
        self._progress_file.write_note(progress)

    def refresh(self, df: DataFrame) -> None:
        """Overwrite partitions without staging. ``df`` must be recomputable without this table."""
        overwrite_partitions(self._conformed(df), str(self._root), self._partition_by)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append rows to a table whose last partition column is ``batch``.

        A replayed batch overwrites its own partitions, so no staging is needed.
        """
        df = self._conformed(df.withColumn("batch", lit(batch_id)))
        if self._partition_by == ["batch"]:
            overwrite_writer(df.drop("batch")).parquet(
                str(self._root / f"batch={batch_id:d}")
            )
        else:
            self.refresh(df)

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        cleared: Collection[str] = (),
    ) -> None:
        """Replace the partitions present in ``df`` and truncate any others in ``cleared``."""
        current = self.progress()
        updated = {
            **current,
            **(progress or {}),
            "version": current.get("version", 0) + 1,
        }
        write_staged = partial(
            write_table, self._conformed(df), partition_by=self._partition_by
        )
        with self._staged.written_for_now(write_staged):
            file_counts = dict.fromkeys(cleared, 0)
            file_counts |= {
                name: len(files) for name, files in self._staged_files().items()
            }
            self._plan_file.write_note(
                {"progress": updated, "file_counts": file_counts}
            )
            self._publish(updated, file_counts)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        measures: Sequence[Column],
        progress: Progress,
    ) -> None:
        """Upsert ``df``, aggregating with existing rows by key in the affected partitions only.

        ``df`` must have one row per key. This is a no-op if ``progress`` is already committed.
        """
        committed_progress = self.progress()
        if not committed_progress:
            self.create(df, progress)
        elif not progress.items() <= committed_progress.items():
            with cached(df):
                combined = self.read(self.partitions_of(df)).unionByName(df)
                self.replace(combined.groupBy(*keys).agg(*measures), progress)

    def _staged_files(self) -> dict[str, list[str]]:
        """Return the names of the staged data files, grouped by partition."""
        files = defaultdict(list)
        for path in self._staged.glob("*/" * len(self._partition_by) + "part-*"):
            partition, _, name = path.rpartition("/")
            files[partition].append(name)
        return files

    def _publish(self, progress: Progress, file_counts: Mapping[str, int]) -> None:
        staged_files = self._staged_files()
        empty_df = self._empty.drop(*self._partition_by)
        for partition, file_count in file_counts.items():
            folder = self._root / partition
            # Truncate only if no staged file has moved yet, or recovery would delete new rows.
            if len(staged_files[partition]) == file_count and folder.exists():
                overwrite_writer(empty_df).parquet(str(folder))
            for name in staged_files[partition]:
                (self._staged / partition / name).move_to(folder / name)
        self._progress_file.write_note(progress)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and bind it to the table's session, not a stream's."""
        return self._empty.union(df.to(self._empty.schema))
