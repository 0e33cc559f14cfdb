"""Writers for whole Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hailgrid.storage import StoragePath


def overwrite_writer(
    frame: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that replaces all existing output, ignoring the session's overwrite mode."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)


def invalidate_outputs(spark: SparkSession, *outputs: str) -> None:
    """Truncate a job's existing outputs and remove their ``_SUCCESS`` markers.

    A writer keeps the old files until its shuffles are done, and a later stage's writer may never
    start. Without this step, a failed run would leave stale results that look current.
    """
    empty_df = spark.range(0).selectExpr("'' AS line", "0 AS part")
    for path in outputs:
        if StoragePath(spark, path).exists():
            writer = overwrite_writer(empty_df, ["part"])
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).text(path)


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    overwrite_writer(_rebalance_for_write(frame, partition_by), partition_by).parquet(
        path
    )
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def overwrite_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``frame``. This is idempotent."""
    writer = _rebalance_for_write(frame, partition_by).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def _rebalance_for_write(frame: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance to avoid small files and split large partitions across multiple tasks."""
    return frame.hint("rebalance", *partition_by) if partition_by else frame
