"""Streaming file sources for a landing folder, or for a single file as a bounded stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from hailgrid.schema import FEED_SCHEMA, LINE_SCHEMA
from hailgrid.sources.lines import relative_file_name
from hailgrid.sources.tables import is_table, table_path
from hailgrid.storage import StoragePath


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries from Parquet files."""
    reader = _stream_reader(spark, files_per_batch).schema(FEED_SCHEMA)
    return reader.parquet(_to_stream_path(spark, path)).select(*FEED_SCHEMA.names)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name, line`` from text files or from a table of lines."""
    reader = _stream_reader(spark, files_per_batch)
    stream_path = _to_stream_path(spark, path)
    if is_table(path):
        return (
            reader.schema(LINE_SCHEMA).parquet(stream_path).select("file_name", "line")
        )
    return reader.text(stream_path, recursiveFileLookup=True).select(
        relative_file_name(spark, path).alias("file_name"), col("value").alias("line")
    )


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed deliveries from ``data_dir``."""
    return stream_feed(spark, table_path(data_dir, "trip_feed"))


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which can drop copied files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a folder or a glob."""
    location = StoragePath(spark, path)
    if not location.is_file():
        return path
    folder, name = location.absolute().rsplit("/", 1)
    return f"{folder}/{{{name}}}"
