"""Read text lines from raw files or from a Parquet table that archives them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    substr,
    when,
)

from hailgrid.schema import LINE_SCHEMA
from hailgrid.sources.tables import is_table
from hailgrid.storage import StoragePath


def read_lines(spark: SparkSession, path: str, origin: bool = True) -> DataFrame:
    """Read ``line_id, file_name, line`` from a text file, a folder tree or a table of lines.

    For text files, IDs increase within each file split, and the split's byte offset is added as
    ``split_start``. :mod:`hailgrid.operators.numbering` derives per-file line numbers from the two.

    With ``origin=False``, only ``line`` is returned. This is a third faster because Spark does not
    prune file metadata from text scans.
    """
    if is_table(path):
        lines = spark.read.schema(LINE_SCHEMA).parquet(path)
        return lines if origin else lines.select("line")
    text_df = spark.read.text(path, recursiveFileLookup=True)
    line = col("value").alias("line")
    if not origin:
        return text_df.select(line)
    line_id = monotonically_increasing_id().alias("line_id")
    split_start = col("_metadata.file_block_start").alias("split_start")
    file_name = relative_file_name(spark, path).alias("file_name")
    return text_df.select(line_id, file_name, line, split_start)


def relative_file_name(spark: SparkSession, root: str) -> Column:
    """Return a row's source file path relative to ``root``, falling back to the base name."""
    prefix = StoragePath(spark, root).absolute().rstrip("/") + "/"
    uri = "_metadata.file_path"
    path = expr(
        f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    )
    relative_path = substr(path, lit(len(prefix) + 1))
    return when(path.startswith(prefix), relative_path).otherwise(
        col("_metadata.file_name")
    )
