"""Shared DataFrame helpers for corpus operators: column passthrough and salting of skewed keys."""

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailgrid.llm.arrays import batch_slices
from hailgrid.session import changed_settings
from hailgrid.workspace import materialize

# Bytes of text per Python batch, which bounds the size of intermediate arrays.
BATCH_BYTES = 2 << 20
# Estimated per-row overhead, so that empty rows also count towards the batch size.
ROW_BYTES = 128


def wrap_documents(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text``, ``extra_cols`` and a ``row`` struct of all columns but ``text``.

    Nesting the caller's columns prevents name collisions with an operator's internal columns.
    """
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *(column.alias(name) for name, column in extra_cols.items()),
        struct(
            *(_quoted_col(name) for name in docs.columns if name.lower() != "text")
        ).alias("row"),
    )


def unwrap_documents(
    wrapped: DataFrame, docs: DataFrame, result_cols: Sequence[str] = ()
) -> DataFrame:
    """Restore the columns of ``docs`` and append ``result_cols``, replacing same-named columns."""
    columns = [
        (col("text") if name.lower() == "text" else col("row")[name]).alias(name)
        for name in docs.columns
        if name.lower() not in result_cols
    ]
    return wrapped.select(*columns, *result_cols)


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("variant"),
    )


def row_index_in_group(*keys: str) -> Column:
    """Return a zero-based row number, partitioned by ``keys`` and ordered by the ``row`` struct."""
    return (
        row_number().over(Window.partitionBy(*keys).orderBy(col("row").cast("string")))
        - 1
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory and let Spark clean up its shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with changed_settings(df.sparkSession, cleanup_conf):
        return materialize(df.select("*"))


def with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``salt`` column that can distribute one key's rows across all shuffle partitions."""
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        "salt", pmod(xxhash64(spread_by), lit(num_salts)).cast("int")
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column] = (),
    *,
    spread_by: str,
    having: Column | str = "true",
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Join each row with its group's aggregates and any matches in the optional ``lookup`` table.

    This is a skew-resistant alternative to a window or inner join: no task receives a whole group.
    Groups are pre-aggregated before the shuffle and collect their rows' salts; the results are then
    replicated to those salts only. Rows in groups that fail ``having`` are dropped.
    """
    rows = with_salt(rows, spread_by)
    groups = (
        rows.groupBy(*keys).agg(collect_set("salt").alias("salt"), *aggs).filter(having)
    )
    if lookup is not None:
        groups = groups.join(lookup, list(keys))
    return rows.join(groups.withColumn("salt", explode("salt")), [*keys, "salt"]).drop(
        "salt"
    )


def map_texts(
    docs: DataFrame, func: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of texts and add the resulting columns, without a shuffle."""
    wrapped = wrap_documents(docs)
    added_schema = StructType.fromDDL(schema)
    output_schema = StructType([*wrapped.schema.toNullable(), *added_schema])

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
            )
            for row_slice in batch_slices(row_sizes, BATCH_BYTES):
                columns = {name: batch[name][row_slice] for name in batch.schema.names}
                yield from to_arrow_table(
                    {**columns, **func(columns["text"])}, output_schema
                ).to_batches()

    distribute_package(docs.sparkSession)
    return unwrap_documents(
        wrapped.mapInArrow(add_columns, output_schema), docs, added_schema.names
    )


def to_arrow_table(columns: Mapping, fields: StructType) -> pa.Table:
    """Convert named arrays to an Arrow table that matches the given Spark schema."""
    return pa.table(
        {name: columns[name] for name in fields.names}, to_arrow_schema(fields)
    )


def distribute_package(spark: SparkSession) -> None:
    """Add this package's location to PYTHONPATH so workers can import it without installing it."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    source_root = str(Path(__file__).resolve().parents[2])
    if source_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, source_root])


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
