"""Consecutive row numbers for tables too large for a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from hailgrid.operators.joins import LookupTable
from hailgrid.workspace import materialize


def with_row_number_by_block(
    frame: DataFrame,
    output_col: str,
    block_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 per group, by ascending block and then in read order.

    A block is a contiguous run of rows read by one task, such as a file split or a range partition.
    Each task numbers its own rows, and a lookup table with one small row per block supplies the
    offsets. The task-local numbers are materialized first, so that retries cannot change them.
    """
    position_cols = {"position": monotonically_increasing_id(), "copies": lit(1)}
    indexed = materialize(frame.withColumns(position_cols))
    return with_row_number_from_position(indexed, output_col, block_cols, within).drop(
        "copies"
    )


def with_row_number_from_position(
    indexed: DataFrame,
    output_col: str,
    block_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Convert a materialized task-local ``position`` to a row number.

    See :func:`with_row_number_by_block`. A row may represent several ``copies`` that need no
    numbers of their own, in which case it holds the position of the last copy.
    """
    keys = [*within, *block_cols]
    blocks = indexed.groupBy(*keys).agg(
        F.sum("copies").alias("block_rows"), F.max("position").alias("last_position")
    )
    last_row_number = F.sum("block_rows").over(
        Window.partitionBy(*within).orderBy(*block_cols)
    )
    offsets = blocks.select(
        *keys, (last_row_number - col("last_position")).alias("shift")
    )
    numbered = (
        LookupTable(offsets, keys)
        .join(indexed)
        .withColumn(output_col, expr("position + shift"))
    )
    return numbered.drop("position", "shift", *block_cols)


def with_global_row_number(
    frame: DataFrame, output_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Number all rows from 1 in a total order, using a range-partitioned sort."""
    partitioned = frame.orderBy(*order_by).withColumn(
        "sort_range", spark_partition_id()
    )
    return with_row_number_by_block(partitioned, output_col, ["sort_range"])
