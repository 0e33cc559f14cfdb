"""Yearly rollups of monthly results, and size statistics for their text files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, expr, lit

from hailgrid.functions.parsing import parse_month
from hailgrid.layouts import KEY_SEPARATOR, Layout


def merged_measure(measure: str) -> Column:
    """Merge partial aggregates: the maximum of ``max_fare`` or the sum of ``trip_count``.

    Stored counts can be any 64-bit integer, so they are summed as decimals. Otherwise, overflow
    of the running sum would depend on row order.
    """
    if measure == "max_fare":
        return F.max(measure).alias(measure)
    return expr(f"CAST(sum(CAST({measure} AS DECIMAL(19, 0))) AS BIGINT) AS {measure}")


def yearly_totals(monthly_df: DataFrame, layout: Layout) -> DataFrame:
    """Aggregate one layout's monthly results across all months, including duplicate keys."""
    return monthly_df.groupBy(*layout.keys).agg(merged_measure(layout.measure))


def month_sizes(lines_df: DataFrame) -> DataFrame:
    """Count the lines, bytes and files of stored monthly text per layout and month.

    Lines without a month prefix are assigned to month 0, so byte totals match the file sizes.
    """
    prefix_sql = rf"regexp_extract(line, r'^\s*+(\d\d){KEY_SEPARATOR}', 1)"
    month = coalesce(parse_month(prefix_sql), lit(0))
    return lines_df.groupBy("layout", month.alias("month")).agg(
        count("*").alias("row_count"),
        expr("sum(octet_length(line) + 1) AS text_bytes"),
        count_distinct("file_name").alias("file_count"),
    )
