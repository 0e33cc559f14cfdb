"""Readers for monthly results and yearly totals stored as text.

These files get edited and concatenated by hand, so parsing is permissive: any whitespace
separates key and value, extra tokens and key parts are ignored, places are read verbatim,
and malformed lines are flagged or skipped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_replace, when

from hailgrid.functions.parsing import parse_double, parse_integer, parse_month
from hailgrid.layouts import FARES, KEY_SEPARATOR, LAYOUTS, LOCATIONS, Layout
from hailgrid.operators.columns import compute_once
from hailgrid.operators.numbering import with_row_number_by_block
from hailgrid.schema import RUN_LINE_SCHEMA, STORED_LINE_SCHEMA
from hailgrid.sources.lines import read_lines
from hailgrid.sources.tables import is_table

_HAS_ENDPOINT = f"layout = '{LOCATIONS.name}'"
_KEY_EXPR = "get(tokens, 0)"
_VALUE_EXPR = "get(tokens, 1)"


def read_stored_lines(
    spark: SparkSession, path: str, layout: Layout | None = None, numbered: bool = False
) -> DataFrame:
    """Read ``line_id, file_name, line, layout`` from text files or a table of lines.

    If ``layout`` is given, text files are assumed to use it and tables are filtered by it.
    Otherwise, each text file's layout is inferred from its top-level folder name. If ``numbered``,
    a text line's ID is its line number in the file, which requires an extra materialization.
    """
    if is_table(path):
        return _filter_by_layout(
            spark.read.schema(STORED_LINE_SCHEMA).parquet(path), layout
        )
    lines = read_lines(spark, path)
    if numbered:
        lines = with_row_number_by_block(
            lines, "line_id", ["split_start"], within=["file_name"]
        )
    if layout is not None:
        return lines.withColumn("layout", lit(layout.name))
    inferred_layout = expr("replace(substring_index(file_name, '/', 1), 'layout=')")
    return compute_once(lines, layout=inferred_layout)


def read_stored_run(
    spark: SparkSession, path: str, layout: Layout | None = None, numbered: bool = False
) -> DataFrame:
    """Read lines like :func:`read_stored_lines`, adding ``source_id`` and ``line_number``.

    A table can hold output for multiple trip datasets, identified by ``source_id``. For a folder,
    ``source_id`` is 0 and file names are relative to their layout folder.
    """
    if is_table(path):
        return _filter_by_layout(
            spark.read.schema(RUN_LINE_SCHEMA).parquet(path), layout
        )
    file_name = (
        col("file_name") if layout else regexp_replace("file_name", "^[^/]*/", "")
    )
    return read_stored_lines(spark, path, layout, numbered).withColumns(
        {"source_id": expr("0L"), "file_name": file_name, "line_number": col("line_id")}
    )


def with_tokens(lines: DataFrame) -> DataFrame:
    """Add a ``tokens`` column by splitting each line on whitespace."""
    return compute_once(lines, tokens=expr(r"regexp_extract_all(line, r'\S++', 0)"))


def parse_monthly_lines(lines: DataFrame) -> DataFrame:
    """Add ``month, endpoint, place, trip_count, max_fare`` and a ``readable`` flag.

    A line with a missing or invalid month is still readable and has a null month.
    """
    return _parse_lines(
        lines,
        month=parse_month(_key_part_expr(0)),
        endpoint=expr(f"IF({_HAS_ENDPOINT}, {_key_part_expr(1)}, NULL)"),
        place=expr(f"IF({_HAS_ENDPOINT}, {_key_part_expr(2)}, {_key_part_expr(1)})"),
    )


def parse_total_lines(lines: DataFrame) -> DataFrame:
    """Add ``endpoint, place, trip_count, max_fare`` and a ``readable`` flag."""
    return _parse_lines(
        lines,
        endpoint=expr(f"IF({_HAS_ENDPOINT}, {_key_part_expr(0)}, NULL)"),
        place=expr(f"IF({_HAS_ENDPOINT}, {_key_part_expr(1)}, {_KEY_EXPR})"),
    )


def scan_monthly(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read one layout's monthly results as month, keys and measure, skipping malformed lines."""
    parsed = parse_monthly_lines(_read_layout_lines(spark, path, layout))
    return _filter_readable_rows(parsed, layout).select(
        "month", *layout.keys, layout.measure
    )


def scan_totals(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read one layout's yearly totals as keys and measure, skipping malformed lines."""
    parsed = parse_total_lines(_read_layout_lines(spark, path, layout))
    return _filter_readable_rows(parsed, layout).select(*layout.keys, layout.measure)


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_index, line_number, line`` from single text files or ordered part files."""
    lines = spark.read.text(path).selectExpr(
        "*",
        "CAST(substring_index(substring(_metadata.file_name, 6), '-', 1) AS INT) AS part",
        "_metadata.file_block_start AS split_start",
    )
    if "file_index" not in lines.columns:
        lines = lines.withColumn("file_index", col("part"))
    numbered = with_row_number_by_block(
        lines, "line_number", ["part", "split_start"], within=["file_index"]
    )
    return numbered.selectExpr("file_index", "line_number", "value AS line")


def _read_layout_lines(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    if is_table(path):
        lines = read_stored_lines(spark, path, layout)
    else:
        lines = read_lines(spark, path, origin=False)
    return lines.select("line", lit(layout.name).alias("layout"))


def _filter_by_layout(lines: DataFrame, layout: Layout | None) -> DataFrame:
    return lines if layout is None else lines.filter(col("layout") == layout.name)


def _key_part_expr(index: int) -> str:
    return f"nullif(get(pieces, {index}), '')"


def _parse_lines(lines: DataFrame, **key_parts: Column) -> DataFrame:
    # Keys contain no whitespace, so the separator can safely be replaced with a space. Splitting
    # on a single character avoids compiling a regex for every line.
    split_key = expr(f"split(replace({_KEY_EXPR}, '{KEY_SEPARATOR}', ' '), ' ', 4)")
    count_layouts = [name for name in LAYOUTS if name != FARES.name]
    parsed = compute_once(
        with_tokens(lines).withColumn("pieces", split_key),
        **key_parts,
        trip_count=when(col("layout").isin(count_layouts), parse_integer(_VALUE_EXPR)),
        max_fare=when(col("layout") == FARES.name, parse_double(_VALUE_EXPR)),
    )
    is_readable = expr(f"""place IS NOT NULL
        AND (endpoint IS NOT NULL OR NOT {_HAS_ENDPOINT})
        AND (trip_count IS NOT NULL OR max_fare IS NOT NULL)""")
    return parsed.withColumn("readable", is_readable).drop("tokens", "pieces")


def _filter_readable_rows(parsed: DataFrame, layout: Layout) -> DataFrame:
    return parsed.filter("readable").withColumnRenamed("place", layout.place)
