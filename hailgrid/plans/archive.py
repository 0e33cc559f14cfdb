"""Jobs that merge, re-rank, import and export the text output of earlier runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, expr, lit, regexp_replace

from hailgrid.layouts import KEY_SEPARATOR, LABEL_SEPARATOR, LOCATIONS, ROUTES, Layout
from hailgrid.operators.aggregates import merged_measure, month_sizes
from hailgrid.operators.ranking import top_k
from hailgrid.plans.analyses import POPULAR_ROUTES
from hailgrid.rules import DEFAULT_RULES, Rules
from hailgrid.schema import ENDPOINTS, MONTHS
from hailgrid.sinks.tables import overwrite_writer, write_table
from hailgrid.sinks.text import format_result_line, sink_monthly
from hailgrid.sources.stored_text import (
    parse_monthly_lines,
    parse_total_lines,
    read_stored_lines,
    scan_numbered_lines,
)
from hailgrid.sources.tables import read_trips, table_path
from hailgrid.storage import require_disjoint_paths
from hailgrid.workspace import materialize, scratch_path

RERANK_TOP_K = 100
EXPORT_FILE_COUNT = 8
CANDIDATE_FILE_COUNTS = (6, 8, 12, 16)

_MEASURE_COLUMNS = ("trip_count", "max_fare")
_KEY_COLUMNS = ("endpoint", "place")


def store_yearly_totals(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Aggregate monthly text of all layouts into yearly totals, written partitioned by layout.

    Sums counts and takes the maximum fare per raw key. Returns the totals read back from the output.
    """
    require_disjoint_paths(spark, source, output)
    monthly = parse_monthly_lines(read_stored_lines(spark, source)).filter("readable")
    totals = monthly.groupBy("layout", *_KEY_COLUMNS).agg(
        *map(merged_measure, _MEASURE_COLUMNS)
    )
    lines = totals.select(
        "layout", format_result_line(_KEY_COLUMNS, KEY_SEPARATOR, *_MEASURE_COLUMNS)
    )
    overwrite_writer(lines, ["layout"]).text(output)
    stored = parse_total_lines(read_stored_lines(spark, output))
    return stored.select(
        "layout",
        concat_ws(KEY_SEPARATOR, *_KEY_COLUMNS).alias("total_key"),
        *_MEASURE_COLUMNS,
    )


def rerank_totals(
    spark: SparkSession,
    source: str,
    output: str,
    k: int = RERANK_TOP_K,
    layout: Layout | None = None,
    merge_parts: bool = False,
) -> DataFrame:
    """Select the top ``k`` from each stored totals file and write one sorted file per input file.

    With ``merge_parts``, the ``part-*`` files in a directory are treated as one file, for totals
    that were written in parallel. Rows are not re-aggregated: each line with a duplicate key is
    ranked separately, except that identical location lines are deduplicated.
    """
    require_disjoint_paths(spark, source, output)
    lines = read_stored_lines(spark, source, layout)
    if merge_parts:
        parent_dir = regexp_replace("file_name", "(^|/)part-[^/]*$", "")
        source_name = source.rstrip("/").rpartition("/")[2]
        lines = lines.withColumn("file_name", parent_dir).replace(
            "", source_name, "file_name"
        )
    totals = parse_total_lines(lines).filter("readable")
    totals = totals.select("file_name", "layout", *_KEY_COLUMNS, *_MEASURE_COLUMNS)
    locations = totals.filter(col("layout") == LOCATIONS.name)
    entries = totals.filter(col("layout") != LOCATIONS.name).unionByName(
        locations.filter(col("endpoint").isin(*ENDPOINTS)).distinct()
    )
    entries = entries.selectExpr(
        "*",
        """CASE endpoint WHEN 'PICKUP' THEN 'pickups' WHEN 'DROPOFF' THEN 'dropoffs'
           ELSE layout END AS ranking""",
        "coalesce(max_fare, CAST(trip_count AS DOUBLE)) AS measure",
    )
    ranked = materialize(
        top_k(entries, k, "measure", ["place"], within=["file_name", "ranking"])
    )
    ordered = ranked.repartition("file_name").sortWithinPartitions(
        "file_name", "ranking", "rank"
    )
    output_lines = ordered.select(
        "file_name",
        format_result_line(_KEY_COLUMNS, LABEL_SEPARATOR, *_MEASURE_COLUMNS),
    )
    overwrite_writer(output_lines, ["file_name"]).text(output)
    return ranked.select("file_name", "ranking", "rank", "place", "measure")


def measure_monthly_text(
    spark: SparkSession, source: str, layout: Layout | None = None
) -> DataFrame:
    """Count the lines, bytes and files of stored monthly text per layout and month."""
    return month_sizes(read_stored_lines(spark, source, layout))


def compare_file_counts(
    spark: SparkSession,
    source: str,
    file_counts: Sequence[int] = CANDIDATE_FILE_COUNTS,
    layout: Layout | None = None,
) -> DataFrame:
    """Compute the file size skew of stored monthly text for each candidate file count.

    The largest file determines the write time, so this finds a good file count without trial
    runs. ``imbalance`` is the largest file's size relative to an even split; 1 is best.
    """
    monthly_sizes = measure_monthly_text(spark, source, layout).filter(
        col("month").isin(*MONTHS)
    )
    candidates = monthly_sizes.withColumn(
        "files", explode(lit(sorted(set(file_counts))))
    )
    file_sizes = candidates.groupBy("layout", "files", expr("(month - 1) % files")).agg(
        F.sum("text_bytes").alias("file_bytes")
    )
    return file_sizes.groupBy("layout", "files").agg(
        expr("CAST(count(*) AS INT) AS filled_files"),
        expr("max(file_bytes) AS largest_file_bytes"),
        expr("max(file_bytes) / sum(file_bytes) * files AS imbalance"),
    )


def import_monthly(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Convert monthly text of all layouts into the typed table ``monthly`` under ``output``.

    Malformed lines and lines with unknown layouts go to ``quarantine`` with their file names.
    """
    require_disjoint_paths(spark, source, output)
    parsed = parse_monthly_lines(read_stored_lines(spark, source, numbered=True))
    rejected = parsed.filter("NOT readable").select(
        "line_id", "layout", "file_name", "line"
    )
    write_table(rejected.hint("rebalance"), f"{output}/quarantine")
    valid = parsed.filter("readable").select(
        "line_id", "layout", "month", *_KEY_COLUMNS, *_MEASURE_COLUMNS
    )
    return write_table(valid, f"{output}/monthly", ["layout", "month"])


def export_monthly_routes(
    trips: DataFrame,
    output: str,
    files: int = EXPORT_FILE_COUNT,
    parts_per_file: int = 1,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write monthly route counts to at most ``files`` sorted text files without splitting a month.

    A file that is too large for one writer can be written as a directory of ``parts_per_file``
    ordered parts. Returns every written line with its file index and its position in the file.
    """
    sink_monthly(
        POPULAR_ROUTES.monthly(trips, rules), output, ROUTES, files, parts_per_file
    )
    return scan_numbered_lines(trips.sparkSession, output)


def yearly_totals_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full yearly totals for all four analyses from their stored monthly results."""
    source = table_path(data_dir, "monthly_lines")
    return store_yearly_totals(spark, source, scratch_path(spark, "totals"))


def rerank_stored_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 results of each stored run from its yearly totals."""
    source = table_path(data_dir, "total_lines")
    return rerank_totals(spark, source, scratch_path(spark, "long-rankings"))


def import_monthly_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import stored monthly text into a single typed table."""
    source = table_path(data_dir, "monthly_lines")
    return import_monthly(spark, source, scratch_path(spark, "monthly-import"))


def export_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly route counts to up to eight sorted text files and return their lines."""
    return export_monthly_routes(
        read_trips(spark, data_dir), scratch_path(spark, "export")
    )


def monthly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, bytes and files of each analysis's stored output per month."""
    return measure_monthly_text(spark, table_path(data_dir, "monthly_lines"))


def monthly_file_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the file size skew of each analysis's monthly output for 6, 8, 12 and 16 files."""
    return compare_file_counts(spark, table_path(data_dir, "monthly_lines"))
