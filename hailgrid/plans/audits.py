"""Audits of stored monthly text: file layout validation and reconciliation between runs.

Each job writes ``findings`` and a ``report`` to its output directory. It first invalidates any
previous outputs, so a stale passing report is never mistaken for the result of a failed run.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    substring,
    substring_index,
    when,
)

from hailgrid.functions.parsing import parse_double, parse_integer, parse_month
from hailgrid.layouts import FARES, KEY_SEPARATOR, VALUE_SEPARATOR, Layout
from hailgrid.rules import DEFAULT_MONTHLY_FILES
from hailgrid.sinks.tables import invalidate_outputs, write_table
from hailgrid.sinks.text import validate_file_counts
from hailgrid.sources.stored_text import read_stored_run, with_tokens
from hailgrid.sources.tables import table_path
from hailgrid.storage import require_disjoint_paths
from hailgrid.workspace import cached, scratch_path

log = logging.getLogger(__name__)

# Sort order is checked in chunks of this many lines, so no task has to process a whole file.
LINES_PER_STRETCH = 1 << 18

_FOLDER_KEYS = ("source_id", "layout")
_FILE_KEYS = (*_FOLDER_KEYS, "file_name", "file_index")
_SIDES = ("old", "new")
_VIOLATION_COLUMNS = (
    "undated_count",
    "misplaced_count",
    "unsorted_count",
    "repeated_count",
)


class AuditResult(NamedTuple):
    """The stored findings, and a stored report of whether each source and layout ``passed``."""

    findings: DataFrame
    report: DataFrame


def compare_runs(
    spark: SparkSession, old: str, new: str, output: str, layout: Layout | None = None
) -> AuditResult:
    """Reconcile two stored monthly outputs of the same trips and report the keys that differ.

    Raw keys are compared by line count and by value: the maximum parseable fare, or the sum of the
    parseable counts. File placement and line order are ignored. Each difference is classified as
    ``missing`` from the new run, ``extra`` in it, or ``changed``.
    """
    for source in (old, new):
        require_disjoint_paths(spark, source, output)
    invalidate_outputs(spark, f"{output}/report", f"{output}/findings")
    old_lines, new_lines = (
        read_stored_run(spark, source, layout).select(
            *_FOLDER_KEYS, "line", lit(side).alias("side")
        )
        for side, source in zip(_SIDES, (old, new), strict=True)
    )
    comparison = _compare_keys(old_lines.union(new_lines))
    detail_cols = [name for name in comparison.columns if name not in _FOLDER_KEYS]
    # Matching keys collapse into a count, so one pass produces both the findings and the report.
    finding = when(col("difference").isNotNull(), struct(*detail_cols)).alias("finding")
    with cached(
        comparison.groupBy(*_FOLDER_KEYS, finding).agg(count("line_key").alias("keys"))
    ) as key_counts:
        findings = key_counts.dropna(subset="finding").select(
            *_FOLDER_KEYS, "finding.*"
        )
        report = key_counts.groupBy(*_FOLDER_KEYS).agg(
            expr("sum(keys) AS compared_count"),
            expr("count(finding) AS differing_count"),
            expr("count(finding) = 0 AS passed"),
        )
        return AuditResult(
            write_table(findings, f"{output}/findings"), _write_report(report, output)
        )


def audit_files(
    spark: SparkSession,
    source: str,
    output: str,
    files: int = DEFAULT_MONTHLY_FILES,
    layout: Layout | None = None,
) -> AuditResult:
    """Check that a run has at most ``files`` sorted files, with each month in its assigned file.

    The findings have one row per file, with the index parsed from its name and counts of lines that
    have no month, belong in another file, are out of order or duplicate a key. A file is ``sound``
    if it has no such violations and no other file has the same index.
    """
    validate_file_counts(files)
    require_disjoint_paths(spark, source, output)
    invalidate_outputs(spark, f"{output}/report", f"{output}/findings")
    lines = read_stored_run(spark, source, layout, numbered=True)
    index_expr = r"try_cast(regexp_extract(file_name, r'^part-(?:r-)?(\d{5})(?!\d)[^/]*\z') AS INT)"
    lines = lines.withColumns(
        {
            "file_index": expr(index_expr),
            "line_key": substring_index("line", VALUE_SEPARATOR, 1),
        }
    )
    files_per_index = count("file_index").over(
        Window.partitionBy(*_FOLDER_KEYS, "file_index")
    )
    counts = _count_key_violations(lines, files).unionByName(
        _count_sort_violations(lines), allowMissingColumns=True
    )
    findings = (
        counts.groupBy(*_FILE_KEYS)
        .agg(*(F.sum(name).alias(name) for name in ("line_count", *_VIOLATION_COLUMNS)))
        .select(
            *_FILE_KEYS,
            (files_per_index > 1).alias("shares_index"),
            "line_count",
            *_VIOLATION_COLUMNS,
        )
        .withColumn(
            "sound", expr(f"NOT shares_index AND {' + '.join(_VIOLATION_COLUMNS)} = 0")
        )
    )
    findings = write_table(findings, f"{output}/findings")
    report = findings.groupBy(*_FOLDER_KEYS).agg(
        expr("count(*) AS file_count"),
        expr("count_if(NOT sound) AS faulty_count"),
        expr("every(sound) AS passed"),
    )
    return AuditResult(findings, _write_report(report, output))


def compare_stored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that differ between the pre- and post-migration monthly text."""
    old, new = (table_path(data_dir, f"{side}_run_lines") for side in _SIDES)
    return compare_runs(spark, old, new, scratch_path(spark, "run-comparison")).findings


def audit_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each post-migration file against the expected layout of twelve sorted monthly files."""
    source = table_path(data_dir, "new_run_lines")
    return audit_files(spark, source, scratch_path(spark, "file-audit")).findings


def _compare_keys(lines: DataFrame) -> DataFrame:
    """Return each key's line count and value in both runs, and its ``difference``, if any.

    Blank lines are grouped under a null key, so a directory with only blank lines is still reported.
    """
    is_fare = col("layout") == FARES.name
    value_expr = "get(tokens, 1)"
    parsed = with_tokens(lines).withColumns(
        {
            "line_key": expr("get(tokens, 0)"),
            "fare": when(is_fare, parse_double(value_expr)),
            "trips": when(~is_fare, parse_integer(value_expr)).cast("decimal(19, 0)"),
        }
    )
    measures = {
        "line_count": "count(line_key)",
        "fare": "max(fare)",
        "trips": "sum(trips)",
    }
    key_stats = parsed.groupBy(*_FOLDER_KEYS, "line_key").agg(
        *(
            expr(f"{measure} FILTER (WHERE side = '{side}') AS {side}_{name}")
            for side in _SIDES
            for name, measure in measures.items()
        )
    )
    is_match = " AND ".join(f"old_{name} <=> new_{name}" for name in measures)
    return key_stats.selectExpr(
        *_FOLDER_KEYS,
        "line_key",
        f"""CASE WHEN {is_match} THEN NULL WHEN new_line_count = 0 THEN 'missing'
                 WHEN old_line_count = 0 THEN 'extra' ELSE 'changed' END AS difference""",
        *(f"{side}_line_count" for side in _SIDES),
        *(
            f"nvl({side}_fare, CAST({side}_trips AS DOUBLE)) AS {side}_value"
            for side in _SIDES
        ),
    )


def _count_key_violations(lines: DataFrame, files: int) -> DataFrame:
    """Count total, undated, misplaced and duplicate lines per file and key."""
    has_month_prefix = substring("line_key", 3, len(KEY_SEPARATOR)) == KEY_SEPARATOR
    key_counts = lines.groupBy(*_FILE_KEYS, "line_key").count()
    return key_counts.withColumn(
        "month", when(has_month_prefix, parse_month("left(line_key, 2)"))
    ).selectExpr(
        *_FILE_KEYS,
        "count AS line_count",
        "IF(month IS NULL, count, 0) AS undated_count",
        f"IF(month IS NULL OR file_index <=> (month - 1) % {files:d}, 0, count) AS misplaced_count",
        "count - 1 AS repeated_count",
    )


def _count_sort_violations(lines: DataFrame) -> DataFrame:
    """Count lines per chunk that sort before the previous line, including across chunk boundaries."""
    position = struct("line_number", "line_id")
    lines = lines.withColumn("stretch", expr(f"line_number div {LINES_PER_STRETCH}"))
    prev_key = lag("line_key").over(
        Window.partitionBy(*_FILE_KEYS, "stretch").orderBy(position)
    )
    chunks = (
        lines.withColumn("previous", prev_key)
        .groupBy(*_FILE_KEYS, "stretch")
        .agg(
            expr("count_if(line_key < previous) AS falls"),
            min_by("line_key", position).alias("first_key"),
            max_by("line_key", position).alias("last_key"),
        )
    )
    prev_chunk_last_key = lag("last_key").over(
        Window.partitionBy(*_FILE_KEYS).orderBy("stretch")
    )
    boundary_violation = when(col("first_key") < prev_chunk_last_key, 1).otherwise(0)
    return chunks.select(
        *_FILE_KEYS, (col("falls") + boundary_violation).alias("unsorted_count")
    )


def _write_report(report: DataFrame, output: str) -> DataFrame:
    report = write_table(report, f"{output}/report")
    log.info(
        "%d of %d outputs passed",
        *report.selectExpr("count_if(passed)", "count(*)").first(),
    )
    return report
