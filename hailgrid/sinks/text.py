"""Writers for ``key<TAB>value`` text results. Each write overwrites its output folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr

from hailgrid.layouts import KEY_SEPARATOR, LABEL_SEPARATOR, VALUE_SEPARATOR, Layout
from hailgrid.rules import DEFAULT_MONTHLY_FILES
from hailgrid.schema import MONTHS
from hailgrid.sinks.tables import overwrite_writer


def format_result_line(
    key: Sequence[Column | str], separator: str, *measures: str
) -> Column:
    """Format key parts and measures as an output line, omitting nulls."""
    values = [col(measure).cast("string") for measure in measures]
    return concat_ws(VALUE_SEPARATOR, concat_ws(separator, *key), *values).alias("line")


def sink_monthly(
    monthly: DataFrame,
    path: str,
    layout: Layout,
    files: int = DEFAULT_MONTHLY_FILES,
    parts_per_file: int = 1,
) -> None:
    """Write monthly results sorted by key, with month m in file ``(m - 1) mod files``.

    Each file is named ``part-<index>-...`` and written by a single task. Empty files may be
    omitted. For results too large for one task, ``parts_per_file`` above 1 replaces each file with
    a ``file_index=<index>`` folder of roughly that many part files. These are sorted and written in
    parallel, and concatenating them in name order gives the full file.
    """
    validate_file_counts(files, parts_per_file)
    key = [expr("lpad(CAST(month AS STRING), 2, '0')"), *layout.keys]
    lines = monthly.select(
        expr(f"(month - 1) % {files:d} AS file_index"),
        format_result_line(key, KEY_SEPARATOR, layout.measure),
    )
    num_files = min(files, len(MONTHS))
    if parts_per_file == 1:
        partitioned = lines.repartitionById(num_files, "file_index").select("line")
        overwrite_writer(partitioned.sortWithinPartitions("line")).text(path)
    else:
        parts = lines.repartitionByRange(
            num_files * parts_per_file, "file_index", "line"
        )
        ordered = parts.sortWithinPartitions("file_index", "line")
        overwrite_writer(ordered, ["file_index"]).text(path)


def validate_file_counts(files: int, parts_per_file: int = 1) -> None:
    """Raise ``ValueError`` if ``files`` or ``parts_per_file`` is less than 1."""
    if files < 1 or parts_per_file < 1:
        raise ValueError("the numbers of files and of their parts must be at least 1")


def monthly_file_pattern(index: int) -> str:
    """Return a glob matching one :func:`sink_monthly` output file or its folder of part files."""
    return f"{{part-{index:05d}-*,file_index={index}}}"


def sink_totals(totals: DataFrame, path: str, layout: Layout) -> None:
    """Write yearly totals without sorting or repartitioning."""
    lines = totals.select(
        format_result_line(layout.keys, KEY_SEPARATOR, layout.measure)
    )
    overwrite_writer(lines).text(path)


def sink_ranking(ranking: DataFrame, path: str, layout: Layout) -> None:
    """Write a top-K list as one file in rank order, dropoffs before pickups."""
    ordered = ranking.coalesce(1).sortWithinPartitions(*layout.ranked_within, "rank")
    lines = ordered.select(
        format_result_line(layout.keys, LABEL_SEPARATOR, layout.measure)
    )
    overwrite_writer(lines).text(path)
