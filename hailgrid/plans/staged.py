"""Two-stage pipelines from raw CSV to text for the four analyses. Each stage can also run alone.

The first stage reads the trips and writes monthly aggregates. The second reads only those
aggregates and writes the yearly totals, then the ranking. A failed stage raises, so nothing
downstream runs. Each stage overwrites its previous output and writes a ``_SUCCESS`` marker when
done. Once a run has validated its arguments and found its input, it invalidates previous outputs,
so that a failed or interrupted run cannot leave stale results looking current.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from hailgrid import layouts
from hailgrid.operators.aggregates import month_sizes, yearly_totals
from hailgrid.operators.ranking import rank_totals
from hailgrid.plans.analyses import (
    EXPENSIVE_ROUTES,
    NIGHTLIFE_SPOTS,
    POPULAR_LOCATIONS,
    POPULAR_ROUTES,
    Analysis,
)
from hailgrid.rules import DEFAULT_MONTHLY_FILES, DEFAULT_RULES, DEFAULT_TOP_K, Rules
from hailgrid.schema import MONTHS
from hailgrid.sinks.tables import invalidate_outputs
from hailgrid.sinks.text import (
    validate_file_counts,
    monthly_file_pattern,
    sink_monthly,
    sink_ranking,
    sink_totals,
)
from hailgrid.sources.lines import read_lines
from hailgrid.sources.stored_text import read_stored_lines, scan_monthly
from hailgrid.sources.tables import table_path
from hailgrid.storage import StoragePath, require_disjoint_paths
from hailgrid.workspace import cached, materialize, scratch_path

log = logging.getLogger(__name__)


def run_monthly_stage(
    spark: SparkSession,
    analysis: Analysis,
    source: str,
    output: str,
    files: int = DEFAULT_MONTHLY_FILES,
    rules: Rules = DEFAULT_RULES,
    parts_per_file: int = 1,
) -> DataFrame:
    """Aggregate trip CSV by month into sorted text files, and return the written rows.

    Writes at most ``files`` files, regardless of input size. If ``parts_per_file`` is greater
    than 1, each becomes a directory of ordered part files, which are written in parallel.
    """
    require_disjoint_paths(spark, source, output)
    validate_file_counts(files, parts_per_file)
    monthly = _compute_monthly_results(spark, analysis, source, rules)
    invalidate_outputs(spark, output)
    sink_monthly(monthly, output, analysis.layout, files, parts_per_file)
    return scan_monthly(spark, output, analysis.layout)


def run_ranking_stage(
    spark: SparkSession,
    layout: layouts.Layout,
    source: str,
    output: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Aggregate the monthly text files into ``totals`` and ``ranking`` in the output directory.

    Returns the ranking.
    """
    for path in _ranking_stage_paths(output):
        require_disjoint_paths(spark, source, path)
    monthly = scan_monthly(spark, source, layout)
    invalidate_outputs(spark, *_ranking_stage_paths(output))
    return _write_totals_and_ranking(monthly, layout, output, k)


def run_analysis(
    spark: SparkSession,
    analysis: Analysis,
    source: str,
    output: str,
    files: int = DEFAULT_MONTHLY_FILES,
    k: int = DEFAULT_TOP_K,
    rules: Rules = DEFAULT_RULES,
    parts_per_file: int = 1,
) -> DataFrame:
    """Run both stages, writing ``monthly``, ``totals`` and ``ranking`` to the output directory.

    Logs the size of each month's output and returns the ranking.
    """
    require_disjoint_paths(spark, source, output)
    validate_file_counts(files, parts_per_file)
    layout = analysis.layout
    monthly_path = f"{output}/monthly"
    monthly = _compute_monthly_results(spark, analysis, source, rules)
    invalidate_outputs(spark, *_ranking_stage_paths(output), monthly_path)
    sink_monthly(monthly, monthly_path, layout, files, parts_per_file)
    for month, size in sorted(_bytes_per_month(spark, monthly_path, layout, files)):
        log.info("%s, month %02d: %d bytes", layout.name, month, size)
    return _write_totals_and_ranking(
        scan_monthly(spark, monthly_path, layout), layout, output, k
    )


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages on raw CSV and return the year's five most popular routes."""
    return _run_pipeline_query(spark, data_dir, POPULAR_ROUTES)


def expensive_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages on raw CSV and return the year's top five routes by maximum fare."""
    return _run_pipeline_query(spark, data_dir, EXPENSIVE_ROUTES)


def popular_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages on raw CSV and return the five busiest pickup and dropoff locations."""
    return _run_pipeline_query(spark, data_dir, POPULAR_LOCATIONS)


def nightlife_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages on raw CSV and return the five busiest dropoff locations for night trips."""
    return _run_pipeline_query(spark, data_dir, NIGHTLIFE_SPOTS)


def monthly_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month and route from raw CSV."""
    return _run_monthly_query(spark, data_dir, POPULAR_ROUTES)


def monthly_route_max_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum fare per month and route from raw CSV."""
    return _run_monthly_query(spark, data_dir, EXPENSIVE_ROUTES)


def monthly_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs per month and location from raw CSV."""
    return _run_monthly_query(spark, data_dir, POPULAR_LOCATIONS)


def monthly_nightlife_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count night dropoffs per month and location from raw CSV."""
    return _run_monthly_query(spark, data_dir, NIGHTLIFE_SPOTS)


def top_routes_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most popular routes from stored monthly counts."""
    return _run_ranking_query(spark, data_dir, layouts.ROUTES)


def top_fares_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive routes from stored monthly maximum fares."""
    return _run_ranking_query(spark, data_dir, layouts.FARES)


def top_locations_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest pickup and dropoff locations from stored monthly counts."""
    return _run_ranking_query(spark, data_dir, layouts.LOCATIONS)


def top_nightlife_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest nightlife spots from stored monthly counts."""
    return _run_ranking_query(spark, data_dir, layouts.NIGHTLIFE)


def _compute_monthly_results(
    spark: SparkSession, analysis: Analysis, source: str, rules: Rules
) -> DataFrame:
    return analysis.monthly(
        analysis.parse(read_lines(spark, source, origin=False), rules), rules
    )


def _ranking_stage_paths(output: str) -> tuple[str, str]:
    return f"{output}/ranking", f"{output}/totals"


def _write_totals_and_ranking(
    monthly: DataFrame, layout: layouts.Layout, output: str, k: int
) -> DataFrame:
    ranking_path, totals_path = _ranking_stage_paths(output)
    with cached(yearly_totals(monthly, layout)) as totals:
        sink_totals(totals, totals_path, layout)
        ranking = materialize(rank_totals(totals, layout, k))
    sink_ranking(ranking, ranking_path, layout)
    return ranking


def _bytes_per_month(
    spark: SparkSession, path: str, layout: layouts.Layout, files: int
) -> list[tuple[int, int]]:
    """Return bytes per month, using file sizes to avoid a scan if each month has its own file."""
    if files < len(MONTHS):
        sizes = month_sizes(read_stored_lines(spark, path, layout))
        return sizes.select("month", "text_bytes").collect()
    monthly_dir = StoragePath(spark, path)
    return [
        (month, (monthly_dir / monthly_file_pattern(month - 1)).size())
        for month in MONTHS
    ]


def _run_pipeline_query(
    spark: SparkSession, data_dir: str, analysis: Analysis
) -> DataFrame:
    output = scratch_path(spark, analysis.layout.name)
    return run_analysis(spark, analysis, table_path(data_dir, "trip_lines"), output)


def _run_monthly_query(
    spark: SparkSession, data_dir: str, analysis: Analysis
) -> DataFrame:
    output = scratch_path(spark, f"monthly-{analysis.layout.name}")
    return run_monthly_stage(
        spark, analysis, table_path(data_dir, "trip_lines"), output
    )


def _run_ranking_query(
    spark: SparkSession, data_dir: str, layout: layouts.Layout
) -> DataFrame:
    output = scratch_path(spark, f"top-{layout.name}")
    return run_ranking_stage(
        spark, layout, table_path(data_dir, "monthly_lines"), output
    )
