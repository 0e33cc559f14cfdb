"""Check the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrame

from hailgrid.plans import fares, hotspots, locations, quality, rankings, routes, timing
from hailgrid.plans.analyses import (
    ANALYSES,
    NIGHTLIFE_SPOTS,
    POPULAR_LOCATIONS,
    POPULAR_ROUTES,
)
from hailgrid.plans.ingest import load_csv
from hailgrid.session import changed_settings
from hailgrid.sources.lines import read_lines
from hailgrid.sources.tables import read_trips, scan_trips, table_path

SINGLE_SCAN_REPORTS = [
    fares.band_fares_by_distance,
    fares.fit_tariffs,
    fares.summarise_route_fares,
    hotspots.rank_smoothed_peaks,
    hotspots.split_into_squares,
    locations.build_heatmap,
    locations.compare_night_shares,
    locations.count_same_place_trips,
    locations.find_persistent_hotspots,
    locations.measure_net_flow,
    locations.trace_monthly_trend,
    quality.profile_fields,
    rankings.rank_destinations,
    rankings.rank_every_year,
    rankings.rank_moving_routes,
    rankings.rank_nightlife_by_local_clock,
    rankings.rank_pickups_per_week_hour,
    rankings.rank_routes_per_month,
    routes.balance_directions,
    routes.compare_precisions,
    routes.compare_years,
    timing.count_poolable_trips,
    timing.find_peak_spans,
    timing.find_unusual_days,
    timing.measure_turnarounds,
]


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's pre-execution physical plan as text."""

    def get_plan_text(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield get_plan_text


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("report", SINGLE_SCAN_REPORTS)
def test_reports_scan_once_without_python_udfs_or_cross_joins(
    spark, small_dir, explain, report
):
    operators = extract_operators(explain(report(read_trips(spark, small_dir))))
    assert operators.count("Scan") == 1
    assert not [
        name
        for name in operators
        if re.search("Python|Pandas|Cartesian|NestedLoop", name)
    ]


@pytest.mark.parametrize("name", ANALYSES)
def test_csv_is_split_once_and_partially_aggregated_before_single_shuffle(
    spark, small_dir, explain, name
):
    lines = read_lines(spark, table_path(small_dir, "trip_lines"))
    plan = explain(ANALYSES[name].monthly(ANALYSES[name].parse(lines)))
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<line:string>" in plan
    operators = extract_operators(plan)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_rankings_apply_per_partition_limit_before_shuffle(spark, small_dir, explain):
    trips = read_trips(spark, small_dir)
    assert "TakeOrderedAndProject" in extract_operators(
        explain(POPULAR_ROUTES.ranking(trips))
    )
    assert "row_number(), 5, Partial" in explain(POPULAR_LOCATIONS.ranking(trips))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, explain):
    plan = explain(NIGHTLIFE_SPOTS.ranking(read_trips(spark, small_dir)))
    assert "GreaterThanOrEqual(pickup_datetime,2013-01-01T00:00)" in plan
    assert "LessThanOrEqual(dropoff_latitude,42.0)" in plan
    assert "pickup_longitude" not in plan


def test_loaded_table_scan_prunes_partitions_by_year(spark, small_dir, output, explain):
    load_csv(spark, table_path(small_dir, "trip_lines"), output)
    plan = explain(POPULAR_ROUTES.ranking(scan_trips(spark, output)))
    assert re.search(r"PartitionFilters: .*year#\d+ = 2013", plan)
