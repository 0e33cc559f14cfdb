"""Check every named query against its reference SQL, where available, and on empty tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from hailgrid import models, plans, streaming
from hailgrid.crosscheck import get_query_sql
from hailgrid.operators import graph, joins, medians
from hailgrid.plans import audits
from hailgrid.session import changed_settings
from tests.comparing import assert_matches_sql, assert_same_rows, connect

PACKAGES = (models, plans, streaming)


def discover_named_queries() -> list[Callable]:
    """Return the public functions with signature ``(spark, data_dir)`` in the trip job packages."""
    modules = (
        importlib.import_module(module.name)
        for package in PACKAGES
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    ]


QUERIES = {query.__name__: query for query in discover_named_queries()}
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
# Queries that check their input size and switch to a different plan for large data.
SIZE_DEPENDENT_QUERIES = [
    "audit_monthly_files",
    "cell_flow_rank",
    "cell_monthly_trend",
    "cheapest_fare_paths",
    "demand_concentration",
    "expensive_route_trips",
    "export_monthly_files",
    "fare_outliers",
    "nightlife_districts",
    "pickup_hotspot_basins",
    "popular_locations",
    "restate_monthly_fares",
    "route_fare_stats",
    "stream_fare_alerts",
    "upsert_trips",
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), connect(data_dir), get_query_sql(query))


@contextmanager
def plans_for_large_data(spark) -> Iterator[None]:
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, changed_settings(
        spark, large_data_conf
    ):
        patch.setattr(audits, "LINES_PER_STRETCH", 20)
        patch.setattr(graph, "MAX_BROADCAST_NODES", 0)
        patch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(joins, "HOT_KEY_SHARE", 0.2)
        patch.setattr(medians, "MAX_FARES_PER_TASK", 0)
        yield


@pytest.mark.parametrize(
    "name",
    [
        "destination_prediction",
        "flow_communities",
        "sample_trips_by_month",
        "trip_anomaly_scores",
    ],
)
def test_results_without_reference_sql_are_plan_independent(spark, odd_dir, name):
    expected = QUERIES[name](spark, odd_dir).collect()
    with plans_for_large_data(spark):
        assert_same_rows(QUERIES[name](spark, odd_dir), expected)


def test_chained_large_lookup_joins_scan_trips_once(spark, odd_dir, capsys):
    with plans_for_large_data(spark):
        QUERIES["trip_anomaly_scores"](spark, odd_dir).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("SortMergeJoin")) == (1, 6)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITH_SQL))
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_every_sql_file_has_a_matching_query():
    sql_dirs = (Path(package.__file__).with_name("sql") for package in PACKAGES)
    assert {file.stem for sql_dir in sql_dirs for file in sql_dir.glob("*.sql")} == set(
        QUERIES_WITH_SQL
    )
