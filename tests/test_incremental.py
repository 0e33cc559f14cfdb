"""Incremental table updates: split batches, redelivery and recovery from interrupted writes."""

import shutil
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hailgrid.operators.joins import LookupTable
from hailgrid.plans.analyses import EXPENSIVE_ROUTES
from hailgrid.plans.incremental import (
    apply_deliveries,
    merge_location_counts,
    restate_fares,
)
from hailgrid.schema import TRIP_COLUMNS
from hailgrid.session import changed_settings
from hailgrid.sinks.partitioned import PartitionedTable
from hailgrid.workspace import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.samples import (
    MARKET,
    list_data_files,
    make_delivery,
    create_feed_df,
    trip,
    create_trips_df,
)
from tests.stopping import stopped_after, written_rows

ROUTE = "-73.98700,40.75600,-73.99000,40.74500"
MARKET_ROUTE = "-73.98700,40.75600,-73.94900,40.74500"

HISTORY = [
    trip("untouched", "2013-01-05 10:00"),
    trip("moves", "2013-02-05 10:00", fare=30.0),
    trip("falls", "2013-03-05 10:00", fare=90.0),
    trip("falls", "2013-03-06 10:00", fare=80.0),
    trip(None, "2013-03-07 10:00", fare=20.0),
    trip("undated", None),
]
FIRST_DAY_DELIVERIES = [
    make_delivery(1, trip("falls", "2013-03-05 10:00", fare=70.0), "2013-12-01 10:00"),
    make_delivery(
        2, trip("new", "2013-04-01 10:00", fare=99.0, end=MARKET), "2013-12-01 10:00"
    ),
    make_delivery(3, trip("", "2013-04-01 10:00", fare=500.0), "2013-12-01 11:00"),
]
SECOND_DAY_DELIVERIES = [
    make_delivery(4, trip("moves", "2013-04-05 10:00", fare=30.0), "2013-12-02 10:00"),
    make_delivery(6, trip("falls", "2013-03-05 10:00", fare=5.0), "2013-12-02 10:00"),
    make_delivery(5, trip("falls", "2013-03-05 10:00", fare=95.0), "2013-12-02 10:00"),
    make_delivery(
        7, trip("new", "2013-05-01 10:00", fare=9.0, end=MARKET), "2013-12-02 10:00"
    ),
    make_delivery(8, trip("undated", "2012-01-01 10:00"), "2013-12-02 10:00"),
    make_delivery(9, trip(None, "2013-04-01 10:00"), "2013-12-02 11:00"),
]
JOBS = [merge_location_counts, apply_deliveries, restate_fares]


def run(spark, job, deliveries, output):
    return job(
        create_trips_df(spark, HISTORY), create_feed_df(spark, deliveries), str(output)
    )


def read_output_tables(spark, output) -> dict[str, list]:
    return {
        table_dir.name: sorted(spark.read.parquet(str(table_dir)).collect(), key=repr)
        for table_dir in Path(output).iterdir()
    }


def test_upsert_replaces_all_rows_of_key_with_latest_delivery(spark, output):
    trips = run(
        spark, apply_deliveries, FIRST_DAY_DELIVERIES + SECOND_DAY_DELIVERIES, output
    )
    assert_same_rows(
        trips.selectExpr("trip_key", "month(pickup_datetime)", "fare_amount", "change"),
        [
            ("untouched", 1, 10.0, "kept"),
            (None, 3, 20.0, "kept"),
            ("moves", 4, 30.0, "updated"),
            ("falls", 3, 5.0, "updated"),
            ("undated", 1, 10.0, "updated"),
            ("new", 5, 9.0, "inserted"),
        ],
    )
    assert spark.read.parquet(f"{output}/trips").filter("month = 2").isEmpty()
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("delivery_id"), [(3,), (9,)]
    )


@pytest.mark.parametrize("job", [merge_location_counts, apply_deliveries])
def test_out_of_order_partial_and_replayed_days_match_single_run(spark, tmp_path, job):
    run(spark, job, FIRST_DAY_DELIVERIES + SECOND_DAY_DELIVERIES, tmp_path / "at once")
    for deliveries in (
        SECOND_DAY_DELIVERIES,
        FIRST_DAY_DELIVERIES[:2],
        FIRST_DAY_DELIVERIES,
        FIRST_DAY_DELIVERIES + SECOND_DAY_DELIVERIES,
    ):
        run(spark, job, deliveries, tmp_path / "in pieces")
    expected = read_output_tables(spark, tmp_path / "at once")
    assert read_output_tables(spark, tmp_path / "in pieces") == expected


ALL_RECORDS = FIRST_DAY_DELIVERIES + SECOND_DAY_DELIVERIES
BATCH_SPLITS = {
    "cut inside a tie": [ALL_RECORDS[:1], ALL_RECORDS[1:4], ALL_RECORDS[4:]],
    "later half of a day first": [
        ALL_RECORDS[2:3],
        ALL_RECORDS[:2],
        ALL_RECORDS[7:],
        ALL_RECORDS[3:7],
    ],
    "every other delivery, then all": [ALL_RECORDS[::2], ALL_RECORDS],
    "twice in one offer": [ALL_RECORDS + ALL_RECORDS],
}


@pytest.mark.parametrize("cut", BATCH_SPLITS)
def test_deliveries_are_merged_exactly_once_for_any_batch_split(spark, tmp_path, cut):
    counts = run(spark, merge_location_counts, ALL_RECORDS, tmp_path / "at once")
    assert counts.selectExpr("sum(added_count)").first()[0] == 2 * 8
    for deliveries in BATCH_SPLITS[cut]:
        run(spark, merge_location_counts, deliveries, tmp_path / "in pieces")
    expected = read_output_tables(spark, tmp_path / "at once")
    assert read_output_tables(spark, tmp_path / "in pieces") == expected


def test_interrupted_merge_recovers_when_followed_by_different_batch(spark, tmp_path):
    expected = run(
        spark, merge_location_counts, FIRST_DAY_DELIVERIES, tmp_path / "at once"
    ).collect()
    run(spark, merge_location_counts, [], tmp_path / "history")
    for num_writes in count(1):
        output = shutil.copytree(tmp_path / "history", tmp_path / f"stop {num_writes}")
        with stopped_after(num_writes) as progress:
            run(spark, merge_location_counts, FIRST_DAY_DELIVERIES[:1], output)
        if not progress.stopped:
            break
        run(spark, merge_location_counts, FIRST_DAY_DELIVERIES[1:], output)
        assert_same_rows(
            run(spark, merge_location_counts, FIRST_DAY_DELIVERIES, output), expected
        )
    assert num_writes > 4


def test_single_correction_reaggregates_only_affected_route(spark, output, monkeypatch):
    history = [trip(f"k{n}", end=(-73.9, 40 + n / 1000)) for n in range(500)]
    feed = [make_delivery(1, history[7] | {"fare_amount": 4.0})]
    join_row_counts = []
    original_join = LookupTable.join

    def join_and_count(*args):
        joined_df = original_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(LookupTable, "join", join_and_count)
    changes = restate_fares(
        create_trips_df(spark, history), create_feed_df(spark, feed), output
    )
    assert_same_rows(changes, [(5, "-73.98700,40.75600,-73.90000,40.00700", 10.0, 4.0)])
    assert max(join_row_counts) == 1


def test_restatement_reports_decreased_removed_and_new_max_fares(spark, output):
    expected = [
        (2, ROUTE, 30.0, None),
        (3, ROUTE, 90.0, 20.0),
        (4, ROUTE, None, 30.0),
        (5, MARKET_ROUTE, None, 9.0),
    ]
    assert_same_rows(
        run(spark, restate_fares, FIRST_DAY_DELIVERIES + SECOND_DAY_DELIVERIES, output),
        expected,
    )
    assert_same_rows(
        run(spark, restate_fares, SECOND_DAY_DELIVERIES + FIRST_DAY_DELIVERIES, output),
        expected,
    )


def test_incremental_restatement_matches_full_recomputation(spark, tmp_path, output):
    run(spark, restate_fares, FIRST_DAY_DELIVERIES, output)
    changes = run(
        spark, restate_fares, FIRST_DAY_DELIVERIES + SECOND_DAY_DELIVERIES, output
    ).collect()
    assert {(3, ROUTE, 70.0, 20.0), (4, MARKET_ROUTE, 99.0, None)} <= set(changes)

    upserted_df = run(
        spark,
        apply_deliveries,
        FIRST_DAY_DELIVERIES + SECOND_DAY_DELIVERIES,
        tmp_path / "amended",
    )
    stored_df = spark.read.parquet(f"{output}/max_fares").select(
        "month", "route", "max_fare"
    )
    assert_same_rows(
        stored_df, EXPENSIVE_ROUTES.monthly(upserted_df.select(*TRIP_COLUMNS))
    )


@pytest.mark.parametrize("job", JOBS)
def test_unaffected_month_partitions_are_not_rewritten(spark, output, job):
    run(spark, job, [], output)
    january_files = [
        file for file in list_data_files(output) if file.parent.name == "month=1"
    ]
    run(spark, job, FIRST_DAY_DELIVERIES + SECOND_DAY_DELIVERIES, output)
    assert january_files and all(file.exists() for file in january_files)


@pytest.mark.parametrize("job", JOBS)
def test_restart_after_any_write_matches_uninterrupted_run(spark, tmp_path, job):
    feed = FIRST_DAY_DELIVERIES + SECOND_DAY_DELIVERIES
    expected_rows = run(spark, job, feed, tmp_path / "undisturbed").collect()
    expected_tables = read_output_tables(spark, tmp_path / "undisturbed")
    for num_writes in count(1):
        output = tmp_path / f"stop {num_writes}"
        with stopped_after(num_writes) as progress:
            run(spark, job, feed, output)
        if not progress.stopped:
            break
        assert_same_rows(run(spark, job, feed, output), expected_rows)
        assert read_output_tables(spark, output) == expected_tables
    assert num_writes > 2


def open_table(spark, path) -> PartitionedTable:
    return PartitionedTable(spark, path, "value INT, part INT", ["part"])


def rows(spark, *values):
    return create_small_dataframe(spark, values, "value INT, part INT")


def test_replace_writes_each_row_once(spark, output):
    table = open_table(spark, output)
    table.create(rows(spark, (1, 1), (2, 2), (3, 3)), {"batch": 1})
    with written_rows() as row_counts:
        table.replace(rows(spark, (10, 1), (11, 1), (40, 4)), cleared=["part=2"])
    assert sum(row_counts) == 3
    assert_same_rows(table.read(), [(10, 1), (11, 1), (3, 3), (40, 4)])
    assert not Path(output, "_staged").exists()


def test_commit_interrupted_between_moves_recovers_and_cleans_up_staging(
    spark, tmp_path
):
    new_rows = [(10, 1), (11, 1), (30, None), (40, 4)]
    for num_writes in count(1):
        output = str(tmp_path / f"stop {num_writes}")
        open_table(spark, output).create(
            rows(spark, (1, 1), (2, 2), (3, None)), {"batch": 1}
        )
        with changed_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
            with stopped_after(1 + num_writes) as progress:
                open_table(spark, output).replace(
                    rows(spark, *new_rows), cleared=["part=2"]
                )
        table = open_table(spark, output)
        assert_same_rows(table.read(), new_rows)
        assert list_data_files(f"{output}/_staged") == []
        table.replace(rows(spark, (50, 5)))
        assert not Path(output, "_staged").exists()
        if not progress.stopped:
            break
    assert num_writes > 7


def test_partition_deleted_mid_commit_is_restored_on_reopen(spark, output):
    table = open_table(spark, output)
    table.create(rows(spark, (1, 1), (2, 2), (3, None)), {"batch": 1})
    with stopped_after(2):
        table.replace(rows(spark, (20, 2)), {"batch": 2})
    shutil.rmtree(Path(output, "part=2"))
    assert table.progress()["batch"] == 1

    reopened = open_table(spark, output)
    assert reopened.progress()["batch"] == 2
    assert_same_rows(reopened.read(), [(1, 1), (20, 2), (3, None)])


def test_truncated_progress_file_does_not_replay_stale_commit(spark, output):
    for batch_id in (1, 2):
        table = open_table(spark, output)
        with stopped_after(2):
            table.replace(rows(spark, (batch_id, 1)), {"batch": batch_id})
    Path(output, "_progress.json").write_text("")

    reopened = open_table(spark, output)
    assert reopened.progress()["batch"] == 2
    assert_same_rows(reopened.read(), [(2, 1)])


def test_batch_merge_is_idempotent_and_leaves_no_extra_files(spark, output):
    table = open_table(spark, output)
    aggregations = [F.sum("value").alias("value")]
    file_counts = []
    for batch_id in (0, 0, 1, 1, 2):
        table.merge(rows(spark, (1, 1)), ["part"], aggregations, {"batch": batch_id})
        file_counts.append(len(list(Path(output).rglob("*"))))
    assert_same_rows(table.read(), [(3, 1)])
    assert file_counts[-1] == file_counts[-2]
