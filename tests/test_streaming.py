"""Tests for streaming jobs with multiple micro-batches, out-of-order data and restarts."""

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hailgrid.plans.ingest import load_csv
from hailgrid.schema import FEED_SCHEMA
from hailgrid.sinks import levelled
from hailgrid.sources.streams import stream_feed, stream_lines
from hailgrid.streaming import demand, intake, leaderboards, monitoring
from tests.comparing import assert_same_rows, connect
from tests.edge_cases import CSV_LINES
from tests.samples import MARKET, make_delivery, trip, write_lines, write_parquet
from tests.stopping import stopped_after, written_rows

FEED_JOBS = {
    intake.Deduplicator: intake.stream_dedup_trips,
    leaderboards.MonthlyRoutes: leaderboards.stream_monthly_routes,
    leaderboards.LiveRankings: leaderboards.stream_rankings,
    leaderboards.NightlifeByEvening: leaderboards.stream_nightlife_by_evening,
    demand.SlidingDemand: demand.stream_sliding_demand,
    demand.StandSessions: demand.stream_stand_sessions,
    monitoring.FareAlerts: monitoring.stream_fare_alerts,
    monitoring.FeedHealth: monitoring.stream_feed_health,
}


class LandingDirectory:
    """A streaming source directory that receives delivery files one at a time."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def add(self, deliveries: list[dict]):
        """Write the deliveries to a new Parquet file and return a stream over the directory."""
        self.files += 1
        write_parquet(self.folder / f"{self.files}.parquet", deliveries, FEED_SCHEMA)
        return stream_feed(self.spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def landing(spark, tmp_path) -> LandingDirectory:
    return LandingDirectory(spark, tmp_path / "landing")


def test_uses_rocksdb_state_store_and_preserves_session_config(spark, landing, output):
    original_conf = spark.conf.getAll
    intake.Deduplicator(spark, output).catch_up(landing.add([make_delivery(1, trip())]))
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "checkpoint", "offsets", "0").read_text()
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_files_are_loaded_exactly_once_across_restarts(spark, tmp_path, output, writes):
    landing_dir = tmp_path / "landing"
    write_lines(landing_dir / "a.csv", CSV_LINES[:9])
    intake.TripLoader(spark, output).catch_up(stream_lines(spark, str(landing_dir)))
    write_lines(landing_dir / "later" / "b.csv", CSV_LINES[9:])
    with stopped_after(writes) as progress:
        intake.TripLoader(spark, output).catch_up(stream_lines(spark, str(landing_dir)))
    assert progress.stopped

    loader = intake.TripLoader(spark, output)
    audit_df = loader.catch_up(stream_lines(spark, str(landing_dir)))
    assert_same_rows(
        audit_df, [("a.csv", 9, 1, 0, 8, 7, 8), ("later/b.csv", 8, 1, 1, 6, 5, 6)]
    )
    assert_same_rows(
        loader.quarantine.read().drop("batch"), [("later/b.csv", CSV_LINES[13])]
    )
    expected_df = load_csv(spark, str(landing_dir), str(tmp_path / "batch"))
    assert_same_rows(loader.trips.read().select(*expected_df.columns), expected_df)


def test_late_pickup_merges_two_sessions_across_midnight(spark, landing, output):
    job = demand.StandSessions(spark, output)
    deliveries = [
        make_delivery(1, trip(time="2013-05-05 23:45")),
        make_delivery(2, trip(time="2013-05-06 00:15")),
    ]
    assert job.catch_up(landing.add(deliveries)).count() == 2

    (session,) = job.catch_up(
        landing.add([make_delivery(3, trip(time="2013-05-06 00:00"))])
    ).collect()
    assert session[1:] == (
        deliveries[0]["pickup_datetime"],
        deliveries[1]["pickup_datetime"],
        3,
    )


def test_single_delivery_rewrites_only_one_route_in_large_month(spark, landing, output):
    job = leaderboards.MonthlyRoutes(spark, output)
    deliveries = [
        make_delivery(n, trip(end=(-73.9, 40 + n / 10_000))) for n in range(3000)
    ]
    job.catch_up(landing.add(deliveries))
    with written_rows() as row_counts:
        routes_df = job.catch_up(landing.add([deliveries[0] | {"fare_amount": 12.0}]))
    assert sum(row_counts) == 1
    assert_same_rows(
        routes_df.groupBy("trip_count", "max_fare").count(), [(1, 10, 2999), (2, 12, 1)]
    )


def test_levels_are_compacted_when_full(spark, landing, output, monkeypatch):
    monkeypatch.setattr(levelled, "FIRST_LEVEL_ROWS", 1)
    monkeypatch.setattr(levelled, "LEVEL_GROWTH", 2)
    job = leaderboards.MonthlyRoutes(spark, output)
    row_counts = []
    for n in range(1, 6):
        assert (
            job.catch_up(landing.add([make_delivery(n, trip())])).first().trip_count
            == n
        )
        row_counts.append(spark.read.parquet(f"{output}/routes").count())
    assert row_counts == [1, 1, 2, 1, 2]


def test_late_pickup_rewrites_only_sessions_for_its_day(spark, landing, output):
    job = demand.StandSessions(spark, output)
    deliveries = [
        make_delivery(day, trip(time=f"2013-05-{day:02d} 12:00"))
        for day in range(1, 29)
    ]
    job.catch_up(landing.add(deliveries))
    with written_rows() as row_counts:
        sessions_df = job.catch_up(
            landing.add([make_delivery(0, trip(time="2013-05-02 12:15"))])
        )
    assert sum(row_counts) == 1
    assert_same_rows(sessions_df.groupBy("trip_count").count(), [(1, 27), (2, 1)])


def test_pickup_merges_into_session_in_next_day_partition(spark, landing, output):
    job = demand.StandSessions(spark, output)
    job.catch_up(landing.add([make_delivery(1, trip(time="2013-05-06 00:05"))]))
    sessions_df = job.catch_up(
        landing.add([make_delivery(2, trip(time="2013-05-05 23:50"))])
    )
    assert [row.trip_count for row in sessions_df.collect()] == [2]


def test_deduplication_keeps_earliest_delivery_when_out_of_order(
    spark, landing, output
):
    job = intake.Deduplicator(spark, output)
    job.catch_up(
        landing.add(
            [make_delivery(1, trip("a"), "2013-07-01"), make_delivery(2, trip(None))]
        )
    )
    job.catch_up(
        landing.add(
            [make_delivery(3, trip("a"), "2013-06-01"), make_delivery(4, trip(None))]
        )
    )
    deduplicated_df = job.catch_up(
        landing.add([make_delivery(5, trip("a"), "2023-06-01")])
    )
    assert_same_rows(deduplicated_df.select("delivery_id"), [(2,), (3,), (4,)])


def test_rankings_are_published_after_each_batch(spark, landing, output):
    job = leaderboards.LiveRankings(spark, output, k=1)

    def ingest_and_rank_nightlife(*trips):
        rankings_df = job.catch_up(
            landing.add([make_delivery(0, record) for record in trips])
        )
        return (
            rankings_df.filter("ranking = 'nightlife'")
            .select("place", "measure")
            .collect()
        )

    assert ingest_and_rank_nightlife(trip(), trip(), trip(end=MARKET)) == [
        ("-73.9900,40.7450", 2)
    ]
    assert ingest_and_rank_nightlife(trip(time="2012-01-01")) == [
        ("-73.9900,40.7450", 2)
    ]
    assert ingest_and_rank_nightlife(trip(end=MARKET)) == [("-73.9490,40.7450", 2)]


def test_early_late_and_untimed_deliveries_are_quarantined(spark, landing, output):
    arrivals = [
        "2013-05-05 20:59:59",
        "2013-05-05 21:00",
        "2013-05-06 03:00",
        "2013-05-06 03:01",
    ]
    deliveries = [
        make_delivery(n, trip(), arrival) for n, arrival in enumerate(arrivals)
    ]
    job = demand.SlidingDemand(spark, output)
    windows_df = job.catch_up(
        landing.add([*deliveries, make_delivery(4, trip(time=None), "2013-05-05")])
    )
    assert [row.trip_count for row in windows_df.collect()] == [2] * 4
    quarantine_df = job.set_aside.read().select("delivery_id", "status")
    assert_same_rows(quarantine_df, [(0, "early"), (3, "late"), (4, "untimed")])


def test_same_job_instance_can_restart_after_failure(spark, landing, output):
    job = leaderboards.MonthlyRoutes(spark, output)
    job.catch_up(landing.add([make_delivery(1, trip())]))
    stream = landing.add([make_delivery(2, trip())])
    with stopped_after(2) as progress:
        job.catch_up(stream)
    assert progress.stopped
    assert job.catch_up(stream).first().trip_count == 2


def test_file_with_old_modification_time_is_not_skipped(spark, landing, output):
    job = leaderboards.MonthlyRoutes(spark, output)
    job.catch_up(landing.add([make_delivery(1, trip())]))
    stream = landing.add([make_delivery(2, trip())])
    one_year_ago = time.time() - 365 * 86400
    os.utime(landing.folder / "2.parquet", (one_year_ago, one_year_ago))
    assert job.catch_up(stream).first().trip_count == 2


def test_running_job_picks_up_new_files(spark, landing, output):
    job = leaderboards.MonthlyRoutes(spark, output)
    query = job.start(landing.add([make_delivery(1, trip())]), every="100 milliseconds")
    try:
        query.processAllAvailable()
        # Write to a hidden file and rename it atomically so the job never reads a partial file.
        write_parquet(
            landing.folder / ".next", [make_delivery(2, trip(fare=12.0))], FEED_SCHEMA
        )
        (landing.folder / ".next").rename(landing.folder / "next.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result().select("trip_count", "max_fare"), [(2, 12.0)])
