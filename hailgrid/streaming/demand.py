"""Streaming demand metrics: sliding windows per area and pickup sessions per location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from hailgrid.functions.grid import grid_text
from hailgrid.functions.measures import valid_fare_or_null, trip_count
from hailgrid.operators.features import with_city_cell
from hailgrid.operators.selection import city_trips
from hailgrid.rules import AREA_DECIMALS, DEFAULT_RULES, Rules
from hailgrid.schema import CELL, PICKUP
from hailgrid.sources.streams import read_feed_stream
from hailgrid.streaming.job import OnTimeDeliveryJob
from hailgrid.workspace import cached, scratch_path

DEMAND_WINDOW = "60 minutes"
DEMAND_SLIDE = "15 minutes"
SESSION_GAP = "15 minutes"


class SlidingDemand(OnTimeDeliveryJob):
    """Aggregate pickups and valid fares by area and sliding window into ``windows``, by day."""

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, output, rules)
        self.windows = self._table(
            "windows",
            """window_start TIMESTAMP_NTZ, cell STRING, trip_count BIGINT, total_fare DOUBLE,
               day DATE""",
            ["day"],
        )

    def store_on_time(self, deliveries: DataFrame, batch_id: int) -> None:
        pickups = with_city_cell(
            city_trips(deliveries, self.rules), PICKUP, AREA_DECIMALS
        )
        window = F.window("pickup_datetime", DEMAND_WINDOW, DEMAND_SLIDE)
        total_fare = coalesce(F.sum(valid_fare_or_null(self.rules)), lit(0.0)).alias(
            "total_fare"
        )
        batch_totals = (
            pickups.groupBy(window, *CELL)
            .agg(trip_count(), total_fare)
            .select(
                col("window.start").alias("window_start"),
                grid_text(CELL, AREA_DECIMALS).alias("cell"),
                "trip_count",
                "total_fare",
                _day_column("window.start"),
            )
        )
        sums = [F.sum(name).alias(name) for name in ("trip_count", "total_fare")]
        self.windows.merge(
            batch_totals, ["day", "window_start", "cell"], sums, {"batch": batch_id}
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("day")


class StandSessions(OnTimeDeliveryJob):
    """Sessionize pickups per location, splitting on gaps longer than ``SESSION_GAP``.

    The ``sessions`` table is partitioned by session end date. A batch rewrites the partitions for
    its own pickups and any that contain a session within ``SESSION_GAP`` of them.
    """

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, output, rules)
        self.sessions = self._table(
            "sessions",
            """location STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ,
               trip_count BIGINT, day DATE""",
            ["day"],
        )

    def store_on_time(self, deliveries: DataFrame, batch_id: int) -> None:
        last_batch = self.sessions.progress().get("batch")
        if last_batch is None:
            self.sessions.create(
                _merge_sessions(self._spans(deliveries)), {"batch": batch_id}
            )
        elif last_batch != batch_id:
            with cached(self._spans(deliveries)) as spans:
                self._extend_sessions(spans, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("day")

    def _extend_sessions(self, spans: DataFrame, batch_id: int) -> None:
        bounds = spans.groupBy("location", _day_column("session_end")).agg(
            expr(f"min(session_start) - INTERVAL {SESSION_GAP} AS since"),
            expr(f"max(session_end) + INTERVAL {SESSION_GAP} AS until"),
        )
        since, until = bounds.select(F.min("since"), F.max("until")).first()
        if since is None:
            return
        # Partition pruning skips earlier days, and Parquet statistics skip most later files.
        candidates = self.sessions.read().filter(
            f"day >= DATE '{since.date()}' AND session_start <= TIMESTAMP_NTZ '{until}'"
        )
        overlapping = candidates.join(bounds.drop("day"), "location").filter(
            "session_end >= since AND session_start <= until"
        )
        days = self.sessions.partitions_of(
            overlapping.select("day").union(bounds.select("day"))
        )
        merged = _merge_sessions(
            self.sessions.read(days).drop("day").unionByName(spans)
        )
        self.sessions.replace(merged, {"batch": batch_id}, cleared=days)

    def _spans(self, deliveries: DataFrame) -> DataFrame:
        """Pre-aggregate pickups by location and ``SESSION_GAP`` window to reduce shuffle size.

        Pickups in the same group always belong to the same session.
        """
        decimals = self.rules.location_decimals
        pickups = with_city_cell(city_trips(deliveries, self.rules), PICKUP, decimals)
        windowed = pickups.groupBy(*CELL, F.window("pickup_datetime", SESSION_GAP)).agg(
            grid_text(CELL, decimals).alias("location"),
            F.min("pickup_datetime").alias("session_start"),
            F.max("pickup_datetime").alias("session_end"),
            trip_count(),
        )
        return windowed.drop("window", *CELL)


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed's pickups and fares per area in 1-hour windows sliding by 15 minutes."""
    job = SlidingDemand(spark, scratch_path(spark, "live-demand"))
    return job.catch_up(read_feed_stream(spark, data_dir))


def stream_stand_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed by location to find continuous pickups, such as at a busy taxi stand."""
    job = StandSessions(spark, scratch_path(spark, "live-sessions"))
    return job.catch_up(read_feed_stream(spark, data_dir))


def _merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each location's spans that overlap or are within ``SESSION_GAP``, and add ``day``."""
    window = Window.partitionBy("location").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_prior_end + expr(
        f"INTERVAL {SESSION_GAP}"
    )
    sessionized = spans.withColumn("after_break", is_new_session).withColumn(
        "session", count_if("after_break").over(window)
    )
    sessions = sessionized.groupBy("location", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("trip_count").alias("trip_count"),
    )
    return sessions.select("*", _day_column("session_end")).drop("session")


def _day_column(timestamp_col: str) -> Column:
    return expr(f"CAST({timestamp_col} AS DATE) AS day")
