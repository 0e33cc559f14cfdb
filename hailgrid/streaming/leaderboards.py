"""Aggregates and rankings updated incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from hailgrid.functions.grid import grid_text
from hailgrid.functions.measures import valid_fare_or_null, trip_count
from hailgrid.operators.cleaning import filter_hour_window, filter_year
from hailgrid.operators.features import with_city_cell, with_route
from hailgrid.operators.ranking import top_k
from hailgrid.operators.selection import (
    filter_city_dropoffs,
    filter_trips_with_pickup_time,
    filter_trips_with_route,
)
from hailgrid.plans.rankings import aggregate_ranking_measures
from hailgrid.rules import DEFAULT_RULES, DEFAULT_TOP_K, Rules
from hailgrid.schema import CELL, DROPOFF, ROUTE
from hailgrid.sinks.levelled import LevelledAggregateTable
from hailgrid.sources.streams import read_feed_stream
from hailgrid.streaming.job import OnTimeDeliveryJob, StatefulJob, StreamJob
from hailgrid.workspace import scratch_path


class MonthlyRoutes(StreamJob):
    """Tracks trip count and maximum valid fare per month and route, including all late data.

    Each month of ``routes`` is stored in levels to limit write amplification for small batches.
    """

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, output, rules)
        schema = "year INT, month INT, route STRING, trip_count BIGINT, max_fare DOUBLE, level INT"
        table = self._table("routes", schema, ["year", "month", "level"])
        measures = [
            F.sum("trip_count").alias("trip_count"),
            F.max("max_fare").alias("max_fare"),
        ]
        self.routes = LevelledAggregateTable(
            table, ["year", "month"], ["route"], measures
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        decimals = self.rules.route_decimals
        updates_df = (
            with_route(filter_trips_with_route(batch_df), decimals)
            .groupBy("year", "month", *ROUTE)
            .agg(
                grid_text(ROUTE, decimals).alias("route"),
                trip_count(),
                F.max(valid_fare_or_null(self.rules)).alias("max_fare"),
            )
        )
        self.routes.add(updates_df.drop(*ROUTE), batch_id)

    def result(self) -> DataFrame:
        return self.routes.read()


class LiveRankings(StatefulJob):
    """Maintains the year's top ``k`` for all four analyses, overwritten after each batch.

    Counts and maxima never decrease, so a place can enter a ranking only in a batch that updates
    it. New rankings are therefore computed from the previous rankings and the updated places, at a
    cost independent of the number of places seen so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: Rules = DEFAULT_RULES,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, output, rules)
        self.k = k
        schema = "ranking STRING, rank INT, place STRING, measure DOUBLE, year INT"
        self.rankings = self._table("rankings", schema, ["year"])

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_ranking_measures(
            filter_trips_with_pickup_time(filter_year(stream_df, self.rules.year)),
            self.rules,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = self.result().unionByName(self._leaders(batch_df))
        latest_df = candidates_df.groupBy("ranking", "place").agg(
            F.max("measure").alias("measure")
        )
        self.rankings.replace(
            self._leaders(latest_df).withColumn("year", lit(self.rules.year))
        )

    def result(self) -> DataFrame:
        return self.rankings.read().drop("year")

    def _leaders(self, places_df: DataFrame) -> DataFrame:
        return top_k(places_df, self.k, "measure", ["place"], within=["ranking"])


class NightlifeByEvening(OnTimeDeliveryJob):
    """Ranks each night's top ``k`` dropoff locations by trip count.

    Trips after midnight count toward the previous evening.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rules: Rules = DEFAULT_RULES,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, output, rules)
        self.k = k
        self.counts = self._table(
            "counts", "evening DATE, location STRING, trip_count BIGINT", ["evening"]
        )
        self.rankings = self._table(
            "rankings",
            "evening DATE, rank INT, location STRING, trip_count BIGINT, evening_trip_count BIGINT",
            ["evening"],
        )

    def store_on_time(self, deliveries_df: DataFrame, batch_id: int) -> None:
        rules = self.rules
        night_trips_df = filter_hour_window(
            filter_city_dropoffs(deliveries_df, rules), rules
        ).withColumn(
            "evening",
            expr(f"date_sub(pickup_datetime, IF(hour < {rules.night_start:d}, 1, 0))"),
        )
        dropoffs_df = with_city_cell(night_trips_df, DROPOFF, rules.location_decimals)
        location = grid_text(CELL, rules.location_decimals).alias("location")
        updates_df = (
            dropoffs_df.groupBy("evening", *CELL)
            .agg(location, trip_count())
            .drop(*CELL)
        )
        total = F.sum("trip_count").alias("trip_count")
        self.counts.merge(
            updates_df, ["evening", "location"], [total], {"batch": batch_id}
        )

        counts_df = self.counts.read(self.counts.partitions_of(night_trips_df))
        totals_df = counts_df.groupBy("evening").agg(
            F.sum("trip_count").alias("evening_trip_count")
        )
        top_k_df = top_k(
            counts_df, self.k, "trip_count", ["location"], within=["evening"]
        )
        self.rankings.refresh(top_k_df.join(totals_df, "evening"))

    def result(self) -> DataFrame:
        return self.rankings.read()


def stream_monthly_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and maximum fares per month and route from the feed."""
    job = MonthlyRoutes(spark, scratch_path(spark, "live-routes"))
    return job.catch_up(read_feed_stream(spark, data_dir))


def stream_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five for all four analyses from the feed."""
    job = LiveRankings(spark, scratch_path(spark, "live-rankings"))
    return job.catch_up(read_feed_stream(spark, data_dir))


def stream_nightlife_by_evening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each night's top five dropoff locations from the feed's on-time deliveries."""
    job = NightlifeByEvening(spark, scratch_path(spark, "live-nightlife"))
    return job.catch_up(read_feed_stream(spark, data_dir))
