"""Feed monitoring: record-high fare alerts and data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, window

from hailgrid.functions.conditions import holds, in_city, valid_fare
from hailgrid.functions.grid import grid_text
from hailgrid.functions.measures import seconds_between
from hailgrid.operators.features import with_city_route
from hailgrid.operators.joins import LookupTable
from hailgrid.plans.fares import MIN_CORRIDOR_TRIPS
from hailgrid.rules import AREA_DECIMALS, DEFAULT_RULES, Rules
from hailgrid.schema import COORDINATE_COLUMNS, ROUTE
from hailgrid.sources.streams import read_feed_stream
from hailgrid.sources.tables import read_trips
from hailgrid.streaming.job import StatefulJob, StreamJob, arrival_status
from hailgrid.workspace import scratch_path


class FareAlerts(StreamJob):
    """Appends to ``alerts`` each delivery whose fare exceeds its corridor's historical maximum.

    The maxima are computed once when the job is created and are not updated from the feed.
    Corridors with fewer than ``MIN_CORRIDOR_TRIPS`` historical trips raise no alerts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, output, rules)
        self.alerts = self._table(
            "alerts",
            """delivery_id BIGINT, trip_key STRING, corridor STRING, fare_amount DOUBLE,
               record_fare DOUBLE, history_count BIGINT, batch BIGINT""",
            ["batch"],
        )
        max_fares_df = (
            self._on_corridors(history)
            .groupBy(*ROUTE)
            .agg(
                F.max("fare_amount").alias("record_fare"),
                count("*").alias("history_count"),
            )
        )
        self._records = LookupTable(
            max_fares_df.filter(col("history_count") >= MIN_CORRIDOR_TRIPS), ROUTE
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = self._records.join(self._on_corridors(batch_df)).filter(
            "fare_amount > record_fare"
        )
        self.alerts.append(
            alerts_df.withColumn("corridor", grid_text(ROUTE, AREA_DECIMALS)), batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch")

    def _on_corridors(self, trips_df: DataFrame) -> DataFrame:
        valid_df = trips_df.filter(
            valid_fare(self.rules) & in_city(COORDINATE_COLUMNS, self.rules)
        )
        return with_city_route(valid_df, AREA_DECIMALS)


class FeedHealth(StatefulJob):
    """Upserts timeliness and data quality metrics per arrival hour into the ``hours`` table.

    State is one small row per hour (under 9,000 a year), so it is never evicted and needs only a
    few shuffle partitions. Deliveries are partially aggregated before the shuffle.
    """

    state_settings = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, output, rules)
        self.hours = self._table(
            "hours",
            """hour_start TIMESTAMP_NTZ, delivery_count BIGINT, untimed_count BIGINT,
               early_count BIGINT, on_time_count BIGINT, late_count BIGINT,
               max_delay_seconds DOUBLE, no_position_count BIGINT, bad_fare_count BIGINT,
               arrival_month DATE""",
            ["arrival_month"],
        )

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        missing_coords = " OR ".join(
            f"{c} IS NULL OR isnan({c}) OR {c} = 0" for c in COORDINATE_COLUMNS
        )
        delay = seconds_between("pickup_datetime", "received_at").cast("double")
        classified_df = stream_df.withColumn("status", arrival_status())
        hourly_df = classified_df.groupBy(window("received_at", "1 hour")).agg(
            count("*").alias("delivery_count"),
            *(
                expr(f"count_if(status = '{status}') AS {status}_count")
                for status in ("untimed", "early", "on_time", "late")
            ),
            F.max(delay).alias("max_delay_seconds"),
            expr(f"count_if({missing_coords}) AS no_position_count"),
            count_if(~holds(valid_fare(self.rules))).alias("bad_fare_count"),
        )
        return hourly_df.selectExpr(
            "*",
            "window.start AS hour_start",
            "trunc(window.start, 'month') AS arrival_month",
        ).drop("window")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.hours.read(self.hours.partitions_of(batch_df))
        self.hours.replace(
            existing_df.join(batch_df, "hour_start", "left_anti").unionByName(batch_df)
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("arrival_month")


def stream_fare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries whose fare exceeds the historical maximum between the same two areas."""
    job = FareAlerts(
        spark, scratch_path(spark, "fare-alerts"), read_trips(spark, data_dir)
    )
    return job.catch_up(read_feed_stream(spark, data_dir))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late deliveries, bad timestamps, missing coordinates and invalid fares per hour."""
    job = FeedHealth(spark, scratch_path(spark, "feed-health"))
    return job.catch_up(read_feed_stream(spark, data_dir))
