"""Exactly-once trip ingestion from raw files and from a feed with duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from hailgrid.functions.conditions import has_key, is_header, is_short
from hailgrid.operators.cleaning import NUMERIC_FIELDS, cast_trips, extract_trip_records
from hailgrid.schema import FEED_COLUMNS, FEED_SCHEMA, TRIP_SCHEMA
from hailgrid.sources.streams import read_feed_stream, stream_lines
from hailgrid.sources.tables import table_path
from hailgrid.sources.trip_csv import split_trip_lines
from hailgrid.streaming.job import StatefulJob, StreamJob
from hailgrid.workspace import cached, scratch_path

_ALL_NUMERIC = " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FIELDS)
_LEDGER_COUNTS = {
    "line_count": "true",
    "header_count": "kind = 'header'",
    "short_count": "kind = 'short'",
    "loaded_count": "kind = 'loaded'",
    "numeric_count": _ALL_NUMERIC,
    "dated_count": "year IS NOT NULL AND month IS NOT NULL",
}


class TripLoader(StreamJob):
    """Parses raw CSV lines into ``trips``, quarantines short lines and records per-file counts."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.trips = self._table(
            "trips",
            f"{TRIP_SCHEMA.toDDL()}, file_name STRING, hour INT, year INT, month INT, batch BIGINT",
            ["year", "month", "batch"],
        )
        self.quarantine = self._table(
            "quarantine", "file_name STRING, line STRING, batch BIGINT", ["batch"]
        )
        counts_ddl = ", ".join(f"{name} BIGINT" for name in _LEDGER_COUNTS)
        self.ledger = self._table(
            "ledger", f"file_name STRING, {counts_ddl}, batch BIGINT", ["batch"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_df = split_trip_lines(batch_df)
        self.trips.append(cast_trips(extract_trip_records(raw_df)), batch_id)
        # Read back the written rows so the ledger counts always match the trips table.
        loaded_df = self.trips.read_batch(batch_id)
        kind = when(is_header(), "header").when(is_short(), "short").alias("kind")
        with cached(
            raw_df.select("file_name", "line", kind).dropna(subset="kind")
        ) as skipped_df:
            self.quarantine.append(skipped_df.filter("kind = 'short'"), batch_id)
            lines_df = skipped_df.unionByName(
                loaded_df.withColumn("kind", lit("loaded")), allowMissingColumns=True
            )
            counts = (
                f"count_if({cond}) AS {name}" for name, cond in _LEDGER_COUNTS.items()
            )
            self.ledger.append(
                lines_df.groupBy("file_name").agg(*map(expr, counts)), batch_id
            )

    def result(self) -> DataFrame:
        """Return the ledger's line counts per file, summed across batches."""
        sums = (F.sum(name).alias(name) for name in _LEDGER_COUNTS)
        return self.ledger.read().groupBy("file_name").agg(*sums)


class Deduplicator(StatefulJob):
    """Deduplicates the feed into ``deliveries``, keeping the earliest delivery per trip key.

    Deliveries without a key are all kept. Ordering is by arrival time, then delivery ID, regardless
    of file read order, so an earlier delivery processed out of order replaces the one already
    written. State never expires because a trip can be redelivered at any time.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = f"{FEED_SCHEMA.toDDL()}, arrival_month DATE, batch BIGINT"
        self.deliveries = self._table("deliveries", schema, ["arrival_month", "batch"])

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Emit each key's earliest delivery if it is in this batch, with a ``seen_before`` flag."""
        # current_timestamp() is constant within a micro-batch, so it identifies the batch.
        timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
        keyless_id = when(~has_key(), col("delivery_id")).alias("keyless_id")
        arrival_order = struct("received_at", "delivery_id")
        state_df = timestamped_df.groupBy("trip_key", keyless_id).agg(
            min_by(struct(*FEED_COLUMNS, "batch_time"), arrival_order).alias("first"),
            F.max("received_at").alias("last_arrival"),
            expr("min(batch_time) < max(batch_time) AS seen_before"),
        )
        updated_df = state_df.filter(col("first.batch_time") == current_timestamp())
        return updated_df.select("first.*", "last_arrival", "seen_before")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = batch_df.withColumn(
            "arrival_month", trunc("received_at", "month")
        )
        self.deliveries.append(earliest_df, batch_id)
        self._remove_displaced(batch_df.filter("seen_before"), batch_id)

    def _remove_displaced(self, keys_df: DataFrame, batch_id: int) -> None:
        """Delete earlier batches' rows for the given keys. Only needed for out-of-order input."""
        start_month, end_month = keys_df.selectExpr(
            "trunc(min(received_at), 'month')", "trunc(max(last_arrival), 'month')"
        ).first()
        if start_month is None:
            return
        partition_filter = col("arrival_month").between(start_month, end_month) & (
            col("batch") < batch_id
        )
        existing_df = self.deliveries.read().filter(partition_filter & has_key())
        stale_df = existing_df.join(keys_df, "trip_key", "left_semi")
        partitions = self.deliveries.partitions_of(stale_df)
        retained_df = self.deliveries.read(partitions).join(
            stale_df, "delivery_id", "left_anti"
        )
        self.deliveries.replace(retained_df, cleared=partitions)

    def result(self) -> DataFrame:
        return self.deliveries.read().select(*FEED_COLUMNS)


def stream_load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw trip files as a stream and return the line counts per file."""
    lines_df = stream_lines(spark, table_path(data_dir, "trip_lines"))
    return TripLoader(spark, scratch_path(spark, "loader")).catch_up(lines_df)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed deduplicated by trip key."""
    return Deduplicator(spark, scratch_path(spark, "dedup")).catch_up(
        read_feed_stream(spark, data_dir)
    )
