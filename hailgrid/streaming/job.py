"""Base classes for checkpointed streaming jobs that write each micro-batch to tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hailgrid.rules import DEFAULT_RULES, Rules
from hailgrid.schema import FEED_SCHEMA
from hailgrid.session import changed_settings
from hailgrid.sinks.partitioned import PartitionedTable
from hailgrid.workspace import cached

ON_TIME_HOURS = 6


def arrival_status() -> Column:
    """Classify the pickup-to-arrival delay as ``untimed``, ``early``, ``on_time`` or ``late``."""
    return expr(f"""CASE WHEN pickup_datetime IS NULL THEN 'untimed'
                 WHEN received_at < pickup_datetime THEN 'early'
                 WHEN received_at - pickup_datetime > INTERVAL {ON_TIME_HOURS} HOURS THEN 'late'
                 ELSE 'on_time' END""")


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one output directory.

    Restarting with the same directory resumes from the checkpoint. Spark replays an uncommitted
    batch with the same batch ID, so :meth:`store` must be idempotent.
    """

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.output = output
        self.rules = rules
        self._tables: list[PartitionedTable] = []

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``"1 minute"``) or ``availableNow``."""
        for table in self._tables:
            table.recover()
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.store)

    def _table(
        self, name: str, schema: str, partition_by: Sequence[str]
    ) -> PartitionedTable:
        table = PartitionedTable(
            self.spark, f"{self.output}/{name}", schema, partition_by
        )
        self._tables.append(table)
        return table


class StatefulJob(StreamJob):
    """A job that aggregates in Spark's state store. Each batch contains only updated groups."""

    # Per-route or per-trip-key state is too large for the heap, so keep it on disk in RocksDB.
    state_settings: Mapping[str, str] = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # The query copies the session config on start, so it can be restored immediately.
        with changed_settings(stream_df.sparkSession, self.state_settings):
            return super().start(stream_df, every)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit)
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Reading the batch commits state, so evaluate it fully once, whatever store() consumes.
        with cached(batch_df):
            if batch_df.count():
                self.store(batch_df, batch_id)


class OnTimeDeliveryJob(StreamJob):
    """A job that processes only on-time deliveries and writes the rest to ``set_aside``."""

    def __init__(self, spark: SparkSession, output: str, rules: Rules = DEFAULT_RULES):
        super().__init__(spark, output, rules)
        schema = f"{FEED_SCHEMA.toDDL()}, status STRING, batch BIGINT"
        self.set_aside = self._table("set_aside", schema, ["batch"])

    @abstractmethod
    def store_on_time(self, deliveries_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the on-time deliveries of one micro-batch."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.withColumn("status", arrival_status())) as classified_df:
            self.set_aside.append(classified_df.filter("status != 'on_time'"), batch_id)
            self.store_on_time(classified_df.filter("status = 'on_time'"), batch_id)
