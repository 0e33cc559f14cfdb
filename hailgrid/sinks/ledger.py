"""Track the deliveries committed to a table for exactly-once processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailgrid.sinks.partitioned import PartitionedTable

_SCHEMA = "delivery_id BIGINT, received_at TIMESTAMP_NTZ, arrival_date DATE"


class DeliveryLedger:
    """Delivery IDs from a target table's committed batches, partitioned by arrival date.

    Call :meth:`announce` before writing a batch to the target and :meth:`confirm` afterwards. The
    target's last recorded batch ID is the single commit point: after a crash, confirming that ID
    commits the staged deliveries only if the target committed them too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entered = PartitionedTable(spark, path, _SCHEMA, ["arrival_date"])
        self._announced = PartitionedTable(
            spark, f"{path}/_next/ids", _SCHEMA, ["arrival_date"]
        )

    def unknown(self, feed: DataFrame) -> DataFrame:
        """Return uncommitted deliveries, deduplicated by ID. Reads only their date partitions."""
        committed = self._entered.read(
            self._entered.partitions_of(_with_arrival_date(feed))
        )
        return feed.join(committed, "delivery_id", "left_anti").dropDuplicates(
            ["delivery_id"]
        )

    def announce(self, deliveries: DataFrame, batch_id: int) -> None:
        """Stage the delivery IDs of the next batch."""
        self._announced.create(_with_arrival_date(deliveries), {"batch": batch_id})

    def confirm(self, batch_id: int) -> None:
        """Commit the delivery IDs staged for a batch. This is idempotent."""
        is_staged = self._announced.progress().get("batch") == batch_id
        if is_staged and self._entered.progress().get("batch") != batch_id:
            staged = self._announced.read()
            existing = self._entered.read(self._entered.partitions_of(staged))
            self._entered.replace(existing.union(staged), {"batch": batch_id})


def _with_arrival_date(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("arrival_date", col("received_at").cast("date"))
