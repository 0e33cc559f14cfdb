"""Helpers for upserting feed deliveries into stored trips, keeping the latest per trip key."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number, xxhash64

from hailgrid.functions.conditions import has_key
from hailgrid.operators.joins import LookupTable


def latest_per_key(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by trip key, keeping the latest by ``received_at``, then ``delivery_id``.

    Deliveries without a key are dropped. Spark limits each partition to one row per key before the
    shuffle, so a frequently resent key does not cause skew.
    """
    latest_first = Window.partitionBy("trip_key").orderBy(
        desc("received_at"), desc("delivery_id")
    )
    ranked = deliveries.filter(has_key()).withColumn(
        "age", row_number().over(latest_first)
    )
    return ranked.filter("age = 1").drop("age")


def prefilter_by_key_hash(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Semi-join trips to deliveries on the key hash, as a prefilter for an exact join.

    Hashes are much smaller than keys, so even a large feed can usually be broadcast, and the
    unmatched majority of trips is never shuffled.
    """
    key_hash = xxhash64("trip_key").alias("key_hash")
    delivery_hashes = LookupTable(deliveries.select(key_hash), ["key_hash"])
    return delivery_hashes.join(trips.select("*", key_hash), "left_semi").drop(
        "key_hash"
    )
