"""Incremental table updates from the feed that rewrite only the affected monthly partitions.

Each job owns an output directory. The first run loads the trip history; later runs only apply
the feed. An interrupted run is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    expr,
    lit,
    struct,
    trunc,
    xxhash64,
)

from hailgrid.functions.conditions import has_key
from hailgrid.functions.grid import grid_text
from hailgrid.operators.deliveries import latest_per_key, prefilter_by_key_hash
from hailgrid.operators.features import with_time_parts
from hailgrid.operators.joins import LookupTable
from hailgrid.plans.analyses import EXPENSIVE_ROUTES, POPULAR_LOCATIONS
from hailgrid.rules import DEFAULT_RULES, Rules
from hailgrid.schema import FEED_COLUMNS, FEED_SCHEMA, ROUTE, TRIP_COLUMNS
from hailgrid.sinks.ledger import DeliveryLedger
from hailgrid.sinks.partitioned import PartitionedTable
from hailgrid.sources.tables import read_feed, read_trips
from hailgrid.workspace import materialize, scratch_path

_HISTORY_LOADED_MARKER = {"history": "loaded"}


def merge_location_counts(
    history: DataFrame, feed: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the feed's visits into the stored monthly location counts and return the table.

    The ``merged_deliveries`` ledger tracks processed deliveries, making the merge idempotent. The
    feed may be batched arbitrarily (full or partial days), arrive out of order or be replayed after
    an outage. ``added_count`` is the part of ``trip_count`` that came from the feed.
    """
    merge_keys = ["month", "endpoint", "location"]
    table = PartitionedTable(
        history.sparkSession,
        f"{output}/location_counts",
        "month INT, endpoint STRING, location STRING, trip_count BIGINT, added_count BIGINT",
        partition_by=["month"],
    )
    if not table.progress():
        counts = POPULAR_LOCATIONS.monthly(history, rules)
        table.create(counts.withColumn("added_count", lit(0)), _HISTORY_LOADED_MARKER)

    ledger = DeliveryLedger(history.sparkSession, f"{output}/merged_deliveries")
    last_batch = table.progress().get("batch", 0)
    ledger.confirm(last_batch)
    unprocessed = materialize(ledger.unknown(feed))
    if not unprocessed.isEmpty():
        increments = POPULAR_LOCATIONS.monthly(unprocessed, rules)
        increments = increments.withColumn("added_count", col("trip_count"))
        agg_exprs = [F.sum(name).alias(name) for name in ("trip_count", "added_count")]
        ledger.announce(unprocessed, last_batch + 1)
        table.merge(increments, merge_keys, agg_exprs, {"batch": last_batch + 1})
        ledger.confirm(last_batch + 1)
    return table.read()


def apply_deliveries(history: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Upsert the feed into the ``trips`` table and return it with each row's ``change`` type.

    The latest delivery for a key replaces all rows with that key. Each stored row records its
    source delivery, so the feed may be batched arbitrarily, arrive out of order or be replayed.
    Deliveries without a key cannot be matched and are written to ``quarantine``.
    """
    spark = history.sparkSession
    _quarantine_missing_keys(feed, f"{output}/quarantine")
    table = PartitionedTable(
        spark,
        f"{output}/trips",
        f"{FEED_SCHEMA.toDDL()}, change STRING, year INT, month INT",
        partition_by=["year", "month"],
    )
    if not table.progress():
        lineage = {
            "delivery_id": lit(None),
            "received_at": lit(None),
            "change": lit("kept"),
        }
        table.create(
            with_time_parts(history).withColumns(lineage), _HISTORY_LOADED_MARKER
        )

    upserts = materialize(
        _filter_newer_deliveries(materialize(latest_per_key(feed)), table.read())
    )
    affected_partitions = table.partitions_of(
        upserts.selectExpr(
            "inline(array_append(nvl(old_months, array()), (year, month)))"
        )
    )
    if affected_partitions:
        replaced_keys = LookupTable(
            upserts.dropna(subset="old_months").select("trip_key"), ["trip_key"]
        )
        unchanged = replaced_keys.join(table.read(affected_partitions), "left_anti")
        table.replace(
            unchanged.unionByName(upserts.select(*unchanged.columns)),
            cleared=affected_partitions,
        )
    return table.read().select(*TRIP_COLUMNS, "change")


def restate_fares(
    history: DataFrame, feed: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Restate the stored monthly maximum fares using all deliveries to date and return the changes.

    A merge cannot retract a maximum, so it is recomputed for every month and route that a delivered
    key belongs to before or after its amendment. The changes are persisted before ``max_fares`` is
    updated, and a rerun on the same feed returns the same changes.
    """
    spark = history.sparkSession
    join_keys = ["month", "route"]
    max_fares_table = PartitionedTable(
        spark,
        f"{output}/max_fares",
        "month INT, route STRING, max_fare DOUBLE",
        ["month"],
    )
    changes_table = PartitionedTable(
        spark,
        f"{output}/changes",
        "month INT, route STRING, old_max_fare DOUBLE, new_max_fare DOUBLE",
        partition_by=["month"],
    )
    if not max_fares_table.progress():
        max_fares_table.create(
            EXPENSIVE_ROUTES.monthly(history, rules), _HISTORY_LOADED_MARKER
        )

    progress_marker = {"feed": _compute_fingerprint(feed)}
    if changes_table.progress() != progress_marker:
        changes_table.create(
            _compare_max_fares(history, feed, max_fares_table, rules), progress_marker
        )

    changes = changes_table.read()
    if max_fares_table.progress().get("feed") != progress_marker["feed"]:
        months = max_fares_table.partitions_of(changes)
        unchanged = max_fares_table.read(months).join(changes, join_keys, "left_anti")
        restated = changes.selectExpr(*join_keys, "new_max_fare AS max_fare").dropna()
        max_fares_table.replace(
            unchanged.unionByName(restated), progress_marker, cleared=months
        )
    return changes


def merge_feed_into_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical monthly location counts with the full feed merged in."""
    output = scratch_path(spark, "merged-counts")
    return merge_location_counts(
        read_trips(spark, data_dir), read_feed(spark, data_dir), output
    )


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip table after upserting the feed's new and amended trips."""
    output = scratch_path(spark, "upserted-trips")
    return apply_deliveries(
        read_trips(spark, data_dir), read_feed(spark, data_dir), output
    )


def restate_monthly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly maximum fares inserted, updated or deleted by the feed's amendments."""
    output = scratch_path(spark, "restated-fares")
    return restate_fares(
        read_trips(spark, data_dir), read_feed(spark, data_dir), output
    )


def _quarantine_missing_keys(feed: DataFrame, path: str) -> None:
    """Upsert deliveries without a trip key into a quarantine table partitioned by arrival month."""
    table = PartitionedTable(
        feed.sparkSession,
        path,
        f"{FEED_SCHEMA.toDDL()}, arrival_month DATE",
        ["arrival_month"],
    )
    rejected = feed.filter(~has_key()).select(
        *FEED_COLUMNS, trunc("received_at", "month").alias("arrival_month")
    )
    months = table.partitions_of(rejected)
    if months:
        table.replace(
            table.read(months)
            .join(rejected, "delivery_id", "left_anti")
            .union(rejected)
        )


def _filter_newer_deliveries(latest: DataFrame, existing: DataFrame) -> DataFrame:
    """Return deliveries that add a key or supersede its rows, with those rows' ``old_months``."""
    # All existing rows for a key have the same source: the history or a single delivery.
    version = struct("received_at", "delivery_id").alias("rival")
    existing_versions = (
        prefilter_by_key_hash(existing, latest)
        .groupBy("trip_key", "change", version)
        .agg(collect_set(struct("year", "month")).alias("old_months"))
    )
    newer = latest.join(existing_versions, "trip_key", "left").filter(
        "rival.delivery_id IS NULL OR (received_at, delivery_id) > rival"
    )
    change_type = expr("IF(change IN ('kept', 'updated'), 'updated', 'inserted')")
    return with_time_parts(newer.withColumn("change", change_type).drop("rival"))


def _compare_max_fares(
    history: DataFrame, feed: DataFrame, max_fares_table: PartitionedTable, rules: Rules
) -> DataFrame:
    """Diff old and new maximum fares for each month and route that ever held a delivered key."""

    def select_fares(trips: DataFrame) -> DataFrame:
        return EXPENSIVE_ROUTES.placed(trips, rules).select(
            "trip_key", *group_cols, "fare_amount"
        )

    group_cols = ["month", *ROUTE]
    route = grid_text(ROUTE, rules.route_decimals).alias("route")
    latest = materialize(latest_per_key(feed).select(*TRIP_COLUMNS))
    feed_keys = LookupTable(latest.select("trip_key"), ["trip_key"])
    fare_versions = select_fares(feed.filter(has_key())).union(
        feed_keys.join(select_fares(history), "left_semi")
    )
    affected_groups = LookupTable(
        fare_versions.select(*group_cols).distinct(), group_cols
    )

    unchanged = feed_keys.join(
        affected_groups.join(select_fares(history), "left_semi"), "left_anti"
    )
    new_maxima = (
        unchanged.unionByName(select_fares(latest))
        .groupBy(*group_cols)
        .agg(F.max("fare_amount").alias("new"))
    )
    route_keys = LookupTable(
        affected_groups.table.select("month", route), ["month", "route"]
    )
    old_maxima = route_keys.join(
        max_fares_table.read(max_fares_table.partitions_of(route_keys.table)),
        "left_semi",
    )
    comparison = (
        old_maxima.unionByName(
            new_maxima.select("month", route, "new"), allowMissingColumns=True
        )
        .groupBy("month", "route")
        .agg(
            F.max("max_fare").alias("old_max_fare"), F.max("new").alias("new_max_fare")
        )
    )
    return comparison.filter("NOT old_max_fare <=> new_max_fare")


def _compute_fingerprint(feed: DataFrame) -> str:
    """Return an order-independent fingerprint of the feed's content."""
    count, digest = feed.select(F.count("*"), bit_xor(xxhash64(*FEED_COLUMNS))).first()
    return f"{count} deliveries, digest {digest}"
