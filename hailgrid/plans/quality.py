"""Data quality checks, input profiling and rejection counts for each cleaning rule."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, lit, posexplode, when

from hailgrid.functions import conditions
from hailgrid.operators.cleaning import NUMERIC_FIELDS, cast_numeric_fields
from hailgrid.operators.columns import compute_once
from hailgrid.operators.features import with_time_parts
from hailgrid.operators.numbering import with_row_number_from_position
from hailgrid.rules import DEFAULT_RULES, Rules
from hailgrid.schema import COORDINATE_COLUMNS, DROPOFF, LINE_SCHEMA, TRIP_COLUMNS
from hailgrid.sinks.tables import write_table
from hailgrid.sources.tables import is_table, read_trips, table_path
from hailgrid.sources.trip_csv import scan_trips_csv
from hailgrid.storage import require_disjoint_paths
from hailgrid.workspace import materialize, scratch_path

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """A delivery's quarantined lines, with per-category counts that sum to its total line count."""

    quarantine: DataFrame
    header_count: int
    faulty_count: int
    sound_count: int


def quarantine_lines(
    spark: SparkSession, source: str, output: str, rules: Rules = DEFAULT_RULES
) -> ValidationResult:
    """Quarantine CSV lines that fail validation for any analysis, partitioned by first failure.

    Lines from all years are checked. For text files, ``line_id`` is the line number in the file.
    """
    require_disjoint_paths(spark, source, output)
    reason = _first_failed_check(
        {
            "header": ~conditions.is_header(),
            "short": ~conditions.is_short(),
            "bad_time": expr(
                "year IS NOT NULL AND month IS NOT NULL AND hour IS NOT NULL"
            ),
            **_position_checks(COORDINATE_COLUMNS),
            "outside_box": conditions.in_box(COORDINATE_COLUMNS, rules.box),
            "bad_fare": conditions.valid_fare(rules),
        },
        otherwise="sound",
    )
    raw = scan_trips_csv(spark, source, origin=True)
    classified = compute_once(cast_numeric_fields(with_time_parts(raw)), reason=reason)
    is_invalid = ~col("reason").isin("header", "sound")
    # Null out the ID and text of headers and valid lines so they are partially aggregated before
    # the shuffle. One pass over the input then yields both the quarantined lines and the counts.
    line_cols = [
        when(is_invalid, col(name)).alias(name) for name in ("line_id", "line")
    ]
    split_cols = [] if is_table(source) else ["split_start"]
    groups = classified.groupBy("file_name", *split_cols, *line_cols, "reason")
    groups = materialize(
        groups.agg(count("*").alias("copies"), F.max("line_id").alias("position"))
    )
    reason_counts = dict(groups.groupBy("reason").sum("copies").collect())
    if split_cols:
        groups = with_row_number_from_position(
            groups, "line_id", split_cols, within=["file_name"]
        )
    rejected = groups.filter(is_invalid).select(*LINE_SCHEMA.names, "reason")
    quarantine = write_table(rejected, output, ["reason"])
    header_count = reason_counts.pop("header", 0)
    valid_count = reason_counts.pop("sound", 0)
    log.info(
        "%d header, %d faulty and %d sound lines",
        header_count,
        sum(reason_counts.values()),
        valid_count,
    )
    return ValidationResult(
        quarantine, header_count, sum(reason_counts.values()), valid_count
    )


def count_rejections(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count raw lines per analysis by the first rule they fail, or as ``kept`` if all pass."""
    base_checks = {
        "header": ~conditions.is_header(),
        "short": ~conditions.is_short(),
        "other_year": col("year") == rules.year,
        "bad_month": col("month").isNotNull(),
    }
    route_checks = {**base_checks, **_position_checks(COORDINATE_COLUMNS)}
    checks = {
        "routes": route_checks,
        "fares": {**route_checks, "bad_fare": conditions.valid_fare(rules)},
        "locations": {
            **route_checks,
            "outside_box": conditions.in_box(COORDINATE_COLUMNS, rules.box),
        },
        "nightlife": {
            **base_checks,
            "not_night": conditions.is_night(rules),
            **_position_checks(DROPOFF),
            "outside_box": conditions.in_box(DROPOFF, rules.box),
        },
    }
    outcomes = [
        _first_failed_check(checks[name], otherwise="kept").alias(name)
        for name in checks
    ]
    outcome_counts = (
        cast_numeric_fields(with_time_parts(raw)).groupBy(*outcomes).count()
    )
    funnel = (
        outcome_counts.unpivot("count", list(checks), "analysis", "outcome")
        .groupBy("analysis", "outcome")
        .agg(F.sum("count").alias("line_count"))
    )
    total_lines = F.sum("line_count").over(Window.partitionBy("analysis"))
    return funnel.withColumn("share", col("line_count") / total_lines)


def profile_fields(trips: DataFrame) -> DataFrame:
    """Profile each numeric field per pickup year, using year 0 for trips without a timestamp.

    Pre-aggregating by value gives exact distinct counts and distributes each field across tasks.
    """
    fields = [*NUMERIC_FIELDS, "passenger_count"]
    values = trips.select(
        expr("coalesce(year(pickup_datetime), 0) AS year"),
        posexplode(array(*fields)).alias("position", "value"),
    )
    value_counts = values.groupBy("year", "position", "value").agg(
        count("*").alias("times")
    )
    field = get(lit(fields), "position").alias("field")
    finite_value = expr("IF(abs(value) < DOUBLE('inf'), value, NULL)")
    return value_counts.groupBy("year", field).agg(
        expr("sum(times) AS row_count"),
        expr("sum(IF(value IS NULL, times, 0)) AS null_count"),
        expr(
            "sum(IF(isnan(value) OR abs(value) = DOUBLE('inf'), times, 0)) AS nonfinite_count"
        ),
        expr("sum(IF(value = 0, times, 0)) AS zero_count"),
        count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def find_repeated_keys(trips: DataFrame) -> DataFrame:
    """Find duplicate trip keys. One version means exact duplicates; more mean conflicting rows."""
    versions = trips.filter(conditions.has_key()).groupBy(*TRIP_COLUMNS).count()
    key_stats = versions.groupBy("trip_key").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    return key_stats.filter("row_count > 1")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid raw lines with their rejection reasons so they can be fixed upstream."""
    source = table_path(data_dir, "trip_lines")
    return quarantine_lines(spark, source, scratch_path(spark, "quarantine")).quarantine


def rejection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of raw lines rejected by each cleaning rule, per analysis."""
    return count_rejections(scan_trips_csv(spark, table_path(data_dir, "trip_lines")))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, non-finite, zero and distinct counts and the value range per field and year."""
    return profile_fields(read_trips(spark, data_dir))


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip keys, which inflate the rankings."""
    return find_repeated_keys(read_trips(spark, data_dir))


def _position_checks(coordinates: tuple[str, ...]) -> dict[str, Column]:
    return {
        "bad_coordinate": conditions.fits_grid(coordinates),
        "zero_coordinate": conditions.nonzero(coordinates),
    }


def _first_failed_check(checks: Mapping[str, Column], otherwise: str) -> Column:
    """Return the name of the first check that is false or null, or ``otherwise`` if all pass."""
    result = lit(otherwise)
    for check_name, condition in reversed(checks.items()):
        result = when(condition, result).otherwise(check_name)
    return result
