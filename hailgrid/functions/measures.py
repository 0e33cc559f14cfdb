"""Derived trip columns and common aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from hailgrid.functions.conditions import is_night, valid_fare
from hailgrid.rules import Rules

EARTH_RADIUS_KM = 6371
MICROS_PER_SECOND = 1_000_000


def trip_count() -> Column:
    """Count the rows in a group, aliased as ``trip_count``."""
    return expr("count(*) AS trip_count")


def valid_fare_or_null(rules: Rules) -> Column:
    """Return the fare if it is valid, otherwise null so that aggregates skip it."""
    return when(valid_fare(rules), col("fare_amount"))


def day_or_night(rules: Rules) -> Column:
    """Return ``night`` if the pickup hour is in the night window, otherwise ``day``."""
    return when(is_night(rules), "night").otherwise("day")


def trip_km() -> Column:
    """Compute the haversine distance in km between the unrounded pickup and dropoff positions."""
    haversine = """
        pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)
    """
    return expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))")


def seconds_between(start: str, end: str) -> Column:
    """Return exact decimal seconds between two TIMESTAMP_NTZ values, in any session time zone."""
    return expr(f"CAST({end} - {start} AS DECIMAL(20, 6))")


def epoch_micros(time: str) -> Column:
    """Convert a TIMESTAMP_NTZ value to microseconds since the Unix epoch."""
    return (
        seconds_between("TIMESTAMP_NTZ '1970-01-01'", time) * MICROS_PER_SECOND
    ).cast("bigint")
