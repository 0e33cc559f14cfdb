"""Type casting and single-rule filters for raw trip data.

The filters are separate because analyses combine them differently: a trip with an invalid fare
still has a route, and one with an invalid pickup can still count as a nightlife dropoff.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hailgrid.functions import conditions
from hailgrid.functions.parsing import parse_double, parse_integer, parse_timestamp
from hailgrid.operators.columns import compute_once
from hailgrid.operators.features import with_time_parts
from hailgrid.rules import DEFAULT_RULES, Box, Rules
from hailgrid.schema import COORDINATE_COLUMNS, TIME_PARTS, TRIP_COLUMNS

NUMERIC_FIELDS = ("fare_amount", *COORDINATE_COLUMNS)


def drop_header_rows(raw: DataFrame) -> DataFrame:
    """Drop all header rows, including those repeated in concatenated files."""
    return raw.filter(~conditions.is_header())


def drop_short_rows(raw: DataFrame) -> DataFrame:
    """Drop blank and truncated rows."""
    return raw.filter(~conditions.is_short())


def extract_trip_records(raw: DataFrame) -> DataFrame:
    """Drop header and short rows and add time parts. Raw fields remain strings."""
    return with_time_parts(drop_short_rows(drop_header_rows(raw)))


def cast_trips(raw: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Cast raw fields. Unparseable values become null; a null required field drops the row."""
    casts = {name: parse_double(name) for name in NUMERIC_FIELDS}
    casts["pickup_datetime"] = parse_timestamp("pickup_datetime")
    casts["passenger_count"] = parse_integer("passenger_count", "INT")
    partially_cast = compute_once(raw, **{name: casts.pop(name) for name in required})
    return (
        partially_cast.dropna(subset=list(required))
        .withColumns(casts)
        .select(*raw.columns)
    )


def cast_numeric_fields(raw: DataFrame) -> DataFrame:
    """Cast the fare and coordinates once for reuse in later predicates. No rows are dropped."""
    return compute_once(raw, **{name: parse_double(name) for name in NUMERIC_FIELDS})


def parse_trips(raw: DataFrame) -> DataFrame:
    """Parse raw rows into the eight typed trip columns and time parts, keeping invalid trips."""
    return cast_trips(extract_trip_records(raw)).select(*TRIP_COLUMNS, *TIME_PARTS)


def filter_year(trips: DataFrame, year: int = DEFAULT_RULES.year) -> DataFrame:
    """Filter to one pickup year, using the ``year`` column for partition pruning if present."""
    if "year" in trips.columns:
        return trips.filter(col("year") == year)
    return trips.filter(conditions.picked_up_in(year))


def filter_nonzero_coords(
    trips: DataFrame, coordinates: Sequence[str] = COORDINATE_COLUMNS
) -> DataFrame:
    """Drop trips in which any of the given coordinates is zero or null."""
    return trips.filter(conditions.nonzero(coordinates))


def filter_bbox(
    trips: DataFrame,
    coordinates: Sequence[str] = COORDINATE_COLUMNS,
    bbox: Box = DEFAULT_RULES.box,
) -> DataFrame:
    """Keep trips whose given coordinates are within the bounding box, boundary included."""
    return trips.filter(conditions.in_box(coordinates, bbox))


def filter_fare_range(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep trips with a valid fare."""
    return trips.filter(conditions.valid_fare(rules))


def filter_hour_window(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep trips whose pickup ``hour`` lies in the night window."""
    return trips.filter(conditions.is_night(rules))
