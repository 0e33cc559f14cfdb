"""Filter predicates for trips. Null inputs make a predicate null, so filters drop those rows."""

from collections.abc import Sequence
from datetime import date
from itertools import cycle

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from hailgrid.functions.literals import double
from hailgrid.rules import COORDINATE_LIMIT, Box, Rules
from hailgrid.schema import COORDINATE_COLUMNS

# A CSV line needs the fields up to the dropoff latitude; the passenger count is optional.
REQUIRED_FIELDS = 7


def is_header() -> Column:
    """Check whether a raw line's first field is ``key`` (case-insensitive). Never null."""
    return expr("octet_length(trip_key) <=> 3 AND trip_key RLIKE '(?i)key'")


def is_short() -> Column:
    """Check whether a raw line has too few fields to include the dropoff latitude."""
    return expr(f"field_count < {REQUIRED_FIELDS}")


def has_key() -> Column:
    """Check whether the trip key is neither null nor empty. Never null."""
    return expr("trip_key IS NOT NULL AND trip_key != ''")


def picked_up_before(cutoff_date: date) -> Column:
    """Check whether the pickup is before the start of ``cutoff_date``."""
    return expr(f"pickup_datetime < TIMESTAMP_NTZ '{cutoff_date.isoformat()}'")


def picked_up_in(year: int) -> Column:
    """Check whether the pickup is in ``year``, using a range to allow predicate pushdown."""
    return ~picked_up_before(date(year, 1, 1)) & picked_up_before(date(year + 1, 1, 1))


def nonzero(coordinates: Sequence[str]) -> Column:
    """Check whether all coordinates are nonzero. Meters record a missing position as zero."""
    return expr(" AND ".join(f"{name} != 0" for name in coordinates))


def fits_grid(coordinates: Sequence[str]) -> Column:
    """Check whether all coordinates are in grid range. Spark orders NaN above any limit."""
    limit = double(COORDINATE_LIMIT)
    return expr(" AND ".join(f"abs({name}) < {limit}" for name in coordinates))


def has_route() -> Column:
    """Check whether pickup and dropoff coordinates are usable, ignoring the city bounding box."""
    return nonzero(COORDINATE_COLUMNS) & fits_grid(COORDINATE_COLUMNS)


def in_box(coordinates: Sequence[str], box: Box) -> Column:
    """Check whether unrounded longitude/latitude pairs are in the bounding box (inclusive)."""
    bounds = cycle([(box.west, box.east), (box.south, box.north)])
    return expr(
        " AND ".join(
            f"{name} >= {double(low)} AND {name} <= {double(high)}"
            for name, (low, high) in zip(coordinates, bounds)
        )
    )


def in_city(coordinates: Sequence[str], rules: Rules) -> Column:
    """Check whether coordinates are nonzero and within the city bounding box."""
    box = rules.box
    in_bounds = in_box(coordinates, box)
    includes_zero = box.west <= 0 <= box.east or box.south <= 0 <= box.north
    return in_bounds & nonzero(coordinates) if includes_zero else in_bounds


def valid_fare(rules: Rules) -> Column:
    """Check whether the fare is in the range ``(min_fare, max_fare]``."""
    min_fare = double(rules.min_fare)
    max_fare = double(rules.max_fare)
    return expr(f"fare_amount > {min_fare} AND fare_amount <= {max_fare}")


def is_night(rules: Rules, hour: str = "hour") -> Column:
    """Check whether an hour is in the night window, which may span midnight."""
    operator = "OR" if rules.night_start > rules.night_end else "AND"
    return expr(
        f"{hour} >= {rules.night_start:d} {operator} {hour} <= {rules.night_end:d}"
    )


def same_place() -> Column:
    """Check whether the snapped pickup and dropoff are in the same grid cell."""
    return expr("plon = dlon AND plat = dlat")


def holds(condition: Column) -> Column:
    """Coalesce null to false so that a predicate can be safely negated or stored."""
    return coalesce(condition, lit(False))
