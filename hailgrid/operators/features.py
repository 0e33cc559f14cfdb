"""Derived time and grid columns for trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType

from hailgrid.functions.conditions import fits_grid
from hailgrid.functions.grid import snap, snap_degrees, snap_scaled
from hailgrid.functions.parsing import slice_time_parts
from hailgrid.operators.columns import explode_rows
from hailgrid.rules import DEFAULT_RULES, MAX_DECIMALS
from hailgrid.schema import (
    COORDINATE_COLUMNS,
    CELL,
    DROPOFF,
    ENDPOINTS,
    PICKUP,
    ROUTE,
    TIME_PARTS,
)

POSITION = ("longitude", "latitude")


def with_time_parts(trips: DataFrame) -> DataFrame:
    """Add any missing pickup ``year``, ``month`` and ``hour`` columns.

    No time zone conversion is applied. Strings are sliced by position rather than parsed, so
    ``2013-05`` still yields a year and a month.
    """
    schema = trips.schema
    if isinstance(schema["pickup_datetime"].dataType, StringType):
        parts = slice_time_parts("pickup_datetime")
    else:
        parts = {part: expr(f"{part}(pickup_datetime)") for part in TIME_PARTS}
    return trips.withColumns(
        {name: parts[name] for name in parts if name not in schema.names}
    )


def with_route(
    trips: DataFrame, decimals: int = DEFAULT_RULES.route_decimals
) -> DataFrame:
    """Add the directed route as grid indices ``plon, plat, dlon, dlat``.

    Trips with a coordinate that is null, NaN or too large for the grid are dropped.
    """
    grid_cols = (
        snap(coord, decimals).alias(name)
        for coord, name in zip(COORDINATE_COLUMNS, ROUTE)
    )
    return trips.filter(fits_grid(COORDINATE_COLUMNS)).select("*", *grid_cols)


def with_location(
    trips: DataFrame,
    position: Sequence[str],
    decimals: int = DEFAULT_RULES.location_decimals,
) -> DataFrame:
    """Add one position as grid indices ``lon, lat``, dropping trips where it cannot be snapped."""
    grid_cols = (
        snap(coord, decimals).alias(name) for coord, name in zip(position, CELL)
    )
    return trips.filter(fits_grid(position)).select("*", *grid_cols)


def with_city_route(trips: DataFrame, decimals: int) -> DataFrame:
    """A cheaper :func:`with_route` for trips whose endpoints are known to lie in the city."""
    grid_cols = (
        snap_degrees(coord, decimals).alias(name)
        for coord, name in zip(COORDINATE_COLUMNS, ROUTE)
    )
    return trips.select("*", *grid_cols)


def with_city_cell(
    trips: DataFrame, position: Sequence[str], decimals: int
) -> DataFrame:
    """A cheaper :func:`with_location` for a position that is known to lie in the city."""
    grid_cols = (
        snap_degrees(coord, decimals).alias(name) for coord, name in zip(position, CELL)
    )
    return trips.select("*", *grid_cols)


def explode_precisions(
    trips: DataFrame,
    coordinates: Sequence[str],
    output_cols: Sequence[str],
    precisions: Sequence[int],
) -> DataFrame:
    """Emit each row once per precision, adding ``decimals`` and the coordinates snapped to it.

    Every precision is computed from the original coordinates. Coarsening a finer cell would cause
    double rounding: 40.756046 would become 40.75605 and then 40.7561.
    """
    if not all(0 <= n <= MAX_DECIMALS for n in precisions):
        raise ValueError(f"decimals must be from 0 to {MAX_DECIMALS}")
    precision_rows = (
        [lit(n).alias("decimals"), lit(10**n).alias("scale")] for n in set(precisions)
    )
    grid_cols = {
        name: snap_scaled(coord, "scale")
        for name, coord in zip(output_cols, coordinates)
    }
    return (
        trips.select("*", explode_rows(*precision_rows))
        .withColumns(grid_cols)
        .drop("scale")
    )


def unpivot_endpoints(trips: DataFrame) -> DataFrame:
    """Unpivot each trip into a pickup and a dropoff row, with ``endpoint, longitude, latitude``."""
    endpoint_rows = (
        [expr(f"'{endpoint}' AS endpoint")]
        + [expr(f"{column} AS {name}") for column, name in zip(coordinates, POSITION)]
        for endpoint, coordinates in zip(ENDPOINTS, (PICKUP, DROPOFF))
    )
    return trips.select("*", explode_rows(*endpoint_rows)).drop(*COORDINATE_COLUMNS)


def endpoint_visits(trips: DataFrame, decimals: int) -> DataFrame:
    """Unpivot each city trip into its pickup and dropoff grid cells, as ``endpoint, lon, lat``."""
    return with_city_cell(unpivot_endpoints(trips), POSITION, decimals).drop(*POSITION)
