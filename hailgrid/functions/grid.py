"""Expressions for snapping coordinates to the grid and formatting grid cells.

Positions are stored as integer grid steps (-73.9870 is -739870 at four decimals). Steps are cheap
to hash and shuffle, and adjacent cells differ by one. Jobs group by steps and format afterwards.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, when

# Within these limits a rounding tie has at most 15 significant digits, so it is the shortest
# decimal representation of its nearest double.
_EXACT_TIE_LIMIT = "1e8"
_EXACT_DECIMALS = 6

_ID_BITS = 32
_ID_LATITUDE_OFFSET = 1 << (_ID_BITS - 1)


def snap_degrees(value: str, decimals: int) -> Column:
    """Snap a longitude or latitude to grid steps, rounding its decimal value half away from zero.

    Floating-point scaling and rounding gets ties such as -73.987005 wrong, and a decimal cast goes
    through a string. Comparing the value with the double nearest to the tie gives the decimal
    result using only arithmetic, five times faster.

    Values outside the grid range must be filtered out or masked. Null maps to 0, because joins on
    nullable keys make Catalyst duplicate the whole expression in a null filter.
    """
    return expr(f"nvl({_nearest_step(value, _scale(decimals))}, 0)")


def snap(value: str, decimals: int) -> Column:
    """Snap like :func:`snap_degrees`, accepting any magnitude within the grid range."""
    return snap_scaled(value, _scale(decimals))


def snap_scaled(value: str, scale: str) -> Column:
    """Snap like :func:`snap`, taking steps per unit (a power of ten) from a column or literal."""
    arithmetic_sql = _nearest_step(value, scale)
    cast_sql = (
        f"try_cast(round(try_cast({value} AS DECIMAL(24, 10)) * {scale}) AS BIGINT)"
    )
    return expr(
        f"nvl(IF(abs({value}) < {_EXACT_TIE_LIMIT}, {arithmetic_sql}, {cast_sql}), 0)"
    )


def grid_text(steps: Sequence[str], decimals: int) -> Column:
    """Format grid steps as comma-separated degrees with exactly ``decimals`` decimal places."""
    step_size = f"{Decimal(1).scaleb(-decimals):f}BD"
    degrees = [
        f"CAST(CAST({col} AS DECIMAL(19, 0)) * {step_size} AS STRING)" for col in steps
    ]
    return expr(" || ',' || ".join(degrees))


def mixed_grid_text(steps: Sequence[str], precisions: Sequence[int]) -> Column:
    """Format grid steps using each row's ``decimals`` column, which must be in ``precisions``."""
    return coalesce(
        *(when(F.col("decimals") == n, grid_text(steps, n)) for n in precisions)
    )


def cell_id(lon: str, lat: str) -> Column:
    """Pack the grid steps of a valid longitude and latitude into one integer graph node ID."""
    return expr(f"shiftleft({lon}, {_ID_BITS}) + {lat} + {_ID_LATITUDE_OFFSET}")


def cell_id_steps(node_id: str) -> tuple[str, str]:
    """Return SQL expressions that unpack a :func:`cell_id` into longitude and latitude steps."""
    return (
        f"shiftright({node_id}, {_ID_BITS})",
        f"(pmod({node_id}, {1 << _ID_BITS}) - {_ID_LATITUDE_OFFSET})",
    )


def cell_id_text(node_id: str, decimals: int) -> Column:
    """Format a :func:`cell_id` as comma-separated degrees."""
    return grid_text(cell_id_steps(node_id), decimals)


def _scale(decimals: int) -> str:
    if not 0 <= decimals <= _EXACT_DECIMALS:
        raise ValueError(f"decimals must be from 0 to {_EXACT_DECIMALS}")
    return str(10**decimals)


def _nearest_step(value: str, scale: str) -> str:
    lower_step = f"floor({value} * {scale})"
    midpoint_cmp = f"signum({value} - ({lower_step} + 0.5D) / {scale})"
    return f"{lower_step} + IF(2 * {midpoint_cmp} > -signum({value}), 1, 0)"
