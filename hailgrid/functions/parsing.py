"""Strict parsers for string fields. Malformed values become null and never fail a task."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from hailgrid.schema import MONTHS

# Accepted input formats. In Java regexes, \d and \s match ASCII only.
DECIMAL_PATTERN = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
INTEGER_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC\z"


def parse_double(text: str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding whitespace.

    Spark's cast alone also accepts ``NaN``, ``1d``, ``0x1p3`` and surrounding control characters.
    The regex costs more than splitting the whole line, so a fast path skips it when those cases
    are ruled out: the value ends in a digit, starts with a visible character and has no x or X.
    """
    fast_path = (
        f"ascii(substring({text}, -1)) BETWEEN ascii('0') AND ascii('9') AND {text} >= '!'"
        f" AND NOT contains({text}, 'x') AND NOT contains({text}, 'X')"
    )
    parsed = f"try_cast(IF({fast_path} OR {text} RLIKE r'{DECIMAL_PATTERN}', {text}, NULL) AS DOUBLE)"
    return expr(f"nullif(nullif({parsed}, DOUBLE('inf')), DOUBLE('-inf'))")


def parse_integer(text: str, data_type: str = "BIGINT") -> Column:
    """Parse an integer that fits ``data_type``, with optional sign and surrounding whitespace."""
    validated = f"IF({text} RLIKE r'{INTEGER_PATTERN}', {text}, NULL)"
    return expr(f"try_cast({validated} AS {data_type})")


def parse_timestamp(text: str) -> Column:
    """Parse a valid timestamp in the exact format ``YYYY-MM-DD HH:MM:SS UTC``."""
    validated = (
        f"IF({text} RLIKE r'{TIMESTAMP_PATTERN}', substring({text}, 1, 19), NULL)"
    )
    return expr(f"try_cast({validated} AS TIMESTAMP_NTZ)")


def parse_two_digits(text: str, allowed: range) -> Column:
    """Parse exactly two digits as an integer in the ``allowed`` range."""
    allowed_literals = ", ".join(f"'{value:02d}'" for value in allowed)
    return expr(f"CAST(IF({text} IN ({allowed_literals}), {text}, NULL) AS INT)")


def parse_month(text: str) -> Column:
    """Parse a zero-padded month from ``01`` to ``12``."""
    return parse_two_digits(text, MONTHS)


def slice_time_parts(text: str) -> dict[str, Column]:
    """Parse year, month and hour independently from fixed positions in a timestamp string."""
    return {
        "year": expr(
            rf"CAST(IF({text} RLIKE r'^\d{{4}}', left({text}, 4), NULL) AS INT)"
        ),
        "month": parse_month(f"substring({text}, 6, 2)"),
        "hour": parse_two_digits(f"substring({text}, 12, 2)", range(24)),
    }
