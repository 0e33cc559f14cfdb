"""Helpers for formatting Python values as Spark SQL literals."""


def double(value: float) -> str:
    """Format a number as a SQL DOUBLE. Spark would parse a bare ``0.1`` as a DECIMAL."""
    return f"DOUBLE('{float(value)!r}')"
