"""Order-insensitive assertions for comparing results with each other and with DuckDB."""

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.samples import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the tables in a data directory.

    Tables are copied in because Parquet statistics omit NaN, making filter pushdown incorrect.
    """
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.from_arrow(pq.read_table(path)).create(name)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, with float tolerance and NaN equal to NaN."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_equal, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query result."""
    expected = connection.sql(sql)
    types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert actual.dtypes == list(zip(expected.columns, types))
    assert_same_rows(actual, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)


def _values_equal(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second
