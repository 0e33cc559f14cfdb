"""Helpers for building small test inputs and inspecting job output. All trips are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hailgrid.schema import (
    COORDINATE_COLUMNS,
    FEED_SCHEMA,
    LINE_SCHEMA,
    RUN_LINE_SCHEMA,
    STORED_LINE_SCHEMA,
    TRIP_SCHEMA,
)

SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trip_feed": FEED_SCHEMA,
    "trip_lines": LINE_SCHEMA,
    "monthly_lines": STORED_LINE_SCHEMA,
    "total_lines": STORED_LINE_SCHEMA,
    "old_run_lines": RUN_LINE_SCHEMA,
    "new_run_lines": RUN_LINE_SCHEMA,
}

STATION = (-73.987, 40.756)
HARBOUR = (-73.99, 40.745)
MARKET = (-73.949, 40.745)


def trip(
    key: str | None = "t",
    time: str | datetime | None = "2013-05-05 21:00",
    fare: float | None = 10.0,
    start: tuple = STATION,
    end: tuple = HARBOUR,
    passengers: int | None = 1,
) -> dict:
    """Build a trip record whose defaults pass the filters of all four analyses."""
    return {
        "trip_key": key,
        "fare_amount": fare,
        "pickup_datetime": (
            datetime.fromisoformat(time) if isinstance(time, str) else time
        ),
        **dict(zip(COORDINATE_COLUMNS, (*start, *end))),
        "passenger_count": passengers,
    }


def make_delivery(
    delivery_id: int, trip_row: dict, arrival_time: str | None = None
) -> dict:
    """Build a feed record for a trip, received ten minutes after pickup by default."""
    if arrival_time is None:
        received_at = trip_row["pickup_datetime"] + timedelta(minutes=10)
    else:
        received_at = datetime.fromisoformat(arrival_time)
    return {"delivery_id": delivery_id, "received_at": received_at, **trip_row}


def create_trips_df(spark: SparkSession, trips: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(trips, TRIP_SCHEMA), TRIP_SCHEMA)


def create_feed_df(spark: SparkSession, deliveries: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(deliveries, FEED_SCHEMA), FEED_SCHEMA)


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table in a data folder as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_data_files(folder: str | Path) -> list[Path]:
    """Recursively list the part files in a folder, sorted by path."""
    return sorted(Path(folder).rglob("part-*"))


def count_parquet_rows(files: Iterable[Path]) -> int:
    """Return the total row count of the given Parquet files."""
    return sum(pq.read_metadata(file).num_rows for file in files)


def read_output_lines(folder: str | Path) -> list[str]:
    """Read the lines of all text part files under a folder, in path order."""
    return [
        line
        for file in list_data_files(folder)
        for line in file.read_text("utf-8").splitlines()
    ]


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
