"""Readers for the Parquet tables in a data folder, each stored as ``<name>.parquet``.

=================  ==========================================================
``trips``          Typed trip history
``trip_feed``      Trips as delivered by a live feed
``trip_lines``     Raw trip CSV files, one row per line
``monthly_lines``  Monthly results stored by earlier runs, one row per line
``total_lines``    Yearly totals stored by earlier runs, one row per line
``old_run_lines``  Pre-migration monthly results, one row per line
``new_run_lines``  Post-migration monthly results for the same trips
=================  ==========================================================
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, hour

from hailgrid.schema import FEED_SCHEMA, TRIP_SCHEMA

TABLE_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}{TABLE_SUFFIX}"


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(TABLE_SUFFIX)


def scan_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of typed trips, including any partition columns.

    Tables loaded from CSV also store ``hour``, which can be set even without a full timestamp.
    """
    trips = spark.read.schema(f"{TRIP_SCHEMA.toDDL()}, hour INT").parquet(path)
    if "year" not in trips.columns:
        return trips.drop("hour")
    return trips.withColumn("hour", coalesce("hour", hour("pickup_datetime")))


def scan_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of feed deliveries."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip history from ``data_dir``."""
    return scan_trips(spark, table_path(data_dir, "trips"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed deliveries from ``data_dir``."""
    return scan_feed(spark, table_path(data_dir, "trip_feed"))
