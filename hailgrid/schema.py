"""Input table schemas and column names shared across operators."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Trip fields in CSV column order. Timestamps are timezone-naive UTC.
TRIP_SCHEMA = StructType(
    [
        StructField("trip_key", StringType()),
        StructField("fare_amount", DoubleType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("passenger_count", IntegerType()),
    ]
)

FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *TRIP_SCHEMA.fields,
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line", StringType()),
    ]
)

STORED_LINE_SCHEMA = StructType(
    [*LINE_SCHEMA.fields, StructField("layout", StringType())]
)

RUN_LINE_SCHEMA = StructType(
    [
        *STORED_LINE_SCHEMA.fields,
        StructField("source_id", LongType()),
        StructField("line_number", LongType()),
    ]
)

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
FEED_COLUMNS = tuple(FEED_SCHEMA.names)
TIME_PARTS = ("year", "month", "hour")

# Coordinates in degrees.
PICKUP = ("pickup_longitude", "pickup_latitude")
DROPOFF = ("dropoff_longitude", "dropoff_latitude")
COORDINATE_COLUMNS = PICKUP + DROPOFF

# Coordinates as integer grid indices.
ORIGIN = ("plon", "plat")
DESTINATION = ("dlon", "dlat")
ROUTE = ORIGIN + DESTINATION
CELL = ("lon", "lat")

ENDPOINTS = ("PICKUP", "DROPOFF")

MONTHS = range(1, 13)
# Sentinel month value for rows that cover a whole year.
WHOLE_YEAR = 0
