"""Reader for raw trip CSV.

Fields are positional. Every comma is a delimiter, quotes are literal characters, and fields after
the eighth are ignored. No values are cast or rows dropped here, so no line can fail the read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hailgrid.operators.columns import compute_once
from hailgrid.schema import TRIP_COLUMNS
from hailgrid.sources.lines import read_lines


def split_trip_lines(lines: DataFrame) -> DataFrame:
    """Add the eight trip fields of each ``line`` as string columns, null if empty or missing.

    ``field_count`` excludes trailing empty fields and counts all extra fields as one.
    """
    trimmed = "IF(endswith(line, ','), trim(TRAILING ',' FROM line), line)"
    split_df = compute_once(
        lines, fields=expr(f"split({trimmed}, ',', {len(TRIP_COLUMNS) + 1})")
    )
    exprs = [
        f"nullif(get(fields, {i}), '') AS {name}" for i, name in enumerate(TRIP_COLUMNS)
    ]
    return split_df.selectExpr("*", *exprs, "size(fields) AS field_count").drop(
        "fields"
    )


def scan_trips_csv(spark: SparkSession, path: str, origin: bool = False) -> DataFrame:
    """Read trip CSV from a file, a folder or a table of lines, as string columns.

    With ``origin=True``, each row also includes its ``line_id`` and ``file_name``.
    """
    return split_trip_lines(read_lines(spark, path, origin))
