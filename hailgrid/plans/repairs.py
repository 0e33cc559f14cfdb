"""Recover trips dropped by the bounding box filter by repairing common coordinate errors."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, when

from hailgrid.functions.conditions import holds, in_box
from hailgrid.operators.columns import compute_once
from hailgrid.rules import DEFAULT_RULES, Box, Rules
from hailgrid.schema import COORDINATE_COLUMNS, DROPOFF, PICKUP, TRIP_COLUMNS
from hailgrid.sinks.tables import invalidate_outputs, write_table
from hailgrid.sources.tables import read_trips
from hailgrid.workspace import scratch_path

log = logging.getLogger(__name__)

REPAIR_TYPES = ("swapped", "sign", "decimal")

_ENDPOINT_COLUMNS = {"pickup": PICKUP, "dropoff": DROPOFF}


class RepairResult(NamedTuple):
    """Repaired trips, and how many had both endpoints in the bounding box before and after."""

    trips: DataFrame
    inside_before: int
    inside_after: int


def repair_positions(
    trips: DataFrame, output: str, rules: Rules = DEFAULT_RULES
) -> RepairResult:
    """Repair swapped coordinates, wrong signs and misplaced decimal points, and write the trips.

    Each endpoint is checked independently and gets a status: ``missing``, ``ok``, the first repair
    type that moves it into the bounding box, or ``outside``. Repair types are never combined and
    missing positions are never imputed, so the repair is idempotent. Writes two tables under
    ``output``: ``trips``, and ``originals`` with the original values of every changed row.
    """
    invalidate_outputs(trips.sparkSession, f"{output}/trips", f"{output}/originals")
    classified = compute_once(
        trips.select(*TRIP_COLUMNS),
        **{
            endpoint: _repair_position(_ENDPOINT_COLUMNS[endpoint], rules.box)
            for endpoint in _ENDPOINT_COLUMNS
        },
    )
    status_cols = [
        col(f"{endpoint}.status").alias(f"{endpoint}_status")
        for endpoint in _ENDPOINT_COLUMNS
    ]
    is_repaired = col("pickup.status").isin(*REPAIR_TYPES) | col("dropoff.status").isin(
        *REPAIR_TYPES
    )
    write_table(
        classified.filter(is_repaired).select(*TRIP_COLUMNS, *status_cols),
        f"{output}/originals",
    )
    repaired_coords = {name: col(name.replace("_", ".")) for name in COORDINATE_COLUMNS}
    repaired = classified.withColumns(repaired_coords).select(
        *TRIP_COLUMNS, *status_cols
    )
    repaired = write_table(repaired, f"{output}/trips")
    inside_before, inside_after = repaired.select(
        _count_both_endpoints_with_status("ok"),
        _count_both_endpoints_with_status("ok", *REPAIR_TYPES),
    ).first()
    log.info(
        "%d trips had both ends in the box, and now %d have",
        inside_before,
        inside_after,
    )
    return RepairResult(repaired, inside_before, inside_after)


def repair_trip_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with coordinate errors repaired and a status for each endpoint."""
    return repair_positions(
        read_trips(spark, data_dir), scratch_path(spark, "mended-trips")
    ).trips


def _repair_position(position_cols: Sequence[str], box: Box) -> Column:
    """Return a struct of an endpoint's ``status`` and resulting ``longitude`` and ``latitude``."""

    def build_struct(status: str, longitude: str, latitude: str) -> Column:
        return expr(
            f"('{status}' AS status, {longitude} AS longitude, {latitude} AS latitude)"
        )

    lon, lat = position_cols
    candidates = [("ok", lon, lat), ("swapped", lat, lon)]
    for status, template in (("sign", "(-{})"), ("decimal", "({} / 10)")):
        new_lon = template.format(lon)
        new_lat = template.format(lat)
        candidates += [
            (status, new_lon, lat),
            (status, lon, new_lat),
            (status, new_lon, new_lat),
        ]
    has_coords = " AND ".join(
        f"{name} != 0 AND abs({name}) < DOUBLE('inf')" for name in position_cols
    )
    repair_expr = when(~holds(expr(has_coords)), build_struct("missing", lon, lat))
    for status, *coords in candidates:
        repair_expr = repair_expr.when(
            in_box(coords, box), build_struct(status, *coords)
        )
    return repair_expr.otherwise(build_struct("outside", lon, lat))


def _count_both_endpoints_with_status(*statuses: str) -> Column:
    pickup_matches, dropoff_matches = (
        col(f"{endpoint}_status").isin(*statuses) for endpoint in _ENDPOINT_COLUMNS
    )
    return count_if(pickup_matches & dropoff_matches)
