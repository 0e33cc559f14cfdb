"""Tests for grid snapping, text field parsing and trip measures."""

import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column

from hailgrid.functions import grid, measures, parsing
from hailgrid.rules import COORDINATE_LIMIT, Box, Rules
from hailgrid.workspace import create_small_dataframe
from tests.samples import trip, create_trips_df


def evaluate(spark, expression: Column, values: list, value_type: str) -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {value_type}"
    )
    return [result for (result,) in df.select(expression).collect()]


def to_fixed_point(value: float, decimals: int) -> int:
    return int(Decimal(repr(value)).scaleb(decimals).to_integral_value(ROUND_HALF_UP))


@pytest.mark.parametrize("decimals", range(7))
def test_snapping_is_exact_for_ties_and_adjacent_doubles(spark, decimals):
    ties = [
        float((origin * 10**decimals + step + Decimal("0.5")).scaleb(-decimals))
        for origin in (-74, 0, 40, 99_999_000)
        for step in range(-300, 300)
    ]
    values = ties + [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (-math.inf, math.inf)
    ]
    expected = [to_fixed_point(value, decimals) for value in values]
    assert evaluate(spark, grid.snap("value", decimals), values, "DOUBLE") == expected
    assert (
        evaluate(spark, grid.snap_degrees("value", decimals), values, "DOUBLE")
        == expected
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(-COORDINATE_LIMIT, COORDINATE_LIMIT), min_size=50, max_size=200)
)
def test_snapping_rounds_shortest_decimal_representation(spark, values):
    expected = [to_fixed_point(value, 5) for value in values]
    assert evaluate(spark, grid.snap("value", 5), values, "DOUBLE") == expected


def test_grid_text_has_fixed_decimals_and_an_unsigned_zero(spark):
    texts = evaluate(
        spark, grid.grid_text(["value"], 5), [-7398700, -1, 0, 10**18 - 1], "BIGINT"
    )
    assert texts == ["-73.98700", "-0.00001", "0.00000", "9999999999999.99999"]


def test_cell_ids_round_trip_in_every_quadrant(spark):
    cells_df = create_small_dataframe(
        spark, [(-1800, 900), (1800, -900), (-1, -1), (0, 0)], "lon LONG, lat LONG"
    )
    cell_ids_df = cells_df.select(grid.cell_id("lon", "lat").alias("node"))
    texts = [
        text for (text,) in cell_ids_df.select(grid.cell_id_text("node", 1)).collect()
    ]
    assert texts == ["-180.0,90.0", "180.0,-90.0", "-0.1,-0.1", "0.0,0.0"]


def test_parse_double_accepts_only_finite_decimal_numbers(spark):
    valid_cases = {
        "7": 7.0,
        "+4.": 4.0,
        "-.5": -0.5,
        " 1.50\t": 1.5,
        "1E+2": 100.0,
        "1e-999": 0.0,
    }
    invalid_texts = [
        "",
        ".",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "\x011",
        "１",
        "1 2",
        "$7",
    ]
    results = evaluate(
        spark, parsing.parse_double("value"), [*valid_cases, *invalid_texts], "STRING"
    )
    assert results == [*valid_cases.values()] + [None] * len(invalid_texts)


def test_parse_integer_returns_null_for_non_integers_and_overflow(spark):
    texts = ["+3", " -4 ", "007", "2147483647", "2147483648", "1.0", "1e1", ""]
    results = evaluate(spark, parsing.parse_integer("value", "INT"), texts, "STRING")
    assert results == [3, -4, 7, 2147483647, None, None, None, None]


def test_parse_timestamp_returns_null_for_incomplete_or_invalid_input(spark):
    dst_gap_timestamp = "2013-03-10 02:30:00 UTC"
    invalid_texts = [
        "2013-02-29 10:00:00 UTC",
        "2013-02-01 24:00:00 UTC",
        "2013-02-01 10:00:00",
    ]
    texts = [dst_gap_timestamp, *invalid_texts]
    results = evaluate(spark, parsing.parse_timestamp("value"), texts, "STRING")
    assert results == [datetime(2013, 3, 10, 2, 30), None, None, None]


def test_time_parts_are_parsed_independently(spark):
    texts = [
        "2013-05",
        "2013-13-01 07",
        "20x3-02-31T23",
        "2013-05-05 2",
        "2013-05-05 24",
    ]
    parts = parsing.slice_time_parts("value").values()
    assert list(zip(*(evaluate(spark, part, texts, "STRING") for part in parts))) == [
        (2013, 5, None),
        (2013, None, 7),
        (None, 2, 23),
        (2013, 5, None),
        (2013, 5, None),
    ]


def test_trip_km_is_great_circle_distance(spark):
    dropoffs = [(-74.0, 40.0), (-74.0, 41.0), (106.0, -40.0)]
    trips_df = create_trips_df(
        spark, [trip(start=(-74.0, 40.0), end=dropoff) for dropoff in dropoffs]
    )
    distances = [km for (km,) in trips_df.select(measures.trip_km()).collect()]
    assert distances == pytest.approx([0, 6371 * math.pi / 180, 6371 * math.pi])


@pytest.mark.parametrize(
    "setting", [{"year": 0}, {"max_fare": 0}, {"night_end": 24}, {"route_decimals": 6}]
)
def test_rejects_invalid_rules(setting):
    with pytest.raises(ValueError):
        Rules(**setting)


@pytest.mark.parametrize("decimals", [-1, 7])
def test_rejects_precision_outside_exact_range(decimals):
    with pytest.raises(ValueError, match="decimals"):
        grid.snap_degrees("value", decimals)


def test_rejects_inverted_bounding_box():
    with pytest.raises(ValueError):
        Box(west=-72, east=-75)
