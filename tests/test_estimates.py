"""Tests that check sketches and samples against exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from hailgrid.plans import estimates
from hailgrid.sources.tables import read_trips
from tests.brute_force import exact, group_by_key
from tests.comparing import assert_same_rows
from tests.samples import trip, create_trips_df


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_routes_are_within_five_percent(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT year, coalesce(month, 0), count(*), count(DISTINCT route) FROM placed_history
           WHERE routed AND year IS NOT NULL GROUP BY year, ROLLUP (month) ORDER BY ALL""",
    )
    actual = sorted(estimates.approx_distinct_routes(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05, abs=2
    )


def test_finds_all_heavy_hitter_routes_with_exact_counts(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT route, count(*) AS trips, sum(count(*)) OVER () AS total FROM placed_history
           WHERE routed AND year = 2013 GROUP BY route QUALIFY trips > 0.002 * total""",
    )
    assert_same_rows(estimates.approx_heavy_routes(spark, data_dir), expected)


def test_quantile_rank_error_is_at_most_one_thousandth(spark, data_dir):
    periods = exact(
        data_dir,
        """SELECT year, coalesce(month, 0), list_sort(list(fare_amount)) FROM placed_history
           WHERE routed AND paid AND year IS NOT NULL GROUP BY year, ROLLUP (month) ORDER BY ALL""",
    )
    actual = sorted(estimates.approx_fare_quantiles(spark, data_dir).collect())
    for row, (year, month, fares) in zip(actual, periods, strict=True):
        assert row[:3] == (year, month, len(fares))
        for name, quantile in estimates.FARE_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.001) * len(fares)), 1)
            assert (
                row[name]
                in fares[min_rank - 1 : math.ceil((quantile + 0.001) * len(fares))]
            )


def test_lookups_never_undercount_and_rarely_overcount(spark, data_dir):
    exact_counts = Counter(exact(data_dir, "SELECT pickup_location FROM city_year"))
    lookup_keys = exact(
        data_dir, "SELECT DISTINCT pickup_location FROM placed_deliveries WHERE in_city"
    )
    actual = estimates.approx_location_lookups(spark, data_dir).collect()
    assert_same_rows([row[:1] for row in actual], lookup_keys)
    assert {row.total_trips for row in actual} == {exact_counts.total()}
    errors = [row.trip_estimate - exact_counts[row[:1]] for row in actual]
    assert min(errors) >= 0
    assert sum(error > 0.0001 * exact_counts.total() for error in errors) <= 0.01 * len(
        errors
    )


def test_stratified_sample_takes_one_percent_of_each_month(spark, data_dir):
    population = exact(
        data_dir, "SELECT * EXCLUDE (hour) FROM history WHERE year IS NOT NULL"
    )
    sample = estimates.sample_trips_by_month(spark, data_dir).collect()
    assert Counter(repr(row[:-1]) for row in sample) <= Counter(map(repr, population))
    weights = group_by_key(((row.year, row.month), row.weight) for row in sample)
    for month, size in Counter(row[-2:] for row in population).items():
        assert len(weights[month]) == math.ceil(size / 100)
        assert sum(weights[month]) == pytest.approx(size)

    evening_trips = sum(row[2].hour >= 18 for row in population)
    estimate = sum(row.weight for row in sample if row.pickup_datetime.hour >= 18)
    assert abs(estimate - evening_trips) <= 2.5 * math.hypot(
        *(row.weight for row in sample)
    )


def test_sample_depends_on_seed_but_not_row_order(spark, odd_dir, output):
    trips_df = read_trips(spark, odd_dir)
    shuffled_df = trips_df.repartition(5).sortWithinPartitions(desc("fare_amount"))
    sample_df = estimates.store_monthly_sample(
        trips_df, f"{output}/a", fraction=0.1, seed=3
    )
    assert_same_rows(
        estimates.store_monthly_sample(shuffled_df, f"{output}/b", 0.1, seed=3),
        sample_df,
    )
    other_seed_df = estimates.store_monthly_sample(
        trips_df, f"{output}/c", fraction=0.1, seed=4
    )
    assert (
        other_seed_df.count() == sample_df.count()
        and not other_seed_df.exceptAll(sample_df).isEmpty()
    )


def test_full_sample_returns_all_trips_with_a_pickup_time(spark, odd_dir, output):
    trips_df = read_trips(spark, odd_dir)
    sample_df = estimates.store_monthly_sample(trips_df, output, fraction=1)
    assert_same_rows(
        sample_df.select(*trips_df.columns), trips_df.dropna(subset="pickup_datetime")
    )


@pytest.mark.parametrize("fraction", [0, 1.5])
def test_rejects_out_of_range_fraction(spark, output, fraction):
    with pytest.raises(ValueError, match="fraction"):
        estimates.store_monthly_sample(
            create_trips_df(spark, [trip()]), output, fraction
        )
