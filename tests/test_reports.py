"""Report tests on small synthetic datasets with hand-computed results, mostly boundary cases."""

from datetime import date, datetime, timedelta

import pytest

from hailgrid.plans import fares, hotspots, locations, rankings, routes, timing
from hailgrid.plans.analyses import POPULAR_LOCATIONS
from tests.comparing import assert_same_rows
from tests.samples import HARBOUR, MARKET, STATION, trip, create_trips_df

AT_STATION = "-73.9870,40.7560"
AT_HARBOUR = "-73.9900,40.7450"
AT_MARKET = "-73.9490,40.7450"
CORRIDOR = "-73.987,40.756,-73.990,40.745"
ROUTE = "-73.98700,40.75600,-73.99000,40.74500"
TO_MARKET = "-73.98700,40.75600,-73.94900,40.74500"
NOON = "2013-05-05 12:00"
# Just before midnight at month end, so that time windows cross hour, day and month boundaries.
START = datetime(2013, 5, 31, 23, 58)


@pytest.fixture
def report(spark):
    return lambda job, trips: job(create_trips_df(spark, trips))


def after(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def test_peak_hour_window_end_is_exclusive(report):
    trips = [trip(time=after(seconds)) for seconds in (0, 0, 3600, 7199.999999, 7200)]
    assert_same_rows(report(timing.find_peak_spans, trips), [(AT_STATION, 5, 2, START)])
    trips.append(trip(time=after(3600)))
    assert_same_rows(
        report(timing.find_peak_spans, trips), [(AT_STATION, 6, 3, after(3600))]
    )


def test_turnaround_must_be_positive_and_at_most_two_hours(report):
    arrival = trip(time=START, start=MARKET, end=STATION)
    pickups = [trip(time=after(seconds)) for seconds in (0, 600, 7200, 7200.000001)]
    expected = [(AT_STATION, 4, 2, 3900.0), (AT_MARKET, 1, 0, None)]
    assert_same_rows(report(timing.measure_turnarounds, [arrival, *pickups]), expected)


def test_pooling_includes_trips_five_minutes_apart_and_excludes_duplicates(report):
    trips = [trip(time=after(seconds)) for seconds in (0, 0, 300, 600.000001)]
    trips.append(trip(time=START, fare=11.0))
    assert_same_rows(report(timing.count_poolable_trips, trips), [(CORRIDOR, 4, 3, 3)])


def test_unusual_day_score_threshold_of_three_is_inclusive(report):
    mondays = [date(2013, 1, 7) + timedelta(weeks=week) for week in range(52)]
    trips = [trip(time=f"{day} 12:00") for day in mondays[1:] for _ in range(15)]
    trips += [trip(time="2013-01-07 12:00")] * 3
    trips += [trip(time="2013-05-05 23:59")] * 3 + [trip(time="2013-06-01 12:00")] * 2
    assert_same_rows(
        report(timing.find_unusual_days, trips),
        [
            ("-73.99,40.76", date(2013, 1, 7), 3, 15.0, -3.0, "drop"),
            ("-73.99,40.76", date(2013, 5, 5), 3, 0.0, 3.0, "surge"),
        ],
    )


def test_fare_at_four_times_median_is_not_an_outlier(report):
    trips = [trip(fare=fare) for fare in (2.49, 2.5, 10.0, 12.0, 40.0, 40.01)]
    small_sample = [trip(fare=fare, end=MARKET) for fare in (10.0, 10.0, 10.0, 900.0)]
    area_pair = "-73.99,40.76,-73.99,40.75"
    assert_same_rows(
        report(fares.flag_unusual_fares, trips + small_sample).drop(
            "trip_key", "pickup_datetime"
        ),
        [(area_pair, 2.49, 10.0, 6, "low"), (area_pair, 40.01, 10.0, 6, "high")],
    )


def test_median_is_interpolated_for_even_number_of_valid_fares(report):
    trips = [trip(fare=fare) for fare in (0.0, 1.0, 2.0, 5.0, 2000.0, 2000.01, None)]
    expected = [(ROUTE, 4, 2008.0, 502.0, 1.0, 3.5, 2000.0)]
    assert_same_rows(report(fares.summarise_route_fares, trips), expected)


def test_zero_distance_trip_has_null_fare_per_kilometre(report):
    km_per_degree = 111.19492664455873
    trips = [trip(end=STATION), trip(time=NOON, start=(-74.0, 40.0), end=(-74.0, 41.0))]
    assert_same_rows(
        report(fares.band_fares_by_distance, trips),
        [
            (2013, "night", 0, 1, 10.0, 0.0, None),
            (2013, "day", 111, 1, 10.0, km_per_degree, 10 / km_per_degree),
        ],
    )


def test_square_at_pickup_share_threshold_is_not_split(report):
    def compute_squares(corner_count: int):
        trips = [trip(start=(-75.0, 39.0))] * corner_count + [trip(start=(-72.0, 42.0))]
        return report(hotspots.split_into_squares, trips)

    corner = (-75_000_000, 39_000_000, 128)
    assert_same_rows(
        compute_squares(199), [(*corner, 199), (-72_902_848, 41_097_152, 2_097_152, 1)]
    )
    assert_same_rows(
        compute_squares(198), [(*corner, 198), (-72_000_064, 41_999_936, 128, 1)]
    )


def test_local_night_hours_account_for_daylight_saving(report):
    # Local times: 01:59 and 03:00 around the start of DST; 02:59 and 03:00 after it ends.
    dst_times = [
        "2013-03-10 06:59",
        "2013-03-10 07:00",
        "2013-11-03 07:59",
        "2013-11-03 08:00",
    ]
    new_years_eves = ["2013-01-01 02:00", "2014-01-01 02:00", "2014-01-01 04:59"]
    trips = [trip(time=t) for t in dst_times] + [
        trip(time=t, end=MARKET) for t in new_years_eves
    ]
    expected = [(1, AT_MARKET, 2, 1), (2, AT_HARBOUR, 2, 0)]
    assert_same_rows(report(rankings.rank_nightlife_by_local_clock, trips), expected)


def test_ties_are_broken_lexicographically(report):
    trips = [trip(start=(longitude, 40.5)) for longitude in (-74.5, -73.25, -73.5)]
    ranking_df = report(POPULAR_LOCATIONS.ranking, trips).filter("endpoint = 'PICKUP'")
    expected = [
        (1, "-73.2500,40.5000"),
        (2, "-73.5000,40.5000"),
        (3, "-74.5000,40.5000"),
    ]
    assert_same_rows(ranking_df.select("rank", "location"), expected)


def test_moving_routes_exclude_same_location_trips(report):
    trips = [trip(), trip(), trip(end=MARKET), trip(start=HARBOUR, end=STATION)]
    trips += [trip(end=(-73.98704, 40.75595))] * 5
    assert_same_rows(
        report(rankings.rank_moving_routes, trips),
        [
            (1, AT_STATION, AT_HARBOUR, 2, 0.5),
            (2, AT_STATION, AT_MARKET, 1, 0.25),
            (3, AT_HARBOUR, AT_STATION, 1, 0.25),
        ],
    )


def test_route_reappearing_after_skipped_year_is_neither_retained_nor_new(report):
    dropoffs = {
        2010: [HARBOUR, MARKET],
        2011: [HARBOUR, HARBOUR, HARBOUR, STATION],
        2013: [HARBOUR],
    }
    trips = [
        trip(time=f"{year}-05-05", end=end)
        for year in dropoffs
        for end in dropoffs[year]
    ]
    expected = [
        (2010, 2, 0, 2, 0, 0.0),
        (2011, 2, 1, 1, 1, 0.75),
        (2013, 1, 0, 0, 0, 0.0),
    ]
    assert_same_rows(report(routes.compare_years, trips), expected)


def test_running_total_increases_per_row_for_tied_routes(report):
    trips = [trip(), trip(end=MARKET), trip(end=STATION), trip(end=STATION)]
    assert_same_rows(
        report(routes.rank_all_routes, trips),
        [
            (1, "-73.98700,40.75600,-73.98700,40.75600", 2, 2, 0.5),
            (2, TO_MARKET, 1, 3, 0.75),
            (3, ROUTE, 1, 4, 1.0),
        ],
    )


def test_opposite_directions_are_aggregated_into_one_row(report):
    trips = [trip(), trip(end=STATION), *[trip(start=HARBOUR, end=STATION)] * 3]
    expected = [(AT_STATION, AT_HARBOUR, 1, 3, -0.5)]
    assert_same_rows(report(routes.balance_directions, trips), expected)


def test_night_period_ends_just_before_3am(report):
    trips = [
        trip(time="2013-05-05 02:59:59"),
        trip(time="2013-05-05 03:00", end=STATION),
    ]
    assert_same_rows(
        report(locations.measure_net_flow, trips),
        [
            ("night", AT_STATION, 1, 0, -1),
            ("night", AT_HARBOUR, 0, 1, 1),
            ("day", AT_STATION, 1, 1, 0),
        ],
    )


def test_night_share_lift_is_relative_to_citywide_share(report):
    trips = [
        trip(),
        trip(time=NOON),
        trip(time=NOON, end=MARKET),
        trip(time=NOON, end=MARKET),
    ]
    expected = [("-73.990,40.745", 2, 1, 0.5, 2.0), ("-73.949,40.745", 2, 0, 0.0, 0.0)]
    assert_same_rows(report(locations.compare_night_shares, trips), expected)
    assert report(locations.compare_night_shares, trips[1:2]).first().lift is None


def test_month_without_visits_breaks_streak(report):
    trips = [trip(time=f"2013-{month:02d}-05") for month in (1, 2, 4, 5, 6, 12)]
    expected = [("PICKUP", AT_STATION, 6, 3, 1, 6), ("DROPOFF", AT_HARBOUR, 6, 3, 1, 6)]
    assert_same_rows(report(locations.find_persistent_hotspots, trips), expected)


def test_tied_cells_share_monthly_rank(report):
    pickups = [MARKET, MARKET, HARBOUR, HARBOUR, STATION]
    trend_df = report(
        locations.trace_monthly_trend,
        [trip(time="2013-02-05", start=p) for p in pickups],
    )
    assert_same_rows(
        trend_df.filter("cell = '-73.987,40.756' AND month <= 3").drop("cell"),
        [(1, 0, None, 0, None), (2, 1, 1, 1, 3), (3, 0, -1, 1, None)],
    )


def test_same_place_trips_allow_small_coordinate_differences(report):
    trips = [
        trip(),
        trip(),
        trip(end=STATION, fare=0.0),
        trip(end=(-73.98701, 40.756), fare=4.0),
    ]
    expected = [(AT_STATION, 4, 2, 1, 0.5, 4.0)]
    assert_same_rows(report(locations.count_same_place_trips, trips), expected)


def test_adjacent_locations_produce_one_smoothed_peak(report):
    longitudes = [-73.9001, -73.9001, -73.9002, -73.9003, -73.9003, -73.9005, -73.9006]
    peaks_df = report(
        hotspots.rank_smoothed_peaks, [trip(start=(lon, 40.5)) for lon in longitudes]
    )
    assert_same_rows(
        peaks_df.filter("endpoint = 'PICKUP'").drop("endpoint"),
        [(1, "-73.9002,40.5000", 1, 5), (2, "-73.9005,40.5000", 1, 2)],
    )
