"""Models and clustering: quality against simple baselines, and data leakage checks."""

import statistics
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from hailgrid.models import anomalies, clusters, destinations, forecast, quotes
from hailgrid.plans import network
from hailgrid.schema import TRIP_COLUMNS
from hailgrid.sources.tables import read_trips
from tests.brute_force import connected_components, exact, group_by_key
from tests.comparing import assert_same_rows
from tests.samples import HARBOUR, MARKET, STATION, trip, create_trips_df


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def overwrite_columns_from_day(
    trips: DataFrame, start_date: str, **values: float
) -> DataFrame:
    """Overwrite the given columns for trips picked up on or after ``start_date``."""
    on_or_after = col("pickup_datetime") >= lit(start_date).cast("timestamp_ntz")
    overrides = {
        name: when(on_or_after, value).otherwise(col(name))
        for name, value in values.items()
    }
    return trips.withColumns(overrides)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def test_fare_prediction_error_is_at_most_a_third_of_baseline(
    spark, medium_dir, output
):
    paid_sql = (
        f"SELECT {', '.join(TRIP_COLUMNS)} FROM placed_history WHERE paid AND in_city"
    )
    median_fare = statistics.median(
        row[1] for row in exact(medium_dir, f"{paid_sql} AND year < 2014")
    )
    evaluation = quotes.predict_fares(read_trips(spark, medium_dir), output)
    rows = evaluation.predictions.collect()
    assert_same_rows(
        [row[:-1] for row in rows], exact(medium_dir, f"{paid_sql} AND year >= 2014")
    )

    model_error = statistics.median(
        abs(row.predicted_fare - row.fare_amount) for row in rows
    )
    baseline_error = statistics.median(
        abs(median_fare - row.fare_amount) for row in rows
    )
    assert model_error <= baseline_error / 3
    assert (evaluation.model, evaluation.baseline) == pytest.approx(
        (model_error, baseline_error), rel=0.05
    )


def test_fare_predictions_are_in_range_and_ignore_holdout_labels(
    spark, odd_dir, output
):
    holdout = [
        trip(None, "2014-01-01", end=end, passengers=None)
        for end in (STATION, (-72.0, 42.0))
    ]
    trips = read_trips(spark, odd_dir).union(create_trips_df(spark, holdout))
    low_fare_eval = quotes.predict_fares(
        overwrite_columns_from_day(trips, "2014-01-01", fare_amount=1), f"{output}/a"
    )
    high_fare_eval = quotes.predict_fares(
        overwrite_columns_from_day(trips, "2014-01-01", fare_amount=999), f"{output}/b"
    )
    assert_same_rows(
        low_fare_eval.predictions.drop("fare_amount"),
        high_fare_eval.predictions.drop("fare_amount"),
    )
    assert all(
        0 < row.predicted_fare <= 2000 for row in low_fare_eval.predictions.collect()
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], []), ([trip(fare=12.0)], [(12.0,)])]
)
def test_fare_prediction_with_empty_or_single_row_training_set(
    spark, output, training, expected
):
    trips = create_trips_df(spark, [*training, trip(time="2014-05-05 21:00")])
    predictions = quotes.predict_fares(trips, output).predictions
    assert_same_rows(predictions.select("predicted_fare"), expected)


def test_forecast_beats_constant_rate_baseline(spark, medium_dir):
    expected = exact(
        medium_dir,
        """SELECT array_to_string(at2[1:2], ','), h, count(*) FILTER (month = 12 AND hour = h),
                  count(*) FILTER (month < 12) * 31 / 334 / 24 AS baseline
           FROM city_year, range(24) AS hours(h) GROUP BY ALL HAVING baseline > 0""",
    )
    evaluation = forecast.forecast_december(read_trips(spark, medium_dir))
    rows = evaluation.predictions.collect()
    assert_same_rows([row[:-1] for row in rows], expected)

    model_error = sum((row.forecast_count - row.actual_count) ** 2 for row in rows)
    baseline_error = sum((row.baseline_count - row.actual_count) ** 2 for row in rows)
    assert model_error <= 0.95 * baseline_error
    assert (evaluation.model, evaluation.baseline) == pytest.approx(
        (model_error, baseline_error)
    )


def test_december_data_does_not_leak_into_forecast(spark, odd_dir):
    trips = read_trips(spark, odd_dir)
    perturbed_trips = overwrite_columns_from_day(
        trips, "2013-12-01", pickup_longitude=-73.987, pickup_latitude=40.756
    )
    original_df, perturbed_df = (
        forecast.forecast_december(df).predictions for df in (trips, perturbed_trips)
    )
    assert_same_rows(
        original_df.drop("actual_count"), perturbed_df.drop("actual_count")
    )
    assert all(0 <= row.forecast_count < np.inf for row in original_df.collect())


def test_forecast_is_robust_to_bursts_of_duplicates(spark):
    monthly_times = [
        f"{year}-{month:02d}-05 21:00"
        for year in (2012, 2013)
        for month in range(1, 13)
    ]
    burst_times = ["2012-12-24 09:00", "2013-06-01 21:00"]
    trips = create_trips_df(
        spark, [trip(time=time) for time in monthly_times * 100 + burst_times * 2000]
    )
    evening_row = (
        forecast.forecast_december(trips).predictions.filter("hour = 21").first()
    )
    assert evening_row.forecast_count == pytest.approx(
        evening_row.actual_count, rel=0.3
    )


def test_destination_predictions_beat_most_frequent_baseline(spark, medium_dir, output):
    trips = exact(
        medium_dir,
        """SELECT trip_key, pickup_datetime, array_to_string(at2[1:2], ','),
                  array_to_string(at2[3:4], ',') FROM placed_history WHERE in_city AND year > 0""",
    )
    dropoff_counts = Counter(row[3] for row in trips if row[1].year < 2014)
    top_cells = sorted(dropoff_counts, key=lambda cell: (-dropoff_counts[cell], cell))[
        :3
    ]
    evaluation = destinations.predict_destinations(
        read_trips(spark, medium_dir), output
    )
    rows = evaluation.predictions.collect()
    assert_same_rows(
        [row[:4] for row in rows], [row for row in trips if row[1].year >= 2014]
    )
    assert all(len(set(row[4:]) & dropoff_counts.keys()) == 3 for row in rows)

    model_hit_rate = statistics.mean(row.dropoff_cell in row[4:] for row in rows)
    baseline_hit_rate = statistics.mean(row.dropoff_cell in top_cells for row in rows)
    assert model_hit_rate >= 1.2 * baseline_hit_rate
    assert (evaluation.model, evaluation.baseline) == pytest.approx(
        (model_hit_rate, baseline_hit_rate)
    )


@pytest.mark.parametrize(
    ("training", "guesses"),
    [
        ([], (None, None, None)),
        (
            [trip(), trip(end=MARKET), trip(end=MARKET)],
            ("-73.95,40.75", "-73.99,40.75", None),
        ),
    ],
)
def test_unseen_origin_falls_back_to_most_frequent_destinations(
    spark, output, training, guesses
):
    unseen_trip = trip(time="2014-01-01", start=(-72.5, 41.0), end=(-72.6, 41.0))
    evaluation = destinations.predict_destinations(
        create_trips_df(spark, [*training, unseen_trip]), output
    )
    assert [row[4:] for row in evaluation.predictions.collect()] == [guesses]


def test_pickup_point_history_takes_precedence_over_area_history(spark, output):
    hotel = (-73.9871, 40.7561)
    corner = (-73.9872, 40.7562)
    training = [trip()] * 40 + [trip(start=hotel, end=MARKET)] * 10
    holdout = [
        trip(key, "2014-01-01", start=point)
        for key, point in [("hotel", hotel), ("new", corner)]
    ]
    evaluation = destinations.predict_destinations(
        create_trips_df(spark, training + holdout), output
    )
    assert_same_rows(
        evaluation.predictions.select("trip_key", "guess_1", "guess_2"),
        [
            ("hotel", "-73.95,40.75", "-73.99,40.75"),
            ("new", "-73.99,40.75", "-73.95,40.75"),
        ],
    )


def test_stands_are_centroids_of_assigned_pickups(spark, data_dir):
    km_per_degree = np.array([84, 111])
    pickups = np.array(
        exact(data_dir, "SELECT pickup_longitude, pickup_latitude FROM city_year")
    )
    busiest_cells = exact(
        data_dir,
        """SELECT at2[1]::DOUBLE, at2[2]::DOUBLE FROM city_year
           GROUP BY ALL ORDER BY count(*) DESC, 1, 2 LIMIT 20""",
    )
    rows = sorted(
        clusters.stand_placement(spark, data_dir).collect(), key=lambda row: row[1:3]
    )
    assert [row.stand for row in rows] == list(range(1, 21))

    stands = np.array([row[1:3] for row in rows])
    sq_dists = squared_distances(pickups * km_per_degree, stands * km_per_degree)
    for index, row in enumerate(rows):
        assigned_pickups = pickups[sq_dists.argmin(axis=1) == index]
        assert len(assigned_pickups) == row.trip_count > 0
        assert (
            np.hypot(*((assigned_pickups.mean(axis=0) - stands[index]) * km_per_degree))
            <= 0.1
        )
    assert (
        sq_dists.min(axis=1).sum()
        <= squared_distances(pickups * km_per_degree, busiest_cells * km_per_degree)
        .min(axis=1)
        .sum()
    )


def test_one_stand_per_pickup_point_when_fewer_than_k_points(spark):
    near_station = (-73.987001, 40.756)
    trips = create_trips_df(
        spark, [trip(start=p) for p in (STATION, STATION, near_station, HARBOUR)]
    )
    expected = [(1, *HARBOUR, 1), (2, *near_station, 1), (3, *STATION, 2)]
    assert_same_rows(clusters.place_stands(trips), expected)


def test_hourly_profile_clusters_converge_with_inertia_at_most_baseline(
    spark, data_dir
):
    cells = exact(
        data_dir,
        """SELECT dropoff_block, list(hour) FROM placed_history WHERE in_city AND year > 0
           GROUP BY ALL HAVING count(*) >= 10 ORDER BY 1""",
    )
    rows = sorted(clusters.cell_profile_clusters(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [(cell, len(hours)) for cell, hours in cells]
    assert list(dict.fromkeys(row.cluster for row in rows)) == [1, 2, 3, 4]

    counts = np.array([np.bincount(hours, minlength=24) for _, hours in cells])
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_centroid_sq_dists(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unique_labels, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in unique_labels]
        )
        sq_dists = squared_distances(profiles, centroids)
        return sq_dists[np.arange(len(sq_dists)), assignments], sq_dists.min(axis=1)

    assigned_sq_dists, nearest_sq_dists = compute_centroid_sq_dists(
        np.array([row.cluster for row in rows])
    )
    baseline_sq_dists, _ = compute_centroid_sq_dists(
        counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert (assigned_sq_dists <= nearest_sq_dists + 1e-12).mean() >= 0.95
    assert assigned_sq_dists.sum() <= baseline_sq_dists.sum() + 1e-9


def test_identical_profiles_share_a_cluster(spark):
    morning_dropoffs = (STATION, HARBOUR, (-73.9, 40.7))
    morning_trips = [
        trip(time=f"2013-05-05 0{n % 3}:00", end=end)
        for n in range(10)
        for end in morning_dropoffs
    ]
    trips = create_trips_df(spark, morning_trips + [trip(end=MARKET)] * 10)
    rows = sorted(clusters.cluster_daily_rhythms(trips).collect())
    assert [row.cluster for row in rows] == [1, 2, 1, 1]


def test_communities_are_connected_and_beat_coarse_grid_modularity(spark, data_dir):
    trips = exact(
        data_dir,
        """SELECT pickup_block, dropoff_block, at3::DECIMAL(20, 1)[] FROM city_year
           WHERE pickup_block <> dropoff_block""",
    )
    edges = [row[:2] for row in trips]
    total_degree = 2 * len(trips)
    degrees = Counter(cell for edge in edges for cell in edge)
    coarse_grid = {a: tuple(coords[:2]) for a, _, coords in trips} | {
        b: tuple(coords[2:]) for _, b, coords in trips
    }
    rows = network.flow_communities(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], degrees.items())

    def compute_volumes(labels: dict) -> Counter:
        return Counter(labels[cell] for cell in degrees.elements())

    def compute_modularity(labels: dict) -> float:
        internal_fraction = statistics.mean(labels[a] == labels[b] for a, b in edges)
        return internal_fraction - sum(
            (volume / total_degree) ** 2 for volume in compute_volumes(labels).values()
        )

    membership = {row.cell: row.community for row in rows}
    assert compute_modularity(membership) >= compute_modularity(coarse_grid)

    volumes = compute_volumes(membership)
    edge_counts = Counter(frozenset((membership[a], membership[b])) for a, b in edges)
    for a, b in combinations(volumes, 2):
        assert (
            2
            * (edge_counts[frozenset((a, b))] - volumes[a] * volumes[b] / total_degree)
            / total_degree
            <= 0.001
        )

    cells_by_community = group_by_key(
        (label, cell) for cell, label in membership.items()
    )
    internal_edges = [(a, b) for a, b in edges if membership[a] == membership[b]] + [
        (cell, cell) for cell in membership
    ]
    assert connected_components(internal_edges) == set(
        map(frozenset, cells_by_community.values())
    )
    assert all(label == min(cells) for label, cells in cells_by_community.items())


def test_injected_anomalies_get_high_scores_and_expected_reasons(
    spark, medium_dir, output
):
    ((start, end, fare),) = exact(
        medium_dir,
        """SELECT degrees[1:2], degrees[3:4], median(fare_amount) FROM city_year WHERE paid
           GROUP BY ALL ORDER BY count(*) DESC LIMIT 1""",
    )
    # Synthetic trips based on the busiest route: one control, then anomalies keyed by type.
    injected_trips = [
        trip("ordinary", fare=fare, start=start, end=end),
        trip("fare_for_distance", fare=60 * fare, start=start, end=end),
        trip("dropoff_place", fare=fare, start=start, end=(-72.01, 41.99)),
        trip("passengers", fare=fare, start=start, end=end, passengers=9),
    ]
    trips = read_trips(spark, medium_dir).union(create_trips_df(spark, injected_trips))
    rows = anomalies.find_anomalies(trips, output).collect()
    valid_rows = exact(
        medium_dir, "SELECT 1 FROM placed_history WHERE paid AND in_city AND year > 0"
    )
    assert len(rows) == len(valid_rows) + len(injected_trips)

    rows_by_key = {row.trip_key: row for row in rows}
    median_score, p95_score = np.quantile(
        [row.anomaly_score for row in rows], [0.5, 0.95]
    )
    assert rows_by_key["ordinary"].anomaly_score <= median_score
    for anomaly_type in ("fare_for_distance", "dropoff_place", "passengers"):
        assert rows_by_key[anomaly_type].anomaly_score > p95_score
    for anomaly_type in ("fare_for_distance", "passengers"):
        assert rows_by_key[anomaly_type].main_reason == anomaly_type
