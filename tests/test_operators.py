"""Check the distributed operators against brute-force results, including large-data code paths."""

import math
import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import count, desc

from hailgrid.operators import graph, joins, sampling
from hailgrid.operators.kmeans import FeatureSpace
from hailgrid.operators.medians import fare_statistics
from hailgrid.operators.neighbours import with_neighbourhood_aggregate, with_regions
from hailgrid.operators.numbering import with_global_row_number
from hailgrid.operators.ranking import top_k, top_k_of_few_groups
from hailgrid.operators.sketches import is_heavy_hitter_candidate
from hailgrid.operators.timeline import with_rolling_sum, with_time_since_event
from hailgrid.session import changed_settings
from hailgrid.workspace import create_small_dataframe
from tests.brute_force import connected_components, group_by_key
from tests.comparing import assert_same_rows


@pytest.fixture
def random() -> Random:
    return Random(7)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch) -> None:
    """Run a graph test with both broadcast joins (small graphs) and shuffle joins (large graphs)."""
    if request.param == "shuffled":
        monkeypatch.setattr(graph, "MAX_BROADCAST_NODES", 0)


def are_adjacent(cell_a: tuple, cell_b: tuple) -> bool:
    return abs(cell_a[0] - cell_b[0]) <= 1 and abs(cell_a[1] - cell_b[1]) <= 1


@pytest.mark.parametrize("rank", [top_k, top_k_of_few_groups])
@pytest.mark.parametrize("k", [0, 3, 1200])
def test_top_k_matches_full_sort(spark, random, rank, k):
    rows = [
        (random.choice([0, 0, 1, None]), str(n), random.randrange(-3, 9))
        for n in range(3000)
    ]
    df = create_small_dataframe(spark, rows, "team INT, name STRING, score INT")
    sorted_groups = group_by_key(
        (row[0], row) for row in sorted(rows, key=lambda row: (-row[2], row[1]))
    )
    expected = [
        (*row, n)
        for group in sorted_groups.values()
        for n, row in enumerate(group[:k], start=1)
    ]
    assert_same_rows(rank(df, k, "score", ["name"], ["team"]), expected)


def test_global_row_numbers_are_consecutive_across_partitions(spark, random):
    values = random.sample(range(10_000), 500)
    df = create_small_dataframe(spark, [(value,) for value in values], "value INT")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(df, "number", [desc("value")])
    assert_same_rows(numbered_df, zip(sorted(values, reverse=True), range(1, 501)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_regular_join(
    spark, random, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    keys = [
        random.choice(["hot", str(random.randrange(4000)), None]) for _ in range(9000)
    ]
    df = create_small_dataframe(spark, list(enumerate(keys)), "id INT, key STRING")
    lookup_rows = [
        ("hot", -1),
        *((str(number), number) for number in range(0, 4000, 2)),
    ]
    lookup_df = create_small_dataframe(spark, lookup_rows, "key STRING, value INT")
    lookup = joins.LookupTable(lookup_df, ["key"])
    assert not lookup.fits_broadcast
    assert_same_rows(lookup.join(df, how), df.join(lookup_df, "key", how))


@pytest.mark.parametrize("order", ["first", "last", "mixed"])
def test_heavy_hitters_are_detected_in_any_row_order(spark, random, order):
    hot_keys = [-1] * 101 + [-2] * 101
    rare_keys = list(range(1798))
    keys = {
        "first": hot_keys + rare_keys,
        "last": rare_keys + hot_keys,
        "mixed": random.sample(hot_keys + rare_keys, 2000),
    }
    df = create_small_dataframe(spark, [(key,) for key in keys[order]], "k INT")
    candidates = {
        key
        for (key,) in df.filter(is_heavy_hitter_candidate(df, ["k"], 0.05)).collect()
    }
    assert {-1, -2} <= candidates and len(candidates) <= 20


@pytest.mark.parametrize("few_fares", [True, False])
@pytest.mark.parametrize("decimals", [0, 2, 12])
def test_fare_statistics_are_exact(spark, random, decimals, few_fares):
    group_sizes = [1, 2, 3, 4, 50, 51, 900]
    rows = [
        (n, round(random.uniform(1, 4), decimals))
        for n in group_sizes
        for _ in range(n)
    ]
    trips = create_small_dataframe(spark, rows, "route INT, fare_amount DOUBLE")
    result_df = fare_statistics(trips, ["route"], few_fares)
    agg_funcs = (len, sum, min, statistics.median_low, statistics.median_high, max)
    expected = [
        (route, *(func(fares) for func in agg_funcs))
        for route, fares in group_by_key(rows).items()
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("before", "after"), [(0, 0), (0, 4), (3, 3)])
def test_rolling_sum_crosses_bucket_boundaries(spark, random, before, after):
    timestamps = range(-200, 200)
    rows = [
        (key, t, random.randint(1, 3))
        for key in "ab"
        for t in random.sample(timestamps, 200)
    ]
    df = create_small_dataframe(spark, rows, "key STRING, micros LONG, weight LONG")
    expected = [
        (
            key,
            t,
            weight,
            sum(w for k, u, w in rows if k == key and t - before <= u <= t + after),
        )
        for key, t, weight in rows
    ]
    assert_same_rows(
        with_rolling_sum(df, ["key"], "weight", "total", before, after), expected
    )


def test_time_since_event_crosses_bucket_boundaries(spark, random):
    timestamps = range(-200, 200)
    rows = [
        (key, t, random.random() < 0.3)
        for key in "ab"
        for t in random.sample(timestamps, 200)
    ]
    df = create_small_dataframe(spark, rows, "key STRING, micros LONG, event BOOLEAN")

    def compute_gap(key, current_time):
        gaps = [
            current_time - t
            for k, t, is_event in rows
            if k == key and is_event and 0 < current_time - t <= 4
        ]
        return min(gaps, default=None)

    expected = [(key, t, is_event, compute_gap(key, t)) for key, t, is_event in rows]
    assert_same_rows(with_time_since_event(df, ["key"], "event", "gap", 4), expected)


def test_neighbourhood_includes_cell_and_eight_adjacent_cells(spark, random):
    cells = random.sample([(x, y) for x in range(-8, 8) for y in range(-8, 8)], 120)
    result_df = with_neighbourhood_aggregate(
        create_small_dataframe(spark, cells, "lon LONG, lat LONG"), "n", count("*")
    )
    assert_same_rows(
        result_df, [(*a, sum(are_adjacent(a, b) for b in cells)) for a in cells]
    )


def test_regions_are_merged_across_tiles_of_multiple_sizes(spark, random):
    random_cells = random.sample(
        [(x, y) for x in range(-20, 20) for y in range(-15, 15)], 480
    )
    long_diagonal = [(20 + step, -step) for step in range(90)]
    cells = random_cells + long_diagonal
    result_df = with_regions(
        create_small_dataframe(spark, cells, "lon LONG, lat LONG"), first_tile_side=4
    )
    regions = group_by_key(
        (row.region, (row.lon, row.lat)) for row in result_df.collect()
    )
    expected = connected_components(
        (a, b) for a in cells for b in cells if are_adjacent(a, b)
    )
    assert sorted(map(sorted, regions.values())) == sorted(map(sorted, expected))


def test_resolve_roots_follows_long_pointer_chains(spark):
    pointers = [(node, max(node - 1, 0)) for node in range(20)] + [
        (50, 50),
        (51, 50),
        (52, 7),
    ]
    result_df = graph.resolve_roots(
        create_small_dataframe(spark, pointers, "node LONG, target LONG")
    )
    expected = [(node, 0, node) for node in range(20)] + [
        (50, 50, 0),
        (51, 50, 1),
        (52, 0, 8),
    ]
    assert_same_rows(result_df.select("node", "root", "hops"), expected)


@pytest.mark.usefixtures("either_join")
def test_random_walk_teleports_from_dangling_nodes(spark):
    edges = [(1, 1, 2), (1, 2, 1), (2, 3, 5), (2, 1, 1), (4, 3, 1)]
    out_weights = {1: 3, 2: 6, 4: 1}
    scores = dict.fromkeys([1, 2, 3, 4], 0.25)
    for _ in range(12):
        contributions = Counter()
        for src, dst, weight in edges:
            contributions[dst] += 0.7 * scores[src] * weight / out_weights[src]
        scores = {
            node: contributions[node] + (1 - contributions.total()) / 4
            for node in scores
        }
    result_df = graph.random_walk(
        create_small_dataframe(spark, edges, "src LONG, dst LONG, weight LONG"), 12, 0.7
    )
    assert_same_rows(result_df.select("node", "score"), scores.items())


@pytest.mark.usefixtures("either_join")
def test_shortest_distances_minimise_total_length_not_hop_count(spark):
    chain_edges = [(node, node + 1, 1) for node in range(10)]
    extra_edges = [(0, 10, 11), (10, 0, 1), (10, 11, 0), (99, 0, 1)]
    edges_df = create_small_dataframe(
        spark, chain_edges + extra_edges, "src LONG, dst LONG, length LONG"
    )
    sources_df = create_small_dataframe(spark, [(0, 0)], "node LONG, distance LONG")
    expected = [(node, min(node, 10)) for node in range(12)]
    assert_same_rows(
        graph.shortest_distances(edges_df, sources_df, node_count=13), expected
    )


@pytest.mark.parametrize(("k", "centres"), [(3, [0.75, 10, 30]), (6, [0, 1, 10, 30])])
def test_kmeans_produces_no_empty_clusters(spark, k, centres):
    points_df = create_small_dataframe(
        spark, [(0.0, 1), (1.0, 3), (10.0, 1), (30.0, 2)], "x DOUBLE, weight INT"
    )
    clustering = FeatureSpace({"x": 1.0}).cluster(
        points_df, [(0.0,), (-500.0,)], k, tolerance=1e-6
    )
    assert [x for (x,) in clustering.centres] == pytest.approx(centres)
    assert sum(clustering.weights) == 7


def test_rows_in_large_duplicate_group_are_sampled_individually(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_CHUNK", 64)
    values = [-1] * 2000 + list(range(4000))
    df = create_small_dataframe(
        spark, [(1, value) for value in values], "stratum INT, value INT"
    )
    sampled_rows = sampling.stratified_sample(df, ["stratum"], 0.07, seed=1).collect()
    value_counts = Counter(row.value for row in sampled_rows)
    assert len(sampled_rows) == 420
    assert abs(value_counts.pop(-1) - 140) < 4 * math.sqrt(140)
    assert set(value_counts.values()) == {1}
