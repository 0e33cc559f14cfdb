"""Graph analyses with city blocks as nodes and the trips between them as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hailgrid.functions.grid import cell_id, cell_id_steps, cell_id_text, snap
from hailgrid.operators.cleaning import filter_fare_range
from hailgrid.operators.communities import find_communities
from hailgrid.operators.features import with_city_route
from hailgrid.operators.graph import node_weights, random_walk, shortest_distances
from hailgrid.operators.joins import LookupTable
from hailgrid.operators.medians import fare_statistics, has_low_fare_cardinality
from hailgrid.operators.ranking import top_k
from hailgrid.operators.selection import filter_city_trips_in_year
from hailgrid.rules import BLOCK_DECIMALS, DEFAULT_RULES, Rules
from hailgrid.schema import DESTINATION, ORIGIN
from hailgrid.sources.tables import read_trips
from hailgrid.workspace import materialize

PAGERANK_ITERATIONS = 20
DAMPING_FACTOR = 0.85
SEED_AREA_DECIMALS = 1


def score_cells_by_flow(
    trips: DataFrame,
    steps: int = PAGERANK_ITERATIONS,
    follow: float = DAMPING_FACTOR,
    decimals: int = BLOCK_DECIMALS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score cells by trip-weighted PageRank, using ``follow`` as the damping factor.

    The score is the probability that a random walk is in the cell after ``steps`` iterations.
    """
    scored = random_walk(
        _build_weighted_edges(_map_trips_to_cells(trips, decimals, rules)),
        steps,
        follow,
    )
    return scored.select(
        cell_id_text("node", decimals).alias("cell"),
        col("out_weight").alias("pickup_count"),
        col("in_weight").alias("dropoff_count"),
        "score",
    )


def find_cheapest_paths(
    trips: DataFrame, decimals: int = BLOCK_DECIMALS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the minimum path cost from the busiest pickup cell to each reachable cell.

    A leg between two cells costs the lower median of its fares, in cents. Ties are broken by the
    fewest legs.
    """
    if rules.min_fare < 0:
        raise ValueError("cheapest paths need fares that are not negative")
    cell_trips = _map_trips_to_cells(filter_fare_range(trips, rules), decimals, rules)
    fare_stats = fare_statistics(
        cell_trips, ["src", "dst"], has_low_fare_cardinality(trips)
    )
    weight = col("trip_count").alias("weight")
    cents = snap("lower_median", 2).alias("cents")
    legs = materialize(fare_stats.select("src", "dst", weight, cents))
    nodes = materialize(node_weights(legs))
    labelled = nodes.withColumn("cell", cell_id_text("node", decimals))
    source = top_k(labelled, 1, "out_weight", ["cell"]).selectExpr(
        "node", "0L AS distance"
    )
    # A shortest path has fewer legs than there are nodes, so the cost and the tie-breaking
    # leg count can be encoded in a single distance: cost * base + legs.
    base = max(nodes.count(), 1)
    edges = legs.filter("src != dst").selectExpr(
        "src", "dst", f"cents * {base} + 1 AS length"
    )
    return shortest_distances(edges, source, base).select(
        cell_id_text("node", decimals).alias("cell"),
        expr(f"distance div {base} AS cost_cents"),
        expr(f"CAST(distance % {base} AS INT) AS legs"),
    )


def find_service_areas(
    trips: DataFrame, decimals: int = BLOCK_DECIMALS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cluster cells into connected service areas in which most trips are internal.

    Community detection is seeded from a coarse geographic grid. Each area is labelled by min(cell).
    """
    edges = materialize(
        _build_weighted_edges(
            _map_trips_to_cells(trips, decimals, rules).filter("src != dst")
        )
    )
    scale = 10 ** max(decimals - SEED_AREA_DECIMALS, 0)
    coarse_coords = (
        f"CAST(round({steps} / {scale}) AS BIGINT)" for steps in cell_id_steps("node")
    )
    seeds = node_weights(edges).select(
        "node",
        expr("out_weight + in_weight AS degree"),
        cell_id(*coarse_coords).alias("community"),
    )
    members = find_communities(edges, seeds).withColumn(
        "cell", cell_id_text("node", decimals)
    )
    labels = LookupTable(
        members.groupBy("community").agg(F.min("cell").alias("name")), ["community"]
    )
    return labels.join(members).selectExpr("cell", "degree", "name AS community")


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's PageRank score, a graph-based measure of popularity."""
    return score_cells_by_flow(read_trips(spark, data_dir))


def cheapest_fare_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest median-fare path cost from the busiest block to each reachable block."""
    return find_cheapest_paths(read_trips(spark, data_dir))


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's blocks grouped into service areas by community detection."""
    return find_service_areas(read_trips(spark, data_dir))


def _map_trips_to_cells(trips: DataFrame, decimals: int, rules: Rules) -> DataFrame:
    routes = with_city_route(filter_city_trips_in_year(trips, rules), decimals)
    return routes.withColumns({"src": cell_id(*ORIGIN), "dst": cell_id(*DESTINATION)})


def _build_weighted_edges(cell_trips: DataFrame) -> DataFrame:
    return cell_trips.groupBy("src", "dst").agg(count("*").alias("weight"))
