"""Modularity-based detection of connected communities in a weighted graph."""

from itertools import count

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, greatest, least

from hailgrid.operators.graph import repartition_by_target, broadcast_if_small
from hailgrid.workspace import cached, materialize, create_small_dataframe

MIN_SWEEP_GAIN = 0.01
MIN_MERGE_GAIN = 0.001

_HOPS_PER_CHECKPOINT = 5
_MERGES_PER_PASS = 10_000
_ENDS = ("src", "dst")
_LINK_COLUMNS = ("src_group", "src_degree", "dst_group", "dst_degree")


def find_communities(
    edges: DataFrame,
    seeds: DataFrame,
    min_merge_gain: float = MIN_MERGE_GAIN,
    min_sweep_gain: float = MIN_SWEEP_GAIN,
) -> DataFrame:
    """Refine seed communities over ``src, dst, weight`` edges, treated as undirected.

    ``seeds`` and the result have ``node, degree, community``; self-loops are not allowed. Nodes move
    to their best community until a sweep improves modularity by at most ``min_sweep_gain``.
    Communities are then split into connected components. The graph is contracted to these, and they
    are merged until no merge would gain more than ``min_merge_gain``. No phase lowers the
    modularity, so the result is at least as good as the seeds.
    """
    assignments = materialize(seeds)
    node_count, total_degree = assignments.selectExpr("count(*)", "sum(degree)").first()
    if node_count == 0:
        return assignments
    # Zero-weight self-loops keep each node's current community among its candidates.
    arcs = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    arcs = arcs.union(
        assignments.selectExpr("node AS src", "node AS dst", "0L AS weight")
    )
    degrees = broadcast_if_small(
        assignments.selectExpr("node AS dst", "degree"), node_count
    )
    with cached(repartition_by_target(arcs.join(degrees, "dst"))) as arcs:
        graph = _Graph(arcs, node_count, total_degree)
        assignments = graph.split_unconnected(
            graph.move_nodes(assignments, min_sweep_gain)
        )
        return graph.merge_groups(assignments, min_merge_gain)


class _Graph:
    """Community detection phases over symmetric arcs that carry their target's ``degree``."""

    def __init__(self, arcs: DataFrame, node_count: int, total_degree: int):
        self._arcs = arcs
        self._node_count = node_count
        self._total_degree = total_degree
        self._total = f"{total_degree}D"

    def move_nodes(self, assignments: DataFrame, min_gain: float) -> DataFrame:
        """Run local-move sweeps until the modularity gain is at most ``min_gain``."""
        prev_assignments = assignments
        prev_modularity = -1.0
        for sweep in count():
            half_moved, modularity = self._move_half(assignments, sweep, 0)
            if modularity <= prev_modularity + min_gain:
                return assignments if modularity > prev_modularity else prev_assignments
            prev_assignments = assignments
            prev_modularity = modularity
            assignments, _ = self._move_half(half_moved, sweep, 1)

    def _move_half(
        self, assignments: DataFrame, sweep: int, parity: int
    ) -> tuple[DataFrame, float]:
        """Move half of the nodes to their best community; moving all would make pairs oscillate.

        Also returns the modularity before the move, computed in the same pass.
        """
        candidates = self._sized(
            _with_group_degrees(assignments).toDF("src", "option", "group_degree")
        )
        weights = self._arcs.join(candidates, "src").groupBy(
            "dst", "degree", "option", "group_degree"
        )
        weights = weights.agg(
            F.sum("weight").alias("weight"), expr("any(src = dst) AS own")
        )
        is_eligible = f"own OR pmod(xxhash64(dst, {sweep}), 2) = {parity}"
        excess_weight = f"weight - degree * (group_degree / {self._total})"
        gain = f"{excess_weight} + IF(own, degree * (degree / {self._total}), 0)"
        best_moves = weights.groupBy(col("dst").alias("node"), "degree").agg(
            expr(
                f"max_by(option, struct({is_eligible}, {gain}, own, option)) AS community"
            ),
            expr(f"sum(IF(own, {excess_weight}, 0)) / {self._total} AS share"),
        )
        observation = Observation()
        moved = materialize(
            best_moves.observe(observation, F.sum("share").alias("modularity"))
        )
        return moved.drop("share"), observation.get["modularity"]

    def split_unconnected(self, assignments: DataFrame) -> DataFrame:
        """Split each community into connected components by propagating the minimum node ID."""
        components = assignments.withColumn("piece", col("node"))
        changed = True
        while changed:
            for _ in range(_HOPS_PER_CHECKPOINT):
                labels = self._sized(
                    components.selectExpr("node AS src", "community", "piece")
                )
                messages = self._arcs.join(labels, "src").groupBy(
                    "dst", "degree", "community"
                )
                min_labels = messages.agg(
                    expr("min(piece) AS piece"),
                    expr("min(IF(src = dst, piece, NULL)) AS own"),
                )
                components = min_labels.dropna(subset="own").withColumnRenamed(
                    "dst", "node"
                )
            observation = Observation()
            components = materialize(
                components.observe(observation, expr("max(piece < own) AS changing"))
            )
            changed = observation.get["changing"]
        return components.selectExpr("node", "degree", "piece AS community")

    def merge_groups(self, assignments: DataFrame, min_gain: float) -> DataFrame:
        """Iteratively merge communities on the contracted graph, then relabel the nodes once."""
        communities = materialize(_with_group_degrees(assignments))
        arcs = self._arcs
        for endpoint in _ENDS:
            arcs = arcs.join(
                self._sized(
                    communities.toDF(
                        endpoint, f"{endpoint}_group", f"{endpoint}_degree"
                    )
                ),
                endpoint,
            )
        pairs = arcs.filter("src_group < dst_group").groupBy(*_LINK_COLUMNS)
        community_edges = materialize(pairs.agg(F.sum("weight").alias("weight")))
        label_map = assignments.selectExpr(
            "community", "community AS merged"
        ).distinct()
        merges = self._best_merges(community_edges)
        while merges:
            label_updates = create_small_dataframe(
                assignments.sparkSession,
                _plan_merges(merges, self._total_degree),
                "old LONG, new LONG, new_degree LONG",
            )
            relabelled = label_map.join(
                broadcast(label_updates), expr("merged = old"), "left"
            )
            label_map = materialize(
                relabelled.selectExpr("community", "nvl(new, merged) AS merged")
            )
            community_edges = materialize(
                _contract_graph(community_edges, broadcast(label_updates))
            )
            merges = self._best_merges(community_edges)
            if merges and merges[0].gain <= min_gain:
                break
        merged = assignments.join(self._sized(label_map), "community")
        return materialize(merged.selectExpr("node", "degree", "merged AS community"))

    def _best_merges(self, community_edges: DataFrame) -> list[Row]:
        """Return the adjacent community pairs with the highest gain. Later passes cover the rest."""
        gain = (
            f"2 * (weight - src_degree * (dst_degree / {self._total})) / {self._total}"
        )
        candidates = community_edges.selectExpr("*", f"{gain} AS gain").filter(
            "gain > 0"
        )
        return candidates.orderBy(desc("gain"), "src_group", "dst_group").take(
            _MERGES_PER_PASS
        )

    def _sized(self, vector: DataFrame) -> DataFrame:
        return broadcast_if_small(vector, self._node_count)


def _with_group_degrees(assignments: DataFrame) -> DataFrame:
    """Return each ``node`` with its community as ``group`` and that community's total ``degree``."""
    return assignments.selectExpr(
        "node",
        "community AS group",
        "sum(degree) OVER (PARTITION BY community) AS degree",
    )


def _plan_merges(merges: list[Row], total_degree: int) -> list[tuple[int, int, int]]:
    """Greedily accept merges whose edge alone still increases modularity after earlier merges.

    Returns ``(old label, new label, new degree)`` for every community in ``merges``.
    """
    degrees = {merge.src_group: merge.src_degree for merge in merges}
    degrees |= {merge.dst_group: merge.dst_degree for merge in merges}
    parent = {}

    def find_root(community: int) -> int:
        while community in parent:
            community = parent[community]
        return community

    for merge in merges:
        smaller, larger = sorted(
            (find_root(merge.src_group), find_root(merge.dst_group)), key=degrees.get
        )
        if (
            larger != smaller
            and merge.weight * total_degree > degrees[larger] * degrees[smaller]
        ):
            degrees[larger] += degrees[smaller]
            parent[smaller] = larger
    return [
        (community, find_root(community), degrees[find_root(community)])
        for community in degrees
    ]


def _contract_graph(edges: DataFrame, label_updates: DataFrame) -> DataFrame:
    """Relabel merged communities, drop self-loops and sum the edge weights per community pair."""
    for endpoint in _ENDS:
        community_expr = f"struct(nvl(new, {endpoint}_group) AS name, nvl(new_degree, {endpoint}_degree) AS degree)"
        joined = edges.join(label_updates, expr(f"{endpoint}_group = old"), "left")
        edges = joined.withColumn(endpoint, expr(community_expr)).drop(
            *label_updates.columns
        )
    pairs = edges.filter("src != dst").groupBy(
        least("src", "dst").alias("low"), greatest("src", "dst").alias("high")
    )
    contracted = pairs.agg(F.sum("weight").alias("weight")).select(
        "low.*", "high.*", "weight"
    )
    return contracted.toDF(*_LINK_COLUMNS, "weight")
