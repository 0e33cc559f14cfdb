"""Iterative algorithms on graphs with 64-bit node IDs.

Edges stay distributed. Each iteration joins them to a vector with at most one row per node and
aggregates. The vector is checkpointed every few iterations, which bounds both the query plan size
and the work lost when an executor fails.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when

from hailgrid.workspace import cached, materialize

MAX_BROADCAST_NODES = 2_000_000

_WALK_STEPS_PER_CHECKPOINT = 10
_HOPS_PER_CHECKPOINT = 4
_MIN_LINKS_PER_TASK = 100_000
# Virtual node that holds the teleport probability mass. Its ID cannot collide with a cell ID.
_POOL_NODE_ID = f"{-(1 << 63)}L"


def broadcast_if_small(vector: DataFrame, node_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow per-node table, or a sort-merge join above the limit."""
    return (
        broadcast(vector) if node_count <= MAX_BROADCAST_NODES else vector.hint("merge")
    )


def node_weights(edges: DataFrame) -> DataFrame:
    """Compute each node's ``out_weight`` and ``in_weight`` from ``src, dst, weight`` edges."""
    endpoints = edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, leaves, enters)"
    )
    return endpoints.groupBy("node").agg(
        F.sum("leaves").alias("out_weight"), F.sum("enters").alias("in_weight")
    )


def random_walk(edges: DataFrame, num_steps: int, damping: float) -> DataFrame:
    """Return :func:`node_weights` with each node's PageRank ``score`` after ``num_steps`` steps.

    The walk starts from a uniform distribution. With probability ``damping`` it follows an edge,
    chosen by weight; otherwise, and always at a dangling node, it teleports to a random node.

    The next teleport mass is a linear function of the current scores, so it is held in a virtual
    pool node with its own edges. Each step is then one join and one sum, with no separate pass to
    compute a total.
    """
    edges = materialize(edges)
    nodes = materialize(node_weights(edges))
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))

    sources = broadcast_if_small(
        nodes.selectExpr("node AS src", "out_weight"), node_count
    )
    edge_transitions = edges.join(sources, "src").select(
        "src", "dst", (expr("weight / out_weight") * damping).alias("chance")
    )
    teleports = nodes.selectExpr(
        f"{_POOL_NODE_ID} AS src", "node AS dst", f"1D / {node_count} AS chance"
    )
    transitions = edge_transitions.unionByName(teleports)
    teleport_prob = (
        when(col("out_weight") > 0, 1 - damping).otherwise(1.0).alias("jump_chance")
    )
    targets = broadcast_if_small(
        nodes.select(col("node").alias("dst"), teleport_prob), node_count
    )
    transitions_to_pool = (
        transitions.join(targets, "dst")
        .groupBy("src")
        .agg(
            expr(f"{_POOL_NODE_ID} AS dst"), expr("sum(chance * jump_chance) AS chance")
        )
    )

    with cached(
        repartition_by_target(transitions.unionByName(transitions_to_pool))
    ) as links:
        scores = links.filter(f"src = {_POOL_NODE_ID}").selectExpr(
            "dst AS src", "chance AS score"
        )
        for step in range(1, num_steps + 1):
            messages = links.join(
                broadcast_if_small(scores, node_count), "src"
            ).groupBy("dst")
            scores = messages.agg(expr("sum(score * chance) AS score")).toDF(
                "src", "score"
            )
            if step % _WALK_STEPS_PER_CHECKPOINT == 0 or step == num_steps:
                scores = materialize(scores)
    return nodes.join(scores.withColumnRenamed("src", "node"), "node")


def shortest_distances(
    edges: DataFrame, sources: DataFrame, node_count: int
) -> DataFrame:
    """Compute the shortest ``distance`` to each node reachable over ``src, dst, length`` edges.

    ``sources`` has ``node, distance``; lengths must be non-negative integers. Each iteration relaxes
    edges from the nodes that just improved, several hops at a time, until convergence.
    """
    # Zero-length self-loops preserve the distances found in one hop through subsequent hops.
    self_loops = edges.selectExpr("dst AS src", "dst", "0L AS length").distinct()
    distances = materialize(sources.selectExpr("node", "distance", "true AS improved"))
    with cached(
        repartition_by_target(edges.select(*self_loops.columns).union(self_loops))
    ) as links:
        while distances.filter("improved").count():
            frontier = distances.filter("improved").selectExpr(
                "node AS src", "distance"
            )
            for _ in range(_HOPS_PER_CHECKPOINT):
                messages = links.join(
                    broadcast_if_small(frontier, node_count), "src"
                ).groupBy("dst")
                frontier = messages.agg(expr("min(distance + length)")).toDF(
                    "src", "distance"
                )
            candidates = distances.selectExpr(
                "node", "distance", "distance AS known"
            ).unionByName(
                frontier.selectExpr("src AS node", "distance"), allowMissingColumns=True
            )
            distances = materialize(
                candidates.groupBy("node").agg(
                    expr("min(distance) AS distance"),
                    expr("NOT min(distance) <=> min(known) AS improved"),
                )
            )
    return distances.drop("improved")


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Follow ``node, target`` pointers to the ``root`` that points to itself, counting ``hops``.

    Other columns are preserved. Uses pointer jumping: unresolved nodes take their target's pointer,
    doubling the distance covered in each pass. Self-loops must be the only cycles.
    """
    state = materialize(
        pointers.selectExpr(
            "*", "IF(node = target, 0, 1) AS hops", "node = target AS arrived"
        )
    )
    while state.filter("NOT arrived").count():
        next_pointers = state.selectExpr(
            "node AS target", "struct(target, hops, arrived) AS next"
        )
        updated = (
            state.filter("NOT arrived")
            .join(next_pointers, "target")
            .withColumns(
                {
                    "target": col("next.target"),
                    "hops": expr("hops + next.hops"),
                    "arrived": col("next.arrived"),
                }
            )
        )
        state = materialize(state.filter("arrived").unionByName(updated.drop("next")))
    return state.drop("arrived").withColumnRenamed("target", "root")


def repartition_by_target(edges: DataFrame) -> DataFrame:
    """Repartition edges by ``dst`` once, so iterations with a broadcast vector avoid a shuffle."""
    edges = materialize(edges)
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(
        min(edges.count() // _MIN_LINKS_PER_TASK + 1, max_partitions), "dst"
    )
