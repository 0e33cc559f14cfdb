"""Weighted k-means with caller-supplied initial centroids.

MLlib's k-means uses random initialization and may return empty clusters. The jobs here need a
deterministic result that is no worse than a known clustering and has no empty cluster, so this
module implements Lloyd's algorithm: one aggregation per iteration, returning one row per cluster.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, desc, expr

from hailgrid.functions.literals import double
from hailgrid.operators.columns import compute_once

Point = tuple[float, ...]


@dataclass(frozen=True)
class Clustering:
    """Centroids in ascending order, each cluster's mean and weight, and the total cost."""

    centres: list[Point]
    means: list[Point]
    weights: list[int]
    cost: float


@dataclass(frozen=True)
class FeatureSpace:
    """Feature columns and the scale factor applied to each when computing distances."""

    scales: dict[str, float]

    def distance(self, first: Point, second: Point) -> float:
        return math.hypot(
            *((a - b) * s for a, b, s in zip(first, second, self.scales.values()))
        )

    def assign(self, points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
        """Add the ``nearest`` centroid index (lowest on ties) and squared distance ``squared_gap``."""
        distance_exprs = ", ".join(map(self._squared_gap, centroids))
        distances = compute_once(
            points, gaps=expr(f"CAST(array({distance_exprs}) AS ARRAY<DOUBLE>)")
        )
        return distances.withColumns(
            {
                "nearest": expr(
                    "CAST(array_position(gaps, array_min(gaps)) - 1 AS INT)"
                ),
                "squared_gap": array_min("gaps"),
            }
        ).drop("gaps")

    def measure(self, points: DataFrame, centroids: Sequence[Point]) -> Clustering:
        """Assign points with a ``weight`` to centroids and summarize the non-empty clusters."""
        centroids = sorted(centroids)
        clusters = (
            self.assign(points, centroids)
            .groupBy("nearest")
            .agg(
                expr("sum(weight) AS weight"),
                expr("sum(weight * squared_gap) AS cost"),
                expr(f"array({', '.join(map(_weighted_mean, self.scales))}) AS mean"),
            )
        )
        rows = sorted(clusters.collect())
        return Clustering(
            centres=[centroids[row.nearest] for row in rows],
            means=[tuple(row.mean) for row in rows],
            weights=[row.weight for row in rows],
            cost=sum(row.cost for row in rows),
        )

    def cluster(
        self,
        points: DataFrame,
        initial_centroids: Sequence[Point],
        k: int,
        tolerance: float,
    ) -> Clustering:
        """Iterate until every centroid is within ``tolerance`` of its cluster's mean.

        Missing and empty clusters are reseeded at the points farthest from any centroid, so the
        result has ``k`` clusters unless there are fewer distinct points. The cost never increases.
        """
        centroids = initial_centroids
        while True:
            result = self.measure(points, centroids)
            if len(result.centres) < k and result.cost > 0:
                centroids = result.centres + self._farthest(points, result.centres, k)
            elif any(
                self.distance(*pair) > tolerance
                for pair in zip(result.centres, result.means)
            ):
                centroids = result.means
            else:
                return result

    def _squared_gap(self, centroid: Point) -> str:
        return " + ".join(
            f"pow(({name} - {double(value)}) * {double(scale)}, 2)"
            for (name, scale), value in zip(self.scales.items(), centroid, strict=True)
        )

    def _farthest(
        self, points: DataFrame, centroids: list[Point], k: int
    ) -> list[Point]:
        candidates = self.assign(points, centroids).filter("squared_gap > 0")
        ordered = candidates.orderBy(desc("squared_gap"), *self.scales).select(
            *self.scales
        )
        return list({tuple(row) for row in ordered.take(k - len(centroids))})


def _weighted_mean(name: str) -> str:
    return f"sum(weight * {name}) / sum(weight)"
