"""Similarity verification for sets that share a signature, in tiles of bounded size.

Each row of ``sets`` has a unique ``set`` ID, a ``doc_id``, a ``size``, shared ``tokens``,
``signatures`` and a document count (``copies``). ``members`` assigns each set to a group, which is
keyed by a ``pivot`` and a ``core`` flag and partitioned into ``parts`` blocks. A tile is a pair of
blocks. From each block, it receives only the sets that share a signature with the other's group.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, size, struct

from hailgrid.llm.arrays import (
    counts_to_offsets,
    from_lists,
    concat_ranges,
    segment_sums,
)
from hailgrid.llm.frames import with_group_aggregates
from hailgrid.llm.signatures import PrefixScheme


def links_beyond_cores(
    sets: DataFrame, members: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Return ID pairs that connect all similar sets, assuming each core is already connected."""
    return _tiles(sets, members, scheme).applyInArrow(
        lambda tile: _Tile(tile, scheme).links(), "doc_id LONG, other_id LONG"
    )


def count_similar_documents(
    sets: DataFrame, members: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Count documents with a different but similar set (``partners``) per ``set`` and tile."""
    return _tiles(sets, members.withColumn("core", lit(False)), scheme).applyInArrow(
        lambda tile: _Tile(tile, scheme).partners(), "set LONG, partners LONG"
    )


def _tiles(sets: DataFrame, members: DataFrame, scheme: PrefixScheme) -> GroupedData:
    """Co-locate each pair of sets that share a signature once, excluding pairs in the same core.

    A set skips a group if the size filter alone rules out a match. This prunes pages built from
    the same template, which share signatures but have too much unique content to be similar.
    """
    group_col = struct("pivot", "core", "parts").alias("group")
    index_df = members.select("set", group_col).join(sets, "set")
    max_match_size = scheme.largest_partner(
        size("tokens").cast("long"), col("size")
    ).alias("reach")
    index_df = index_df.select("set", "group", "size", max_match_size, "signatures")
    index_df = index_df.withColumn("signature", explode("signatures")).drop(
        "signatures"
    )
    size_bounds_df = index_df.groupBy("signature", col("group").alias("other")).agg(
        F.min("size").alias("least_size"), F.max("reach").alias("widest_reach")
    )
    has_candidates = expr(
        "min(group) != max(group) OR count_if(NOT group.core) > 1 AS contested"
    )
    candidates_df = with_group_aggregates(
        index_df,
        ["signature"],
        [has_candidates],
        spread_by="set",
        having="contested",
        lookup=size_bounds_df,
    )
    tile_assignments_df = (
        candidates_df.filter("group != other OR NOT group.core")
        .filter("least_size <= reach AND size <= widest_reach")
        .select("set", "group", "other")
        .distinct()
        .selectExpr("*", "explode(sequence(0, other.parts - 1)) AS other_part")
        .selectExpr(
            "set",
            "struct(group, pmod(xxhash64(set), group.parts) AS part) AS home",
            "struct(other AS group, other_part AS part) AS away",
        )
        .selectExpr(
            "set",
            "least(home, away) AS low",
            "greatest(home, away) AS high",
            "home <= away AS in_low",
            "home >= away AS in_high",
            "home.group.core AS core",
        )
    )
    payload_df = sets.select("set", "doc_id", "size", "copies", "tokens", "signatures")
    return tile_assignments_df.join(payload_df, "set").groupBy("low", "high")


class _Tile:
    """A similarity join of two blocks, or a self-join of one. The smaller is the probe side."""

    def __init__(self, tile: pa.Table, scheme: PrefixScheme):
        self._tile = tile
        self._scheme = scheme
        self._sizes = tile["size"].to_numpy()
        self._tokens = _SetColumn(tile["tokens"])
        self._signatures = _SetColumn(tile["signatures"])
        sides = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("in_low", "in_high")
        )
        self._probes, self._targets = sorted(sides, key=len)

    def links(self) -> pa.Table:
        """Return similar pairs, skipping those already in the same connected component."""
        doc_ids, is_core, in_high = (
            self._tile[name].to_numpy() for name in ("doc_id", "core", "in_high")
        )
        component = np.where(is_core, -1 - in_high, np.arange(len(doc_ids)))
        edges = []
        for probe in self._probes:
            unconnected = self._targets[component[self._targets] != component[probe]]
            for match in self._matches(probe, unconnected):
                if component[match] != component[probe]:
                    component[component == component[match]] = component[probe]
                    edges.append((doc_ids[probe], doc_ids[match]))
        return pa.table(
            [*np.array(edges, np.int64).reshape(-1, 2).T], ["doc_id", "other_id"]
        )

    def partners(self) -> pa.Table:
        """Count the documents similar to each set within this tile."""
        doc_counts = self._tile["copies"].to_numpy()
        match_counts = np.zeros(len(doc_counts), np.int64)
        probed = np.zeros(len(doc_counts), bool)
        for probe in self._probes:
            probed[probe] = True
            matches = self._matches(probe, self._targets[~probed[self._targets]])
            match_counts[probe] += doc_counts[matches].sum()
            match_counts[matches] += doc_counts[probe]
        return self._tile.select(["set"]).append_column(
            "partners", pa.array(match_counts)
        )

    def _matches(self, probe: int, targets: np.ndarray) -> np.ndarray:
        candidates = targets[self._signatures.overlaps(probe, targets) > 0]
        overlaps = self._tokens.overlaps(probe, candidates)
        sizes = self._sizes
        return candidates[
            self._scheme.are_similar(overlaps, sizes[probe], sizes[candidates])
        ]


class _SetColumn:
    """A column of sets with dictionary-encoded values."""

    def __init__(self, column: pa.ChunkedArray):
        values, self._bounds = from_lists(column)
        self._codes, unique_values = pd.factorize(values)
        self._distinct = len(unique_values)

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``row`` with each set in ``other_rows``."""
        is_member = np.zeros(self._distinct, bool)
        is_member[self._codes[self._bounds[row] : self._bounds[row + 1]]] = True
        sizes = self._bounds[other_rows + 1] - self._bounds[other_rows]
        return segment_sums(
            is_member[self._codes[concat_ranges(self._bounds[other_rows], sizes)]],
            counts_to_offsets(sizes),
        )
