"""Distributed counting of hashed keys across shards, without one Spark row per key.

There are about as many keys as words, so one row per key would be many times larger than the text.
Instead, each shard sends one packed row of distinct keys to each hash range. The range sums the
counts and responds with only the totals, in request order. Keys are pre-aggregated, so even a hot
key is sent only once per shard.

With a very large number of ranges, each packed row would hold only one or two keys. In that case,
shards send requests to bands of ranges, and relays merge the requests from a group of shards to
one band before forwarding them.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailgrid.llm.arrays import from_binary, to_binary

MAX_DIRECT_RANGES = 1 << 14
REQUEST_SCHEMA = "shard INT, range INT, tags BINARY, counts BINARY, routes BINARY"

_RESPONSE_SCHEMA = "shard INT, range INT, totals BINARY"
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class KeyBatch:
    """Key occurrences to count: 64-bit ``hashes`` and optional ``weights`` (1 by default).

    The upper 32 bits of a hash select the range and the lower 32 bits identify the key within it.
    With a million keys per range, collisions inflate one count in 4,000; counts are never too low.
    When exact counts are required, independent 64-bit ``checks`` replace the lower bits, reducing
    the rate to one in 10**13. Both rates hold at any corpus size, because the number of ranges
    scales with the corpus.
    """

    hashes: np.ndarray
    checks: np.ndarray | None = None
    weights: np.ndarray | None = None


@dataclass(frozen=True)
class GlobalCounts:
    """Corpus-wide counts for the keys sent by one shard, capped at 2**32 - 1."""

    totals: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the global count of each hash. Pass exactly the hashes that were counted."""
        return self.totals[np.unique(hashes, return_inverse=True)[1]].astype(np.int64)


class DistributedCounter:
    """One round of key counting, partitioned into ``range_count`` hash ranges."""

    def __init__(self, range_count: int):
        self.range_count = range_count
        self._band_width = (
            1 if range_count <= MAX_DIRECT_RANGES else math.isqrt(range_count)
        )

    def requests(self, batch: KeyBatch, shard: int) -> Mapping:
        """Pack a shard's sorted distinct keys and their counts into one row per range or band."""
        hashes, inverse_indices = np.unique(batch.hashes, return_inverse=True)
        if batch.checks is None:
            tags = hashes.astype(np.uint32)
        else:
            tags = np.empty_like(hashes)
            tags[inverse_indices] = batch.checks
        shift = np.uint64(32)
        routes = (((hashes >> shift) * np.uint64(self.range_count)) >> shift).astype(
            np.int32
        )
        return _pack_requests(
            shard,
            routes,
            tags,
            _sum_by_key(inverse_indices, batch.weights),
            self._band_width,
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return the global key ``totals`` for each ``shard`` and ``range`` in the requests."""
        if self._band_width == 1:
            return requests.groupBy("range").applyInArrow(
                _aggregate_requests, _RESPONSE_SCHEMA
            )
        num_bands = -(-self.range_count // self._band_width)
        routed_df = requests.withColumn(
            "relay", expr(f"shard - shard % {num_bands} + range")
        )
        merged_df = routed_df.groupBy("relay").applyInArrow(
            _relay_requests, REQUEST_SCHEMA
        )
        totals_df = merged_df.groupBy("range").applyInArrow(
            _aggregate_requests, _RESPONSE_SCHEMA
        )
        relay_groups = routed_df.toDF(*routed_df.columns).groupBy("relay")
        return relay_groups.cogroup(totals_df.groupBy("shard")).applyInArrow(
            _relay_responses, _RESPONSE_SCHEMA
        )


def _aggregate_requests(requests: pa.Table) -> pa.Table:
    tags, counts = _unpack_requests(requests)
    key_ids, _ = pd.factorize(tags)
    return _build_responses(requests, _sum_by_key(key_ids, counts)[key_ids])


def _relay_requests(requests: pa.Table) -> pa.Table:
    (tags, counts), key_ids = _unpack_requests(requests), _factorize_keys(requests)
    _, first_indices = np.unique(key_ids, return_index=True)
    routes = from_binary(requests["routes"], np.int32)[0]
    relay_id = requests["relay"][0].as_py()
    return pa.table(
        _pack_requests(
            relay_id,
            routes[first_indices],
            tags[first_indices],
            _sum_by_key(key_ids, counts),
            1,
        )
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    totals, _ = from_binary(answers.sort_by("range")["totals"], np.uint32)
    return _build_responses(requests, totals[_factorize_keys(requests)])


def _factorize_keys(requests: pa.Table) -> np.ndarray:
    """Assign dense IDs to a relay's keys by range and tag, independent of row order."""
    routes, _ = from_binary(requests["routes"], np.int32)
    _, tag_ids = np.unique(_unpack_requests(requests)[0], return_inverse=True)
    return np.unique(routes * np.int64(len(routes)) + tag_ids, return_inverse=True)[1]


def _pack_requests(
    sender_id: int,
    routes: np.ndarray,
    tags: np.ndarray,
    counts: np.ndarray,
    band_width: int,
) -> dict:
    """Pack keys sorted by route into requests. Routes are included only for multi-range bands."""
    starts = np.flatnonzero(np.diff(routes // band_width, prepend=-1))
    offsets = np.append(starts, len(routes))
    return {
        "shard": np.full(len(starts), sender_id, np.int32),
        "range": routes[starts] // band_width,
        "tags": to_binary(tags, offsets),
        "counts": to_binary(counts, offsets),
        "routes": (
            to_binary(routes, offsets)
            if band_width > 1
            else pa.nulls(len(starts), "binary")
        ),
    }


def _unpack_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    counts, _ = from_binary(requests["counts"], np.uint32)
    tag_bytes, _ = from_binary(requests["tags"])
    return tag_bytes.view(f"u{len(tag_bytes) // len(counts)}"), counts


def _build_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    _, offsets = from_binary(requests["counts"], np.uint32)
    return requests.select(["shard", "range"]).append_column(
        "totals", to_binary(totals, offsets)
    )


def _sum_by_key(key_ids: np.ndarray, counts: np.ndarray | None) -> np.ndarray:
    return np.minimum(np.bincount(key_ids, counts), _MAX_COUNT).astype(np.uint32)
