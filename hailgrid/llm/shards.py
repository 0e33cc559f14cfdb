"""Corpus processing in shards of bounded size, with access to global key counts.

Several operators need to know how often each of their keys (a line, a shingle, a window) occurs in
the whole corpus. Each shard counts its keys locally, :mod:`hailgrid.llm.tallies` aggregates the
counts, and the shard's documents are then cogrouped with the totals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from hailgrid.llm.arrays import from_binary, seen_before
from hailgrid.llm.frames import distribute_package, to_arrow_table
from hailgrid.llm.repeats import bucket_duplicates
from hailgrid.llm.tallies import (
    REQUEST_SCHEMA,
    GlobalCounts,
    KeyBatch,
    DistributedCounter,
)
from hailgrid.llm.words import mix_hash

SHARD_BYTES = 4 << 20


@dataclass(frozen=True)
class Shards:
    """Rows partitioned evenly into ``count`` shards; ``answers`` holds each round's global counts.

    Callbacks receive one shard as an Arrow table, followed by its :class:`GlobalCounts` for each
    counting round so far. They must be deterministic. Spark shuffles the rows once and rereads them
    for each round.
    """

    rows: DataFrame
    count: int
    answers: tuple[DataFrame, ...] = ()

    @classmethod
    def deal(cls, rows: DataFrame, shard_bytes: int) -> Shards:
        """Shard wrapped documents by a hash of id and text, which spreads out hosts and duplicates.

        The hash is kept as ``identity``. Rows with a heavily skewed hash are assigned round-robin.
        This only assigns each row's ``shard``, so columns can still be changed before the shuffle.
        """
        distribute_package(rows.sparkSession)
        rows, total_bytes = bucket_duplicates(rows, shard_bytes)
        n_shards = total_bytes // shard_bytes + 1
        shard = (pmod("identity", lit(n_shards)) + col("repeat")) % n_shards
        return cls(rows.withColumn("shard", shard.cast("int")), n_shards)

    def counting(
        self, key_func: Callable[..., KeyBatch], shards_per_range: int = 2
    ) -> Shards:
        """Add a counting round. Each key range gets ``shards_per_range`` shards' worth of keys."""
        counter = DistributedCounter(self.count // shards_per_range + 1)

        def build_requests(table: pa.Table, *counts: GlobalCounts) -> Mapping:
            return counter.requests(key_func(table, *counts), table["shard"][0].as_py())

        responses = counter.answers(self.map(build_requests, REQUEST_SCHEMA))
        responses = responses.withColumn("round", lit(len(self.answers)))
        return replace(self, answers=(*self.answers, responses))

    def map(self, func: Callable[..., Mapping], schema: StructType | str) -> DataFrame:
        """Apply ``func`` to each shard and return its output columns as a DataFrame."""
        output_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        rounds = range(len(self.answers))

        def apply_without_counts(table: pa.Table) -> pa.Table:
            return to_arrow_table(func(table), output_schema)

        def apply_with_counts(table: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("range")
            totals = (
                responses.filter(pc.field("round") == n)["totals"] for n in rounds
            )
            counts = (
                GlobalCounts(from_binary(column, np.uint32)[0]) for column in totals
            )
            return to_arrow_table(func(table, *counts), output_schema)

        # Re-alias the columns to avoid self-join ambiguity: the responses derive from these rows.
        shards = self.rows.toDF(*self.rows.columns).groupBy("shard")
        if not self.answers:
            return shards.applyInArrow(apply_without_counts, output_schema)
        responses = reduce(DataFrame.union, self.answers).groupBy("shard")
        return shards.cogroup(responses).applyInArrow(apply_with_counts, output_schema)

    def annotate(self, func: Callable[..., Mapping], schema: str) -> DataFrame:
        """Like :meth:`map`, but with one result per document and the ``row`` column preserved."""
        output_schema = StructType(
            [self.rows.schema.toNullable()["row"], *StructType.fromDDL(schema)]
        )
        return self.map(
            lambda table, *counts: {"row": table["row"], **func(table, *counts)},
            output_schema,
        )


def representative_row_mask(shard: pa.Table) -> np.ndarray:
    """Return a mask over a shard's rows that selects one row per document across all shards."""
    identities = shard["identity"].to_numpy().view(np.uint64)
    salts = shard["repeat"].to_numpy()
    return (salts == 0) & ~seen_before(mix_hash(identities, salts))
