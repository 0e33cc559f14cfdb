"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

1. Count shingle frequencies across the corpus. Documents with too many unique shingles to have a
   match are pruned; the rest get prefix signatures (:mod:`hailgrid.llm.signatures`). Identical
   shingle sets are deduplicated.
2. Verify each set against one *pivot* with which it shares a signature. The sets that match a
   pivot form its *core*. They are already connected, so pairs within a core can be skipped.
3. Verify all remaining pairs that share a signature, in tiles of bounded size
   (:mod:`hailgrid.llm.tiles`) that return only the edges that merge components.

No candidate is dropped, yet the pairs in a large near-duplicate cluster are never materialised.
"""

from collections.abc import Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from hailgrid.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    segment_sums,
    seen_before,
    to_binary,
    to_lists,
)
from hailgrid.llm.components import smallest_connected
from hailgrid.llm.frames import (
    document_key,
    row_index_in_group,
    settle,
    unwrap_documents,
    with_group_aggregates,
    wrap_documents,
)
from hailgrid.llm.shards import SHARD_BYTES, Shards, representative_row_mask
from hailgrid.llm.signatures import PrefixScheme
from hailgrid.llm.tallies import GlobalCounts, KeyBatch
from hailgrid.llm.tiles import links_beyond_cores, count_similar_documents
from hailgrid.llm.words import Words, mix_hash, sequence_hashes

BLOCK_TOKENS = 1 << 17

_ASCII_LOWER = bytes(range(256)).lower()
_MAX_SETS_PER_BLOCK = 512
# If a pivot's unmatched sets fill more blocks than this, they are retried with a new pivot.
_LARGE_GROUP_BLOCKS = 8


def mark_near_copies(
    docs: DataFrame,
    shingle_words: int = 5,
    scheme: PrefixScheme = PrefixScheme(percent=80),
    count_links: bool = False,
    shard_bytes: int = SHARD_BYTES,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Group documents with similar shingle sets into connected components.

    A set holds the distinct n-grams of ``shingle_words`` words, ASCII-lowercased and compared by
    64-bit hash; a shorter text is one shingle. Adds ``n_shingles``, ``component_id`` (the group's
    smallest ``doc_id``) and ``kept``, true for the document with that id. ``count_links`` also adds
    ``n_links``, the number of similar documents, which requires verifying pairs within cores too.

    A text that is null or has no words matches nothing. The same holds for a row with a null id,
    whose component is null. Different texts with the same id are compared separately but share
    their edges and ``kept`` flag. Among rows with the same id and text, at most one is ``kept``.
    """
    if shingle_words < 1 or not 0 < scheme.percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be 1 to 100 percent"
        )
    sharded = Shards.deal(wrap_documents(docs), shard_bytes)
    rows = sharded.rows.withColumn("document", document_key())
    shards = Shards(rows.drop("row"), sharded.count)
    shards = shards.counting(
        lambda table: KeyBatch(_shingle_sets(table, shingle_words)[0])
    )
    doc_signatures = settle(
        shards.map(
            partial(_compute_signatures, shingle_words, scheme),
            "document STRUCT<unnamed: BOOLEAN, doc_id: LONG, variant: LONG>, repeat LONG,"
            " size LONG, digest BINARY, tokens ARRAY<LONG>, signatures ARRAY<LONG>,"
            " centrality DOUBLE",
        )
    ).withColumn("doc_id", col("document.doc_id"))
    candidates = doc_signatures.filter("size(signatures) > 0 AND doc_id IS NOT NULL")
    sets = _deduplicate_sets(candidates, block_tokens)
    members = _cluster_by_pivot(sets, scheme)
    canonical_ids = sets.select("digest", col("doc_id").alias("original"))
    roots = smallest_connected(
        _join_to_documents(candidates, canonical_ids)
        .select("document.doc_id", "original")
        .union(members.filter("core").select("doc_id", "pivot_id"))
        .union(links_beyond_cores(sets, members, scheme))
    )
    row_key = ["document", "repeat"]
    components = (
        doc_signatures.select(*row_key, "doc_id", "size")
        .distinct()
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            *row_key, "size AS n_shingles", "coalesce(root, doc_id) AS component_id"
        )
    )
    if count_links:
        link_counts = _join_to_documents(
            candidates, _link_counts(sets, members, scheme)
        )
        components = components.join(link_counts, "document", "left").fillna(
            0, "n_links"
        )
    is_first = col("repeat") + row_index_in_group(*row_key) == 0
    is_kept = col("component_id").eqNullSafe(col("doc_id")) & is_first
    marked = rows.join(components, row_key).withColumn("kept", is_kept)
    return unwrap_documents(marked, docs, [*components.drop(*row_key).columns, "kept"])


def _shingle_sets(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(table["text"], _ASCII_LOWER)
    is_short = (words.counts > 0) & (words.counts < width)
    counts = np.maximum(words.counts - width + 1, is_short)
    text_indices = counts_to_parent_indices(counts)
    shingles = np.empty(len(text_indices), np.uint64)
    shingles[~is_short[text_indices]] = words.window_hashes(
        words.window_starts(width), width
    )
    short_text_words = words.hashes[
        concat_ranges(words.bounds[:-1][is_short], words.counts[is_short])
    ]
    shingles[is_short[text_indices]] = sequence_hashes(
        short_text_words, words.counts[is_short]
    )
    is_first = ~seen_before(mix_hash(shingles, text_indices))
    return shingles[is_first], counts_to_offsets(
        segment_sums(is_first, counts_to_offsets(counts))
    )


def _compute_signatures(
    width: int, scheme: PrefixScheme, table: pa.Table, counts: GlobalCounts
) -> Mapping:
    """Compute each set's size and, for match candidates, its shared tokens and signatures."""
    tokens, offsets = _shingle_sets(table, width)
    frequencies = counts.of(tokens)
    sizes = np.diff(offsets)
    digests = np.stack(
        [segment_sums(mix_hash(tokens, seed), offsets) for seed in (1, 2)], axis=1
    )
    n_shared = segment_sums(frequencies > 1, offsets)
    is_candidate = (
        (sizes > 0)
        & (n_shared >= scheme.least_overlap(sizes))
        & representative_row_mask(table)
    )
    is_shared = (frequencies > 1) & np.repeat(is_candidate, sizes)
    tokens, frequencies = tokens[is_shared], frequencies[is_shared]
    offsets = counts_to_offsets(n_shared * is_candidate)

    signatures = [tokens[:0]] * len(table)
    centrality = np.zeros(len(table))
    for row in np.flatnonzero(is_candidate):
        span = slice(offsets[row], offsets[row + 1])
        signatures[row] = scheme.signatures(
            tokens[span], frequencies[span], int(sizes[row])
        )
        centrality[row] = np.log(frequencies[span]).sum() / sizes[row]
    return {
        "document": table["document"],
        "repeat": table["repeat"],
        "size": sizes,
        "digest": to_binary(digests.ravel(), 2 * np.arange(len(table) + 1)),
        "tokens": to_lists(tokens.view(np.int64), offsets),
        "signatures": to_lists(
            np.concatenate(signatures).view(np.int64),
            counts_to_offsets([*map(len, signatures)]),
        ),
        "centrality": centrality,
    }


def _deduplicate_sets(candidates: DataFrame, block_tokens: int) -> DataFrame:
    """Return one row per distinct set, with an id, its minimum doc id and size in ``blocks``."""
    set_aggs = [
        first(name).alias(name)
        for name in ("size", "tokens", "signatures", "centrality")
    ]
    sets = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *set_aggs
    )
    blocks = greatest(size("tokens") / block_tokens, lit(1 / _MAX_SETS_PER_BLOCK))
    return settle(
        sets.withColumns({"set": monotonically_increasing_id(), "blocks": blocks})
    )


def _join_to_documents(candidates: DataFrame, digest_lookup: DataFrame) -> DataFrame:
    """Join per-set values to each ``document`` on ``digest``."""
    documents = candidates.select("digest", "document")
    joined = with_group_aggregates(
        documents, ["digest"], spread_by="document", lookup=digest_lookup
    )
    return joined.drop("digest")


def _link_counts(
    sets: DataFrame, members: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    match_counts = count_similar_documents(sets, members, scheme).union(
        sets.selectExpr("set", "copies - 1")
    )
    totals = match_counts.groupBy("set").agg(F.sum("partners").alias("n_links"))
    return totals.join(sets, "set").select("digest", "n_links")


def _cluster_by_pivot(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Assign each ``set`` a ``pivot``, a ``core`` flag and its group's block count (``parts``).

    The initial pivots are the sets with the most frequent tokens, which favours an original over
    its edited copies. Large unmatched groups are retried with hash-selected pivots for as long as
    each round shrinks them enough.
    """
    assigned, retry_count = [], float("inf")
    pending, priority = sets, col("centrality")
    while True:
        members = settle(_verify_against_pivots(pending, priority, scheme))
        needs_retry = ~col("core") & (col("parts") > _LARGE_GROUP_BLOCKS)
        previous_count = retry_count
        retry_count = members.filter(needs_retry).count()
        if not 0 < retry_count < 0.8 * previous_count:
            return reduce(DataFrame.union, [*assigned, members])
        assigned.append(members.filter(~needs_retry))
        pending = sets.join(members.filter(needs_retry), "set", "left_semi")
        priority = xxhash64("set", lit(len(assigned)))


def _verify_against_pivots(
    sets: DataFrame, priority: Column, scheme: PrefixScheme
) -> DataFrame:
    """Verify each set against the highest-priority set that shares a signature with it."""
    rank_key = struct(priority.alias("priority"), "set").alias("bid")
    index = sets.select("set", rank_key, explode("signatures").alias("signature"))
    pivot_candidates = with_group_aggregates(
        index, ["signature"], [F.max("bid").alias("best")], spread_by="set"
    )
    assignments = pivot_candidates.groupBy("set").agg(
        F.max("best")["set"].alias("pivot")
    )
    pivots = sets.selectExpr(
        "set AS pivot",
        "doc_id AS pivot_id",
        "size AS pivot_size",
        "tokens AS pivot_tokens",
    )
    pairs = with_group_aggregates(
        assignments, ["pivot"], spread_by="set", lookup=pivots
    ).join(sets, "set")
    overlap = size(array_intersect("tokens", "pivot_tokens")).cast("long")
    is_core = scheme.are_similar(overlap, col("size"), col("pivot_size")).alias("core")
    members = settle(
        pairs.select("set", "doc_id", "blocks", "pivot", "pivot_id", is_core)
    )
    n_parts = least(ceil(F.sum("blocks")), count("*")).alias("parts")
    return with_group_aggregates(members, ["pivot", "core"], [n_parts], spread_by="set")
