"""Tests for packing documents into sequences of tiered lengths."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hailgrid.llm.chunks import vocabulary_file
from hailgrid.llm.packing import (
    balance_steps,
    fill_windows,
    pack_documents,
    sequence_pieces,
)
from hailgrid.llm.queries import TOKENIZER_FILE
from tests.brute_force import group_by_key
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n, Random(n).choice([5, 30, 90, 400, 1500])) for n in range(150)),
]


def piece_lengths(windows):
    return [(tier, [piece.length for piece in pieces]) for tier, pieces in windows]


@given(st.lists(st.integers(1, 100), max_size=60))
def test_each_token_is_packed_once_and_only_last_window_is_underfilled(lengths):
    windows = fill_windows(lengths, [8, 16, 32])
    packed_positions = [
        (piece.document, piece.start + offset)
        for _, pieces in windows
        for piece in pieces
        for offset in range(piece.length)
    ]
    assert sorted(packed_positions) == [
        (n, pos) for n, length in enumerate(lengths) for pos in range(length)
    ]
    padding = [tier - sum(sizes) for tier, sizes in piece_lengths(windows)]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_long_windows_fill_from_shorter_tiers_and_remainder_uses_short_windows():
    windows = fill_windows([52, 12, 10, 6, 5, 5, 4], [8, 16, 32])
    expected = [(32, [32]), (32, [20, 12]), (16, [10, 6]), (8, [5, 3]), (8, [5, 1])]
    assert piece_lengths(windows) == expected


def test_each_step_balances_tokens_and_cost_across_workers():
    rng = np.random.default_rng(0)
    tiers = rng.permutation(np.repeat([256, 512, 1024], 640))
    costs = (tiers**2 * rng.uniform(0.25, 1, len(tiers))).astype(np.int64)
    steps, worker_ids = balance_steps(tiers, costs, worker_tokens=1024, workers=8)
    assert set(np.bincount(8 * steps + worker_ids, tiers)) == {1024}
    assert len(set(zip(steps, tiers, strict=True))) == len(set(steps))
    loads = np.bincount(8 * steps + worker_ids, costs).reshape(-1, 8)
    assert loads.max(axis=1).sum() < 1.01 * loads.mean(axis=1).sum()


@pytest.mark.parametrize("tokenizer", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_reassembled_pieces_match_reference_token_ids(spark, tokenizer):
    sequences_df = pack_documents(
        documents(spark, TEXTS), vocabulary_file(tokenizer), shard_bytes=10**5
    )
    pieces = sorted(
        sequence_pieces(sequences_df).collect(), key=lambda row: (row.doc_id, row.start)
    )
    tokens_by_doc = group_by_key((row.doc_id, row.tokens) for row in pieces)
    expected = plain.reference_token_ids(TEXTS, tokenizer)
    assert [
        np.frombuffer(b"".join(parts), "<u4").tolist()
        for parts in tokens_by_doc.values()
    ] == expected
    assert all(row.doc_tokens == len(expected[row.doc_id]) for row in pieces)

    sequence_lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id, row.tier]
        sequence_lengths[row.sequence_id, row.tier] += row.length
    assert sum(sequence_lengths.values()) > 0.99 * sum(
        tier for _, tier in sequence_lengths
    )


def test_packing_is_independent_of_input_order_and_partitioning(spark):
    def pack_and_collect(docs):
        return sorted(pack_documents(docs, vocabulary_file(TOKENIZER_FILE)).collect())

    docs = documents(spark, TEXTS)
    assert pack_and_collect(docs) == pack_and_collect(
        docs.repartition(7).sortWithinPartitions("text")
    )


def test_batch_encoding_does_not_merge_tokens_across_documents(spark):
    rng = Random(1)
    parts = [*"   \n\t\x85\xa0 a1!'é日", "the", "'s"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(3000)]
    sequences_df = pack_documents(
        documents(spark, texts), vocabulary_file(TOKENIZER_FILE)
    )
    actual_ids = [[] for _ in texts]
    for piece in sorted(
        sequence_pieces(sequences_df).collect(), key=lambda piece: piece.start
    ):
        actual_ids[piece.doc_id] += np.frombuffer(piece.tokens, "<u4").tolist()
    assert actual_ids == [list(ids) for ids in plain.reference_token_ids(texts)]
