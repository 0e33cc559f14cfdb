"""Tests for prefix signatures, the Jaccard similarity join and connected components."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailgrid.llm import jaccard_join, tiles
from hailgrid.llm.components import smallest_connected
from hailgrid.llm.jaccard_join import mark_near_copies
from hailgrid.llm.signatures import PrefixScheme
from hailgrid.workspace import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)


def assert_matches_brute_force(spark, texts, width, scheme, **options):
    ids = Random(0).sample(range(-1000, 1000), len(texts))
    texts = dict(sorted(zip(ids, texts, strict=True)))
    roots = plain.near_duplicate_components(texts, width, scheme.percent)
    marked_df = mark_near_copies(documents(spark, texts), width, scheme, **options)
    assert collect_by_doc_id(marked_df, "n_shingles", "component_id", "kept") == [
        (len(plain.word_shingles(text, width)), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, text in texts.items()
    ]
    return roots


@settings(max_examples=1500, deadline=None)
@given(
    st.integers(1, 400), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_similarity_threshold_share_a_signature(overlap, percent, split, seed):
    rng = np.random.default_rng(seed)
    scheme = PrefixScheme(percent, class_limits=(3, 6))
    n_unshared = overlap * 100 // percent - overlap
    tokens = rng.integers(0, 2**64, overlap + n_unshared, np.uint64)
    frequencies = rng.integers(rng.integers(2, 9), 9, len(tokens))
    if seed % 2:
        # Worst case: the unshared tokens are the rarest, so they sort first.
        frequencies = np.sort(frequencies)[::-1]
    split_index = overlap + round(split * n_unshared)
    members = (np.arange(split_index), np.r_[:overlap, split_index : len(tokens)])
    first, second = (
        scheme.signatures(tokens[m], frequencies[m], len(m)) for m in members
    )
    assert np.intersect1d(first, second).size


def test_single_shared_token_yields_candidate_only_if_rare():
    scheme = PrefixScheme(80)
    tokens = np.arange(1, 200, dtype=np.uint64)
    token_sets = (tokens[:100], np.append(tokens[:1], tokens[100:]))
    for frequency, n_shared in ((2, 1), (100, 0), (10**6, 0)):
        first, second = (
            scheme.signatures(token_set, np.full(100, frequency), 100)
            for token_set in token_sets
        )
        assert np.intersect1d(first, second).size == n_shared


def test_signature_count_is_bounded_for_large_set_of_frequent_tokens():
    tokens = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    signatures = PrefixScheme(80).signatures(
        tokens, np.full(len(tokens), 10**6), len(tokens)
    )
    assert len(signatures) < 10**6


@pytest.mark.parametrize("class_limits", [(64, 4096), (3, 12)])
def test_near_duplicate_clusters_match_brute_force(spark, class_limits):
    rng = Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\ntwo", "İSTANBUL été straße ǅ ẞ"]
    for cluster_id in range(12):
        variants = [generate_text(cluster_id, rng.choice([6, 40, 120, 300]))]
        for n in range(25):
            variants.append(
                replace_random_words(
                    rng.choice(variants), f"{cluster_id}.{n}", rng.randrange(4)
                )
            )
        texts += rng.sample(variants, 16)
    scheme = PrefixScheme(85, class_limits)
    assert_matches_brute_force(
        spark, texts, 4, scheme, shard_bytes=20_000, block_tokens=600
    )


def test_dense_sets_from_small_vocabulary_match_brute_force(spark):
    rng = Random(2)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 12)))
        for _ in range(250)
    ]
    roots = assert_matches_brute_force(
        spark, texts, 1, PrefixScheme(70, (3, 90)), block_tokens=100
    )
    assert 20 < len(set(roots.values())) < 230


def test_count_links_matches_all_pairs_comparison(spark):
    texts = [
        replace_random_words(generate_text(n % 3, 100), n // 2, n % 4)
        for n in range(120)
    ] + EDGE_CASE_TEXTS * 2
    shingle_sets = [plain.word_shingles(text, 4) for text in texts]
    expected = [
        sum(100 * len(a & b) >= 80 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    marked_df = mark_near_copies(
        documents(spark, texts), 4, count_links=True, block_tokens=900
    )
    assert collect_by_doc_id(marked_df, "n_links") == expected


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    texts = [
        make_text("a", 17),
        make_text("a", 20),
        make_text("b", 84),
        make_text("b", 99),
    ]
    marked_df = mark_near_copies(documents(spark, texts), 1, PrefixScheme(85))
    assert collect_by_doc_id(marked_df, "component_id") == [0, 0, 2, 3]


def test_large_near_duplicate_cluster_produces_linear_edge_count(spark, monkeypatch):
    edge_counts = []

    def components_spy(edges):
        edge_counts.append(edges.filter(edges[0] != edges[1]).count())
        return smallest_connected(edges)

    monkeypatch.setattr(jaccard_join, "smallest_connected", components_spy)
    original = generate_text("crowd", 200)
    texts = [replace_random_words(original, n, n % 3) for n in range(1500)]
    assert set(
        collect_by_doc_id(mark_near_copies(documents(spark, texts)), "component_id")
    ) == {0}
    assert edge_counts == [len(texts) - 1]


def test_templated_pages_below_threshold_produce_no_tiles(spark, monkeypatch):
    tile_counts, original_tiles = [], tiles._tiles

    def tiles_spy(*args):
        tile_counts.append(original_tiles(*args).count().count())
        return original_tiles(*args)

    monkeypatch.setattr(tiles, "_tiles", tiles_spy)
    texts = [
        generate_text("template", 170) + "".join(f" {n}.{k}" for k in range(30))
        for n in range(300)
    ]
    assert all(collect_by_doc_id(mark_near_copies(documents(spark, texts)), "kept"))
    assert tile_counts == [0]


def test_handles_null_ids_shared_ids_and_duplicate_rows(spark):
    first = generate_text(1, 50)
    second = generate_text(2, 50)
    rows = [(doc_id, first) for doc_id in (None, None, 3, 3, 5)] + [
        (5, second),
        (7, second),
    ]
    marked_df = mark_near_copies(
        create_small_dataframe(spark, rows, "doc_id LONG, text STRING")
    )
    assert_same_rows(
        marked_df.select("doc_id", "component_id", "kept"),
        [(None, None, True), (None, None, False), (3, 3, True), (3, 3, False)]
        + [(5, 3, False), (5, 3, False), (7, 3, False)],
    )


def test_long_shuffled_chains_resolve_to_min_node_id(spark):
    nodes = Random(3).sample(range(600), 600)
    chains = (nodes[:500], nodes[500:])
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    roots_df = smallest_connected(
        create_small_dataframe(spark, [*edges, (900, 900)], "a LONG, b LONG")
    )
    assert_same_rows(
        roots_df,
        [(n, min(chain)) for chain in chains for n in chain if n != min(chain)],
    )
