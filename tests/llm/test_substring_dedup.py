"""Tests for substring deduplication."""

from random import Random

import pytest

from hailgrid.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def numbered_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{n}" for n in range(count)]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_match_requires_a_full_window_at_every_offset_pair(spark):
    texts, expected = [], []
    for length, pair in (
        (length, pair) for length in (34, 35) for pair in range(21 * 21)
    ):
        for side, offset in enumerate(divmod(pair, 21)):
            prefix_words = numbered_words(f"lead{length}.{pair}.{side}.", offset)
            texts.append(
                " ".join(
                    prefix_words + numbered_words(f"shared{length}.{pair}.", length)
                )
            )
            expected.append(35 if length == 35 else 0)
    cleaned_df = remove_repeated_passages(documents(spark, texts), shard_bytes=200_000)
    assert collect_by_doc_id(cleaned_df, "n_removed") == expected


@pytest.mark.parametrize("window", [1, 2, 4, 10, 20, 35, 50, 90])
def test_matches_brute_force_on_randomly_spliced_texts(spark, window):
    rng = Random(window)
    source_words = generate_text("source", 2500).split()
    texts = [*EDGE_CASE_TEXTS, "la " * 100, "tick tock " * 18]
    for index in range(40):
        starts = rng.choices(range(len(source_words)), k=2)
        spliced = [
            word
            for start in starts
            for word in source_words[start : start + rng.randrange(150)]
        ]
        texts.append(
            generate_text(index, index) + "\n" + rng.choice(" \t").join(spliced)
        )
    cleaned_df = remove_repeated_passages(
        documents(spark, texts), window, shard_bytes=4000
    )
    actual = collect_by_doc_id(cleaned_df, "text", "n_words", "n_removed")
    assert [
        (plain.words_of(text), n_words - n_removed)
        for text, n_words, n_removed in actual
    ] == [(words, len(words)) for words in plain.deduplicate_words(texts, window)]


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    texts = ["x\ty  a b c\nz \n a b c", "a  b c", "b c", " free\n\ntext ", None]
    cleaned_df = remove_repeated_passages(documents(spark, texts), window=3)
    assert collect_by_doc_id(cleaned_df, "text", "removed_spans") == [
        ("x\ty  z \n ", [(2, 3), (6, 3)]),
        ("", [(0, 3)]),
        ("b c", []),
        (" free\n\ntext ", []),
        (None, []),
    ]


def test_duplicate_rows_count_as_repeated_passages(spark):
    docs = documents(spark, {None: generate_text(1, 40)})
    cleaned_df = remove_repeated_passages(docs.union(docs))
    assert [row.n_removed for row in cleaned_df.collect()] == [40, 40]
