"""Tests for exact text deduplication using radix partitioning."""

from random import Random

import pytest

from hailgrid.llm.exact_dedup import mark_exact_copies
from hailgrid.workspace import create_small_dataframe
from tests.brute_force import group_by_key
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents


@pytest.mark.parametrize("first_digit_bytes", [1, 64])
def test_duplicate_groups_match_brute_force(spark, first_digit_bytes):
    rng = Random(0)
    prefixes = ["", "é" * 31, "x" * 63, "x" * 64, "x" * 4159, "x" * 4160, "x" * 9000]
    texts = [
        rng.choice(prefixes) + "".join(rng.choices("aAéè \n", k=3)) for _ in range(400)
    ]
    texts += EDGE_CASE_TEXTS
    keys = ["".join(plain.words_of(text)) for text in texts]
    groups = group_by_key(
        (key, (-len(texts[i] or ""), i)) for i, key in enumerate(keys)
    )
    marked_df = mark_exact_copies(documents(spark, texts), first_digit_bytes)
    assert collect_by_doc_id(marked_df, "keep_id", "group_size", "kept") == [
        (min(groups[key])[1], len(groups[key]), min(groups[key])[1] == i)
        for i, key in enumerate(keys)
    ]


def test_long_texts_with_small_differences_are_not_duplicates(spark):
    texts = [
        "x" * i + "y" + "x" * (299_999 - i) for i in (0, 63, 64, 4160, 299_999, 299_999)
    ]
    assert collect_by_doc_id(mark_exact_copies(documents(spark, texts)), "keep_id") == [
        0,
        1,
        2,
        3,
        4,
        4,
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (9, "a"),
        (9, "a"),
        (9, "b"),
        (None, "c "),
        (1, "c"),
        (2, None),
        (3, ""),
    ]
    marked_df = mark_exact_copies(
        create_small_dataframe(spark, rows, "doc_id LONG, text STRING")
    )
    expected = [(9, 3, False), (9, 3, True), (9, 3, False), (9, 1, True)]
    expected += [(None, 2, True), (None, 2, False), (2, 2, True), (2, 2, False)]
    assert_same_rows(
        marked_df, [row + result for row, result in zip(rows, expected, strict=True)]
    )
