"""Tests for deduplicating windows of consecutive lines."""

import re
from random import Random

import pytest

from hailgrid.llm.line_dedup import remove_repeated_lines
from hailgrid.workspace import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents


@pytest.mark.parametrize("window", [1, 2, 3])
def test_line_dedup_matches_brute_force(spark, window):
    rng = Random(window)
    lines = ["", " \r", "a", " a\t", "A", "b", "c d", "c  d", "é", "ab"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80)]
    texts += EDGE_CASE_TEXTS
    deduped_df = remove_repeated_lines(documents(spark, texts).repartition(5), window)
    assert collect_by_doc_id(deduped_df, "text") == plain.deduplicate_line_windows(
        texts, window
    )


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    texts = ["a\nb\nc\nd", "x\na\n\nb\nc\nd\n\ny", "a\nb\nz\nc\nd", "b\nc\nd", "", None]
    deduped_df = remove_repeated_lines(documents(spark, texts))
    assert collect_by_doc_id(deduped_df, "text", "n_lines", "n_removed_lines") == [
        (texts[0], 4, 0),
        ("x\n\ny", 8, 5),
        (texts[2], 5, 0),
        ("", 3, 3),
        ("", 1, 0),
        (None, 0, 0),
    ]


def test_null_id_sorts_last_and_duplicate_rows_count_as_one_document(spark):
    text = "a\nb\nc"
    docs = create_small_dataframe(
        spark, [(None, text), (5, text), (5, text)], "doc_id LONG, text STRING"
    )
    deduped_df = remove_repeated_lines(docs).select("doc_id", "text")
    assert_same_rows(deduped_df, [(None, ""), (5, text), (5, text)])


def test_physical_plan_has_no_python_or_window_operators(spark, small_dir, capsys):
    remove_repeated_lines(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Window", capsys.readouterr().out
    )
