"""Heavily duplicated rows (same id and text) are spread across tasks without affecting results."""

from collections import Counter

import pytest
from pyspark.sql.functions import collect_list, sort_array

from hailgrid.llm.chunks import vocabulary_file
from hailgrid.llm.exact_dedup import mark_exact_copies
from hailgrid.llm.frames import wrap_documents
from hailgrid.llm.html_extraction import extract_main_text
from hailgrid.llm.jaccard_join import mark_near_copies
from hailgrid.llm.line_dedup import remove_repeated_lines
from hailgrid.llm.packing import pack_documents
from hailgrid.llm.quality_rules import apply_quality_rules
from hailgrid.llm.queries import TOKENIZER_FILE
from hailgrid.llm.repeats import bucket_duplicates
from hailgrid.llm.shards import Shards, representative_row_mask
from hailgrid.llm.substring_dedup import remove_repeated_passages
from hailgrid.workspace import create_small_dataframe
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text

LIMIT = 8_000
NAMED = generate_text("named", 60)
UNNAMED = generate_text("unnamed", 60)
ROWS = [
    *[(100, NAMED, "aa", "web", n % 2) for n in range(40)],
    *[(None, UNNAMED, "aa", "web", 0)] * 40,
    (101, NAMED + " end", "aa", "web", 0),
    *[(n, generate_text(n, 60), "aa", "web", 0) for n in range(39)],
]


@pytest.fixture
def docs(spark):
    return create_small_dataframe(spark, ROWS, DOCUMENT_SCHEMA).repartition(5)


def count_duplicate_results(df, *columns):
    """Count rows by the given columns, for the duplicated documents and the near-duplicate."""
    duplicates_df = df.filter("doc_id IS NULL OR doc_id >= 100")
    return Counter(map(tuple, duplicates_df.select(*columns).collect()))


def test_large_duplicate_groups_are_numbered_consecutively(docs):
    bucketed_df, total_bytes = bucket_duplicates(wrap_documents(docs), LIMIT)
    indices_by_doc_id = dict(
        bucketed_df.groupBy("doc_id").agg(sort_array(collect_list("repeat"))).collect()
    )
    assert indices_by_doc_id.pop(100) == indices_by_doc_id.pop(None) == list(range(40))
    assert list(indices_by_doc_id.values()) == [[0]] * 40
    assert total_bytes > sum(len(row[1]) for row in ROWS)


def test_small_duplicate_groups_and_long_texts_are_not_shuffled(spark, capsys):
    rows = [(1, "short", None, None, None)] * 3 + [
        (2, "long " * LIMIT, None, None, None)
    ]
    bucketed_df = bucket_duplicates(
        wrap_documents(create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)), LIMIT
    ).rows
    bucketed_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [row.repeat for row in bucketed_df.collect()] == [0] * 4


def test_duplicates_are_balanced_across_shards_with_one_representative_row(docs):
    shards = Shards.deal(wrap_documents(docs), LIMIT)
    shard_stats = shards.map(
        lambda table: {
            "rows": [len(table)],
            "firsts": [representative_row_mask(table).sum()],
        },
        "rows LONG, firsts LONG",
    ).collect()
    assert max(stats.rows for stats in shard_stats) < 2 * len(ROWS) / shards.count < 40
    assert sum(stats.firsts for stats in shard_stats) == 42


def test_exact_dedup_keeps_one_row_per_duplicate_group(docs):
    marked_df = mark_exact_copies(docs, max_repeat_bytes=LIMIT)
    assert count_duplicate_results(marked_df, "keep_id", "group_size", "kept") == {
        (100, 40, True): 1,
        (100, 40, False): 39,
        (None, 40, True): 1,
        (None, 40, False): 39,
        (101, 1, True): 1,
    }


def test_near_dedup_gives_duplicates_the_same_links_and_keeps_one(docs):
    marked_df = mark_near_copies(docs, count_links=True, shard_bytes=LIMIT)
    assert count_duplicate_results(
        marked_df, "doc_id", "component_id", "n_links", "kept"
    ) == {
        (100, 100, 1, True): 1,
        (100, 100, 1, False): 39,
        (101, 100, 1, False): 1,
        (None, None, 0, True): 1,
        (None, None, 0, False): 39,
    }


def test_line_dedup_matches_earlier_documents_but_not_duplicate_rows(spark, docs):
    earlier_df = create_small_dataframe(
        spark, [(99, UNNAMED, "aa", "web", 0)], DOCUMENT_SCHEMA
    )
    cleaned_df = remove_repeated_lines(
        docs.union(earlier_df), window=1, max_repeat_bytes=LIMIT
    )
    assert count_duplicate_results(cleaned_df, "doc_id", "n_removed_lines") == {
        (100, 0): 40,
        (101, 0): 1,
        (None, 1): 40,
    }


def test_duplicates_across_shards_do_not_inflate_line_frequency(docs):
    quality_df = apply_quality_rules(docs, shard_bytes=LIMIT // 4)
    assert count_duplicate_results(quality_df, "n_frequent_lines", "kept") == {
        (0, True): 81
    }


def test_duplicates_across_shards_count_as_one_page(docs):
    pages_df = docs.filter("NOT doc_id <=> 101").selectExpr(
        "doc_id",
        "doc_id AS page_id",
        "'//site.example' AS url",
        "concat('<p>', text) AS html",
    )
    extracted_df = extract_main_text(pages_df, shard_bytes=LIMIT)
    assert count_duplicate_results(extracted_df, "text", "n_repeated_blocks") == {
        (NAMED, 0): 40,
        (UNNAMED, 0): 40,
    }


def test_substring_dedup_matches_duplicates_across_shards(docs):
    cleaned_df = remove_repeated_passages(docs, shard_bytes=LIMIT)
    assert count_duplicate_results(cleaned_df, "text", "n_removed") == {
        ("", 60): 80,
        ("end", 60): 1,
    }


def test_packing_duplicates_is_independent_of_input_partitioning(docs):
    first, second = (
        sorted(
            pack_documents(
                input_df, vocabulary_file(TOKENIZER_FILE), shard_bytes=LIMIT
            ).collect()
        )
        for input_df in (docs, docs.repartition(2))
    )
    packed_doc_ids = [
        doc_id
        for sequence in first
        for doc_id, piece in zip(sequence.doc_ids, sequence.pieces, strict=True)
        if piece.start == 0
    ]
    assert first == second and Counter(packed_doc_ids) == Counter(
        row[0] for row in ROWS
    )
