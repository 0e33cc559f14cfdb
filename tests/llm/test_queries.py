"""Tests for the named queries and the pipeline against SQL, reference libraries and held-out labels."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256
from statistics import mean

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from hailgrid.crosscheck import get_query_sql
from hailgrid.llm import queries
from tests.comparing import assert_matches_sql
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    stored,
)

EXACT_QUERIES = [
    queries.near_copy_groups,
    queries.deduplicated_lines,
    queries.exact_copy_groups,
    queries.deduplicated_passages,
]


@pytest.fixture(scope="module")
def odd_texts_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-texts")
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(filter(None, EDGE_CASE_TEXTS)) + generate_text(1, 30),
    ] * 2
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("folder", ["medium_dir", "odd_texts_dir"])
@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    connection = duckdb.connect()
    connection.register(
        "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
    )
    assert_matches_sql(query(spark, data_dir), connection, get_query_sql(query))


def test_quality_is_predicted_for_held_out_documents(spark, medium_dir):
    labels = stored(medium_dir, "labels", "quality")
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 3) == 1) for row in rows)
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert mean(row.predicted == label for row in held_out) >= 0.9


def test_languages_are_predicted_for_held_out_documents(spark, medium_dir):
    labels = stored(medium_dir, "documents", "lang")
    rows = queries.document_languages(spark, medium_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 4) == 2) for row in rows)
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_quality_verdicts_match_reference_statistics(spark, medium_dir):
    expected = map(
        plain.text_statistics, stored(medium_dir, "documents", "text").values()
    )
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    assert collect_by_doc_id(verdicts_df, *verdicts_df.columns[1:6]) == list(expected)


def test_token_digests_match_tiktoken(spark, small_dir):
    encoding = plain.load_tiktoken_encoding()
    expected = []
    for text in stored(small_dir, "documents", "text").values():
        ids = encoding.encode_ordinary(text or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        )
        expected.append((len(ids), *digests))
    round_trips_df = queries.token_round_trips(spark, small_dir)
    assert (
        collect_by_doc_id(round_trips_df, "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_piece_checksums_match_reference_token_ids(spark, small_dir):
    texts = stored(small_dir, "documents", "text")
    tokens_by_doc = dict(
        zip(texts, plain.reference_token_ids(texts.values()), strict=True)
    )
    pieces = queries.packed_pieces(spark, small_dir).collect()
    sequence_lengths = Counter()
    for piece in pieces:
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, "<u4"))
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, tokens_by_doc.values()))
    assert (
        sum(length not in (256, 512, 1024) for length in sequence_lengths.values()) <= 1
    )


def test_page_texts_match_sample_page_articles(spark, medium_dir):
    pages = stored(medium_dir, "pages", "html")
    for row in queries.page_texts(spark, medium_dir).collect():
        article = "".join(
            re.findall("<article>(.*)</article>", pages.pop(row.page_id) or "", re.S)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (text, len(text))
    assert not pages


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path, output):
    original = generate_text("original", 200)
    passage = generate_text("passage", 60)
    texts = {
        1: original,
        2: original.replace(" ", "", 1),
        3: replace_random_words(original, 3, edits=2),
        4: f"{generate_text(4, 90)} {passage}",
        5: f"{passage} {generate_text(5, 90)}",
        6: passage,
        7: "12 345 !!!",
    }
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path), output).collect()

    stage_dfs = [
        spark.read.parquet(f"{output}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 6],
        [1, 3, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 4, 5],
    ]
    expected_texts = [original, f"{generate_text(4, 90)} ", generate_text(5, 90)]
    assert collect_by_doc_id(stage_dfs[-1], "text", "n_chars") == [
        (text, len(text)) for text in expected_texts
    ]
    assert sum(row.n_tokens for row in sequences) == sum(
        map(len, plain.reference_token_ids(expected_texts))
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, output
):
    interrupted_dir = tmp_path / "stopped"
    passage = generate_text("passage", 60)
    with pytest.raises(ValueError, match="no finished stage"):
        corpus_pipeline.resume(spark, "", str(interrupted_dir), output)

    texts = [f"{passage} {generate_text(n, 90)}" for n in range(2)]
    documents(spark, [*texts, "dropped later"]).write.parquet(
        f"{interrupted_dir}/exact_dedup"
    )
    documents(spark, texts).write.parquet(f"{interrupted_dir}/jaccard_join")
    (interrupted_dir / "substring_dedup" / "_temporary").mkdir(parents=True)
    files_before = sorted(interrupted_dir.rglob("*"))

    sequences = corpus_pipeline.resume(
        spark, "", str(interrupted_dir), output
    ).collect()
    expected_texts = [generate_text(n, 90) for n in range(2)]
    assert (
        collect_by_doc_id(spark.read.parquet(f"{output}/substring_dedup"), "text")
        == expected_texts
    )
    assert sum(row.n_tokens for row in sequences) == sum(
        map(len, plain.reference_token_ids(expected_texts))
    )
    assert sorted(interrupted_dir.rglob("*")) == files_before
    assert (
        corpus_pipeline.resume(spark, "", output, f"{tmp_path}/unused").collect()
        == sequences
    )
