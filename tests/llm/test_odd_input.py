"""Tests for operators and stages on nulls, duplicates, long texts, column name collisions and empty tables."""

import pytest
from pyspark.sql.functions import array, create_map, lit

from corpus_pipeline import STAGES
from hailgrid.llm.bpe import BytePairCodec
from hailgrid.llm.chunks import vocabulary_file
from hailgrid.llm.exact_dedup import mark_exact_copies
from hailgrid.llm.html_extraction import extract_main_text
from hailgrid.llm.jaccard_join import mark_near_copies
from hailgrid.llm.language_id import identify_languages, fit_language_model
from hailgrid.llm.line_dedup import remove_repeated_lines
from hailgrid.llm.quality_classifier import fit_quality_model, score_quality
from hailgrid.llm.quality_rules import apply_quality_rules
from hailgrid.llm.queries import RANK_FILE
from hailgrid.llm.substring_dedup import remove_repeated_passages
from hailgrid.workspace import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text

ROW_PRESERVING_OPERATORS = {
    "classifier": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs.limit(5))
    ),
    "near copies": mark_near_copies,
    "rules": apply_quality_rules,
    "lines": remove_repeated_lines,
    "exact copies": mark_exact_copies,
    "pages": lambda docs: extract_main_text(
        docs.selectExpr("*", "doc_id AS page_id", "source AS url", "text AS html")
    ),
    "tokens": lambda docs: BytePairCodec(vocabulary_file(RANK_FILE)).encode(docs),
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "passages": remove_repeated_passages,
}
INTERNAL_COLUMN_NAMES = "row shard identity repeat place salt rank document host lines group size blocks count".split()
RESULT_COLUMN_NAMES = (
    "Score kept n_words n_lines n_blocks token_ids component_id languages".split()
)
CLEAN_ID, LONG_ID = -(2**63), 2**63 - 1
ROWS = [
    *((doc_id, text, "aa", "web", 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(50, generate_text("repeated", 80), "aa", "web", None)] * 2,
    *[(60, generate_text(f"shared id {n}", 80), None, "web", 1) for n in range(2)],
    *[(None, generate_text(f"no id {n}", 80), "aa", None, 1) for n in range(2)],
    *[(None, None, None, None, None)] * 2,
    (70, "x" * 100_000 + "\n" * 50_000 + "y " * 50_000, None, "web", 1),
    (CLEAN_ID, generate_text("clean", 80), "aa", "web", 1),
    (
        LONG_ID,
        "\n".join(generate_text(line, 12) for line in range(12_000)),
        "aa",
        "web",
        1,
    ),
]


def edge_case_documents(spark, rows):
    extra_columns = {
        name: lit(name) for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
    }
    special_char_column = create_map(lit("a"), array(lit(1.5))).alias("an.odd `name`")
    return (
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
        .withColumns(extra_columns)
        .select("*", special_char_column)
    )


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
def test_operators_preserve_rows_and_passthrough_columns(spark, name):
    docs = edge_case_documents(spark, ROWS)
    result_df = ROW_PRESERVING_OPERATORS[name](docs)
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    rows = result_df.collect()
    passthrough_columns = [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        *INTERNAL_COLUMN_NAMES,
    ]
    assert_same_rows(
        [[row[column] for column in passthrough_columns] for row in rows],
        docs.select(*passthrough_columns),
    )
    assert all(row["an.odd `name`"] == {"a": [1.5]} for row in rows)


@pytest.mark.parametrize("name", ROW_PRESERVING_OPERATORS)
@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None, None)]], ids=["empty", "all null"]
)
def test_operators_accept_empty_or_all_null_table(spark, name, rows):
    assert len(
        ROW_PRESERVING_OPERATORS[name](edge_case_documents(spark, rows)).collect()
    ) == len(rows)


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[:-1]])
def test_filter_stages_preserve_schema_and_clean_documents(spark, stage):
    docs = edge_case_documents(spark, ROWS)
    filtered_df = stage(spark, docs, "")
    assert filtered_df.dtypes == docs.dtypes
    rows = filtered_df.collect()
    assert {row[:2] for row in ROWS[-2:]} <= {row[:2] for row in rows}
    assert sum(row.doc_id == 60 for row in rows) == 2
    assert sum(row.doc_id is None and row.text is not None for row in rows) == 2
    assert all(
        row[name] == name
        for row in rows
        for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES
    )


def test_last_stage_packs_every_row(spark):
    sequences_df = STAGES[-1][1](spark, edge_case_documents(spark, ROWS), "")
    pieces_df = sequences_df.selectExpr("inline(arrays_zip(doc_ids, pieces))")
    assert_same_rows(
        pieces_df.filter("pieces.start = 0").select("doc_ids"),
        [row[:1] for row in ROWS],
    )


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stages_accept_empty_table(spark, stage):
    assert stage(spark, edge_case_documents(spark, []), "").collect() == []
