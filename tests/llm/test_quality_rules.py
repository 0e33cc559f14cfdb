"""Tests for text statistics and per-host removal of frequent lines."""

from random import Random

from hailgrid.llm.quality_rules import STATISTICS, QualityLimits, apply_quality_rules
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

THREE_DOCUMENT_LIMITS = QualityLimits(max_line_documents=3)


def test_statistics_match_brute_force(spark):
    rng, parts = Random(0), [
        "a",
        "b",
        "é#",
        "<longer-than-eight>",
        " ",
        " ",
        "\t",
        "\n",
        "\r\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(200)]
    texts += EDGE_CASE_TEXTS
    result_df = apply_quality_rules(documents(spark, texts), shard_bytes=10_000)
    assert collect_by_doc_id(result_df, *STATISTICS[:5]) == [
        plain.text_statistics(text) for text in texts
    ]


def test_word_count_and_repetition_thresholds_are_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    repeated_text = f" {make_text('r', 15)}" * 2
    texts = [
        make_text("a", 49),
        make_text("a", 50),
        *(make_text("a", n) + repeated_text for n in (30, 29)),
        None,
    ]
    results = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts)), "base_failed", "kept"
    )
    assert results == [
        (failed, not failed) for failed in (True, False, False, True, True)
    ]


def test_counts_normalised_lines_per_host_across_shards(spark):
    footers = [
        "Été 2013, all rights.",
        "ÉTÉ 2024 all  RIGHTS",
        " été 1999 all rights!\r",
    ] * 2
    texts = {
        n: f"{generate_text(n, 60)}\n{footers[n % 6]}\n\n{generate_text(-n - 1, 9)}"
        for n in range(11)
    }
    ids_by_host = {"four": range(4), "three": range(4, 7), None: range(7, 11)}
    first, second, third = (
        documents(spark, {n: texts[n] for n in ids}, host)
        for host, ids in ids_by_host.items()
    )
    result_df = apply_quality_rules(
        first.union(second).union(third), THREE_DOCUMENT_LIMITS, shard_bytes=500
    )
    assert collect_by_doc_id(
        result_df, "text", "n_frequent_lines", "n_frequent_words", "kept"
    ) == [
        (
            (texts[n], 0, 0, True)
            if n in ids_by_host["three"]
            else (f"{generate_text(n, 60)}\n\n{generate_text(-n - 1, 9)}", 1, 4, True)
        )
        for n in texts
    ]


def test_document_frequency_ignores_repeated_lines_and_duplicate_rows(spark):
    docs = documents(
        spark, [f"menu\nmenu\nmenu\n{generate_text(n, 60)}" for n in range(3)]
    )
    result_df = apply_quality_rules(docs.union(docs), THREE_DOCUMENT_LIMITS)
    assert collect_by_doc_id(result_df, "n_frequent_lines") == [0] * 6


def test_line_frequency_limit_applies_to_large_hosts(spark):
    texts = [
        "ten\n" * (n < 10) + "eleven\n" * (n < 11) + generate_text(n, 60)
        for n in range(3000)
    ]
    cleaned_texts = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts), shard_bytes=200_000), "text"
    )
    assert cleaned_texts == [text.replace("eleven\n", "") for text in texts]


def test_unrelated_documents_on_same_host_do_not_affect_results(spark):
    texts = [
        f"{generate_text('notice', 60)}\n{generate_text(n, 20)}" for n in range(11)
    ]
    unrelated = [generate_text(f"unrelated {n}", 60) for n in range(3000)]
    baseline, with_unrelated = (
        collect_by_doc_id(
            apply_quality_rules(documents(spark, host_texts)),
            "n_frequent_words",
            "kept",
        )[:11]
        for host_texts in (texts, texts + unrelated)
    )
    assert baseline == with_unrelated == [(60, False)] * 11


def test_rejects_document_when_over_half_its_words_are_removed(spark):
    texts = [
        f"{generate_text('notice', 60)}\n{generate_text(n_words, n_words)}"
        for n_words in (0, 59, 60, 200)
    ]
    results = collect_by_doc_id(
        apply_quality_rules(documents(spark, texts), THREE_DOCUMENT_LIMITS),
        "depleted",
        "kept",
    )
    assert results == [(True, False), (True, False), (False, True), (False, True)]
