"""Tests for language identification on synthetic monolingual and mixed-language texts."""

import pytest

from corpus_pipeline import keep_known_languages
from hailgrid.llm.language_id import identify_languages, fit_language_model
from hailgrid.workspace import create_small_dataframe
from tests.llm.corpus import SYLLABLES, collect_by_doc_id, documents, generate_text


def create_labelled_df(spark, rows):
    return create_small_dataframe(spark, rows, "text STRING, lang STRING")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(n, 100, language), language)
        for language in SYLLABLES
        for n in range(20)
    ]
    invalid_rows = [(None, "dd"), ("no label", None), ("no language", "und")]
    return fit_language_model(create_labelled_df(spark, rows + invalid_rows))


def test_identifies_unseen_texts_ignoring_case_punctuation_and_digits(spark, model):
    texts = [
        generate_text("new", size, language)
        for language in SYLLABLES
        for size in (4, 3000)
    ]
    noisy_texts = [text.upper().replace(" ", "!!! 42 ") for text in texts]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, texts + noisy_texts), model),
        "languages",
        "score",
    )
    assert model.languages == tuple(SYLLABLES)
    assert [row[0] for row in predictions] == [
        [(name, 1.0)] for name in SYLLABLES for _ in range(2)
    ] * 2
    assert all(0.99 < score <= 1 for _, score in predictions)


@pytest.mark.parametrize(
    "sizes", [{"aa": 300, "bb": 100}, {"bb": 500, "cc": 100, "aa": 60}]
)
def test_estimates_language_proportions_in_mixed_text(spark, model, sizes):
    parts = {
        language: generate_text("mixed", size, language)
        for language, size in sizes.items()
    }
    text = " ".join(parts.values())
    (row,) = identify_languages(documents(spark, [text]), model).collect()
    proportions = {
        language: len(part.encode()) / len(text.encode())
        for language, part in parts.items()
    }
    assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
    assert row.languages[0] == (row.lang_pred, pytest.approx(row.score))


@pytest.mark.parametrize("count", [4, 6])
def test_evenly_mixed_text_reports_all_languages_and_is_filtered_out(spark, count):
    def generate_language_text(language_index, seed):
        # Build synthetic languages by applying a Caesar shift to the same syllables.
        shift_table = {
            97 + letter: 97 + (letter + language_index) % 26 for letter in range(26)
        }
        return generate_text(seed, 500).translate(shift_table)

    mixed_text = " ".join(generate_language_text(n, "mixed") for n in range(count))
    rows = [(n, generate_language_text(n, "known"), f"l{n}") for n in range(count)] + [
        (count, mixed_text, None)
    ]
    docs = create_small_dataframe(spark, rows, "doc_id LONG, text STRING, lang STRING")
    proportions = collect_by_doc_id(
        identify_languages(docs, fit_language_model(docs)), "languages"
    )[-1]
    assert dict(proportions) == pytest.approx(
        {f"l{n}": 1 / count for n in range(count)}, abs=0.02
    )
    assert collect_by_doc_id(keep_known_languages(spark, docs, ""), "lang") == [
        f"l{n}" for n in range(count)
    ]


def test_penalty_and_max_mixed_exclude_minor_languages(spark, model):
    docs = documents(spark, [f"{generate_text(1, 400)} {generate_text(1, 20, 'bb')}"])
    assert len(identify_languages(docs, model).first().languages) == 2
    for options in ({"penalty": 100.0}, {"max_mixed": 1}):
        assert identify_languages(docs, model, **options).first().languages == [
            ("aa", 1.0)
        ]


def test_texts_without_letters_are_undetermined_and_unseen_scripts_score_low(
    spark, model
):
    texts = [
        None,
        "",
        " \n",
        "12 345 !!! 😀 ½",
        "ελληνικό κείμενο που δεν διδάχθηκε ποτέ",
    ]
    *non_alphabetic, greek = collect_by_doc_id(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert non_alphabetic == [("und", 0.0)] * 4
    assert greek[0] in SYLLABLES and greek[1] < 0.1


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [generate_text(1, 50)])
    text = generate_text(2, 500)
    tied_model = fit_language_model(
        create_labelled_df(spark, [(text, "zz"), (text, "yy")])
    )
    assert collect_by_doc_id(
        identify_languages(docs, tied_model), "lang_pred", "score"
    ) == [("yy", pytest.approx(0.5))]
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert collect_by_doc_id(
        identify_languages(docs, empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]
