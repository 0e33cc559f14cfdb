"""Tests that the batch size used to process long texts does not affect results."""

import numpy as np
import pyarrow as pa
import pytest

from hailgrid.llm import language_id, quality_classifier
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_text

MIXED_LANGUAGE_TEXT = " ".join(
    generate_text("mixed", 150, language) for language in SYLLABLES
)
TEXTS = pa.array(
    [
        *EDGE_CASE_TEXTS,
        MIXED_LANGUAGE_TEXT,
        *EDGE_CASE_TEXTS,
        generate_text("long", 400),
        None,
    ]
)


@pytest.mark.parametrize("portion", [1, 7, 1000])
def test_batch_size_does_not_affect_quality_features(monkeypatch, portion):
    expected = quality_classifier.text_features(TEXTS)
    monkeypatch.setattr(quality_classifier, "BATCH_BYTES", portion)
    assert np.array_equal(quality_classifier.text_features(TEXTS), expected)


@pytest.mark.parametrize("portion", [32, 33, 1000])
def test_batch_size_does_not_affect_ngram_counts_or_log_likelihoods(
    monkeypatch, portion
):
    def compute_statistics():
        counts = language_id._NormalisedTexts(TEXTS).bucket_counts()
        log_probs = -np.random.default_rng(0).random((3, len(counts)), np.float32)
        model = language_id.LanguageModel(("aa", "bb"), np.zeros(3), log_probs)
        return counts, *language_id._segment_log_likelihoods(
            TEXTS.filter(has_letters), model
        )

    has_letters = [any(map(str.isalpha, text or "")) for text in TEXTS.to_pylist()]
    expected = compute_statistics()
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", portion)
    assert all(map(np.array_equal, compute_statistics(), expected))
