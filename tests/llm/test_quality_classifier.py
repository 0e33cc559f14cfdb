"""Tests for the positive-unlabelled quality classifier, with corrupted texts as low-quality data."""

from random import Random

import numpy as np
import pytest

from hailgrid.llm import quality_classifier
from hailgrid.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " > "),
    lambda text: " ".join(text.split()[:4] * 30),
]


def corpus(name: str, size: int, good_share: float) -> list[str]:
    """Generate `size` texts, leaving the first `good_share` fraction clean and corrupting the rest."""
    texts = [
        generate_text(f"{name}{n}", Random(n).randint(40, 200)) for n in range(size)
    ]
    return [
        text if n < good_share * size else CORRUPTIONS[n % 3](text)
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_learns_prior_and_quality_without_negative_labels(spark, good_share):
    docs = documents(spark, corpus("training", 1500, good_share))
    model = fit_quality_model(
        docs, docs.filter(f"doc_id < {1500 * good_share} AND doc_id % 3 = 0")
    )
    assert model.prior == pytest.approx(good_share, abs=0.05)
    scores = collect_by_doc_id(
        score_quality(documents(spark, corpus("held out", 200, 0.5)), model), "score"
    )
    assert (
        np.mean([(score >= 0.5) == (n < 100) for n, score in enumerate(scores)]) >= 0.98
    )


def test_estimated_risk_stays_non_negative_when_model_can_overfit():
    features = np.random.default_rng(0).normal(size=(60, 300)).astype(np.float32)
    features[:, -1], trusted = 1, np.arange(60) < 30
    weights = quality_classifier.minimise_non_negative_risk(
        features, trusted, prior=0.5
    )
    losses = np.logaddexp(0, features @ weights)
    assert losses[~trusted].mean() - 0.5 * losses[trusted].mean() > -0.02


def test_training_sample_is_bounded_and_independent_of_order_and_duplicates(
    spark, monkeypatch
):
    sample_sizes = []
    original_estimate_prior = quality_classifier.estimate_prior

    def spy(features, trusted, folds):
        sample_sizes.append((trusted.sum(), len(features)))
        return original_estimate_prior(features, trusted, folds)

    monkeypatch.setattr(quality_classifier, "estimate_prior", spy)
    docs = documents(spark, corpus("training", 600, 0.7))
    first, second = (
        fit_quality_model(df, df.filter("doc_id < 400"), max_examples=50)
        for df in (docs, docs.union(docs).repartition(5))
    )
    assert sample_sizes == [(50, 100)] * 2
    assert first.weights.tolist() == second.weights.tolist()


def corrupt_unsampled_documents(spark, corrupt):
    """Corrupt the clean, unlabelled documents that fall outside a 300-document sample.

    Return all documents, the trusted subset, the newly corrupted IDs and the clean fraction.
    """
    texts = dict(enumerate(corpus("training", 2000, 0.9)))
    sampled_ids = {
        row.doc_id
        for row in quality_classifier._sample_ids(
            documents(spark, texts), 300
        ).collect()
    }
    corrupted_texts = {
        n: corrupt(texts[n]) for n in range(1000, 1800) if n not in sampled_ids
    }
    docs = documents(spark, texts | corrupted_texts)
    return (
        docs,
        docs.filter("doc_id < 1000"),
        list(corrupted_texts),
        0.9 - len(corrupted_texts) / 2000,
    )


def test_prior_reflects_full_corpus(spark):
    docs, trusted_df, _, good_share = corrupt_unsampled_documents(spark, CORRUPTIONS[0])
    model = fit_quality_model(docs, trusted_df, max_examples=300)
    assert model.prior == pytest.approx(good_share, abs=0.05)


def test_learns_corruption_type_missing_from_initial_sample(spark):
    docs, trusted_df, corrupted_ids, good_share = corrupt_unsampled_documents(
        spark, lambda text: text.replace("a", "4")
    )
    model = fit_quality_model(docs, trusted_df, max_examples=300, prior=good_share)
    passed = np.array(collect_by_doc_id(score_quality(docs, model), "score")) >= 0.5
    assert passed[:1000].mean() >= 0.98 and passed[corrupted_ids].mean() <= 0.02


def test_null_text_scores_as_empty_and_empty_trusted_set_scores_one_half(spark):
    docs = documents(spark, [None, "", *corpus("training", 30, 0.5)])
    scores = collect_by_doc_id(
        score_quality(docs, fit_quality_model(docs, docs.filter("doc_id = 5"))), "score"
    )
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    assert set(
        collect_by_doc_id(
            score_quality(docs, fit_quality_model(docs, docs.limit(0))), "score"
        )
    ) == {0.5}
