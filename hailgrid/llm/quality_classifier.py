"""Positive-unlabelled (PU) quality classifier, trained on trusted documents and unlabelled text.

Unlabelled text is a mixture of positives (high quality) and negatives (low quality). If a fraction
``prior`` of it is positive, the negative risk is the unlabelled risk minus ``prior`` times the risk
on trusted text. A flexible model can drive this estimate below zero by overfitting, so training
keeps it non-negative (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017). The class prior is estimated first (Garg et al., "Mixture Proportion Estimation and PU
Learning", 2021).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, pmod, xxhash64

from hailgrid.llm.arrays import (
    from_binary,
    counts_to_parent_indices,
    segment_sums,
    seen_before,
    to_binary,
)
from hailgrid.llm.frames import BATCH_BYTES, map_texts, settle
from hailgrid.llm.quality_rules import count_repeated_words
from hailgrid.llm.words import Words, mix_hash
from hailgrid.session import changed_settings

# Character classes for the byte histogram. All other bytes fall into class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *" \n",
    *string.punctuation,
)
_BYTE_TO_CLASS = bytes(
    next(
        (n for n, byte_class in enumerate(_BYTE_CLASSES, 1) if chr(byte) in byte_class),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 128
_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 5
_STEPS = 400
_LEARNING_RATE = 0.2
_FOLDS = 3
_SIGNIFICANCE_LEVEL = 0.1
_BLOCK_DOCUMENTS = 4096
# Sums are aggregated as integer multiples of this unit, so the result is order-independent.
_SUM_UNIT = 2.0**-20
_RISK_TOLERANCE = 1e-5


@dataclass(frozen=True)
class QualityModel:
    """Logistic model ``weights`` and the positive class ``prior`` used to train them."""

    weights: np.ndarray
    prior: float


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    max_examples: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Train a classifier using the documents whose ``doc_id`` is in ``trusted`` as positives.

    An initial model is fitted on up to ``max_examples`` trusted documents and up to as many from
    all documents, sampled by id hash. Only their features are collected, under a kilobyte each. If
    the sample omits any document, the prior and the risk are then computed over all of ``docs``.

    Documents are deduplicated by id. Those with a null id are deduplicated by text and are never
    trusted. If there are no trusted documents, the model scores every text 0.5.
    """
    positives = _sample_ids(trusted, max_examples).withColumn("trusted", lit(True))
    unlabelled = _sample_ids(docs, max_examples).withColumn("trusted", lit(False))
    sampled = docs.select("doc_id", "text").join(
        broadcast(positives.union(unlabelled)), "doc_id"
    )
    examples = map_texts(sampled, _packed_features, "features BINARY").groupBy(
        "trusted", "doc_id"
    )
    examples = examples.agg(F.min("features").alias("features")).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("trusted", "ascending")])
    features = from_binary(examples["features"], np.float32)[0].reshape(-1, _FEATURES)
    is_trusted = examples["trusted"].to_numpy()
    if is_trusted.all() or not is_trusted.any():
        return QualityModel(np.zeros(_FEATURES), 0.5)
    folds = _assign_folds(examples["doc_id"].to_numpy())
    initial_prior = (
        estimate_prior(features, is_trusted, folds) if prior is None else prior
    )
    weights = minimise_non_negative_risk(features, is_trusted, initial_prior)
    if (~is_trusted).sum() < max_examples and docs.filter("doc_id IS NULL").isEmpty():
        return QualityModel(weights, initial_prior)
    corpus = _CorpusFeatures(docs)
    if prior is None:
        prior = _estimate_class_prior(features, is_trusted, folds, corpus.total)
    return QualityModel(
        _minimise_corpus_risk(features, is_trusted, prior, corpus, weights), prior
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1: the probability that a text is as good as the trusted ones.

    The score depends only on the text, all of which is used. Null text is scored as empty.
    """
    return map_texts(
        docs,
        lambda texts: {
            "score": _sigmoid((text_features(texts) * model.weights).sum(axis=1))
        },
        "score DOUBLE",
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature vector for each text.

    It contains histograms of character classes, word lengths and hashed words, then repetition
    ratios, the inverse square root of the word count and a constant for the intercept.
    """
    words = Words(texts)
    class_ids = np.frombuffer(words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    length_bins = (
        np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS).astype(np.int16) - 1
    )
    buckets = (words.hashes % np.uint64(_WORD_BUCKETS)).astype(np.int16)

    def build_histograms(
        bounds: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.zeros(len(texts) * n_bins, np.int64)
        for start in range(0, len(values), BATCH_BYTES):
            end = start + BATCH_BYTES
            text_indices = counts_to_parent_indices(np.diff(bounds.clip(start, end)))
            counts += np.bincount(
                text_indices * n_bins + values[start:end], minlength=len(counts)
            )
        counts = counts.reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    n_words = np.maximum(words.counts, 1)
    columns = [
        build_histograms(words.offsets, class_ids, len(_BYTE_CLASSES) + 1),
        build_histograms(words.bounds, length_bins, _WORD_LENGTH_BINS),
        build_histograms(words.bounds, buckets, _WORD_BUCKETS),
        segment_sums(seen_before(mix_hash(words.hashes, words.owners)), words.bounds)
        / n_words,
        count_repeated_words(words, 2) / n_words,
        count_repeated_words(words, 5) / n_words,
        1 / np.sqrt(n_words),
        np.ones(len(texts)),
    ]
    return np.column_stack(columns).astype(np.float32)


class _CorpusFeatures:
    """Features and folds of all documents, materialised in blocks determined only by their ids."""

    def __init__(self, docs: DataFrame):
        def pack_block(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("doc_id")
            features = from_binary(rows["features"])[0]
            folds = _assign_folds(rows["doc_id"].to_numpy())
            return pa.table(
                {"features": [features.tobytes()], "folds": [folds.tobytes()]}
            )

        doc_id = coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("doc_id")
        rows = map_texts(
            docs.select(doc_id, "text"), _packed_features, "features BINARY"
        )
        rows = rows.groupBy("doc_id").agg(F.min("features").alias("features"))
        n_blocks = docs.select(doc_id).distinct().count() // _BLOCK_DOCUMENTS + 1
        blocks = rows.withColumn("block", pmod(xxhash64("doc_id"), lit(n_blocks)))
        blocks = blocks.groupBy("block").applyInArrow(
            pack_block, "features BINARY, folds BINARY"
        )
        self._blocks = settle(blocks).coalesce(n_blocks)

    def total(
        self, block_func: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply ``block_func`` to each block's features and folds, and sum the 1-D results."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            units = 0
            for batch in batches:
                for packed, folds in zip(*batch.columns, strict=True):
                    features = np.frombuffer(packed.as_py(), np.float32).reshape(
                        -1, _FEATURES
                    )
                    sums = block_func(features, np.frombuffer(folds.as_py(), np.uint8))
                    units += np.rint(sums / _SUM_UNIT).astype(np.int64)
            if np.ndim(units):
                yield pa.record_batch({"cell": np.arange(len(units)), "units": units})

        partial_sums = self._blocks.mapInArrow(sum_partition, "cell LONG, units LONG")
        single_row_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
        with changed_settings(partial_sums.sparkSession, single_row_batch_conf):
            totals = partial_sums.groupBy("cell").sum("units").collect()
        return np.array([units for _, units in sorted(totals)]) * _SUM_UNIT


def estimate_prior(
    features: np.ndarray, trusted: np.ndarray, folds: np.ndarray
) -> float:
    """Estimate the fraction of positives among the unlabelled examples."""
    unlabelled = features[~trusted], folds[~trusted]
    return _estimate_class_prior(
        features, trusted, folds, lambda func: func(*unlabelled)
    )


def _estimate_class_prior(
    features: np.ndarray, trusted: np.ndarray, folds: np.ndarray, total: Callable
) -> float:
    """Estimate the fraction of positives in the unlabelled documents that ``total`` aggregates.

    Each fold is scored by a trusted-versus-unlabelled model trained on the other folds. Above a
    high enough threshold all examples are positive, so the fraction of unlabelled examples there is
    ``prior`` times the fraction of trusted ones. Each fold uses the threshold that minimises the
    other folds' upper bounds on that ratio; choosing its own would introduce selection bias.
    """
    fold_models = []
    for fold in np.unique(folds):
        held_out = folds == fold
        if all(len(set(trusted[split])) == 2 for split in (held_out, ~held_out)):
            weights = _fit_logistic_regression(features[~held_out], trusted[~held_out])
            scores = (features[held_out & trusted] * weights).sum(axis=1)
            thresholds = np.append(
                -np.inf, np.percentile(scores, range(100), method="lower")
            )
            fold_models.append((fold, weights, thresholds))
    if not fold_models:
        return 0.5

    def count_above_thresholds(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        above_masks = (
            (features[folds == fold] * weights).sum(axis=1)[:, None] >= thresholds
            for fold, weights, thresholds in fold_models
        )
        return np.concatenate([mask.sum(axis=0) for mask in above_masks])

    counts = count_above_thresholds(features[trusted], folds[trusted]), total(
        count_above_thresholds
    )
    curves = [
        *map(
            _ratios_above_thresholds,
            *(group.reshape(len(fold_models), -1) for group in counts),
        )
    ]
    summed_bounds = sum(bounds for _, bounds in curves)
    estimates = [ratios[np.argmin(summed_bounds - bounds)] for ratios, bounds in curves]
    return float(np.clip(np.mean(estimates), 0.01, 0.99))


def minimise_non_negative_risk(
    features: np.ndarray, trusted: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise the positive plus the estimated negative logistic risk."""
    pos_weights = prior * _mean_weights(trusted)
    neg_weights = _mean_weights(~trusted) - pos_weights

    def loss_gradient(margins: np.ndarray) -> np.ndarray:
        probs = _sigmoid(margins)
        if neg_weights @ np.logaddexp(0, margins) < 0:
            return -neg_weights * probs
        return pos_weights * (probs - 1) + neg_weights * probs

    return _run_gradient_descent(features, trusted, loss_gradient)


def _minimise_corpus_risk(
    features: np.ndarray,
    trusted: np.ndarray,
    prior: float,
    corpus: _CorpusFeatures,
    start: np.ndarray,
) -> np.ndarray:
    """Minimise the non-negative risk with the whole corpus as the unlabelled set.

    Each evaluation scans all features, so this uses Newton's method, which needs few iterations.
    Each step gives the negative risk as much weight as it can without driving it below zero.
    """
    centre, scales, l2_penalty = _fit_feature_scaling(features, trusted)
    positives = (features[trusted] - centre) * scales

    def compute_newton_step(
        weights: np.ndarray, neg_weight: float
    ) -> tuple[float, np.ndarray, float, float]:
        loss, grad, hessian = _mean_losses(
            corpus.total(
                lambda block, _: _loss_sums((block - centre) * scales, weights)
            )
        )
        loss_as_neg, grad_as_neg, _ = _mean_losses(_loss_sums(positives, weights))
        loss_as_pos, grad_as_pos, pos_hessian = _mean_losses(
            _loss_sums(-positives, weights)
        )
        pos_risk = prior * loss_as_pos + l2_penalty @ weights**2 / 2
        pos_grad = prior * grad_as_pos + l2_penalty * weights
        neg_risk = loss - prior * loss_as_neg
        neg_grad = grad - prior * grad_as_neg
        hessian = neg_weight * hessian + (1 - neg_weight) * prior * pos_hessian
        inverse = np.linalg.inv(hessian + np.diag(l2_penalty + 1e-9))
        slack = neg_risk - neg_grad @ inverse @ pos_grad
        sensitivity = neg_grad @ inverse @ neg_grad
        neg_weight = np.clip(slack / (sensitivity + 1e-12), 0, 1)
        step = -inverse @ (pos_grad + neg_weight * neg_grad)
        expected_decrease = (
            max(neg_risk, 0) - max(neg_risk + neg_grad @ step, 0) - pos_grad @ step
        )
        return pos_risk + max(neg_risk, 0), step, expected_decrease, neg_weight

    weights = start / scales
    weights[-1] += start @ centre
    risk, step, expected_decrease, neg_weight = compute_newton_step(weights, 1.0)
    while expected_decrease > _RISK_TOLERANCE:
        trial = compute_newton_step(weights + step, neg_weight)
        if trial[0] < risk - expected_decrease / 100:
            weights += step
            risk, step, expected_decrease, neg_weight = trial
        else:
            step, expected_decrease = step / 2, expected_decrease / 2
    return _unscale_weights(weights, centre, scales)


def _loss_sums(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the count and summed loss, gradient and upper Hessian, treating rows as negatives."""
    features = features.astype(float)
    margins = features @ weights
    probs = _sigmoid(margins)
    weighted = features * np.sqrt(probs * (1 - probs))[:, None]
    hessian = (weighted.T @ weighted)[np.triu_indices(_FEATURES)]
    return np.r_[
        len(margins), np.logaddexp(0, margins).sum(), probs @ features, hessian
    ]


def _mean_losses(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Unpack the output of :func:`_loss_sums` into the mean loss, gradient and Hessian."""
    (loss,), gradient, upper_values = np.split(sums[1:] / sums[0], [1, 1 + _FEATURES])
    hessian = np.empty((_FEATURES, _FEATURES))
    upper_indices = np.triu_indices(_FEATURES)
    hessian[upper_indices] = hessian.T[upper_indices] = upper_values
    return loss, gradient, hessian


def _ratios_above_thresholds(
    trusted: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ratio of unlabelled to trusted rates above each threshold, and its upper bound.

    Each argument holds the group's size followed by its counts at or above the thresholds.
    """
    trusted_rate, unlabelled_rate = (
        counts[1:] / counts[0] for counts in (trusted, others)
    )
    error_bound = sum(
        np.sqrt(np.log(4 / _SIGNIFICANCE_LEVEL) / (2 * counts[0]))
        for counts in (trusted, others)
    )
    return (
        unlabelled_rate / trusted_rate,
        (unlabelled_rate + error_bound) / trusted_rate,
    )


def _feature_scales(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Return scales that standardise features and upweight those varying more in unlabelled text.

    Only features with higher variance there than in trusted text can separate the mixture's
    components. The others encourage overfitting on a small sample.
    """
    unlabelled_var, trusted_var = (
        features[mask, :-1].var(axis=0) + 1e-4 for mask in (~trusted, trusted)
    )
    importance = 0.01 + np.maximum(1 - trusted_var / unlabelled_var, 0) ** 3
    return np.append(
        importance / importance.max() / np.sqrt(unlabelled_var), np.float32(1)
    )


def _fit_logistic_regression(features: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression of trusted against unlabelled examples."""
    weights = (_mean_weights(trusted) + _mean_weights(~trusted)) / 2
    return _run_gradient_descent(
        features, trusted, lambda margins: weights * (_sigmoid(margins) - trusted)
    )


def _run_gradient_descent(
    features: np.ndarray,
    trusted: np.ndarray,
    loss_gradient: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run normalised gradient descent with momentum, given the loss derivative at each margin."""
    centre, scales, l2_penalty = _fit_feature_scaling(features, trusted)
    features = (features - centre) * scales
    weights = np.zeros(len(centre))
    momentum = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        margins = features @ weights.astype(np.float32)
        gradient = (
            loss_gradient(margins).astype(np.float32) @ features + l2_penalty * weights
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient @ gradient
        learning_rate = _LEARNING_RATE * min(1, 4 * (1 - step / _STEPS))
        weights -= learning_rate * momentum / (np.sqrt(second_moment) + 1e-12)
    return _unscale_weights(weights, centre, scales)


def _fit_feature_scaling(
    features: np.ndarray, trusted: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the centre, scale and L2 penalty of each feature.

    The last feature is the intercept. The others are centred, and penalised less in larger samples.
    """
    centre = np.append(features[:, :-1].mean(axis=0), np.float32(0))
    l2_penalty = np.append(np.full(len(centre) - 1, 0.1 / np.sqrt(len(features))), 0)
    return centre, _feature_scales(features, trusted), l2_penalty


def _unscale_weights(
    weights: np.ndarray, centre: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    weights = weights * scales
    weights[-1] -= weights @ centre
    return weights


def _packed_features(texts: pa.Array) -> dict:
    bounds = _FEATURES * np.arange(len(texts) + 1)
    return {"features": to_binary(text_features(texts).ravel(), bounds)}


def _assign_folds(ids: np.ndarray) -> np.ndarray:
    return (mix_hash(ids.astype(np.uint64)) % _FOLDS).astype(np.uint8)


def _sample_ids(ids: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct ids by smallest hash, prefiltering to keep the sort small."""
    ids = ids.select(col("doc_id").cast("long")).dropna().distinct()
    unit_hash = pmod(xxhash64("doc_id"), lit(1 << 52)) / (1 << 52)
    return (
        ids.filter(unit_hash * ids.count() < 2 * limit + 50)
        .orderBy(unit_hash, "doc_id")
        .limit(limit)
    )


def _mean_weights(mask: np.ndarray) -> np.ndarray:
    return mask / max(mask.sum(), 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
