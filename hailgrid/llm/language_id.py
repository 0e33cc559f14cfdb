"""Language identification using a mixture model fitted by expectation-maximisation (EM).

Each language is a distribution over byte n-grams. A text is split into short segments, each assumed
to be monolingual, and EM estimates each language's share. Languages are then added in descending
order of share, and the set with the best likelihood after a per-language penalty is selected (see
Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents",
2014). A uniform distribution models anything unseen in training, such as codes and other scripts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hailgrid.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    batch_slices,
    to_lists,
)
from hailgrid.llm.frames import BATCH_BYTES, map_texts, distribute_package
from hailgrid.llm.words import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_ORDERS = (2, 4)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_SEGMENT_BYTES = 32
# N-grams are extracted in chunks of this many bytes, regardless of document length.
_BYTES_AT_ONCE = 1 << 19
_EM_STEPS = 8
# Interpolation weight of the mean distribution across languages; avoids zero-probability n-grams.
_SMOOTHING = 0.02
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and n-gram bucket log probabilities (``log_chances``), 0.5 MB per language.

    Both arrays have one extra row for text that is in none of the ``languages``.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_chances: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model from the n-gram counts of every ``text`` whose ``lang`` isn't null or ``und``."""
    labelled = docs.select(col("lang").cast("string"), col("text").cast("string"))
    labelled = labelled.filter((col("lang") != UNDETERMINED) & col("text").isNotNull())
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _BUCKETS), np.int64)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                language_counts = counts[languages.index(language.as_py())]
                for batch_slice in batch_slices(
                    pc.binary_length(texts).to_numpy(), BATCH_BYTES
                ):
                    language_counts += _NormalisedTexts(
                        texts[batch_slice]
                    ).bucket_counts()
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    distribute_package(docs.sparkSession)
    totals = (
        labelled.mapInArrow(count_ngrams, "cell LONG, n LONG")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    probs = np.zeros((len(languages) + 1, _BUCKETS))
    probs.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    probs[-1] = 1
    probs /= np.maximum(probs.sum(axis=1, keepdims=True), 1)
    probs = (1 - _SMOOTHING) * probs + _SMOOTHING * probs.mean(axis=0)
    priors = np.array([*doc_counts.values(), 1])
    return LanguageModel(
        languages, np.log(priors / priors.sum()), np.log(probs, dtype="f4")
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    max_mixed: int | None = None,
    penalty: float = 2.0,
) -> DataFrame:
    """Add each text's main language ``lang_pred``, its ``score``, and the detected ``languages``.

    ``languages`` lists them by descending ``share``; text in unknown languages appears as ``und``.
    Each one costs ``penalty`` times the logarithm of the text's size, and nothing else limits their
    number unless ``max_mixed`` is given. The score is the main language's share, times the
    probability of the selected mixture against the best excluded language.

    ``lang_pred`` is one of the model's languages, however low its score. It is ``und``, with score
    0 and no ``languages``, if the text is null or has no letters, or if the model is empty. Ties go
    to the language that sorts first. Rows are scored independently, so null ids and duplicate rows
    are allowed.
    """
    if max_mixed is None:
        max_mixed = len(model.log_priors)
    if max_mixed < 1:
        raise ValueError("a text needs at least one language")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        lambda texts: _identify_batch(texts, broadcast_model.value, max_mixed, penalty),
        "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>",
    )


class _NormalisedTexts:
    """Lowercased texts with one space after each run of letters, as bytes with ``bounds``."""

    def __init__(self, texts: pa.Array):
        words = Words(pc.utf8_lower(texts), _LETTERS_ONLY)
        keep_mask = words.in_word.copy()
        keep_mask[words.ends] = True
        self._data = np.maximum(words.data[keep_mask], ord(" "))
        self.bounds = counts_to_offsets(words.ends - words.starts + 1)[words.bounds]

    def ngrams(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield, per order, the hash bucket of the n-gram ending at each byte in ``[start, end)``.

        Each text is treated as left-padded with spaces.
        """
        context_start = max(start - max(_ORDERS) + 1, 0)
        starts = self.bounds[:-1]
        ngrams = data = self._data[context_start:end].astype(np.uint32)
        starts = (
            starts[(context_start <= starts) & (starts < context_start + len(data))]
            - context_start
        )
        for order in range(2, max(_ORDERS) + 1):
            prefixes = np.roll(ngrams, 1)
            prefixes[starts] = int.from_bytes(b" " * (order - 1), "big")
            ngrams = prefixes << 8 | data
            if order in _ORDERS:
                buckets = (
                    ngrams[start - context_start :] * np.uint32(0x9E3779B1)
                    >> 32 - _BUCKET_BITS
                )
                yield buckets.astype(np.intp)

    def bucket_counts(self) -> np.ndarray:
        """Count the n-grams in each hash bucket across all texts."""
        counts = np.zeros(_BUCKETS, np.int64)
        for start in range(0, len(self._data), _BYTES_AT_ONCE):
            for buckets in self.ngrams(start, start + _BYTES_AT_ONCE):
                counts += np.bincount(buckets, minlength=_BUCKETS)
        return counts


def _identify_batch(
    texts: pa.Array, model: LanguageModel, max_mixed: int, penalty: float
) -> Mapping:
    labels = pa.array([*model.languages, UNDETERMINED])
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    valid_rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
    shares = np.zeros((len(texts), len(labels)))
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages and len(valid_rows):
        mixture = _LanguageMixture(texts.take(valid_rows), model)
        best_shares = mixture.select(max_mixed, penalty)
        shares[valid_rows] = best_shares.T
        predictions[valid_rows], scores[valid_rows] = mixture.main_language(best_shares)
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    is_present = shares > 0
    detected = pa.StructArray.from_arrays(
        [labels.take(order[is_present]), shares[is_present]], ["lang", "share"]
    )
    return {
        "lang_pred": labels.take(predictions),
        "score": scores,
        "languages": to_lists(detected, counts_to_offsets(is_present.sum(axis=1))),
    }


def _segment_log_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-language segment log likelihoods, and each text's byte and segment counts."""
    normalised = _NormalisedTexts(texts)
    sizes = np.diff(normalised.bounds)
    n_segments = np.maximum(sizes // _SEGMENT_BYTES, 1)
    starts = np.repeat(
        normalised.bounds[:-1], n_segments
    ) + _SEGMENT_BYTES * concat_ranges(0, n_segments)
    offsets = np.append(starts, normalised.bounds[-1])
    batch_size = _BYTES_AT_ONCE // _SEGMENT_BYTES
    log_likelihoods = np.zeros((len(model.log_chances), len(starts)), np.float32)
    for first in range(0, len(starts), batch_size):
        last = min(first + batch_size, len(starts))
        batch_offsets = starts[first:last] - starts[first]
        for buckets in normalised.ngrams(offsets[first], offsets[last]):
            for row, log_probs in zip(log_likelihoods, model.log_chances, strict=True):
                row[first:last] += np.add.reduceat(
                    log_probs.take(buckets), batch_offsets
                )
    return log_likelihoods, sizes, n_segments


class _LanguageMixture:
    """Mixture model over texts that each contain a letter. Arrays have one row per language."""

    def __init__(self, texts: pa.Array, model: LanguageModel):
        log_likelihoods, self._sizes, self._segments = _segment_log_likelihoods(
            texts, model
        )
        self._firsts = counts_to_offsets(self._segments)[:-1]
        self._log_priors = model.log_priors[:, None]
        log_likelihoods -= log_likelihoods.max(axis=0)
        # Correct for overlapping n-grams counting each byte several times.
        log_likelihoods /= sum(_ORDERS)
        self._alone = self._per_text(log_likelihoods) + self._log_priors
        self._likelihoods = np.exp(
            np.maximum(log_likelihoods, -30), out=log_likelihoods
        )

    def select(self, max_mixed: int, penalty: float) -> np.ndarray:
        """Return each text's best shares, adding languages while the score can still improve."""
        full_shares, _ = self._fit(np.ones(self._alone.shape, bool))
        ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
        top_mask = np.arange(len(self._alone))[:, None] == self._alone.argmax(axis=0)
        best_shares = top_mask.astype(float)
        best_score = self._merit(top_mask.astype(np.float32))
        upper_bound = self._ceiling(full_shares)
        for count in range(2, min(max_mixed, len(self._alone)) + 1):
            allowed = ranks < count
            cost = (count - 1) * penalty * np.log1p(self._sizes)
            if (
                upper_bound + (self._log_priors * allowed).sum(axis=0) - cost
                < best_score
            ).all():
                break
            shares, score = self._fit(allowed)
            score -= cost
            best_shares = np.where(score > best_score, shares, best_shares)
            best_score = np.maximum(score, best_score)
        return best_shares / best_shares.sum(axis=0)

    def main_language(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the known language with the top share (or else the likeliest) and its score."""
        known_shares = shares[:-1]
        text_indices = np.arange(shares.shape[1])
        most_likely = self._alone[:-1].argmax(axis=0)
        predictions = np.where(
            known_shares.any(axis=0), known_shares.argmax(axis=0), most_likely
        )
        log_odds = self._merit(shares) - np.where(shares > 0, -np.inf, self._alone).max(
            axis=0
        )
        return (
            predictions,
            shares[predictions, text_indices] * (1 + np.tanh(log_odds / 2)) / 2,
        )

    def _fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the shares of the allowed languages by EM and return them with their score."""
        shares = allowed.astype(np.float32)
        for _ in range(_EM_STEPS):
            shares = self._per_text(self._posteriors(shares))
            # Clamp the shares so that products of small numbers do not underflow.
            shares = np.maximum(shares / shares.sum(axis=0), 1e-9) * allowed
        return shares, self._merit(shares)

    def _ceiling(self, shares: np.ndarray) -> np.ndarray:
        """Upper-bound any mixture's log likelihood, using Jensen's inequality at these shares."""
        marginals = self._joint(shares).sum(axis=0, dtype=float)
        gain = np.max(
            [self._per_text(row / marginals) for row in self._likelihoods], axis=0
        )
        return self._per_text(np.log(marginals)) + self._segments * np.log(
            gain / self._segments
        )

    def _merit(self, shares: np.ndarray) -> np.ndarray:
        """Return each text's log likelihood plus the log prior of every language in its mixture."""
        log_prior = (self._log_priors * (shares > 0)).sum(axis=0)
        return self._per_text(np.log(self._joint(shares).sum(axis=0))) + log_prior

    def _posteriors(self, shares: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each language for every segment."""
        joint = self._joint(shares)
        joint /= joint.sum(axis=0)
        return joint

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self._likelihoods * np.repeat(shares, self._segments, axis=1)

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._firsts, axis=-1)
