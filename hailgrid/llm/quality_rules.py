"""Rule-based quality filtering using text statistics and per-host boilerplate line removal."""

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from hailgrid.llm.arrays import (
    window_coverage_mask,
    counts_to_parent_indices,
    segment_sums,
    seen_before,
    duplicate_mask,
)
from hailgrid.llm.frames import unwrap_documents, wrap_documents
from hailgrid.llm.shards import SHARD_BYTES, Shards, representative_row_mask
from hailgrid.llm.tallies import GlobalCounts, KeyBatch
from hailgrid.llm.words import NEWLINE, Words, mix_hash, sequence_hashes, span_hashes

SYMBOLS = b"#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_frequent_lines",
    "n_frequent_words",
)

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_NORMAL_BYTES = bytes.maketrans(
    (string.digits + string.punctuation).encode(),
    b"0" * 10 + b" " * len(string.punctuation),
)


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it occurs in more than ``max_line_documents`` documents from the same host,
    regardless of host size or line length. Percentages are relative to the text's word count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityLimits = QualityLimits(),
    host: str = "source",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove each host's frequent lines from ``text`` and flag documents that fail the rules.

    Lines are compared after lowercasing and mapping digits to 0 and ASCII punctuation to spaces.
    These columns are added, all computed on the original text:

    ====================  =================================================================
    ``n_words``           Word count; ``word_chars`` counts their code points
    ``n_symbols``         Characters in ``SYMBOLS``
    ``n_dup_lines``       Non-blank lines that exactly duplicate an earlier line
    ``n_repeat_words``    Words covered by a trigram that occurs at least twice in the text
    ``n_frequent_lines``  Lines removed; ``n_frequent_words`` counts their words
    ``base_failed``       The text is too short or too repetitive
    ``depleted``          Too much of the text was in frequent lines
    ``kept``              Neither ``base_failed`` nor ``depleted``
    ====================  =================================================================

    Null text has no words and stays null. Null hosts form one group. Rows with the same id and text
    count as one document for line frequencies; otherwise ids may be null or non-unique.
    """
    rows = wrap_documents(docs, host=xxhash64(host, col(host).isNull()))
    shards = Shards.deal(rows, shard_bytes).counting(_line_keys, shards_per_range=16)
    schema = ", ".join(["text STRING", *(f"{name} LONG" for name in STATISTICS)])
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    depleted = 100 * col("n_frequent_words") > limits.max_removed_percent * n_words
    flags = {
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~(base_failed | depleted),
    }
    annotated = shards.annotate(partial(_measure, limits), schema).withColumns(flags)
    return unwrap_documents(annotated, docs, [*STATISTICS, *flags])


def count_repeated_words(words: Words, width: int) -> np.ndarray:
    """Count the words in each text covered by a ``width``-word window that repeats within it."""
    starts = words.window_starts(width)
    is_repeated = duplicate_mask(
        mix_hash(words.window_hashes(starts, width), words.owners[starts])
    )
    return segment_sums(
        window_coverage_mask(starts[is_repeated], width, len(words)), words.bounds
    )


class _LineSpans:
    """Byte spans of the lines in a batch of texts, excluding the trailing newline."""

    def __init__(self, words: Words):
        self.ends = np.flatnonzero(words.data == NEWLINE)
        self.starts = np.append(0, self.ends[:-1] + 1)
        self.bounds = np.searchsorted(self.starts, words.offsets)
        self.owners = counts_to_parent_indices(np.diff(self.bounds))
        self.word_counts = np.diff(np.searchsorted(words.starts, self.ends), prepend=0)


def _line_keys(table: pa.Table) -> KeyBatch:
    """Build a key from each normalised line and its host, counted once per document."""
    words = Words(pc.utf8_lower(table["text"]), _NORMAL_BYTES)
    lines = _LineSpans(words)
    hosts = table["host"].to_numpy().view(np.uint64)

    def hash_lines(seed: int) -> np.ndarray:
        content_hashes = sequence_hashes(
            mix_hash(words.hashes, seed), lines.word_counts
        )
        return mix_hash(content_hashes, hosts[lines.owners])

    hashes = hash_lines(1)
    is_counted = representative_row_mask(table)[lines.owners] & ~seen_before(
        mix_hash(hashes, lines.owners)
    )
    return KeyBatch(hashes, hash_lines(2), weights=is_counted)


def _measure(limits: QualityLimits, table: pa.Table, counts: GlobalCounts) -> Mapping:
    words = Words(table["text"])
    lines = _LineSpans(words)
    has_words = lines.word_counts > 0
    is_frequent = has_words & (
        counts.of(_line_keys(table).hashes) > limits.max_line_documents
    )
    is_duplicate = seen_before(
        mix_hash(span_hashes(words.data, lines.starts, lines.ends), lines.owners)
    )
    is_symbol = np.frombuffer(words.data.tobytes().translate(_IS_SYMBOL), bool)
    is_char_start = words.data & 0xC0 != 0x80
    cleaned = words.without(lines.starts[is_frequent], lines.ends[is_frequent] + 1)
    return {
        "text": pc.if_else(table["text"].is_valid(), cleaned, None),
        "n_words": words.counts,
        "word_chars": segment_sums(words.in_word & is_char_start, words.offsets),
        "n_symbols": segment_sums(is_symbol, words.offsets),
        "n_dup_lines": segment_sums(has_words & is_duplicate, lines.bounds),
        "n_repeat_words": count_repeated_words(words, 3),
        "n_frequent_lines": segment_sums(is_frequent, lines.bounds),
        "n_frequent_words": segment_sums(is_frequent * lines.word_counts, lines.bounds),
    }
