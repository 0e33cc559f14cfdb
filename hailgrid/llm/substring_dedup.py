"""Substring deduplication using difference-cover anchors to find repeated passages.

A difference cover modulo ``period`` is a small set of residues whose differences take every value.
For any two copies of a passage, some offset below ``period`` puts both at positions in the cover.
It is therefore enough to hash *anchors* of ``window - period + 1`` words at those positions: two
equal windows always contain the same anchor at the same offset. Only repeated anchors are extended
to the full windows around them, which are counted in a second round. Copies are never compared
pairwise, so a passage shared by a third of the corpus costs no more than other text.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hailgrid.llm.arrays import (
    window_coverage_mask,
    concat_ranges,
    segment_sums,
    to_lists,
)
from hailgrid.llm.frames import unwrap_documents, wrap_documents
from hailgrid.llm.shards import SHARD_BYTES, Shards
from hailgrid.llm.tallies import GlobalCounts, KeyBatch
from hailgrid.llm.words import Words

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every span of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and those within a single document. Only these
    words and their trailing whitespace are dropped from ``text``. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans``, the ``start`` and ``length`` in words of each removed span.

    Null text has no words and stays null. Ids are ignored, so they may be null or non-unique, and
    identical rows count as duplicates. Windows are compared by hash; see :class:`KeyBatch`.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    search = _SubstringSearch(window)
    shards = Shards.deal(wrap_documents(docs), shard_bytes)
    shards = shards.counting(search.anchors, shards_per_range=4).counting(
        search.extensions
    )
    cleaned = shards.annotate(
        search.cut,
        "text STRING, n_words LONG, n_removed LONG,"
        " removed_spans ARRAY<STRUCT<start: LONG, length: LONG>>",
    )
    return unwrap_documents(cleaned, docs, ["n_words", "n_removed", "removed_spans"])


@dataclass(frozen=True)
class _SubstringSearch:
    """Per-shard steps that run before, between and after the two counting rounds."""

    window: int

    @property
    def period(self) -> int:
        """The largest period whose anchors span a third of the window, to limit chance matches."""
        return max(
            period for period in DIFFERENCE_COVERS if 3 * period <= 2 * self.window + 1
        )

    def anchors(self, table: pa.Table) -> KeyBatch:
        return KeyBatch(self._anchors(Words(table["text"]))[1])

    def extensions(self, table: pa.Table, anchor_counts: GlobalCounts) -> KeyBatch:
        words = Words(table["text"])
        starts = self._candidates(words, anchor_counts)
        return KeyBatch(
            *(words.window_hashes(starts, self.window, seed) for seed in (0, 1))
        )

    def cut(
        self, table: pa.Table, anchor_counts: GlobalCounts, window_counts: GlobalCounts
    ) -> Mapping:
        words = Words(table["text"])
        starts = self._candidates(words, anchor_counts)
        repeated = starts[
            window_counts.of(words.window_hashes(starts, self.window)) > 1
        ]
        is_removed = window_coverage_mask(repeated, self.window, len(words))
        continues_span = (
            is_removed[1:] & is_removed[:-1] & (words.owners[1:] == words.owners[:-1])
        )
        span_starts = np.flatnonzero(is_removed & ~np.append(False, continues_span))
        span_ends = np.flatnonzero(is_removed & ~np.append(continues_span, False))
        text_indices = words.owners[span_starts]
        next_word_starts = np.append(words.starts, len(words.data))[span_ends + 1]
        byte_ends = np.minimum(next_word_starts, words.offsets[text_indices + 1])
        cleaned = words.without(words.starts[span_starts], byte_ends)
        spans = pa.StructArray.from_arrays(
            [span_starts - words.bounds[text_indices], span_ends - span_starts + 1],
            ["start", "length"],
        )
        return {
            "text": pc.if_else(table["text"].is_valid(), cleaned, None),
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.bounds),
            "removed_spans": to_lists(
                spans, np.searchsorted(span_starts, words.bounds)
            ),
        }

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of every anchor."""
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        positions = concat_ranges(0, np.maximum(words.counts - width + 1, 0))
        starts = words.window_starts(width)[in_cover[positions % self.period]]
        return starts, words.window_hashes(starts, width)

    def _candidates(self, words: Words, anchor_counts: GlobalCounts) -> np.ndarray:
        """Return the starting word indices of the windows that contain a repeated anchor."""
        anchor_starts, hashes = self._anchors(words)
        repeated = anchor_starts[anchor_counts.of(hashes) > 1]
        starts = words.window_starts(self.window)
        return starts[
            window_coverage_mask(repeated - self.period + 1, self.period, len(words))[
                starts
            ]
        ]
