"""Vectorized word tokenization and hashing, without allocating a string per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from hailgrid.llm.arrays import (
    ArrowColumn,
    counts_to_offsets,
    from_binary,
    counts_to_parent_indices,
    concat_ranges,
    segment_sums,
    to_binary,
)

WHITESPACE = " \t\n\x0b\x0c\r"
NEWLINE = ord("\n")

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A text column tokenized on whitespace. Null texts have no words.

    ``data`` holds the UTF-8 bytes of all texts, each terminated by a newline and indexed by
    ``offsets``. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has ``counts[t]`` words
    starting at ``bounds[t]``. An optional ``translation_table`` (see ``bytes.translate``) is
    applied before tokenization.
    """

    def __init__(self, texts: ArrowColumn, translation_table: bytes | None = None):
        data, offsets = from_binary(texts)
        if translation_table is not None:
            data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        self.data = np.insert(data, offsets[1:], NEWLINE)
        self.offsets = offsets + np.arange(len(offsets))
        self.in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_parent_indices(self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(
        self, starts: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Hash the ``width`` words at each start index. Different seeds give independent hashes."""
        return window_hashes(self.hashes, width, seed)[starts]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the disjoint byte spans from ``starts`` to ``ends`` removed."""
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        keep_mask[self.offsets[1:] - 1] = False
        return to_binary(
            self.data[keep_mask],
            counts_to_offsets(segment_sums(keep_mask, self.offsets)),
        ).cast("string")


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash 64-bit values with a scalar or per-value salt."""
    mixed = values + np.atleast_1d(salt).astype(np.uint64) * _GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sequence_hashes(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each segment of 64-bit values."""
    return segment_sums(
        mix_hash(values, concat_ranges(1, counts)), counts_to_offsets(counts)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = ends - starts
    hashes = mix_hash(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)], -sizes
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], tail_counts) + 8 * concat_ranges(
        1, tail_counts
    )
    tail_chunks = (
        uint64_view[offsets]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], tail_counts) - offsets, 8)
        ]
    )
    hashes[long_spans] += sequence_hashes(tail_chunks, tail_counts)
    return hashes


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes by repeatedly doubling the window size."""
    hashes = mix_hash(hashes, seed) if seed else hashes
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _FIRST_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes
