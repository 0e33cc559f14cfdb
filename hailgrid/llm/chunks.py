"""Tokenize texts by deduplicating and caching chunks, since most words in a corpus repeat."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hailgrid.llm.arrays import ArrowColumn, from_binary, to_binary

TOKEN_TYPE = np.dtype("<i4")

_CACHE_BYTES = 24 << 20
_CHUNKS_PER_CALL = 1024
# Control characters, the space, and the UTF-8 lead bytes of all other whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Splits texts into chunks and calls a byte-level encoder only on cache misses.

    A chunk starts at a space followed by a non-whitespace character. The standard byte-level BPE
    split pattern always starts a match there and has no lookbehind, so the token ids match those of
    the unsplit text. ``encode_chunks`` returns each chunk's ids as bytes of ``TOKEN_TYPE``.
    """

    def __init__(self, encode_chunks: Callable[[Sequence[str]], Sequence[bytes]]):
        self._encode_chunks = encode_chunks
        self._known = pa.schema(
            {"chunk": pa.binary(), "ids": pa.binary()}
        ).empty_table()

    def __call__(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, offsets = from_binary(texts)
        is_boundary = np.append(chunk_starts(data), True)
        # Don't split at a trailing space: the byte after it belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = from_binary(
            self._ids_of(chunks.dictionary).take(chunks.indices), TOKEN_TYPE
        )
        pa.default_memory_pool().release_unused()
        return ids, id_offsets[np.searchsorted(chunk_offsets, offsets)]

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["chunk"], chunks)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        new_entries = pa.table(
            {"chunk": chunks.take(misses), "ids": self._encode(chunks.take(misses))}
        )
        entries = pa.concat_tables(
            [self._known.filter(indices.is_valid()), new_entries]
        )
        self._remember(new_entries)
        return entries["ids"].take(np.argsort(np.append(hits, misses)))

    def _encode(self, chunks: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.binary())]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            texts = [chunk.decode(errors="replace") for chunk in batch]
            encoded.append(pa.array(self._encode_chunks(texts), pa.binary()))
        return pa.concat_arrays(encoded)

    def _remember(self, new_entries: pa.Table) -> None:
        """Add entries to the cache. Eviction is LIFO, since frequent chunks are seen early."""
        available_bytes = max(_CACHE_BYTES - new_entries.nbytes, 0)
        retained = self._known[
            : len(self._known) * available_bytes // max(self._known.nbytes, 1)
        ]
        self._known = pa.concat_tables([retained, new_entries]).combine_chunks()


def chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces in UTF-8 bytes guaranteed to start a split pattern match."""
    is_start = data == ord(" ")
    is_start[:-1] &= ~_MAY_START_SPACE[data[1:]]
    is_start[-1:] = False
    return is_start
