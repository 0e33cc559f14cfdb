"""Byte-level BPE by dynamic programming over prefixes.

Removing the last token of a BPE encoding gives the encoding of the remaining prefix. A *prefix
table*, which stores the last token of every prefix, therefore represents all their encodings. Of
the tokens ending at a given byte, exactly one is compatible with its preceding token, and it
becomes the next entry. Entries never depend on later bytes, so appending only extends the table
and an edit leaves earlier entries valid.
"""

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, coalesce, lit

from hailgrid.llm.arrays import from_binary, from_lists, to_binary, to_lists
from hailgrid.llm.chunks import ChunkEncoder, chunk_starts
from hailgrid.llm.frames import map_texts, distribute_package

# Pre-tokenization pattern. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_split = regex.compile(SPLIT_PATTERN).findall
_TOKEN_HERE = -1
# Many words share a prefix, so the tables for their leading bytes are cached and then extended.
_HEAD_BYTES = 7


class BytePairCodec:
    """Encodes and decodes columns using a rank file with one base64 token and its rank per line.

    The file is read on the driver and serialized with the tasks, so executors need no access to it.
    """

    def __init__(self, ranks_path: str | Path):
        self._ranks = Path(ranks_path).read_bytes()

    def encode(self, docs: DataFrame, round_trip: bool = False) -> DataFrame:
        """Add a ``token_ids`` column and, if ``round_trip`` is set, the ``decoded`` bytes.

        Null text is encoded as an empty string, and special tokens are treated as ordinary text.
        Rows are encoded independently, so null document IDs and duplicate rows are allowed.
        """

        def encode_batch(texts: pa.Array) -> Mapping:
            vocabulary = _load_vocabulary(self._ranks)
            token_ids = to_lists(*vocabulary.encode_texts(texts))
            decoded = {"decoded": vocabulary.decode(token_ids)} if round_trip else {}
            return {"token_ids": token_ids, **decoded}

        schema = "token_ids ARRAY<INT>" + ", decoded BINARY" * round_trip
        return map_texts(docs, encode_batch, schema)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token IDs to bytes. Null gives empty bytes, and an unknown ID raises an error."""
        return self._column(Vocabulary.decode, "BINARY", token_ids)

    def prefix_table(self, text: Column | str) -> Column:
        """Return the last token of each byte prefix. Store it with the text for later edits."""
        return self._by_row(Vocabulary.prefix_table, coalesce(text, lit("")))

    def edit(
        self, table: Column | str, start: Column, end: Column, text: Column
    ) -> Column:
        """Return the prefix table after replacing the byte range ``[start, end)`` with ``text``.

        Offsets are zero-based and must be on character boundaries. Only the words around the edit
        are re-encoded. The result is null if any argument is null.
        """
        return self._by_row(Vocabulary.edit, table, start, end, text)

    def append(self, table: Column | str, text: Column) -> Column:
        """Return the prefix table after appending ``text``."""
        return self.edit(table, array_size(table), array_size(table), text)

    def token_ids(self, table: Column | str) -> Column:
        """Reconstruct the token IDs from a prefix table."""
        return self._by_row(Vocabulary.token_ids, table)

    def _by_row(
        self, method: Callable[..., list[int]], *columns: Column | str
    ) -> Column:
        def map_rows(vocabulary: Vocabulary, *arrays: pa.Array) -> pa.Array:
            rows = (
                [value.as_py() for value in row] for row in zip(*arrays, strict=True)
            )
            results = [
                None if None in row else np.int32(method(vocabulary, *row))
                for row in rows
            ]
            return pa.array(results, pa.list_(pa.int32()))

        return self._column(map_rows, "ARRAY<INT>", *columns)

    def _column(
        self, function: Callable[..., pa.Array], return_type: str, *columns
    ) -> Column:
        def apply(*arrays: pa.Array) -> pa.Array:
            return function(_load_vocabulary(self._ranks), *arrays)

        distribute_package(SparkSession.active())
        return arrow_udf(apply, return_type)(*columns)


class Vocabulary:
    """BPE tokens and their merge pairs, indexed by rank. A token's rank is also its ID."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._tokens = sorted(ranks, key=ranks.get)
        has_all_bytes = all(bytes([byte]) in ranks for byte in range(256))
        if not has_all_bytes or sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must count up from 0 and include every single byte")
        self._ranks = ranks
        self._spellings = pa.array(self._tokens, pa.binary())
        self._halves: dict[int, tuple[int, int]] = {}
        self._endings: dict = {}
        for rank, token in enumerate(self._tokens):
            if len(token) > 1:
                self._halves[rank] = self._find_halves(token, rank)
            node = self._endings
            for byte in reversed(token):
                node = node.setdefault(byte, {})
            node[_TOKEN_HERE] = rank
        self._can_follow = lru_cache(1 << 17)(self._stay_apart)
        self._head_table = lru_cache(1 << 17)(lambda prefix: self._extend([], prefix))
        self.encode_texts = ChunkEncoder(self._encode_chunks)

    def prefix_table(self, text: str) -> list[int]:
        """Return the last token of each byte prefix, computed within each pre-tokenized piece."""
        table = []
        for piece in _pretokenize(text):
            table += self._extend(self._head_table(piece[:_HEAD_BYTES]).copy(), piece)
        return table

    def token_ids(self, table: Sequence[int]) -> list[int]:
        """Reconstruct the token IDs by backtracking from the end of a prefix table."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def edit(self, table: list[int], start: int, end: int, text: str) -> list[int]:
        """Replace a byte range, recomputing only the entries from the edit to the next chunk."""
        if not 0 <= start <= end <= len(table):
            raise ValueError(
                f"bytes {start} to {end} are not within {len(table)} bytes"
            )
        data = bytes(self._tokens[token_id][-1] for token_id in table)
        chunk_offsets = np.flatnonzero(chunk_starts(np.frombuffer(data, np.uint8)))
        low = chunk_offsets[chunk_offsets + 1 < start].max(initial=0)
        high = chunk_offsets[chunk_offsets >= end].min(initial=len(data))
        old_offsets = list(
            accumulate(map(len, _pretokenize(data[low:high].decode())), initial=low)
        )
        old_ends = dict(zip(old_offsets, old_offsets[1:], strict=False))
        new_table = table[:low]
        for piece in _pretokenize(
            data[low:start].decode() + text + data[end:high].decode()
        ):
            offset = len(new_table)
            reusable = table[
                offset : min(old_ends.get(offset, offset), offset + len(piece), start)
            ]
            new_table += self._extend(reusable, piece)
        return new_table + table[high:]

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids, row_offsets = from_lists(token_ids)
        data, byte_offsets = from_binary(self._spellings.take(ids))
        return to_binary(data, byte_offsets[row_offsets])

    def _extend(self, table: list[int], piece: bytes) -> list[int]:
        """Complete a piece's prefix table in place, trying the tokens that end at each byte."""
        reverse_trie = self._endings
        can_follow = self._can_follow
        for start in range(len(table), len(piece)):
            node = reverse_trie[piece[start]]
            token = node[_TOKEN_HERE]
            while start and (token is None or not can_follow(table[start - 1], token)):
                start -= 1
                node = node[piece[start]]
                token = node.get(_TOKEN_HERE)
            table.append(token)
        return table

    def _stay_apart(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Check whether a token pair re-encodes to itself using merges ranked below ``limit``.

        Undoes the merges that formed the tokens, latest first. At each step, the two subtokens at
        the boundary must not have a higher-priority merge. Ties go to the leftmost merge.
        """
        while self._ranks.get(self._tokens[left] + self._tokens[right], limit) >= limit:
            if left in self._halves and (left > right or right not in self._halves):
                limit, left = left, self._halves[left][1]
            elif right in self._halves:
                limit, right = right + 1, self._halves[right][0]
            else:
                return True
        return False

    def _find_halves(self, token: bytes, rank: int) -> tuple[int, int]:
        """Find the pair of lower-rank tokens that merge to form ``token``."""
        for split in range(1, len(token)):
            merge_pair = self._ranks.get(token[:split], rank), self._ranks.get(
                token[split:], rank
            )
            if max(merge_pair) < rank and self._stay_apart(*merge_pair, limit=rank):
                return merge_pair
        raise ValueError(f"token {rank} is not a merge of two tokens of lower rank")

    def _encode_chunks(self, chunks: Sequence[str]) -> list[bytes]:
        return [
            array("i", self.token_ids(self.prefix_table(chunk))).tobytes()
            for chunk in chunks
        ]


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse the contents of a rank file into a token-to-rank mapping."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _pretokenize(text: str) -> Iterator[bytes]:
    return map(str.encode, _split(text))


@lru_cache(1)
def _load_vocabulary(rank_file: bytes) -> Vocabulary:
    """Build the vocabulary once per Python worker and cache it across tasks."""
    return Vocabulary(read_ranks(rank_file))
