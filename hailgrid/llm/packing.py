"""Packing documents into training sequences of several context sizes, in load-balanced steps.

A document is split into full windows of the largest size and a remainder, which is routed to the
smallest *tier* that fits it. Tiers are packed from the largest down, and a window's spare capacity
is filled from the shorter tiers. Short documents that are not used as filler thus train in short
windows, where attention is cheap (Yao et al., "Hierarchical Balance Packing", 2025).

Documents are shuffled into shards of bounded size, which also mixes their sources, and every shard
is packed independently. Only the last sequence of a shard can be shorter than its tier.
"""

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, partial
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, substr, zip_with
from tokenizers import Tokenizer

from hailgrid.llm.arrays import (
    ArrowColumn,
    counts_to_offsets,
    from_binary,
    concat_ranges,
    segment_sums,
    to_binary,
    to_lists,
)
from hailgrid.llm.chunks import TOKEN_TYPE, ChunkEncoder, chunk_starts
from hailgrid.llm.frames import wrap_documents
from hailgrid.llm.shards import SHARD_BYTES, Shards

_SEQUENCE_SCHEMA = (
    "sequence_id LONG, tier INT, step_id LONG, worker INT, n_tokens LONG, tokens BINARY,"
    " doc_ids ARRAY<LONG>,"
    " pieces ARRAY<STRUCT<start: LONG, length: LONG, doc_tokens: LONG, offset: LONG>>"
)
_get_length = attrgetter("length")


class Piece(NamedTuple):
    """A contiguous span of a document's tokens."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    tiers: Sequence[int] = (256, 512, 1024),
    eos_id: int = 0,
    workers: int = 8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents using a ``tokenizers`` file, append ``eos_id`` to each and pack them.

    Returns one row per sequence, without any of the input's other columns:

    ===============  ======================================================================
    ``sequence_id``  Unique, but not consecutive
    ``tier``         The context size, which ``n_tokens`` nearly always equals
    ``step_id``      The training step: sequences of one tier with similar attention cost
    ``worker``       The assigned worker; its token budget per step is the largest tier
    ``tokens``       The token ids, as little-endian 32-bit integers
    ``doc_ids``      The document id of each piece
    ``pieces``       Each piece's ``start`` in its document of ``doc_tokens`` tokens, its
                     ``length``, and its ``offset`` in the sequence
    ===============  ======================================================================

    Every token belongs to exactly one piece. A null or empty text yields only the EOS token, and
    special token strings are encoded as ordinary text. Every row is packed, including duplicates
    and rows with a null id. The result does not depend on the order or partitioning of the input.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or workers < 1:
        raise ValueError(
            "packing needs a worker and at least one positive context size"
        )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_shard(table: pa.Table) -> Mapping:
        table = table.sort_by("identity")
        ids, offsets = _load_text_encoder(definition)(table["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        return _build_sequences(table, ids, offsets, tiers, workers)

    sharded = Shards.deal(wrap_documents(docs.select("doc_id", "text")), shard_bytes)
    return Shards(sharded.rows.drop("row"), sharded.count).map(
        pack_shard, _SEQUENCE_SCHEMA
    )


def sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``doc_id`` and ``tokens``."""
    token_bytes = TOKEN_TYPE.itemsize
    pieces = zip_with(
        "pieces",
        "doc_ids",
        lambda piece, doc_id: piece.withField("doc_id", doc_id).withField(
            "tokens",
            substr(
                "tokens",
                token_bytes * piece["offset"] + 1,
                token_bytes * piece["length"],
            ),
        ),
    )
    return sequences.select("sequence_id", "tier", "step_id", "worker", inline(pieces))


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> list[tuple[int, list[Piece]]]:
    """Bin-pack documents of the given lengths into windows. ``tiers`` must be sorted ascending.

    The longest remaining piece starts a window of its tier. The longest piece that fits, from that
    tier or a shorter one, is then added until none fits. Any capacity left is filled with a prefix
    of the shortest piece, so a window adds at most one split beyond those the largest tier forces.
    """
    windows, pending, max_tier = [], [], tiers[-1]
    for doc_index, length in enumerate(lengths):
        tail_start = length - length % max_tier
        windows += [
            (max_tier, [Piece(max_tier, doc_index, start)])
            for start in range(0, tail_start, max_tier)
        ]
        if tail_start < length:
            pending.append(Piece(length - tail_start, doc_index, tail_start))
    pending.sort()
    while pending:
        pieces = [pending.pop()]
        tier = tiers[bisect_left(tiers, pieces[0].length)]
        capacity = tier - pieces[0].length
        while capacity and pending:
            piece = pending.pop(
                max(bisect_right(pending, capacity, key=_get_length) - 1, 0)
            )
            if piece.length > capacity:
                insort(
                    pending,
                    Piece(
                        piece.length - capacity, piece.document, piece.start + capacity
                    ),
                )
                piece = piece._replace(length=capacity)
            pieces.append(piece)
            capacity -= piece.length
        windows.append((tier, pieces))
    return windows


def balance_steps(
    tiers: np.ndarray, costs: np.ndarray, worker_tokens: int, workers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each sequence a step and a worker, balancing the load across a step's workers.

    A step takes sequences of one tier with similar cost and assigns them round-robin, reversing
    direction each round. The last step of each tier may be incomplete.
    """
    steps = np.zeros(len(tiers), np.int64)
    worker_ids = np.zeros(len(tiers), np.int32)
    first_step = 0
    for tier in np.unique(tiers):
        indices = np.flatnonzero(tiers == tier)
        indices = indices[np.argsort(-costs[indices], kind="stable")]
        round_index, slot = np.divmod(np.arange(len(indices)), workers)
        steps[indices] = first_step + round_index // (worker_tokens // tier)
        worker_ids[indices] = np.where(round_index % 2, workers - 1 - slot, slot)
        first_step = steps[indices[-1]] + 1
    return steps, worker_ids


def _build_sequences(
    table: pa.Table,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    tiers: Sequence[int],
    workers: int,
) -> Mapping:
    doc_tokens = np.diff(doc_offsets)
    windows = fill_windows(doc_tokens.tolist(), tiers)
    window_tiers = np.array([tier for tier, _ in windows], np.int32)
    piece_counts = [len(pieces) for _, pieces in windows]
    piece_offsets = counts_to_offsets(piece_counts)
    lengths, doc_indices, starts = np.array(
        [piece for _, pieces in windows for piece in pieces]
    ).T
    token_offsets = counts_to_offsets(lengths)
    offsets_in_sequence = token_offsets[:-1] - np.repeat(
        token_offsets[piece_offsets[:-1]], piece_counts
    )
    steps, worker_ids = balance_steps(
        window_tiers, segment_sums(lengths**2, piece_offsets), tiers[-1], workers
    )
    pieces = pa.StructArray.from_arrays(
        [starts, lengths, doc_tokens[doc_indices], offsets_in_sequence],
        ["start", "length", "doc_tokens", "offset"],
    )
    first_id = table["shard"][0].as_py() << 32
    return {
        "sequence_id": first_id + np.arange(len(windows)),
        "tier": window_tiers,
        "step_id": first_id + steps,
        "worker": worker_ids,
        "n_tokens": np.diff(token_offsets[piece_offsets]),
        "tokens": to_binary(
            ids[concat_ranges(doc_offsets[doc_indices] + starts, lengths)],
            token_offsets[piece_offsets],
        ),
        "doc_ids": to_lists(
            table["doc_id"].take(doc_indices).combine_chunks(), piece_offsets
        ),
        "pieces": to_lists(pieces, piece_offsets),
    }


@lru_cache(1)
def _load_text_encoder(
    definition: str,
) -> Callable[[ArrowColumn], tuple[np.ndarray, np.ndarray]]:
    """Load an encoder from texts to token ids and offsets, cached per Python worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    if not _is_plain_byte_level(json.loads(definition)):
        return partial(_encode_whole, tokenizer)
    # In a byte-level vocabulary, each character of a token represents one byte.
    sizes = np.array(
        [len(tokenizer.id_to_token(n)) for n in range(tokenizer.get_vocab_size())]
    )
    return ChunkEncoder(partial(_encode_chunks, tokenizer, sizes))


def _is_plain_byte_level(config: Mapping) -> bool:
    """Return whether a tokenizer only splits on the standard byte-level regex and merges bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("continuing_subword_prefix")
        and not config["model"].get("end_of_word_suffix")
        and all(token["special"] for token in config["added_tokens"])
    )


def _encode_whole(
    tokenizer: Tokenizer, texts: ArrowColumn
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(
            tokenizer.encode(text.as_py() or "", add_special_tokens=False).ids,
            TOKEN_TYPE,
        )
        for text in texts
    ]
    return np.concatenate(encoded), counts_to_offsets([*map(len, encoded)])


def _encode_chunks(
    tokenizer: Tokenizer, sizes: np.ndarray, chunks: Sequence[str]
) -> list[bytes]:
    """Encode chunks in one tokenizer call, then split the token ids by chunk using byte offsets.

    The tokenizer has a per-string overhead, so a chunk is concatenated with the previous one
    whenever the pre-tokenizer regex is guaranteed to split them again.
    """
    data, chunk_offsets = from_binary(pa.array(chunks, pa.string()))
    can_merge = chunk_starts(data)[chunk_offsets[1:-1]] & (
        np.diff(chunk_offsets[1:]) > 1
    )
    merged = to_binary(
        data, np.delete(chunk_offsets, np.flatnonzero(can_merge) + 1)
    ).cast("string")
    options = {"is_pretokenized": True, "add_special_tokens": False}
    ids = np.array(
        tokenizer.encode_batch_fast([merged.to_pylist()], **options)[0].ids, TOKEN_TYPE
    )
    token_offsets = np.searchsorted(counts_to_offsets(sizes[ids]), chunk_offsets)
    return to_binary(ids, token_offsets).to_numpy(zero_copy_only=False).tolist()
