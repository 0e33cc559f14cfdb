"""Tests for byte-level BPE with prefix tables, using tiktoken as the reference."""

from functools import cache
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hailgrid.llm.arrays import to_lists
from hailgrid.llm.bpe import BytePairCodec, Vocabulary, read_ranks
from hailgrid.llm.chunks import vocabulary_file
from hailgrid.llm.queries import RANK_FILE
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

FRAGMENTS = [*" \n\t'sa0é=  　\x85\x1c—日", " ", "'ll", "the", "ing", "aaaa", "...."]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@cache
def own_and_library(name=RANK_FILE):
    return Vocabulary(
        read_ranks(vocabulary_file(name).read_bytes())
    ), plain.load_tiktoken_encoding(name)


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_batch_encoding_matches_tiktoken_and_round_trips(name, texts):
    vocabulary, reference = own_and_library(name)
    token_ids = to_lists(*vocabulary.encode_texts(pa.array(texts, pa.string())))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_whitespace_combinations_match_tiktoken():
    vocabulary, reference = own_and_library()
    texts = ["".join(chars) for chars in product(" \n a'", repeat=6)]
    token_ids = to_lists(*vocabulary.encode_texts(pa.array(texts)))
    assert token_ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]


def test_prefix_table_encodes_every_prefix():
    vocabulary, reference = own_and_library()
    word = "antidisestablishmentarianism" + "a" * 40 + "ab" * 20
    table = vocabulary.prefix_table(word)
    for end in range(len(word) + 1):
        assert vocabulary.token_ids(table[:end]) == reference.encode_ordinary(
            word[:end]
        )


@settings(max_examples=2000, deadline=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_rebuilt_prefix_table(prefix, old, new, suffix):
    vocabulary, _ = own_and_library()
    start = len(prefix.encode())
    end = len((prefix + old).encode())
    table = vocabulary.edit(
        vocabulary.prefix_table(prefix + old + suffix), start, end, new
    )
    assert table == vocabulary.prefix_table(prefix + new + suffix)


def test_rejects_invalid_merge_ranks():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not a merge"):
        Vocabulary(single_bytes | {b"abc": 256})
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})


def test_encodes_and_decodes_columns(spark):
    codec, (_, reference) = BytePairCodec(vocabulary_file(RANK_FILE)), own_and_library()
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000, "cc"),
        "=" * 5000,
        "a" * 5001,
        " " * 3000,
    ]
    encoded_df = codec.encode(documents(spark, texts), round_trip=True)
    encoded_df = encoded_df.withColumn("again", codec.decode("token_ids"))
    assert collect_by_doc_id(encoded_df, "token_ids", "decoded", "again") == [
        (reference.encode_ordinary(text or ""), *[(text or "").encode()] * 2)
        for text in texts
    ]


def test_prefix_table_columns_support_append_and_edit(spark):
    codec, (_, reference) = BytePairCodec(vocabulary_file(RANK_FILE)), own_and_library()
    appended = codec.append(codec.prefix_table("text"), lit("ing on"))
    edited = codec.edit(appended, lit(0), lit(3), lit("We'll"))
    docs_df = documents(spark, ["The walk", None]).withColumn(
        "ids", codec.token_ids(edited)
    )
    assert collect_by_doc_id(docs_df, "ids") == reference.encode_ordinary_batch(
        ["We'll walking on", "We'll on"]
    )
