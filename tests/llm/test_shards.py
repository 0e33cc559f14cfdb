"""Tests for key counts across shards, skewed group handling and word hashing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from hailgrid.llm import tallies
from hailgrid.llm.frames import with_group_aggregates, wrap_documents
from hailgrid.llm.shards import Shards
from hailgrid.llm.substring_dedup import remove_repeated_passages
from hailgrid.llm.tallies import KeyBatch
from hailgrid.llm.words import Words
from hailgrid.session import changed_settings
from tests.llm import plain
from tests.llm.corpus import documents, generate_text


def word_keys(table):
    return KeyBatch(Words(table["text"]).hashes)


def word_totals(table, counts):
    return {"total": counts.of(Words(table["text"]).hashes)}


@given(st.lists(st.none() | st.text(" \n\x0ba\x00é", max_size=60)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in plain.words_of(text)]
    assert words.counts.tolist() == [len(plain.words_of(text)) for text in texts]
    pairs = set(zip(expected, words.hashes, strict=True))
    assert len(pairs) == len(set(expected)) == len(np.unique(words.hashes))


@pytest.mark.parametrize("direct_ranges", [1000, 1], ids=["direct", "relayed"])
def test_each_shard_receives_global_counts_and_emits_hot_key_once(
    spark, monkeypatch, direct_ranges
):
    monkeypatch.setattr(tallies, "MAX_DIRECT_RANGES", direct_ranges)
    texts = ["hot " * 500 + generate_text(n, 20) for n in range(60)]
    shards = Shards.deal(
        wrap_documents(documents(spark, texts)), shard_bytes=10_000
    ).counting(word_keys)
    counts = Counter(word for text in texts for word in text.split())
    totals = [row.total for row in shards.map(word_totals, "total LONG").collect()]
    assert shards.count > 10
    assert sorted(totals) == sorted(counts[word] for word in counts.elements())
    num_returned_totals = (
        shards.answers[0].select(F.sum(length("totals")) / 4).first()[0]
    )
    assert num_returned_totals <= 60 * 20 + shards.count


def test_relayed_shuffle_matches_direct_shuffle_over_two_rounds(
    spark, small_dir, monkeypatch
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    direct_rows = sorted(remove_repeated_passages(docs).collect())
    monkeypatch.setattr(tallies, "MAX_DIRECT_RANGES", 1)
    assert (
        sorted(remove_repeated_passages(docs, shard_bytes=4000).collect())
        == direct_rows
    )


def test_texts_are_shuffled_once_for_all_rounds(spark, small_dir, capsys):
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    cleaned_df.collect()
    cleaned_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1


def test_skewed_group_is_spread_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with changed_settings(spark, shuffle_conf):
        with_size_df = with_group_aggregates(
            skewed_df, ["key"], [F.count("*").alias("size")], spread_by="id"
        )
        partition_counts = (
            with_size_df.filter("size = 10000")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(count for _, count in partition_counts) == 10_000
        and max(count for _, count in partition_counts) < 1500
    )
