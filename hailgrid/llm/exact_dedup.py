"""Exact deduplication by most-significant-digit radix partitioning, without comparing digests.

Texts are first grouped by length. Each pass splits every group by the next *digit*, a run of bytes,
and drops singleton groups. Once a group's texts are fully consumed they are known to be identical,
since every byte has been compared. The first pass eliminates most texts and the digit width grows
with each pass, so only a few passes are needed.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    replace,
    struct,
    substr,
    substring,
)

from hailgrid.llm.frames import (
    document_key,
    row_index_in_group,
    settle,
    unwrap_documents,
    with_group_aggregates,
    wrap_documents,
)
from hailgrid.llm.repeats import MAX_DUPLICATE_BYTES, bucket_duplicates
from hailgrid.llm.words import WHITESPACE

_DIGIT_GROWTH = 64
_MAX_DIGIT_BYTES = 1 << 20


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace, treating null as an empty string."""
    text = coalesce(text, lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def mark_exact_copies(
    docs: DataFrame,
    first_digit_bytes: int = 64,
    max_repeat_bytes: int = MAX_DUPLICATE_BYTES,
) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and flag one row per group to keep.

    The row with the longest original text is kept, with ties broken by the smallest ``doc_id``.
    Adds ``keep_id`` (the kept row's id), ``group_size`` (a row count) and ``kept``.

    Null text is treated as empty, and null ids sort last. Duplicate rows count towards the group
    size, and exactly one row per group is ``kept`` even if that row is duplicated. Duplicate rows
    totalling more than ``max_repeat_bytes`` are distributed across tasks like any other duplicates.
    """
    if first_digit_bytes < 1:
        raise ValueError("a digit needs at least one byte")
    negated_length = -coalesce(length("text"), lit(0))
    rank = struct(
        negated_length.alias("shortness"), document_key().alias("document"), "repeat"
    )
    ranked = bucket_duplicates(wrap_documents(docs), max_repeat_bytes).rows.withColumn(
        "rank", rank
    )
    normalized = ranked.select(
        "rank", remove_whitespace(col("text")).cast("binary").alias("rest")
    )
    duplicates = _find_duplicate_groups(normalized, first_digit_bytes)
    leader = coalesce("leader", "rank")
    results = {
        "keep_id": leader["document"]["doc_id"],
        "group_size": coalesce("group_size", lit(1)),
        "kept": (leader == col("rank")) & (row_index_in_group("rank") == 0),
    }
    return unwrap_documents(
        ranked.join(duplicates, "rank", "left").withColumns(results),
        docs,
        list(results),
    )


def _find_duplicate_groups(normalized: DataFrame, width: int) -> DataFrame:
    """Return each ``rank`` with duplicated content, plus its group's ``leader`` and ``group_size``.

    Groups are keyed by their leader (the minimum rank), so compared bytes need not be reshuffled.
    """
    pending = normalized.withColumn("group", length("rest"))
    completed = []
    while not completed or not pending.isEmpty():
        digits = pending.select(
            "rank",
            "group",
            substring("rest", 1, width).alias("digit"),
            substr("rest", lit(width + 1)).alias("rest"),
        )
        subgroups = with_group_aggregates(
            digits,
            ["group", "digit"],
            [F.min("rank").alias("leader"), count("*").alias("group_size")],
            spread_by="rank",
            having="group_size > 1",
        )
        subgroups = settle(subgroups.select("rank", "leader", "group_size", "rest"))
        completed.append(subgroups.filter(length("rest") == 0).drop("rest"))
        pending = subgroups.filter(length("rest") > 0).withColumnRenamed(
            "leader", "group"
        )
        width = min(width * _DIGIT_GROWTH, _MAX_DIGIT_BYTES)
    return reduce(DataFrame.union, completed).distinct()
