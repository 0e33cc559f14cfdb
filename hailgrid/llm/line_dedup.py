"""Removing runs of lines that appeared earlier in the corpus, with built-in functions alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lit,
    md5,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from hailgrid.llm.frames import (
    document_key,
    unwrap_documents,
    with_group_aggregates,
    wrap_documents,
)
from hailgrid.llm.repeats import MAX_DUPLICATE_BYTES, bucket_duplicates
from hailgrid.llm.words import WHITESPACE


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, max_repeat_bytes: int = MAX_DUPLICATE_BYTES
) -> DataFrame:
    """Remove from ``text`` each run of ``window`` lines that also occurs earlier.

    Runs overlap, skip blank lines and ignore white space around a line. Earlier means in a document
    with a smaller ``doc_id``, or further up in the same one. A later run takes all lines from its
    first to its last with it. Adds ``n_lines`` (before) and ``n_removed_lines``.

    A null text has no lines and stays null; an empty one has a single blank line. A null id comes
    last. Different texts under one id are ordered by a hash. Rows with the same id and text are one
    document: they all get the same result, and remove nothing from each other. If they hold more
    than ``max_repeat_bytes``, they are spread over tasks.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    rows = bucket_duplicates(wrap_documents(docs), max_repeat_bytes).rows
    rows = rows.withColumn(
        "document", document_key().withField("repeat", col("repeat"))
    )
    place = struct(col("document").dropFields("repeat").alias("document"), "first")
    repeated = with_group_aggregates(
        _line_windows(rows, window),
        ["digest"],
        [F.min(place).alias("earliest"), count("*").alias("occurrences")],
        spread_by="document",
        having="occurrences > 1",
    )
    cuts = (
        repeated.filter(place != col("earliest"))
        .groupBy("document")
        .agg(sort_array(collect_set(struct("first", "last"))).alias("cuts"))
    )
    rows = rows.join(cuts, "document", "left").withColumn("lines", split("text", "\n"))
    rows = rows.withColumn("remaining", _remove_line_ranges(col("lines"), col("cuts")))
    n_lines = coalesce(array_size("lines"), lit(0)).cast("long")
    cleaned = rows.select(
        "row",
        coalesce(array_join("remaining", "\n"), "text").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - coalesce(array_size("remaining"), n_lines)).alias("n_removed_lines"),
    )
    return unwrap_documents(cleaned, docs, ["n_lines", "n_removed_lines"])


def _line_windows(rows: DataFrame, window: int) -> DataFrame:
    """Each run of lines that are not blank: its ``digest`` and ``first`` and ``last`` line."""

    def numbered(line: Column, number: Column) -> Column:
        content = btrim(line, lit(WHITESPACE))
        digest = when(content != "", md5(content))
        return struct(digest.alias("digest"), (number + 1).alias("number"))

    def run_from(start: Column) -> Column:
        digests = F.slice("lines", start + 1, window)["digest"]
        return struct(
            unhex(md5(array_join(digests, ""))).alias("digest"),
            col("lines")[start]["number"].alias("first"),
            col("lines")[start + window - 1]["number"].alias("last"),
        )

    lines = transform(split("text", "\n"), numbered)
    lines = F.filter(lines, lambda line: line["digest"].isNotNull())
    spare = array_size("lines") - window
    runs = transform(when(spare >= 0, sequence(lit(0), spare)), run_from)
    return rows.select("document", lines.alias("lines")).select(
        "document", inline(runs)
    )


def _remove_line_ranges(lines: Column, cuts: Column) -> Column:
    """The lines before, between and after ordered cuts. Cuts that overlap or touch merge."""

    def gap(after: Column, before: Column) -> Column:
        return F.slice(lines, after + 1, greatest(before - after - 1, lit(0)))

    lasts = array_prepend(cuts["last"], 0)
    firsts = array_append(cuts["first"], array_size(lines) + 1)
    return flatten(zip_with(lasts, firsts, gap))
