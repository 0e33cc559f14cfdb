"""Named queries that apply each corpus operator to the tables in a data directory.

=============  ==============================================================
``documents``  ``doc_id``, ``text``, its ``lang`` if known, and its ``source``
``labels``     ``doc_id`` and ``quality``, 1 for good, for some documents
``pages``      ``page_id``, ``url`` and raw ``html``
=============  ==============================================================

Queries report long results as digests. The underlying operators return the full texts and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from hailgrid.llm.bpe import BytePairCodec
from hailgrid.llm.chunks import vocabulary_file
from hailgrid.llm.exact_dedup import mark_exact_copies, remove_whitespace
from hailgrid.llm.html_extraction import extract_main_text
from hailgrid.llm.jaccard_join import mark_near_copies
from hailgrid.llm.language_id import identify_languages, fit_language_model
from hailgrid.llm.line_dedup import remove_repeated_lines
from hailgrid.llm.packing import pack_documents, sequence_pieces
from hailgrid.llm.quality_classifier import fit_quality_model, score_quality
from hailgrid.llm.quality_rules import apply_quality_rules
from hailgrid.llm.signatures import PrefixScheme
from hailgrid.llm.substring_dedup import remove_repeated_passages
from hailgrid.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` third."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    held_out = _in_fold(1, of=3)
    trusted = _read(spark, data_dir, "labels", "doc_id", "quality").filter(
        "quality = 1"
    )
    model = fit_quality_model(docs.filter(~held_out), trusted.filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of 256, 512 or 1,024 tokens."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    return sequence_pieces(
        pack_documents(docs, vocabulary_file(TOKENIZER_FILE))
    ).select(
        *(
            "doc_id",
            "start",
            "length",
            crc32("tokens").alias("ids_crc32"),
            "doc_tokens",
        ),
        *("sequence_id", "offset", "tier", "step_id", "worker"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    marked = mark_near_copies(docs, shingle_words=4, scheme=PrefixScheme(percent=85))
    return marked.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality flags, detecting boilerplate per source."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "source")
    return apply_quality_rules(docs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_frequent_lines", "n_frequent_words", "depleted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line spans from the documents, keeping the first occurrence."""
    return remove_repeated_lines(_read(spark, data_dir, "documents", "doc_id", "text"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    docs = docs.withColumn("text_sha256", sha2(remove_whitespace(col("text")), 256))
    return mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(_read(spark, data_dir, "pages", "page_id", "url", "html"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text")
    return (
        BytePairCodec(vocabulary_file(RANK_FILE))
        .encode(docs, round_trip=True)
        .selectExpr(
            "doc_id",
            "CAST(size(token_ids) AS LONG) AS n_tokens",
            "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, excluding the ``held_out`` quarter from training."""
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        docs.drop("lang"), fit_language_model(docs.filter(~held_out))
    )
    n_languages = size("languages").alias("n_languages")
    return predictions.select("doc_id", held_out, "lang_pred", "score", n_languages)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(
        _read(spark, data_dir, "documents", "doc_id", "text"), 35
    )
    words = trim(regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(words, 256).alias("kept_sha256")
    )


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def _in_fold(fold: int, of: int) -> Column:
    """Test whether the id string's CRC-32 modulo ``of`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
