"""From raw documents to packed training sequences, in five stored stages.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from hailgrid.llm.chunks import vocabulary_file
from hailgrid.llm.exact_dedup import mark_exact_copies
from hailgrid.llm.frames import unwrap_documents, wrap_documents
from hailgrid.llm.jaccard_join import mark_near_copies
from hailgrid.llm.language_id import identify_languages, fit_language_model
from hailgrid.llm.packing import pack_documents
from hailgrid.llm.queries import TOKENIZER_FILE
from hailgrid.llm.substring_dedup import remove_repeated_passages
from hailgrid.session import get_session
from hailgrid.sources.tables import table_path
from hailgrid.storage import StoragePath
from hailgrid.workspace import scratch_path

# Low enough to keep a text that is evenly split between three known languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to any language found in ``lang``.

    If ``lang`` has no labels to train on, only documents with no letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_docs = identify_languages(wrap_documents(docs), model)
    return unwrap_documents(
        scored_docs.filter(col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace differences."""
    return unwrap_documents(
        mark_exact_copies(wrap_documents(docs)).filter("kept"), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return unwrap_documents(mark_near_copies(wrap_documents(docs)).filter("kept"), docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 35-word spans, drop documents this empties and update ``n_chars``."""
    cleaned = remove_repeated_passages(wrap_documents(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    cleaned = unwrap_documents(cleaned, docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of up to 1,024 tokens."""
    return pack_documents(docs, vocabulary_file(TOKENIZER_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage writes Parquet to ``<output_dir>/<stage name>``, which the next stage reads.
    ``output_dir`` defaults to a new directory under the shared checkpoint directory.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    return _materialize_stages(
        spark, STAGES, table_path(sf_dir, "documents"), sf_dir, output_dir
    )


def resume(
    spark: SparkSession, sf_dir: str, resume_dir: str, output_dir: str
) -> DataFrame:
    """Resume after the last completed stage in ``resume_dir`` and return the packed sequences.

    The remaining stages write to the new directory ``output_dir``. ``resume_dir`` is not modified,
    and partially written stages are ignored. Raises ``ValueError`` if no stage completed.
    """
    for stage_number, (name, _) in reversed([*enumerate(STAGES, 1)]):
        if StoragePath(spark, f"{resume_dir}/{name}/_SUCCESS").exists():
            return _materialize_stages(
                spark, STAGES[stage_number:], f"{resume_dir}/{name}", sf_dir, output_dir
            )
    raise ValueError(f"{resume_dir} holds no finished stage")


def _materialize_stages(
    spark: SparkSession,
    stages: Sequence[tuple],
    input_path: str,
    sf_dir: str,
    output_dir: str,
) -> DataFrame:
    docs = spark.read.parquet(input_path)
    for name, stage in stages:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder, which gets a table for each stage"
    )
    parser.add_argument(
        "--resume", metavar="FOLDER", help="a stopped run's output to go on from"
    )
    options = parser.parse_args()
    spark = get_session("corpus pipeline")
    if options.resume:
        sequences = resume(spark, options.data_dir, options.resume, options.output)
    else:
        sequences = run(spark, options.data_dir, options.output)
    sequences.groupBy("tier").agg(
        count("*").alias("sequences"), F.sum("n_tokens")
    ).show()


if __name__ == "__main__":
    main()
