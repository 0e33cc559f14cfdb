"""Helpers for building small synthetic corpora. Unusual texts are deliberate edge cases."""

from collections.abc import Iterable, Mapping
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hailgrid.workspace import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  two",
    "\nends with a space ",
    "nul\x00inside and\x1c\x1fseparators",
    "no break   em　space \u0085 next",
    "İstanbul ÉTÉ Straße ǅ ẞ",
    "日本語のテキスト 😀 👩‍👩‍👧 é",
    "it's <|endoftext|> we'll  'd   12,345.6 \r\n\r\n#*$%&|<>",
    "12 345 !!!",
]
# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi na pu te ri sa".split(),
    "bb": "sch ung ber ei cht en au ft".split(),
    "cc": "жи ра то ве ны ско ли ду".split(),
}


def generate_text(seed, n_words: int, language: str = "aa") -> str:
    """Generate a random word sequence that is unlikely to repeat with a different seed."""
    rng = Random(f"{language} {seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed, edits: int) -> str:
    """Replace ``edits`` randomly chosen words with placeholders unique to the seed and position."""
    words = text.split(" ")
    for i in Random(seed).sample(range(len(words)), edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Mapping | Iterable, source: str = "web"
) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping or an iterable (IDs start at 0)."""
    pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = [
        (doc_id, text, "aa", source, text and len(text) or 0) for doc_id, text in pairs
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns sorted by ``doc_id``, as scalars for one column and tuples otherwise."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def stored(data_dir: str, table_name: str, column: str) -> dict:
    """Read a Parquet column into a dict keyed and sorted by the table's first column."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(
        sorted(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))
    )
