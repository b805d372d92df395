"""Synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "variant",
    "count",
    "found",
    "verdict",
    "kept",
    "fingerprint",
    "spans",
    "start",
    "length",
    "n_lines",
    "keep_runs",
    "item_id",
    "window",
    "owner",
    "digest",
    "prompt",
    "layout",
    "host",
    "a.b",
)

# Null, empty and blank text, a duplicate row, a duplicate ID, a null ID, and unusual characters.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\n\x0b\x0c"),
    (
        9001,
        "The same row twice, with enough words in it to be longer than fifty bytes.",
    ),
    (
        9001,
        "The same row twice, with enough words in it to be longer than fifty bytes.",
    ),
    (9002, "One id"),
    (9002, "for two texts"),
    (
        None,
        "A row without an id, with enough words in it to be longer than fifty bytes.",
    ),
    (2**62, "Ünïcödé İ ǅ \x00 😀 日本語 no\xa0break line é <|endoftext|> it's 12.5"),
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "é",
        "ver",
        "on",
        "di",
        "bra",
        "ul",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples, with ``CLASHING_COLUMNS`` added."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return with_clashing_columns(make_df(spark, "doc_id long, text string", records))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
