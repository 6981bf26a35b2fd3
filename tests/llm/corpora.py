"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwater.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\0 \x1c a\xa0b",
    "É é İ ß 💧 世界",
    "x" * 300_000,
]
# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "score size key hits bucket block leader root count label shard position draw target taken "
    "weight rank place stretch turns pieces matches kept start document a.b"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from (doc_id, text) rows and add the conflicting columns."""
    df = create_local_df(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(df.repartition(n_partitions))


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, label int")


def generate_random_words(
    rng: Random, count: int, alphabet: str = "bdgklmnprstaeiou"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_deleted, n_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + n_deleted] = generate_random_words(rng, n_inserted)
    return words


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def capture_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain()
    return capsys.readouterr().out
