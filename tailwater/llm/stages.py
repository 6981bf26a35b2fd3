"""Chainable pipeline stages that run the operators with their production settings.

Each stage takes the current documents and the directory containing the labels and benchmark tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwater.llm.decontamination import drop_contaminated
from tailwater.llm.mixing import MixPlan, MixConfig, mix_sources, apply_mix
from tailwater.llm.near_duplicates import drop_near_duplicates
from tailwater.llm.tables import read_table, training_labels
from tailwater.llm.token_files import read_tokens, write_tokens
from tailwater.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity
from tailwater.session import new_workspace_path

TOXICITY_THRESHOLD = 0.5
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(
    volume=1.5, max_epochs=2, block_words=1 << 12, shard_blocks=1 << 6
)
VOCABULARY, END_ID = "word_bpe_49k.json", 2


def train_toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    labels = training_labels(spark, tables, "toxic")
    return fit_toxicity(read_table(spark, tables, "documents"), labels)


def build_production_mix(docs: DataFrame) -> MixPlan:
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("source_no") % len(SOURCE_WEIGHTS)]
    return mix_sources(docs, weight, MIX_CONFIG)


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop toxic documents using a model trained on the stored documents and labels."""
    return drop_toxic(docs, train_toxicity_model(spark, tables), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, tables: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Repeated rows keep their id."""
    return apply_mix(docs, build_production_mix(docs))


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    tables: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and return each document's offset, length and checksum.

    ``output`` defaults to a new path in the shared workspace, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    output = output or new_workspace_path(spark, "tokens")
    vocabulary_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY
    )
    write_tokens(docs, output, vocabulary_file, END_ID)
    tokens = read_tokens(spark, output)
    return tokens.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")
