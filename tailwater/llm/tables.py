"""Read corpus tables and split labels into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, embeddings or conversations."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` is in ``fold``. Uses CRC32 so other tools can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def label_is_held_out() -> Column:
    return in_fold(0, 5)


def training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the labels table as ``label``, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").where(~label_is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))
