"""Running NumPy code over the texts of a table, a bounded chunk at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailwater.llm.arrays import run_offsets
from tailwater.session import materialize_iteration

T = TypeVar("T")

CHUNK_BYTES = 1 << 20
# What a row counts for besides its text, which bounds the rows of a chunk of short texts.
ROW_BYTES = 256


class Shared(Generic[T]):
    """A broadcast object of bounded size. A worker unpacks it once, and so keeps its caches."""

    def __init__(self, spark: SparkSession, value: T):
        # Unlike a plain broadcast, cloudpickle also carries the code of the object's class.
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> T:
        slot = self._broadcast.value
        if "value" not in slot:
            slot["value"] = cloudpickle.loads(slot["packed"])
        return slot["value"]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def store(rows: DataFrame) -> DataFrame:
    """Compute wide rows once into the shared folder, compressed and readable column by column."""
    return materialize_iteration(rows)[0]


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``size`` bytes of ``text``. Rows stay whole."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        cuts = run_offsets(np.cumsum(lengths + ROW_BYTES, dtype=np.int64) // size)
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
        # Workers are reused, and Arrow would otherwise keep the most that any task has needed.
        pa.default_memory_pool().release_unused()


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], list],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Turn each chunk into the columns that ``function`` returns, in the order of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def over_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, size):
            yield pa.record_batch(function(chunk), schema=arrow_schema)

    # Spark shows this name in its plans.
    over_chunks.__name__ = function.__name__
    return rows.mapInArrow(over_chunks, schema)


def filter_texts(docs: DataFrame, keeps: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows whose ``text`` passes a test, with all their columns and without a shuffle."""

    def kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield chunk.filter(keeps(chunk["text"]))

    # The other columns are numbered meanwhile, as their names may repeat or hold dots.
    plain = docs.toDF(
        *(name if name == "text" else f"_{n}" for n, name in enumerate(docs.columns))
    )
    return plain.mapInArrow(kept_rows, plain.schema).toDF(*docs.columns)
