"""Shared streaming infrastructure: the file source, triggers, and replay of stored tables.

Every job writes through ``foreachBatch`` to tables that record their last committed batch. Together
with Spark's checkpoint, this lets a job restart without losing or duplicating rows.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailwater.functions.columns import aliased_exprs
from tailwater.schemas import TABLE_SCHEMAS
from tailwater.session import materialize, run_concurrently
from tailwater.storage import Folder

# For each streamable table, the column that increases with arrival order.
ARRIVAL_ORDER_COLUMNS = {
    "monitor_alerts": "received_ts",
    "monitor_status": "landed_ts",
    "status_lines": "line_id",
}
# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``root``.

    By default, all late rows are processed. Setting ``lateness``, such as "14 days", applies a
    watermark that bounds state but may drop rows later than that. This choice must not change
    across restarts.
    """

    inputs: tuple[str, ...] = ("monitor_alerts",)
    output_mode = "append"
    # Whether ``transform`` is stateless and cheap enough to recompute each time a batch is read.
    rereads_batches = False
    takes_lateness = False

    def __init__(self, spark: SparkSession, root: str, lateness: str | None = None):
        if lateness and not self.takes_lateness:
            raise ValueError(f"{type(self).__name__} always counts late rows")
        self.spark = spark
        self.root = root
        self.lateness = lateness

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the ``inputs`` streams into the rows passed to ``write_batch``."""
        return streams[0]

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as the batch is retried after a failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as "15 minutes".

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._take_batch)
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": self.spark.sparkContext.defaultParallelism
        }
        with _apply_default_conf(self.spark, STATE_STORE_DEFAULTS | shuffle_conf):
            return writer.start()

    def follow(
        self, input_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query on Parquet files arriving anywhere under ``<input_dir>/<table>``."""
        streams = [
            read_table_stream(self.spark, f"{input_dir}/{name}", name, max_files)
            for name in self.inputs
        ]
        return self.start(*streams, every=every)

    def into_state(self, stream: DataFrame, event_time: str = "ts") -> DataFrame:
        """Pre-deduplicate rows for a stateful operator, adding a watermark if ``lateness`` is set.

        Streaming joins and deduplication have no map-side combine, so a heavily replayed row would
        otherwise send all its duplicates to a single task.
        """
        deduped = stream.mapInArrow(_deduplicate_within_batches, stream.schema)
        return (
            deduped.withWatermark(event_time, self.lateness)
            if self.lateness
            else deduped
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch commits its state. That must happen exactly once, whether the job
        # reads the rows several times or, on a retry, not at all.
        self.write_batch(
            batch_df if self.rereads_batches else materialize(batch_df), batch_id
        )


def read_table_stream(
    spark: SparkSession, path: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def replay(job: StreamJob, *tables: DataFrame, n_chunks: int = 3) -> DataFrame:
    """Backfill a new job from stored tables, and return its result.

    Rows are copied unchanged to the job's input directory, in arrival order, as ``n_chunks`` chunks
    of roughly equal size. The job stops after each and resumes from its checkpoint for the next.
    """
    folder = Folder(job.spark, job.root)
    non_empty_chunks = set()

    def stage_chunk(name: str, df: DataFrame) -> None:
        metrics = Observation()
        df.observe(metrics, *aliased_exprs(n="count(*)")).write.parquet(
            folder.path(f"waiting/{name}")
        )
        if metrics.get["n"]:
            non_empty_chunks.add(name)

    # A single write partitioned by chunk would force every task to sort all of its input.
    writes = []
    for name, df in zip(job.inputs, tables, strict=True):
        folder.make(f"inbox/{name}")
        for index, chunk in enumerate(
            _split_evenly(df, ARRIVAL_ORDER_COLUMNS[name], n_chunks)
        ):
            writes.append(partial(stage_chunk, f"{name}/{index}", chunk))
    run_concurrently(job.spark, writes)
    for index in range(n_chunks):
        for name in sorted(
            non_empty_chunks & {f"{table}/{index}" for table in job.inputs}
        ):
            folder.move(f"waiting/{name}", f"inbox/{name}")
        job.follow(folder.path("inbox")).awaitTermination()
    return job.read()


def _split_evenly(df: DataFrame, column: str, n_parts: int) -> list[DataFrame]:
    """Split ``df`` into ranges of a timestamp or numeric column with similar row counts.

    The range predicates can be pushed down to prune the scan.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    to_long, from_long = (
        ("unix_micros", "timestamp_micros") if is_timestamp else ("bigint", "bigint")
    )
    fractions = ", ".join(str(i / n_parts) for i in range(1, n_parts + 1))
    quantiles = f"percentile_approx({to_long}({column}), array({fractions}), 100)"
    boundaries = (df.selectExpr(quantiles).first()[0] or [])[:-1]
    predicates = [f"{column} > {from_long}({boundary})" for boundary in boundaries]
    ranges = pairwise(["true", *predicates, "false"])
    return [
        df.where(f"{above_lower} AND NOT {above_upper}")
        for above_lower, above_upper in ranges
    ]


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps the config it started with."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, str(settings[key]))
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
