"""Spark session setup, library settings, and checkpoint helpers for truncating lineage."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has the statistics needed for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs run many short stages; a larger cache avoids recompiling their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter read from the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A raster tile, the unit of work when building a network, has 2**bits cells per side.
TILE_BITS = Setting("spark.tailwater.tileBits", 8)
# One task links all tile boundaries within a block of 2**bits cells per side.
BLOCK_BITS = Setting("spark.tailwater.blockBits", 13)
# Skew threshold: ordered scans split a key across tasks only if it has more rows than this.
HOT_KEY_ROWS = Setting("spark.tailwater.hotKeyRows", 100_000)
# An intermediate table is broadcast only if its size was measured and is within this threshold.
BROADCAST_BYTES = Setting("spark.tailwater.broadcastBytes", 64 << 20)
# A named output file is sorted in slices of about this size, with one task per slice.
SLICE_BYTES = Setting("spark.tailwater.sliceBytes", 16 << 20)


def build_session(
    app_name: str = "tailwater",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which the library does not require."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of partitions for a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it from ``spark.checkpoint.dir`` if needed.

    The directory must be accessible to all executors. If none is configured, a local session
    falls back to a temporary directory and any other session raises ``ValueError``.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            active_dir is None
            or posixpath.normpath(urlsplit(configured_dir).path) not in active_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif active_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tailwater-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs without an output directory."""
    return f"{get_checkpoint_dir(spark)}/{name}-{unique_suffix()}"


def unique_suffix() -> str:
    """Return a random suffix that prevents file name collisions between attempts."""
    return uuid.uuid4().hex[:12]


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    return _materialize_and_observe(df, f"count_if({condition})")


def materialize_iteration(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like ``materialize_and_count``, but for one iteration of a self-join loop.

    A checkpoint inherits the plan's size estimate, which each self-join squares until computing
    it stalls the planner. Writing to Parquet and reading back resets it to the actual size.
    """
    observation = Observation()
    path = new_workspace_path(df.sparkSession, "pass")
    df.observe(observation, F.expr(f"count_if({condition}) AS n")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get["n"]


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized ``df`` and whether it is small enough to broadcast."""
    size_expr = " + ".join(
        _estimate_size_expr(f"`{field.name}`", field.dataType) for field in df.schema
    )
    materialized_df, n_bytes = _materialize_and_observe(
        df, f"coalesce(sum({size_expr}), 0)"
    )
    return materialized_df, n_bytes <= BROADCAST_BYTES.get(df.sparkSession)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table, adding a broadcast join hint if it is small enough."""
    materialized_df, can_broadcast = materialize_and_check_size(df)
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def _materialize_and_observe(df: DataFrame, agg_expr: str) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.expr(f"{agg_expr} AS n")))
    return materialized_df, observation.get["n"]


def _estimate_size_expr(column: str, data_type: DataType) -> str:
    """Return SQL estimating a value's in-memory size in bytes. Assumes nested values are small."""
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length({column}), 0)"
    if isinstance(data_type, ArrayType):
        return f"24 + 48 * coalesce(array_size({column}), 0)"
    return str(16 + 8 * len(data_type) if isinstance(data_type, StructType) else 8)
