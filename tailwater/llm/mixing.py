"""Mix sources by target weight into shuffled shards, using only Spark expressions.

Each source's documents are concatenated in a seeded random order, repeating over epochs until its
target is met. The resulting word stream is split into blocks. A splitting tree sets each shard's
block quota per source, a permutation assigns disjoint blocks to the shards, and each shard shuffles
its own documents. Planning moves only IDs and sizes, never text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.llm.splitting import split_quotas
from tailwater.llm.tasks import store
from tailwater.llm.text import WHITESPACE_CHARS
from tailwater.session import (
    materialize,
    materialize_and_count,
    materialize_lookup,
    get_parallelism,
)

# Limit the number of sources because the sources table is broadcast.
MAX_SOURCES = 10_000
# Maximum number of documents from one source that a single task sorts.
MAX_SLICE_DOCS = 1 << 20
# A prime larger than any block count, so modular multiplication by it permutes the block ranks.
STRIDE = (1 << 61) - 1
# Composite key that identifies a document even when IDs are null or duplicated.
IDENTITY = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for ``mix_sources``.

    The mix targets ``volume`` times the corpus word count and uses each document at most
    ``max_epochs`` times. A block has about ``block_words`` words, and a shard has at most
    ``shard_blocks`` blocks.
    """

    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 1 << 13
    shard_blocks: int = 1 << 13
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan returned by ``mix_sources``. Sizes and targets are in words."""

    # One row per document: IDENTITY columns, n_rows in the input, size, source_size, target, copies.
    documents: DataFrame
    # One row per sampled copy: shard, 0-based position in it, doc_id, source, size, epoch, text_hash.
    schedule: DataFrame


def mix_sources(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Allocate the word budget across ``source`` values and assign sampled documents to shards.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, the source's
    0-based index in code point order, nulls last. Any budget a source cannot fill is redistributed
    by weight. Documents are never split, so a source misses its target by at most half a document.

    Null is treated as a regular source. Sources without a positive weight and documents with no
    words are never sampled. Rows with the same ID, source and text count as one document.
    Different texts are different documents, even if their IDs are equal or null. The result is
    deterministic for the same rows and configuration.
    """
    n_words = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(f"[^{WHITESPACE_CHARS}]+")
    )
    row_sizes = docs.select(
        *_document_key_columns(), n_words.cast("long").alias("size")
    )
    sizes = store(
        row_sizes.groupBy(*IDENTITY, "size").agg(*aliased_exprs(n_rows="count(*)"))
    )
    sources = _compute_targets(sizes, weight, config)
    n_docs, n_blocks = (
        sources.selectExpr("sum(n_docs)", "sum(quota)").na.fill(0).first()
    )

    docs_per_slice = min(
        MAX_SLICE_DOCS, 1 + n_docs // (4 * get_parallelism(docs.sparkSession))
    )
    with_offsets = _assign_offsets(sizes, sources, docs_per_slice, config.seed)
    # Include a copy if its midpoint falls before the source's target.
    copies = "IF(size = 0, 0, greatest(0, ceil((target - middle) / source_size)))"
    documents = store(
        with_offsets.selectExpr("*", f"least({copies}, {config.max_epochs}) AS copies")
    )
    return MixPlan(
        documents.select(
            *IDENTITY, "n_rows", "size", "source_size", "target", "copies"
        ),
        _build_schedule(
            documents, _assign_blocks_to_shards(sources, n_blocks, config), config
        ),
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row of ``docs`` per sampled copy, partitioned by shard and sorted by position.

    Rows with the same ID, source and text are deduplicated before the shuffle, so a heavily
    duplicated row does not cause skew.
    """
    key = F.struct(*IDENTITY).alias("key")
    keyed = docs.select(
        F.struct(*_document_key_columns()).alias("key"), F.expr("struct(*) AS document")
    )
    duplicate_keys = plan.documents.where("n_rows > 1").select(key)
    if not duplicate_keys.isEmpty():
        duplicate_keys = materialize_lookup(duplicate_keys)
        deduplicated = keyed.join(duplicate_keys, "key", "semi").dropDuplicates(["key"])
        keyed = keyed.join(duplicate_keys, "key", "anti").union(deduplicated)
    assignments = plan.schedule.select(key, "shard", "position")
    return (
        keyed.join(assignments.hint("shuffle_hash"), "key")
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
        .select("document.*")
    )


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("text_hash")]


def _compute_targets(sizes: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` in words and ``quota`` in blocks."""
    totals = sizes.groupBy("source").agg(
        *aliased_exprs(source_size="sum(size)", n_docs="count(*)")
    )
    totals, n_sources = materialize_and_count(totals)
    if n_sources > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    weighted = totals.selectExpr(
        "*",
        "row_number() OVER (ORDER BY source NULLS LAST) - 1 AS source_no",
        f"{config.max_epochs}D * source_size AS cap",
        f"{config.volume}D * sum(source_size) OVER () AS budget",
    ).withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))

    # Water-filling: sources reach their caps in order of cap / weight. Each row's level is the words
    # per unit of weight assuming all preceding sources are capped. The actual level is the maximum.
    cap_order = "ORDER BY try_divide(cap, weight) NULLS LAST, source_no"
    allocated = f"sum(cap) OVER ({cap_order}) - cap"
    remaining_weight = f"sum(weight) OVER ({cap_order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return materialize(
        weighted.selectExpr(
            "*", f"try_divide(budget - ({allocated}), {remaining_weight}) AS level"
        )
        .selectExpr(
            "*", "least(cap, weight * coalesce(max(level) OVER (), 0)) AS target"
        )
        .selectExpr(
            *totals.columns,
            "source_no",
            "target",
            f"ceil(target / {config.block_words}) AS quota",
        )
    )


def _assign_offsets(
    sizes: DataFrame, sources: DataFrame, docs_per_slice: int, seed: int
) -> DataFrame:
    """Add ``middle``, the word offset of each document's midpoint in its source's random order.

    Each source is partitioned into slices by hash range, so a large source is spread across tasks.
    """
    source_lookup = F.broadcast(sources.withColumnRenamed("source", "name"))
    sliced = (
        sizes.join(source_lookup, F.expr("source <=> name"))
        .drop("name")
        .selectExpr(
            "*", f"shiftrightunsigned(xxhash64({seed}, doc_id, text_hash), 1) AS draw"
        )
        .selectExpr(
            "*", f"floor(draw / pow(2, 63) * ceil(n_docs / {docs_per_slice})) AS slice"
        )
    )
    slices = sliced.groupBy("source_no", "slice").agg(*aliased_exprs(words="sum(size)"))
    slice_offset = (
        "sum(words) OVER (PARTITION BY source_no ORDER BY slice) - words AS before"
    )
    running_size = "sum(size) OVER (PARTITION BY source_no, slice ORDER BY draw, doc_id, text_hash)"
    return (
        sliced.join(
            slices.selectExpr("source_no", "slice", slice_offset),
            ["source_no", "slice"],
        )
        .selectExpr("*", f"before + {running_size} - size / 2 AS middle")
        .drop("draw", "slice", "before", "n_docs", "quota")
    )


def _assign_blocks_to_shards(
    sources: DataFrame, n_blocks: int, config: MixConfig
) -> DataFrame:
    """Assign each ``block`` of each source to a ``shard``."""
    share = "struct(source_no, 0L AS first, quota AS count)"
    root = sources.agg(*aliased_exprs(shares=f"sort_array(collect_list({share}))"))
    n_shards = max(math.ceil(n_blocks / config.shard_blocks), 1)
    permuted = (
        f"CAST(rank AS decimal(18)) * {STRIDE} + xxhash64({config.seed}, source_no)"
    )
    return (
        split_quotas(root, n_blocks, n_shards, config.seed)
        .join(F.broadcast(sources.select("source_no", "quota")), "source_no")
        .selectExpr("*", "explode(sequence(first, first + count - 1)) AS rank")
        .selectExpr("source_no", f"bigint(pmod({permuted}, quota)) AS block", "shard")
    )


def _build_schedule(
    documents: DataFrame, blocks: DataFrame, config: MixConfig
) -> DataFrame:
    block = f"floor((epoch * source_size + middle) / {config.block_words}) AS block"
    copy_key = "doc_id, source_no, text_hash, epoch"
    shuffle_window = (
        f"PARTITION BY shard ORDER BY xxhash64({config.seed}, {copy_key}), {copy_key}"
    )
    position = f"row_number() OVER ({shuffle_window}) - 1 AS position"
    return (
        documents.where("copies > 0")
        .selectExpr("*", "explode(sequence(0, copies - 1)) AS epoch")
        .selectExpr("*", block)
        .join(blocks, ["source_no", "block"])
        .selectExpr("shard", position, "doc_id", "source", "size", "epoch", "text_hash")
    )
