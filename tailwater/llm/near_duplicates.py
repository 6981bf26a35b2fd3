"""Near-duplicate detection using similarity sketches, LSH banding and exact Jaccard verification.

Documents whose sketches match on an entire band share an LSH bucket. Buckets are never expanded
into candidate pairs. Instead, their members are packed into bounded-size blocks, and each task
compares two blocks and returns only a spanning forest. Verification runs in two passes. The first
compares every member with its bucket's leader (the minimum id), which connects a large cluster of
near duplicates in linear time. The second compares the members outside a bucket's largest component
with all its other members, so no edge within a bucket is missed. When there are many such members,
as with pages generated from one template, an exact upper bound on similarity first prunes those
with too many unique shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.llm.arrays import (
    to_binary_array,
    mix64,
    parent_indices,
    matrix_to_list_array,
)
from tailwater.llm.components import contract_to_stars
from tailwater.llm.fingerprints import (
    INDEXED,
    PARCEL,
    PROBE,
    Exchange,
    first_and_last_indices,
)
from tailwater.llm.shingles import ShingleSets
from tailwater.llm.tasks import chunks, select_id_and_text, map_chunks, store
from tailwater.session import materialize, materialize_and_count, materialize_lookup

# Fixed overhead added to each document's shingle count, which bounds the documents per block.
DOCUMENT_WEIGHT = 256
MEMBER = ["bucket", "doc_id"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is two in a million for pairs at exactly 75%
    similarity, and lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    block_weight: int = 1 << 18


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the minimum id in the connected component, and that document is the one
    kept. Texts without words match nothing. Rows with a null id also match nothing, and are kept
    with a null component. Rows with a duplicate id are all returned, and the id can match through
    any of their texts.
    """
    texts = select_id_and_text(docs)
    sketches = store(_compute_band_keys(texts, similarity))
    valid = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    valid = valid.join(
        materialize_lookup(_min_id_per_key(valid, "fingerprint")), "fingerprint", "left"
    )
    exact_edges = valid.where("doc_id > leader").selectExpr(
        "doc_id AS high", "leader AS low"
    )

    members = _bucket_members(
        valid.where("leader IS NULL OR doc_id = leader"), similarity
    )
    candidate_ids = materialize_lookup(members.select("doc_id").distinct())
    candidates = store(texts.join(candidate_ids, "doc_id", "semi"))

    followers = members.where("doc_id > leader")
    leaders = members.where("doc_id = leader")
    stars = contract_to_stars(
        exact_edges.union(_verify(followers, leaders, candidates, similarity))
    )
    unresolved, n_unresolved = materialize_and_count(
        _unresolved_members(followers, stars)
    )
    if n_unresolved * DOCUMENT_WEIGHT > similarity.block_weight:
        unresolved_buckets = materialize_lookup(unresolved.select("bucket").distinct())
        followers = _prune_candidates(
            followers.join(unresolved_buckets, "bucket"), candidates, similarity
        )
        unresolved, n_unresolved = materialize_and_count(
            unresolved.join(followers, MEMBER, "semi")
        )
    if n_unresolved:
        probes = _assign_blocks(unresolved, similarity)
        stars = contract_to_stars(
            stars.union(_verify(followers, probes, candidates, similarity))
        )

    return sketches.join(stars.toDF("doc_id", "root"), "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` keeps, one per non-null id."""
    duplicates = materialize(
        near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .where("NOT kept OR count > 1")
    )

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        lookup = materialize_lookup(ids.select("doc_id"))
        return docs.join(lookup, docs["doc_id"] == lookup["doc_id"], how)

    unique_docs = join_on_id(duplicates, "anti")
    repeated_ids = duplicates.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_on_id(repeated_ids, "semi").dropDuplicates(["doc_id"])
    )


def _compute_band_keys(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_bins = similarity.bands * similarity.band_rows

    def hash_bands(chunk: pa.RecordBatch) -> list:
        sets = ShingleSets.of(chunk["text"], similarity.shingle_words)
        salted = mix64(sets.sketches(n_bins) ^ mix64(np.arange(n_bins)))
        keys = (
            salted.reshape(len(chunk), similarity.bands, -1).sum(axis=2).view(np.int64)
        )
        fingerprints = to_binary_array(
            sets.fingerprints(), 2 * np.arange(len(chunk) + 1)
        )
        return [chunk["doc_id"], sets.sizes, fingerprints, matrix_to_list_array(keys)]

    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
    return map_chunks(texts, hash_bands, schema)


def _min_id_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum id, as ``leader``, for each ``key`` shared by multiple documents."""
    id_ranges = df.groupBy(key).agg(
        *aliased_exprs(leader="min(doc_id)", last="max(doc_id)")
    )
    return id_ranges.where("leader < last").drop("last")


def _bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    entries = sketches.selectExpr("doc_id", "n_shingles", "explode(buckets) AS bucket")
    members = materialize(
        entries.join(materialize(_min_id_per_key(entries, "bucket")), "bucket")
    )
    return materialize(_assign_blocks(members, similarity))


def _assign_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``block``, hashing documents with the same minimum leader into the fewest blocks."""
    doc_weights = materialize(
        members.groupBy("doc_id").agg(
            *aliased_exprs(
                home="min(leader)", weight=f"max(n_shingles) + {DOCUMENT_WEIGHT}"
            )
        )
    )
    oversized_groups = materialize_lookup(
        doc_weights.groupBy("home")
        .agg(*aliased_exprs(n_blocks=f"ceil(sum(weight) / {similarity.block_weight})"))
        .where("n_blocks > 1")
    )
    blocks = doc_weights.join(oversized_groups, "home", "left").selectExpr(
        "doc_id", "xxhash64(home, pmod(xxhash64(doc_id), n_blocks)) AS block"
    )
    return members.drop("block").join(blocks, "doc_id")


def _unresolved_members(followers: DataFrame, stars: DataFrame) -> DataFrame:
    """Return followers outside their bucket's largest component, skipping single-block buckets."""
    split_buckets = materialize_lookup(
        followers.groupBy("bucket")
        .agg(*aliased_exprs(is_split="min(block) < max(block)"))
        .where("is_split")
    )
    labelled = materialize(
        followers.join(split_buckets, "bucket", "semi")
        .join(stars.toDF("doc_id", "root"), "doc_id", "left")
        .selectExpr(*followers.columns, "coalesce(root, doc_id) AS component")
    )
    largest = materialize_lookup(
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(*aliased_exprs(largest="max(struct(count, component)).component"))
    )
    return (
        labelled.join(largest, "bucket")
        .where("component != largest")
        .select(followers.columns)
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members whose Jaccard upper bound within their bucket reaches the threshold.

    The bound assumes that the other document contains every shingle this one shares with any
    member, and has the lowest unique shingle count in the bucket.
    """
    shared_counts = _count_shared_shingles(
        store(texts.join(members, "doc_id", "semi")), similarity.shingle_words
    )
    n_unique_expr = "greatest(n_shingles - coalesce(n_shared, 0), 0) AS n_own"
    counts = materialize(
        members.join(shared_counts, "doc_id", "left").selectExpr("*", n_unique_expr)
    )
    min_unique = materialize_lookup(
        counts.groupBy("bucket").agg(*aliased_exprs(fewest="min(n_own)"))
    )
    can_match = (
        f"100 * (n_shingles - n_own) >= {similarity.percent} * (n_shingles + fewest)"
    )
    return counts.join(min_unique, "bucket").where(can_match).select(members.columns)


def _count_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each ``doc_id``'s shingles that also occur in another text, as ``n_shared``."""
    exchange = Exchange.sized_for(texts)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = ShingleSets.of(chunk["text"], shingle_words)
            ids = chunk["doc_id"].to_numpy()[parent_indices(sets.bounds)]
            keys = sets.hashes
            first, last = first_and_last_indices(keys)
            is_first = first == np.arange(len(keys))
            is_local_hit = first < last
            yield from exchange.settled(
                ids[is_local_hit], keys[is_local_hit]
            ).to_batches()
            # Locally matched shingles are still sent once: another chunk may have a single copy.
            for kind in (INDEXED, PROBE):
                yield from exchange.parcels(
                    kind, ids[is_first], keys[is_first], keys[is_first]
                ).to_batches()

    def count_hits(messages: pa.Table) -> pa.Table:
        hits = exchange.hits(messages)
        _, distinct = np.unique(hits.keys ^ mix64(hits.ids), return_index=True)
        ids, counts = np.unique(hits.ids[distinct], return_counts=True)
        return pa.table({"doc_id": ids, "n_shared": counts})

    grouped_hits = exchange.match(texts.mapInArrow(emit_shingles, PARCEL)).groupBy(
        "target"
    )
    return grouped_hits.applyInArrow(count_hits, "doc_id long, n_shared long")


def _verify(
    members: DataFrame,
    probes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each probe with its bucket's members and return edges connecting the matches."""

    def collect_ids(df: DataFrame) -> DataFrame:
        return df.groupBy("bucket", "block").agg(
            *aliased_exprs(ids="collect_set(doc_id)")
        )

    def build_spanning_forest(block_pair: pa.Table) -> pa.Table:
        ids = block_pair["doc_id"].to_numpy()
        adjacency = ShingleSets.of(
            block_pair["text"], similarity.shingle_words
        ).similar(similarity.percent)
        roots = _component_roots(ids, adjacency)
        return pa.table({"high": ids[roots < ids], "low": roots[roots < ids]})

    block_pairs = (
        collect_ids(members)
        .join(collect_ids(probes).toDF("bucket", "probe_block", "probe_ids"), "bucket")
        .groupBy("block", "probe_block")
        .agg(
            *aliased_exprs(
                ids="array_distinct(flatten(collect_list(concat(ids, probe_ids))))"
            )
        )
        .selectExpr("block", "probe_block", "explode(ids) AS doc_id")
    )
    return (
        block_pairs.join(texts, "doc_id")
        .groupBy("block", "probe_block")
        .applyInArrow(build_spanning_forest, "high long, low long")
    )


def _component_roots(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
