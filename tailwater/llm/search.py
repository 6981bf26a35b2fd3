"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood 1995).

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task
builds the posting lists for one shard and runs one block of queries against them. The per-shard
results are then merged.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.llm.arrays import counts_to_offsets, parent_indices, run_offsets
from tailwater.llm.tasks import store

# Squared norm limit that keeps inner products and their partial sums from overflowing a long.
MAX_SQUARED_LENGTH = 9e18
# Number of top candidates to score fully, per requested result, to set the initial threshold.
SEEDS_PER_RESULT = 8
# Number of posting lists to probe before pruning rows that can no longer reach the threshold.
LISTS_PER_PROBE = 6


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` into a ``vector`` map from dimension to ``floor(scale * x)``.

    Drops embeddings that are null, contain a null or non-finite component, or have a norm large
    enough for their scores to overflow 64 bits.
    """
    scaled = embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {scale} * double(x)) AS v"
    )
    valid = scaled.where(
        f"aggregate(v, 0D, (sum, x) -> sum + x * x) < {MAX_SQUARED_LENGTH}"
    )
    return valid.selectExpr(
        "vec_id",
        "map_from_entries(transform(v, (x, i) -> struct(i, floor(x)))) AS vector",
    )


def top_k(
    queries: DataFrame, corpus: DataFrame, k: int = 5, shard_postings: int = 1 << 19
) -> DataFrame:
    """Return each query's top ``k`` matches, excluding itself: query_id, rank, vec_id and score.

    Both inputs have a ``vec_id`` and a ``vector`` that maps integer terms to signed integer
    weights. Missing terms and null weights count as 0, so an empty vector scores 0. Ties are broken
    by ascending id. Rows with a null id or vector are ignored, and rows that share an id are
    deduplicated by keeping the one whose entries sort highest.
    """
    queries, n_blocks = _prepare_vectors(queries, shard_postings)
    corpus, n_shards = _prepare_vectors(corpus, shard_postings)
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_shards = max(n_shards, math.ceil(parallelism / n_blocks))

    def partition_and_replicate(
        df: DataFrame, part_col: str, n_parts: int, replica_col: str, n_replicas: int
    ):
        return df.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {n_parts})) AS {part_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        ).groupBy("shard", "block")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if block.num_rows and shard.num_rows:
            index, (ids, offsets, terms, weights) = PostingLists(
                *_flatten_vectors(shard)
            ), _flatten_vectors(block)
            for query_id, start, end in zip(ids, offsets, offsets[1:]):
                top_ids, scores = index.search(
                    terms[start:end], weights[start:end], k, query_id
                )
                results.append(
                    np.stack([np.full(len(top_ids), query_id), top_ids, scores])
                )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    shard_results = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(partition_and_replicate(corpus, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return shard_results.selectExpr("query_id", rank, "vec_id", "score").where(
        f"rank <= {k}"
    )


class PostingLists:
    """Inverted index for one shard, with the minimum and maximum weight of each term.

    Posting lists that cover at least half of the rows are also stored as dense arrays with one
    weight per row, which avoids scatter-adds when traversing and binary searches when probing.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ):
        term_order = np.argsort(terms, kind="stable")
        self._ids = ids
        self._rows = parent_indices(offsets)[term_order]
        self._weights = weights[term_order]
        self._bounds = run_offsets(terms[term_order])
        self._terms = terms[term_order[self._bounds[:-1]]]
        self._keys = parent_indices(self._bounds) * len(ids) + self._rows
        self._least = np.minimum.reduceat(self._weights, self._bounds[:-1])
        self._greatest = np.maximum.reduceat(self._weights, self._bounds[:-1])

        self._is_dense = 2 * np.diff(self._bounds) >= len(ids)
        self._slots = np.cumsum(self._is_dense) - 1
        self._dense = np.zeros((self._is_dense.sum(), len(ids)), np.int64)
        lists = parent_indices(self._bounds)
        is_dense = self._is_dense[lists]
        self._dense[self._slots[lists[is_dense]], self._rows[is_dense]] = self._weights[
            is_dense
        ]

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows, excluding ``query_id``."""
        lists, weights, suffix_bounds = self._by_bound(terms, weights)
        rows = np.flatnonzero(self._ids != query_id)
        scores = np.zeros(len(self._ids), np.int64)

        # Score the lists covering half of the upper bound to find seed rows for a high threshold.
        n_leading = sum(2 * bound > suffix_bounds[0] for bound in suffix_bounds)
        self._traverse(lists[:n_leading], weights[:n_leading], scores)
        threshold = np.iinfo(np.int64).min
        if len(rows) > k:
            n_seeds = min(SEEDS_PER_RESULT * k, len(rows))
            seeds = np.sort(rows[np.argpartition(scores[rows], -n_seeds)[-n_seeds:]])
            remaining_scores = self._probe(
                lists[n_leading:], weights[n_leading:], seeds
            )
            threshold = int(np.sort(scores[seeds] + remaining_scores)[-k])

        # Lists past n_essential are non-essential: their total upper bound is below the threshold.
        n_essential = max(
            n_leading, sum(bound >= threshold for bound in suffix_bounds[:-1])
        )
        self._traverse(
            lists[n_leading:n_essential], weights[n_leading:n_essential], scores
        )
        scores = scores[rows]
        for start in range(n_essential, len(lists), LISTS_PER_PROBE):
            competitive = np.flatnonzero(scores >= threshold - suffix_bounds[start])
            rows = rows[competitive]
            batch = slice(start, start + LISTS_PER_PROBE)
            scores = scores[competitive] + self._probe(
                lists[batch], weights[batch], rows
            )
        rows = rows[scores >= threshold]
        scores = scores[scores >= threshold]
        top_indices = np.lexsort((self._ids[rows], -scores))[:k]
        return self._ids[rows[top_indices]], scores[top_indices]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return lists and query weights by descending upper bound, and the bounds' suffix sums."""
        lists = np.searchsorted(self._terms, terms)
        is_indexed = np.searchsorted(self._terms, terms, side="right") > lists
        lists = lists[is_indexed]
        weights = weights[is_indexed]
        bounds = np.maximum(
            weights * self._least[lists], weights * self._greatest[lists]
        ).clip(0)
        order = np.argsort(bounds)
        cumulative_bounds = list(accumulate(bounds[order].tolist(), initial=0))
        return lists[order[::-1]], weights[order[::-1]], cumulative_bounds[::-1]

    def _traverse(
        self, lists: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        is_dense = self._is_dense[lists]
        scores += np.einsum(
            "i,ij->j", weights[is_dense], self._dense[self._slots[lists[is_dense]]]
        )
        lists = lists[~is_dense]
        weights = weights[~is_dense]
        for start, end, weight in zip(
            self._bounds[lists], self._bounds[lists + 1], weights
        ):
            np.add.at(scores, self._rows[start:end], weight * self._weights[start:end])

    def _probe(
        self, lists: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the score contribution of the given posting lists for each of ``rows``."""
        if self._is_dense[lists].all():
            row_weights = self._dense.take(
                self._slots[lists, None] * len(self._ids) + rows
            )
        else:
            keys = lists[:, None] * len(self._ids) + rows
            positions = np.searchsorted(self._keys, keys, side="right") - 1
            row_weights = self._weights[positions] * (self._keys[positions] == keys)
        return np.einsum("i,ij->j", weights, row_weights)


def _prepare_vectors(
    vectors: DataFrame, postings_per_partition: int
) -> tuple[DataFrame, int]:
    """Return one row of ``terms`` and ``weights`` per id, and the number of partitions needed."""
    nonzero_entries = "filter(map_entries(vector), entry -> entry.value != 0)"
    deduplicated = store(
        vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL")
        .groupBy(*aliased_exprs(vec_id="bigint(vec_id)"))
        .agg(
            F.expr(f"max({nonzero_entries})")
            .cast("array<struct<key:long,value:long>>")
            .alias("entries")
        )
        .selectExpr("vec_id", "entries.key AS terms", "entries.value AS weights")
    )
    (n_postings,) = deduplicated.selectExpr("coalesce(sum(size(terms) + 1), 1)").first()
    return deduplicated, math.ceil(n_postings / postings_per_partition)


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, ...]:
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    offsets = counts_to_offsets(terms.value_lengths().to_numpy())
    ids = vectors["vec_id"].to_numpy()
    return ids, offsets, terms.flatten().to_numpy(), weights.flatten().to_numpy()
