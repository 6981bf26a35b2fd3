"""Benchmark decontamination: find exact and approximate matches of benchmark items in a corpus.

An item may differ from a passage by up to ``k`` word insertions, deletions or substitutions. By the
pigeonhole principle, if it is split into ``k + 1`` segments, at least one must match exactly.
Segments are looked up by hash, and each candidate is verified with the bit-parallel edit distance
of Myers (1999). Case, punctuation and whitespace are ignored. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.llm.arrays import RollingHash, hash_to_bin, concat_ranges, run_offsets
from tailwater.llm.tasks import (
    ROW_BYTES,
    Shared,
    filter_texts,
    select_id_and_text,
    map_chunks,
    store,
)
from tailwater.llm.text import Words, code_points, split_normalized_words

ERROR_RATE = 0.2
# Maximum bytes of benchmark text per broadcast index. Larger benchmarks need multiple passes.
INDEX_BYTES = 4 << 20
MATCH_SCHEMA = "doc_id long, item_id long, distance long, start long, end long"
FILTER_SLOTS_PER_PIECE = 64


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the closest passage for each matching (document, item) pair; ties go to the earliest.

    An item of ``n`` words matches within ``floor(error_rate * n)`` edits. Returns ``doc_id``,
    ``item_id``, the ``distance`` in words, and the passage's ``start`` and ``end`` in code points.

    Documents and items with no words never match. IDs are passed through, so they may be null,
    and duplicate rows produce duplicate matches.
    """

    def match_index(index: Shared[PieceIndex]) -> DataFrame:
        def match_chunk(chunk: pa.RecordBatch) -> list:
            rows, items, *details = index.get().search(chunk["text"])
            return [
                chunk["doc_id"].take(rows),
                index.get().item_ids.take(items),
                *details,
            ]

        return map_chunks(select_id_and_text(docs), match_chunk, MATCH_SCHEMA)

    return reduce(
        DataFrame.union,
        map(match_index, _build_indexes(benchmark, error_rate, index_bytes)),
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, ``n_items`` and ``matches``."""
    doc_matches = matches.selectExpr(
        "doc_id", "struct(item_id, distance, start, end) AS match"
    )
    return (
        doc_matches.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*aliased_exprs(matches="sort_array(collect_set(match))"))
        .select(
            "doc_id",
            *aliased_exprs(contaminated="size(matches) > 0", n_items="size(matches)"),
            "matches",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` that match a benchmark item, as defined by ``find_matches``."""

    def is_clean(index: Shared[PieceIndex], texts: pa.Array) -> np.ndarray:
        return np.bincount(index.get().search(texts)[0], minlength=len(texts)) == 0

    for i, index in enumerate(_build_indexes(benchmark, error_rate, index_bytes)):
        docs = filter_texts(store(docs) if i else docs, partial(is_clean, index))
    return docs


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Ties go to the earliest end. One column of the distance matrix is stored as two bit vectors,
    ``vp`` and ``vn``, marking the positive and negative vertical deltas; ``hp`` and ``hn`` mark the
    horizontal ones. Python integers have arbitrary precision, so pattern length is unlimited.
    """
    match_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        eq = match_masks.get(symbol, 0)
        diag_zero = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(diag_zero | vp), vp & diag_zero
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        if distance < best[0]:
            best = (distance, end)
        vp = (hn << 1 | ~(diag_zero | hp << 1)) & full_mask
        vn = hp << 1 & diag_zero & full_mask
    return best


class PieceIndex:
    """Index of benchmark item segments, sorted by hash, with a single-hash Bloom prefilter."""

    def __init__(self, items: pa.Table, error_rate: float):
        words = split_normalized_words(*code_points(items["text"]))
        self.item_ids = items["item_id"].combine_chunks()
        self._words = words.hashes()
        self._bounds = words.bounds
        self._budgets = (words.counts * error_rate).astype(np.int64)

        n_segments = np.minimum(self._budgets + 1, words.counts)
        item_idx = np.repeat(np.arange(len(items)), n_segments)
        segment_idx = concat_ranges(0, n_segments)
        offsets = segment_idx * words.counts[item_idx] // n_segments[item_idx]
        widths = (segment_idx + 1) * words.counts[item_idx] // n_segments[
            item_idx
        ] - offsets
        hashes = RollingHash(self._words).of(words.bounds[item_idx] + offsets, widths)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_idx[order]
        self._offsets = offsets[order]
        self._widths = np.unique(widths).tolist()
        self._filter = np.zeros(FILTER_SLOTS_PER_PIECE * (len(hashes) + 1), bool)
        self._filter[hash_to_bin(hashes, len(self._filter))] = True

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return all matches as five arrays: row index, item index, distance, start and end."""
        words = split_normalized_words(*code_points(texts))
        hashes, best = words.hashes(), {}
        for row, item, start, stop in self._regions(words, hashes):
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            region = hashes[start:stop].tolist()
            distance, end = find_best_match_end(pattern, region)
            if distance <= self._budgets[item]:
                _, length = find_best_match_end(pattern[::-1], region[:end][::-1])
                match = (
                    distance,
                    words.starts[start + end - length],
                    words.ends[start + end - 1],
                )
                best[row, item] = min(match, best.get((row, item), match))
        return (
            np.array([key + match for key, match in best.items()], np.int64)
            .reshape(-1, 5)
            .T
        )

    def _regions(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (row, item, start, stop) word spans around segment hits, merging overlaps."""
        rolling_hash = RollingHash(hashes)
        hits = [np.empty((3, 0), np.int64)]
        for width in self._widths:
            rows, starts = words.windows(width)
            window_hashes = rolling_hash.of(starts, width)
            candidates = np.flatnonzero(
                self._filter[hash_to_bin(window_hashes, len(self._filter))]
            )
            low = np.searchsorted(self._hashes, window_hashes[candidates])
            n_hits = (
                np.searchsorted(self._hashes, window_hashes[candidates], side="right")
                - low
            )
            segments = concat_ranges(low, n_hits)
            windows = np.repeat(candidates, n_hits)
            hits.append(
                [
                    rows[windows],
                    self._items[segments],
                    starts[windows] - self._offsets[segments],
                ]
            )
        rows, items, aligned_starts = np.unique(np.hstack(hits), axis=1)
        max_lengths = (
            self._bounds[items + 1] - self._bounds[items] + self._budgets[items]
        )
        span_starts = np.maximum(
            aligned_starts - self._budgets[items], words.bounds[rows]
        )
        span_stops = np.minimum(aligned_starts + max_lengths, words.bounds[rows + 1])
        bounds = run_offsets(
            rows, items, np.cumsum(span_starts > np.roll(span_stops, 1))
        )
        return zip(
            rows[bounds[:-1]],
            items[bounds[:-1]],
            span_starts[bounds[:-1]],
            span_stops[bounds[1:] - 1],
        )


def _build_indexes(
    benchmark: DataFrame, error_rate: float, index_bytes: int
) -> Iterator[Shared[PieceIndex]]:
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "coalesce(text, '') AS text"
    )
    (n_bytes,) = items.selectExpr(
        f"coalesce(sum(octet_length(text) + {ROW_BYTES}), 1)"
    ).first()
    n_indexes = math.ceil(n_bytes / index_bytes)
    for bucket in range(n_indexes):
        bucket_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_indexes) == bucket
        )
        yield Shared(
            benchmark.sparkSession, PieceIndex(bucket_items.toArrow(), error_rate)
        )
