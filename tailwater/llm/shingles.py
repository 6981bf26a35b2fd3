"""Word shingle sets with similarity sketches and exact Jaccard comparison."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tailwater.llm.arrays import (
    RollingHash,
    hash_to_bin,
    counts_to_offsets,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tailwater.llm.text import split_on_whitespace

EMPTY_BIN = np.iinfo(np.uint64).max
SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, where set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles after ASCII lowercasing.

        A non-blank text with fewer than ``width`` words produces a single shingle.
        """
        words = split_on_whitespace(pc.ascii_lower(texts))
        widths = np.clip(words.counts, 1, width)
        counts = words.counts - widths + 1
        starts = concat_ranges(words.bounds[:-1], counts)
        offsets = counts_to_offsets(counts)
        hashes = RollingHash(words.hashes()).of(starts, np.repeat(widths, counts))
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        distinct = run_offsets(parent_indices(offsets), hashes)[:-1]
        return cls(hashes[distinct], np.searchsorted(distinct, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint for each set, made up of two 64-bit hash sums."""
        sums = [
            list_sums(hashes, self.bounds)
            for hashes in (self.hashes, mix64(self.hashes))
        ]
        return np.stack(sums, axis=1)

    def sketches(self, n_bins: int) -> np.ndarray:
        """Compute the fast similarity sketches of Dahlgaard, Knudsen and Thorup (2017).

        In each of the first ``n_bins`` rounds, every shingle is hashed to a bin and a value. A bin
        keeps the minimum value from the earliest round that hits it. Another ``n_bins`` rounds
        assign all shingles to each bin in turn, so none stays empty. Two sets match in a bin with
        probability equal to their Jaccard similarity, and the match count obeys Chernoff bounds.

        A set is skipped once all its bins are filled, which takes one round for a large set. Later
        rounds cannot change a filled bin, so they run in batches of doubling size.
        """
        bins = np.full((len(self.sizes), n_bins), EMPTY_BIN)
        hashes = self.hashes
        rows = parent_indices(self.bounds)
        next_round = 0
        while len(hashes):
            rounds = np.arange(next_round, min(2 * next_round + 1, 2 * n_bins))[:, None]
            salted = mix64(hashes ^ mix64(rounds))
            bin_indices = np.where(
                rounds < n_bins, hash_to_bin(salted, n_bins), rounds - n_bins
            )
            values = rounds.astype(np.uint64) << 32 | salted & 0xFFFFFFFF
            np.minimum.at(
                bins.ravel(), (rows * n_bins + bin_indices).ravel(), values.ravel()
            )
            is_active = (bins == EMPTY_BIN).any(axis=1)[rows]
            hashes = hashes[is_active]
            rows = rows[is_active]
            next_round = next_round + len(rounds)
        return bins

    def similar(self, percent: int) -> np.ndarray:
        """Return a boolean matrix of the pairs with a Jaccard similarity of at least ``percent``.

        The cost is quadratic in the number of sets, so use this only on small batches.
        """
        sizes, order = self.sizes, np.argsort(self.hashes)
        doc_freq = np.diff(run_offsets(self.hashes[order]))
        rows = parent_indices(self.bounds)[order[np.repeat(doc_freq > 1, doc_freq)]]
        column_offsets = counts_to_offsets(doc_freq[doc_freq > 1])
        overlap = np.zeros((len(sizes), len(sizes)), np.int32)
        for start in range(0, len(column_offsets) - 1, SHINGLES_PER_STEP):
            batch_offsets = column_offsets[start : start + SHINGLES_PER_STEP + 1]
            incidence = np.zeros((len(sizes), len(batch_offsets) - 1), np.float32)
            incidence[
                rows[batch_offsets[0] : batch_offsets[-1]],
                parent_indices(batch_offsets),
            ] = 1
            overlap += (incidence @ incidence.T).astype(np.int32)
        return overlap * np.int64(100 + percent) >= percent * np.add.outer(
            sizes, sizes
        ).clip(1)
