"""NumPy helpers for hashing and for ragged arrays (lists of lists flattened into one array).

List boundaries are given by ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_FIRST = 0xBF58476D1CE4E5B9
MIX_SECOND = 0x94D049BB133111EB


def counts_to_offsets(counts) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    offsets[1:] = np.cumsum(counts)
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers. Unsigned sums wrap around on overflow."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking positions covered by at least one half-open span."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return an Arrow binary array containing the raw bytes of each list."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_to_bin(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Assign each hash to a bin using its upper 32 bits, so the lower 32 stay independent."""
    return ((hashes >> 32) * n_bins >> 32).view(np.int64)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``values[start:end]``, in 8-byte chunks."""
    data = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    sliding_words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    span_bytes = (ends - starts) * values.itemsize
    n_chunks = (span_bytes + 7) >> 3
    remaining_bytes = np.repeat(span_bytes, n_chunks) - 8 * concat_ranges(0, n_chunks)
    chunks = sliding_words[
        np.repeat(ends * values.itemsize, n_chunks) - remaining_bytes
    ]
    chunks <<= (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    return list_sums(
        mix64(chunks ^ mix64(remaining_bytes)), counts_to_offsets(n_chunks)
    )


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes. Hashes any span in constant time."""

    def __init__(self, values: np.ndarray, base: int = GOLDEN_GAMMA):
        self._sums = np.cumulative_sum(
            values * _powers(base, len(values)), include_initial=True
        )
        self._inverses = _powers(pow(base, -1, 1 << 64), len(values))

    def of(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + widths] - self._sums[starts]) * self._inverses[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
