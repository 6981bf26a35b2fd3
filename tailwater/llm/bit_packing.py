"""Fixed-width bit packing of integers into a little-endian bitstream.

A group of 64 values of ``bit_width`` bits fills exactly ``bit_width`` 64-bit words. Groups can be
decoded independently, and each lane (the same index across all groups) is packed or unpacked in
one vectorized operation.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 64


def required_bits(max_value: int) -> int:
    return max(max_value.bit_length(), 1)


def group_bytes(bit_width: int) -> int:
    return GROUP_SIZE * bit_width // 8


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Pack the values into complete groups, zero-padding the last group."""
    if len(values) and int(values.max()) >> bit_width:
        raise ValueError(f"{values.max()} does not fit in {bit_width} bits")
    lanes = (
        np.pad(values, (0, -len(values) % GROUP_SIZE))
        .reshape(-1, GROUP_SIZE)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((bit_width, lanes.shape[1]), "<u8")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * bit_width, 64)
        words[word_idx] |= lane << shift
        if shift + bit_width > 64:
            words[word_idx + 1] |= lane >> (64 - shift)
    return words.T.tobytes()


def unpack(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack complete groups, including any padding, into unsigned 32-bit integers."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bit_width).T.copy()
    lanes = np.empty((GROUP_SIZE, words.shape[1]), "<u4")
    for lane_idx in range(GROUP_SIZE):
        word_idx, shift = divmod(lane_idx * bit_width, 64)
        lane = words[word_idx] >> shift
        if shift + bit_width > 64:
            lane |= words[word_idx + 1] << (64 - shift)
        lanes[lane_idx] = lane & ((1 << bit_width) - 1)
    return lanes.T.ravel()
