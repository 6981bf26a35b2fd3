"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tailwater.llm.arrays import counts_to_offsets, concat_ranges, hash_spans

# Word delimiters for use in a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, over a flat array of bytes or code points.

    Word ``k`` is ``units[starts[k]:ends[k]]``. Text ``i`` starts at offset ``origins[i]`` and
    contains words ``bounds[i]:bounds[i + 1]``.
    """

    units: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def where(
        cls, word_mask: np.ndarray, units: np.ndarray, text_offsets: np.ndarray
    ) -> Words:
        starts, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            units, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.units, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split raw bytes on ``WHITESPACE_CHARS`` without normalizing. Appends a newline to each text."""
    encoded = _to_bytes(texts)
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    return Words.where(
        word_mask, data, counts_to_offsets([len(text) + 1 for text in encoded])
    )


def split_normalized_words(codepoints: np.ndarray, text_offsets: np.ndarray) -> Words:
    """Split the output of ``code_points`` into lowercase words of letters, marks and digits."""
    units = normalize_code_points(codepoints, "LMN")
    return Words.where(units != 0, units, text_offsets)


def decode_words(words: Words, indices: np.ndarray) -> list[str]:
    """Decode the words at ``indices`` in a ``split_normalized_words`` result to strings."""
    starts = words.starts[indices]
    null_terminated = words.units[
        concat_ranges(starts, words.ends[indices] - starts + 1)
    ]
    return null_terminated.tobytes().decode("utf-32-le").split("\0")[:-1]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each newline-terminated, and text offsets."""
    decoded = [text.decode(errors="replace") for text in _to_bytes(texts)]
    codepoints = np.frombuffer("\n".join([*decoded, ""]).encode("utf-32-le"), "<u4")
    return codepoints, counts_to_offsets([len(text) + 1 for text in decoded])


def normalize_code_points(codepoints: np.ndarray, categories: str) -> np.ndarray:
    """Lowercase code points in the given major Unicode categories and map all others to 0."""
    lookup = np.bincount(codepoints).astype("<u4")
    for codepoint in np.flatnonzero(lookup).tolist():
        is_allowed = unicodedata.category(chr(codepoint))[0] in categories
        lookup[codepoint] = ord(_lower(chr(codepoint))) if is_allowed else 0
    return lookup.take(codepoints)


def _lower(character: str) -> str:
    casefolded = character.casefold()
    return casefolded if len(casefolded) == 1 else character.lower()[0]


def _to_bytes(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
