"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is represented by its own surface features and those of the adjacent lines. A document's
score is the expected fraction of its characters that are in good lines.

Labels are only available per document, so each training line inherits its document's label.
Examples are concatenated into longer sequences so that the CRF can learn transitions between good
and bad lines.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.llm.arrays import (
    RollingHash,
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tailwater.llm.crf import LinearChainCRF, fit_crf
from tailwater.llm.tasks import select_id_and_text, map_chunks
from tailwater.llm.text import split_on_whitespace
from tailwater.llm.training import labelled_sample

SAMPLE_SIZE = 8000
EXAMPLE_LINES, CHAIN_LINES = 24, 64

SYMBOL, LOWER, UPPER, DIGIT, BLANK, STOP, PAUSE, NON_ASCII, CONTINUATION = range(9)
# UTF-8 byte values for each character class. Unlisted bytes are classified as symbols.
KIND_BYTES = {
    LOWER: string.ascii_lowercase.encode(),
    UPPER: string.ascii_uppercase.encode(),
    DIGIT: string.digits.encode(),
    BLANK: string.whitespace.encode(),
    STOP: b".!?",
    PAUSE: b",;:'\"()-",
    CONTINUATION: range(0x80, 0xC0),
    NON_ASCII: range(0xC0, 0x100),
}
# One frequency feature per character class, plus seven word-level features per line.
N_FEATURES = CONTINUATION + 7


@dataclass(frozen=True)
class LineFeatures:
    """``features`` and ``n_chars`` for each non-blank line, with per-text offsets in ``bounds``."""

    features: np.ndarray
    n_chars: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> LineFeatures:
        words = split_on_whitespace(texts)
        byte_to_class = np.full(256, SYMBOL, np.uint8)
        for char_class, byte_values in KIND_BYTES.items():
            byte_to_class[list(byte_values)] = char_class
        classes = byte_to_class.take(words.units)
        breaks = np.concatenate([[0], np.flatnonzero(words.units == ord("\n")) + 1])
        n_classes = CONTINUATION + 1
        line_ids = parent_indices(breaks)
        histogram = np.bincount(
            line_ids * n_classes + classes, minlength=(len(breaks) - 1) * n_classes
        )

        line_offsets = run_offsets(line_ids[words.starts])
        first_words = line_offsets[:-1]
        n_words = np.diff(line_offsets)
        text_offsets = np.searchsorted(first_words, words.bounds)
        histogram = histogram.reshape(-1, n_classes)[
            line_ids[words.starts[first_words]], :CONTINUATION
        ]
        n_chars = histogram.sum(axis=1)
        hashes = words.hashes()
        word_keys = hashes ^ mix64(parent_indices(line_offsets))
        line_keys = RollingHash(hashes).of(first_words, n_words) ^ mix64(
            parent_indices(text_offsets)
        )
        features = [
            np.sqrt(histogram / n_chars[:, None]),
            np.log(n_words) / 5,
            np.log(n_chars / n_words) / 2,
            list_sums(pd.Index(word_keys).duplicated(), line_offsets) / n_words,
            list_sums(np.diff(word_keys, prepend=np.uint64(0)) == 0, line_offsets)
            / n_words,
            pd.Index(line_keys).duplicated(),
            classes[words.starts[first_words]] == UPPER,
            classes[words.ends[line_offsets[1:] - 1] - 1] == STOP,
        ]
        return cls(np.column_stack(features), n_chars, text_offsets)


@dataclass(frozen=True)
class QualityModel:
    """A CRF over mean-centred line features. ``usual`` holds the training feature means."""

    usual: np.ndarray
    field: LinearChainCRF

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's score and the probability that each of its lines is good."""
        lines = LineFeatures.of(texts)
        features = _add_context_features(lines.features - self.usual, lines.bounds)
        p_good = self.field.marginals(features, lines.bounds)
        good_chars = np.bincount(
            parent_indices(lines.bounds), p_good * lines.n_chars, len(texts)
        )
        scores = good_chars / np.maximum(list_sums(lines.n_chars, lines.bounds), 1)
        return scores.clip(0, 1), to_list_array(p_good, lines.bounds)


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Fit a quality model on at most ``sample_size`` documents, where ``label`` 1 means good.

    Each document contributes at most ``EXAMPLE_LINES`` consecutive lines, and only their features
    are collected to the driver. With no training examples, every line gets probability 0.5.
    """

    def sample_line_features(chunk: pa.RecordBatch) -> list:
        lines = LineFeatures.of(chunk["text"])
        counts = np.minimum(np.diff(lines.bounds), EXAMPLE_LINES)
        n_skipped = chunk["draw"].to_numpy() % (np.diff(lines.bounds) - counts + 1)
        sampled = lines.features[concat_ranges(lines.bounds[:-1] + n_skipped, counts)]
        return [
            chunk["draw"],
            chunk["label"],
            to_binary_array(sampled, counts_to_offsets(counts) * N_FEATURES),
        ]

    sample = labelled_sample(docs, labels, sample_size).withColumn(
        "draw", F.xxhash64("text")
    )
    examples = map_chunks(
        sample, sample_line_features, "draw long, label int, features binary"
    )
    examples = examples.toArrow().sort_by("draw")
    blobs = examples["features"].to_pylist()
    features = np.frombuffer(b"".join(blobs)).reshape(-1, N_FEATURES)
    counts = [len(blob) // (features.itemsize * N_FEATURES) for blob in blobs]
    line_labels = np.repeat(examples["label"].to_numpy(), counts)

    means = features.sum(axis=0) / max(len(features), 1)
    seq_offsets = run_offsets(np.arange(len(features)) // CHAIN_LINES)
    crf = fit_crf(
        _add_context_features(features - means, seq_offsets), line_labels, seq_offsets
    )
    return QualityModel(means, crf)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and the ``line_scores`` of its non-blank lines.

    Null or blank texts score 0. Ids are passed through, so they may be null or duplicated.
    """

    def score_chunk(chunk: pa.RecordBatch) -> list:
        return [chunk["doc_id"], *model.score(chunk["text"])]

    schema = "doc_id long, score double, line_scores array<double>"
    return map_chunks(select_id_and_text(docs), score_chunk, schema)


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate a bias term with the features of the current, previous and next lines."""
    has_previous = (concat_ranges(0, np.diff(offsets)) > 0)[:, None]
    lag = np.roll(features, 1, 0) * has_previous
    lead = np.roll(features * has_previous, -1, 0)
    return np.column_stack([np.ones(len(features)), features, lag, lead])
