"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter maps to a random +1/-1 vector. An n-gram vector is the elementwise product (binding) of
its letter vectors, each rotated by its position. A text vector is the sum (bundling) of its n-gram
vectors, and a language prototype is the sum of its text vectors. All sums are integer-valued, so
the result does not depend on summation order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.llm.arrays import (
    counts_to_offsets,
    list_sums,
    mix64,
    parent_indices,
    matrix_to_list_array,
)
from tailwater.llm.tasks import Shared, chunks, select_id_and_text, map_chunks
from tailwater.llm.text import code_points, normalize_code_points

UNDETERMINED = "und"
DIMENSIONS = 2048
# Limit the number of languages because their prototypes are broadcast.
MAX_LANGUAGES = 2000
GRAM_LETTERS, LETTER_BITS = 3, 21
# These limits bound the size of the dense matrices multiplied to compute text vectors.
CHUNK_BYTES, GRAMS_PER_STEP = 1 << 18, 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted classifier: sorted ``languages`` and one row of ``prototypes`` per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        vectors = text_vectors(texts, self.prototypes.shape[1])
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        norms = np.outer(
            np.linalg.norm(vectors, axis=1), np.linalg.norm(self.prototypes, axis=1)
        )
        cosines = vectors @ self.prototypes.T / np.maximum(norms, 1)
        nearest = np.array(self.languages, object)[cosines.argmax(axis=1)]
        return np.where(vectors.any(axis=1), nearest, UNDETERMINED), cosines.max(
            axis=1
        ).clip(0, 1)


def fit_languages(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing the vectors of its ``text`` values.

    Rows with a null ``lang`` or no letters are ignored. Duplicate rows are each counted.
    """
    if dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")
    examples = docs.where("lang IS NOT NULL").selectExpr("lang", "string(text) AS text")
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for chunk in chunks(batches, CHUNK_BYTES):
            vectors = text_vectors(chunk["text"], dimensions).astype(np.int64)
            for language, vector in zip(chunk["lang"].to_pylist(), vectors):
                sums[language] += vector
        if sums:
            vectors = matrix_to_list_array(np.stack(list(sums.values())))
            yield pa.record_batch({"lang": list(sums), "vector": vectors})

    totals = (
        examples.mapInArrow(sum_by_language, "lang string, vector array<long>")
        .selectExpr("lang", "posexplode(vector) AS (dimension, total)")
        .groupBy("lang", "dimension")
        .agg(*aliased_exprs(total="sum(total)"))
        .where("total != 0")
        .toArrow()
    )
    languages, rows = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    prototypes = np.zeros((len(languages), dimensions))
    prototypes[rows, totals["dimension"].to_numpy()] = totals["total"].to_numpy()
    return LanguageProfiles(tuple(languages), prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, predicted ``lang_pred`` and cosine similarity ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if no language
    was fitted. Ties go to the first language. IDs are passed through and may be null or duplicated.
    """
    broadcast_profiles = Shared(docs.sparkSession, profiles)

    def classify_chunk(chunk: pa.RecordBatch) -> list:
        return [chunk["doc_id"], *broadcast_profiles.get().classify(chunk["text"])]

    schema = "doc_id long, lang_pred string, score double"
    return map_chunks(select_id_and_text(docs), classify_chunk, schema, CHUNK_BYTES)


def text_vectors(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Encode each text as a weighted sum of its n-gram vectors.

    Each n-gram is weighted by the bit length of its count, so repeated words do not dominate.
    """
    rows, ngrams = _extract_ngrams(texts)
    codes, uniques = pd.factorize(ngrams)
    flat_indices, counts = np.unique(codes * len(texts) + rows, return_counts=True)
    vectors = np.zeros((len(texts), dimensions))
    for start in range(0, len(uniques), GRAMS_PER_STEP):
        batch = uniques[start : start + GRAMS_PER_STEP]
        low, high = np.searchsorted(
            flat_indices, [start * len(texts), (start + len(batch)) * len(texts)]
        )
        weights = np.zeros((len(batch), len(texts)), np.float32)
        weights.ravel()[flat_indices[low:high] - start * len(texts)] = np.frexp(
            counts[low:high]
        )[1]
        vectors += weights.T @ ngram_vectors(batch, dimensions)
    return vectors


def ngram_vectors(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Multiply the rotated letter vectors of each n-gram, computed as an XOR of their sign bits."""
    bits = np.zeros((len(ngrams), dimensions // 64), np.uint64)
    for pos in range(GRAM_LETTERS):
        codes, letters = pd.factorize(
            ngrams >> (LETTER_BITS * pos) & ((1 << LETTER_BITS) - 1)
        )
        letter_bits = mix64(letters[:, None] << 32 | np.arange(dimensions // 64))
        bits ^= np.roll(letter_bits, pos, axis=1)[codes]
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bit-packed n-gram centered on each letter. Non-letters are 0."""
    points, offsets = code_points(texts)
    letters = normalize_code_points(points, "L")
    padded = np.pad(letters, GRAM_LETTERS // 2).astype(np.int64)
    ngrams = sum(
        padded[pos : pos + len(letters)] << LETTER_BITS * pos
        for pos in range(GRAM_LETTERS)
    )
    is_letter = letters != 0
    return (
        parent_indices(counts_to_offsets(list_sums(is_letter, offsets))),
        ngrams[is_letter],
    )
