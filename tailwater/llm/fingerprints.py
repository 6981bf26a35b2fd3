"""Find documents that share fingerprints, at a scale of one fingerprint per word of the corpus.

Fingerprints are shuffled in packed blocks (the ``PARCEL`` schema) rather than one per row. Each
text chunk sends blocks to the index *shards*, which send hits on to each document's *home bucket*,
a bounded group of documents. A chunk resolves its own duplicates locally and emits each fingerprint
once. This limits skew: even a passage found in a third of all documents adds at most one record
per chunk to its shard.

The number of shards and buckets grows with the corpus, but the number of fingerprints per sender
does not. To avoid small blocks, a sender writes to at most ``FAN_OUT`` target ranges. When a range
covers multiple targets, intermediate shuffle stages merge the blocks of many senders and repack
them into narrower ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tailwater.llm.arrays import to_binary_array, hash_to_bin, mix64, run_offsets
from tailwater.llm.tasks import ROW_BYTES
from tailwater.session import get_parallelism

Ids = TypeVar("Ids", np.ndarray, Column)

# Block kinds: index entries, index probes and hits.
INDEXED, PROBE, HIT = range(3)
# Block schema. If ``target`` is a range, ``onward`` holds each key's target offset within it.
PARCEL = (
    "target int, kind int, first_id long, id_steps binary, keys binary, onward binary"
)
FIRST_ID = np.iinfo(np.int64).min
LAST_ID = np.iinfo(np.int64).max
# The modulus and multiplier of the MINSTD generator.
PRIME, MULTIPLIER = (1 << 31) - 1, 48271
# Approximate bytes of text per shard and per home bucket. A task holds one shard at a time.
SHARD_TEXT_BYTES = 24 << 20
HOME_TEXT_BYTES = 2 << 20
FAN_OUT = 1 << 13
# Approximate bytes of keys that an intermediate stage buffers before repacking.
POOL_BYTES = 4 << 20


def bucket_for_ids(ids: Ids, n_buckets: int) -> Ids:
    """Hash IDs to buckets using arithmetic that gives the same result in Spark and NumPy."""
    return (ids % PRIME + PRIME) * MULTIPLIER % PRIME % n_buckets


def range_widths(n_targets: int) -> list[int]:
    """Return the number of targets a block covers at each shuffle stage, ending with 1."""
    n_stages = 1
    while FAN_OUT**n_stages < n_targets:
        n_stages += 1
    fan_out = min(math.ceil(n_targets ** (1 / n_stages)), FAN_OUT)
    return [fan_out**stages_left for stages_left in reversed(range(n_stages))]


def first_and_last_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last occurrence of each element of ``keys``."""
    (codes, uniques), indices = pd.factorize(keys), np.arange(len(keys))
    first = np.full(len(uniques), len(keys))
    last = np.zeros(len(uniques), np.int64)
    np.minimum.at(first, codes, indices)
    np.maximum.at(last, codes, indices)
    return first[codes], last[codes]


@dataclass(frozen=True)
class KeyMatches:
    """The (document ID, key) pairs whose key is shared with another document."""

    ids: np.ndarray
    keys: np.ndarray

    def include(self, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return pd.Index(keys.astype(self.keys.dtype) ^ mix64(ids)).isin(
            self.keys ^ mix64(self.ids)
        )


@dataclass(frozen=True)
class Exchange:
    """Shuffles and matches fingerprints, each a ``key_type`` key in one of ``n_shards`` shards."""

    n_shards: int
    n_homes: int
    shard_widths: list[int]
    home_widths: list[int]
    key_type: type[np.unsignedinteger] = np.uint64

    @classmethod
    def sized_for(cls, docs: DataFrame) -> Exchange:
        (n_bytes,) = docs.selectExpr(
            f"sum(coalesce(octet_length(text), 0) + {ROW_BYTES})"
        ).first()
        cores = docs.sparkSession.sparkContext.defaultParallelism
        sizes = (SHARD_TEXT_BYTES, HOME_TEXT_BYTES)
        counts = [max(math.ceil((n_bytes or 0) / size), cores) for size in sizes]
        return cls(*counts, *map(range_widths, counts))

    def parcels(
        self, kind: int, ids: np.ndarray, keys: np.ndarray, shard_hashes: np.ndarray
    ) -> pa.Table:
        """Pack keys and document IDs into blocks, sharded by the high bits of ``shard_hashes``."""
        shards = hash_to_bin(shard_hashes, self.n_shards)
        return self._pack(kind, ids, keys, shards, self.shard_widths[0])

    def settled(self, ids: np.ndarray, keys: np.ndarray) -> pa.Table:
        """Pack hits already resolved within a chunk. Any shard can pass them through unchanged."""
        return self.parcels(HIT, ids, keys, mix64(ids))

    def match(self, blocks: DataFrame) -> DataFrame:
        """Match fingerprints and return blocks of hits, with the home bucket as ``target``.

        A document's key is a hit if an earlier document indexed it, or if this document indexed
        it and a later one probes it.
        """

        def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, shard_blocks in groupby(_rows(batches), itemgetter("target")):
                ids, keys = self._match_shard(list(shard_blocks))
                buckets = bucket_for_ids(ids, self.n_homes)
                yield from self._pack(
                    HIT, ids, keys, buckets, self.home_widths[0]
                ).to_batches()

        n_partitions = min(self.n_shards, get_parallelism(blocks.sparkSession))
        for widths in pairwise(self.shard_widths):
            blocks = self._relay(blocks, self.n_shards, *widths)
        partitioned = blocks.repartitionById(
            n_partitions, "target"
        ).sortWithinPartitions("target")
        hits = partitioned.mapInArrow(match_shards, PARCEL)
        for widths in pairwise(self.home_widths):
            hits = self._relay(hits, self.n_homes, *widths)
        return hits

    def hits(self, blocks: pa.Table) -> KeyMatches:
        return KeyMatches(*self._unpack(blocks.to_pylist()))

    def _relay(
        self, blocks: DataFrame, n_targets: int, width: int, next_width: int
    ) -> DataFrame:
        """Shuffle and repack blocks from ranges of ``width`` targets to ranges of ``next_width``."""
        buffer_bytes = POOL_BYTES

        def repack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (target, kind), group in groupby(
                _rows(batches), itemgetter("target", "kind")
            ):
                for buffer in _batch_by_size(group, buffer_bytes):
                    packed_offsets = b"".join(block["onward"] for block in buffer)
                    targets = np.frombuffer(
                        packed_offsets, _index_dtype(width)
                    ) + np.int64(target * width)
                    yield from self._pack(
                        kind, *self._unpack(buffer), targets, next_width
                    ).to_batches()

        # Salt each range by input partition ID, which is stable across task retries.
        n_partitions = get_parallelism(blocks.sparkSession)
        salt_expr = f"spark_partition_id() % {math.ceil(4 * n_partitions * width / n_targets)} AS lane"
        return (
            blocks.selectExpr("*", salt_expr)
            .repartition(n_partitions, "target", "lane")
            .sortWithinPartitions("target", "kind", "first_id")
            .mapInArrow(repack_blocks, PARCEL)
        )

    def _match_shard(self, blocks: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        (ids, keys), (probe_ids, probe_keys), local_hits = (
            self._unpack(block for block in blocks if block["kind"] == kind)
            for kind in (INDEXED, PROBE, HIT)
        )
        codes, uniques = pd.factorize(keys)
        probe_codes = pd.Index(uniques).get_indexer(probe_keys)
        probe_ids, probe_keys, probe_codes = (
            arr[probe_codes >= 0] for arr in (probe_ids, probe_keys, probe_codes)
        )
        min_indexed_id = np.full(len(uniques), LAST_ID)
        max_probe_id = np.full(len(uniques), FIRST_ID)
        np.minimum.at(min_indexed_id, codes, ids)
        np.maximum.at(max_probe_id, probe_codes, probe_ids)
        index_mask = (ids > min_indexed_id[codes]) | (ids < max_probe_id[codes])
        probe_mask = probe_ids > min_indexed_id[probe_codes]
        hits = zip(
            (ids[index_mask], keys[index_mask]),
            (probe_ids[probe_mask], probe_keys[probe_mask]),
            local_hits,
        )
        return tuple(map(np.concatenate, hits))

    def _pack(
        self,
        kind: int,
        ids: np.ndarray,
        keys: np.ndarray,
        targets: np.ndarray,
        width: int,
    ) -> pa.Table:
        """Build one block per range of ``width`` targets, with IDs sorted and delta-encoded."""
        targets, offsets = np.divmod(targets, width)
        order = np.argsort(ids, kind="stable")
        order = order[np.argsort(_downcast(targets[order]), kind="stable")]
        ids, targets = ids[order], targets[order]
        bounds = run_offsets(targets)
        deltas = np.diff(ids, prepend=ids[:1]).view(np.uint64)
        deltas[bounds[:-1]] = 0
        packed_offsets = to_binary_array(
            offsets.astype(_index_dtype(width))[order], bounds
        )
        columns = {
            "target": targets[bounds[:-1]].astype(np.int32),
            "kind": np.full(len(bounds) - 1, kind, np.int32),
            "first_id": ids[bounds[:-1]],
            "id_steps": to_binary_array(_downcast(deltas), bounds),
            "keys": to_binary_array(keys[order].astype(self.key_type), bounds),
            "onward": (
                packed_offsets
                if width > 1
                else pa.nulls(len(packed_offsets), pa.binary())
            ),
        }
        return pa.table(columns)

    def _unpack(self, blocks: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, np.int64)]
        keys = [np.empty(0, self.key_type)]
        for block in blocks:
            keys.append(np.frombuffer(block["keys"], self.key_type))
            delta_bytes = len(block["id_steps"]) // len(keys[-1])
            deltas = np.frombuffer(block["id_steps"], f"u{delta_bytes}")
            ids.append(
                np.cumsum(deltas, dtype=np.uint64).view(np.int64) + block["first_id"]
            )
        return np.concatenate(ids), np.concatenate(keys)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_by_size(blocks: Iterable[dict], size: int) -> Iterator[list[dict]]:
    """Group consecutive blocks into batches with about ``size`` bytes of keys."""
    buffer, n_bytes = [], 0
    for block in blocks:
        buffer.append(block)
        n_bytes += len(block["keys"]) + ROW_BYTES
        if n_bytes >= size:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def _index_dtype(width: int) -> np.dtype:
    return np.min_scalar_type(width - 1)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
