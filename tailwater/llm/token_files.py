"""Read and write a corpus as bit-packed token ids in random-access shard files.

Shard file layout, in order (all little-endian):

- blocks of whole documents, with ids packed at the minimum bit width for the vocabulary;
- 64-bit index tables: block byte offsets, block token offsets and document token offsets (each
  with a trailing end offset), followed by the document ids;
- the ``FOOTER``.

The ``manifest`` Parquet table lists the shards in order. Each task attempt writes a unique file and
Spark commits the manifest last, so orphaned files from lost executors are never read.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tailwater.llm.arrays import to_binary_array, counts_to_offsets
from tailwater.llm.bit_packing import (
    GROUP_SIZE,
    required_bits,
    group_bytes,
    pack,
    unpack,
)
from tailwater.llm.tasks import Shared, chunks, select_id_and_text, store
from tailwater.llm.tokenizing import TextEncoder
from tailwater.session import get_parallelism, unique_suffix
from tailwater.storage import Folder, resolve_filesystem

# Footer fields: bits per token id, block count, document count and MAGIC.
FOOTER = "<qqq8s"
FOOTER_BYTES = struct.calcsize(FOOTER)
MAGIC = b"TWTOKEN1"
BLOCK_TEXT_BYTES = 4 << 20
# Writers and readers hold a shard's index in memory, so scale shard count rather than shard size.
SHARD_DOCS = 1 << 17


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary_file: str,
    eos_id: int,
    n_shards: int | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and write the token ids in ``doc_id`` order.

    ``folder`` must not already contain a manifest. Returns the manifest: ``file``, ``first_doc_id``,
    ``n_docs``, ``n_tokens`` and ``start``, the shard's global token offset. Defaults to one shard
    per task or one per ``SHARD_DOCS`` documents, whichever gives more shards.

    Null or empty text is encoded as just ``eos_id``. Rows with duplicate ids are all written,
    ordered by text. Rows with a null id cannot be ordered and are dropped.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(vocabulary_file)
    bits = required_bits(max(encoder.largest_id, eos_id))
    encoder_bc = Shared(spark, encoder)
    output = Folder(spark, folder)
    output.make("shards")
    root = output.uri()

    def encode_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for chunk in chunks(batches, BLOCK_TEXT_BYTES):
            ids, offsets = encoder_bc.get().encode(chunk["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield chunk["doc_id"].to_numpy().copy(), np.diff(offsets) + 1, ids_with_eos

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            name = f"shards/from-{first_batch['doc_id'][0]}-{unique_suffix()}.tokens"
            fs, path = resolve_filesystem(f"{root}/{name}")
            with fs.open_output_stream(path) as file:
                summary = _write_blocks(
                    file, encode_blocks(chain([first_batch], batches)), bits
                )
            yield pa.RecordBatch.from_pylist([{"file": name, **summary}])

    texts = select_id_and_text(docs).where("doc_id IS NOT NULL")
    n_shards = n_shards or max(
        get_parallelism(spark), math.ceil(texts.count() / SHARD_DOCS)
    )
    shards = store(
        texts.repartitionByRange(n_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_shard, "file string, first_doc_id long, n_docs long, n_tokens long"
        )
    )
    start = "sum(n_tokens) OVER (ORDER BY first_doc_id) - n_tokens AS start"
    shards.selectExpr("*", start).write.parquet(output.path("manifest"))
    return spark.read.parquet(output.path("manifest"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    root = Folder(spark, folder).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{root}/{entry['file']}") as shard:
                block_doc_offsets = np.searchsorted(
                    shard.doc_starts, shard.block_starts
                )
                for first, end in zip(block_doc_offsets, block_doc_offsets[1:]):
                    starts = shard.doc_starts[first : end + 1]
                    columns = {
                        "doc_id": shard.doc_ids[first:end],
                        "start": entry["start"] + starts[:-1],
                        "n_tokens": np.diff(starts),
                        "ids": to_binary_array(
                            shard.tokens(starts[0], starts[-1]), starts - starts[0]
                        ),
                    }
                    yield pa.record_batch(columns)

    manifest = spark.read.parquet(f"{folder}/manifest")
    return (
        manifest.selectExpr(
            "file", "start", "row_number() OVER (ORDER BY start) AS task"
        )
        .repartitionById(max(manifest.count(), 1), "task")
        .mapInArrow(read_shards, "doc_id long, start long, n_tokens long, ids binary")
    )


class TokenShard:
    """Random-access reader for a single shard file, intended for training data loaders."""

    def __init__(self, location: str):
        fs, path = resolve_filesystem(location)
        self._file = fs.open_input_file(path)
        footer_offset = self._file.size() - FOOTER_BYTES
        footer = self._file.read_at(FOOTER_BYTES, max(footer_offset, 0))
        if not footer.endswith(MAGIC):
            self._file.close()
            raise ValueError(f"{location} is not a complete token shard")
        self.bits, n_blocks, n_docs, _ = struct.unpack(FOOTER, footer)
        offsets = counts_to_offsets([n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs])
        tables = np.frombuffer(
            self._file.read_at(8 * offsets[-1], footer_offset - 8 * offsets[-1]), "<i8"
        )
        tables = np.split(tables, offsets[1:-1])
        self._block_offsets, self.block_starts, self.doc_starts, self.doc_ids = tables

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids, including the EOS token."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.tokens(*self.doc_starts[index : index + 2])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids in ``[start, stop)``, reading only the packed groups needed."""
        if not 0 <= start <= stop <= self.block_starts[-1]:
            raise IndexError(f"the shard has no tokens {start} to {stop}")
        parts = [np.empty(0, "<u4")]
        group_nbytes = group_bytes(self.bits)
        while start < stop:
            block = np.searchsorted(self.block_starts, start, side="right") - 1
            group, offset = divmod(start - self.block_starts[block], GROUP_SIZE)
            count = min(stop, self.block_starts[block + 1]) - start
            n_groups = (offset + count + GROUP_SIZE - 1) // GROUP_SIZE
            packed = self._file.read_at(
                n_groups * group_nbytes,
                self._block_offsets[block] + group * group_nbytes,
            )
            parts.append(unpack(packed, self.bits)[offset : offset + count])
            start += count
        return np.concatenate(parts)


def _write_blocks(
    file: pa.NativeFile, blocks: Iterable[tuple[np.ndarray, ...]], bits: int
) -> dict[str, int]:
    """Write a shard from ``(doc_ids, lengths, tokens)`` blocks and return its manifest statistics."""
    block_metadata = [
        (doc_ids, lengths, len(tokens), file.write(pack(tokens, bits)))
        for doc_ids, lengths, tokens in blocks
    ]
    doc_ids, lengths, n_tokens, n_bytes = zip(*block_metadata)
    doc_ids, lengths = np.concatenate(doc_ids), np.concatenate(lengths)
    for table in (
        counts_to_offsets(n_bytes),
        counts_to_offsets(n_tokens),
        counts_to_offsets(lengths),
        doc_ids,
    ):
        file.write(table.astype("<i8").tobytes())
    file.write(struct.pack(FOOTER, bits, len(block_metadata), len(doc_ids), MAGIC))
    return {
        "first_doc_id": int(doc_ids[0]),
        "n_docs": len(doc_ids),
        "n_tokens": sum(n_tokens),
    }
