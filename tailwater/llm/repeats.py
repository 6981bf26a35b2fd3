"""Cross-document substring deduplication using fixed-size blocks as anchors.

Each document is split into blocks of half a window, so every window contains a complete block.

1. Index the blocks and probe the index with a block-length rolling hash at every word. A 32-bit
   hash is sufficient here because false positives only cost time.
2. Extend both sides of each hit to the surrounding windows. Identical windows are grouped by
   fingerprint instead of compared pairwise, so the work stays linear no matter how many documents
   share a passage.
3. Merge overlapping duplicate windows into maximal spans and remove them from later documents.

Windows are sharded by one hash and compared within each shard by a separate 64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from tailwater.llm.arrays import (
    MIX_SECOND,
    RollingHash,
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    coverage_mask,
    list_sums,
    parent_indices,
    run_offsets,
)
from tailwater.llm.fingerprints import (
    INDEXED,
    PARCEL,
    PROBE,
    Exchange,
    first_and_last_indices,
    bucket_for_ids,
)
from tailwater.llm.tasks import select_id_and_text, map_chunks
from tailwater.llm.text import Words, split_on_whitespace

RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, repeats array<struct<start:long,end:long>>, "
    "text string"
)


def remove_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a lower id.

    Windows are matched against the original input, without normalizing words. Returns each row's
    ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` as half-open word spans, and
    the remaining ``text`` with its original whitespace.

    Null texts become empty strings. Duplicates within a document, or between rows with the same id,
    are ignored. Rows with a null id are excluded from matching and left intact.
    """
    texts = select_id_and_text(docs)
    exchange = Exchange.sized_for(texts)
    search = _DuplicateSpanSearch(
        window, anchors=replace(exchange, key_type=np.uint32), extensions=exchange
    )

    # Both cogroups reuse the same shuffle output, so the texts are shuffled only once.
    bucket = bucket_for_ids(
        F.coalesce("doc_id", F.xxhash64("text")), exchange.n_homes
    ).cast("int")
    grouped_texts = texts.withColumn("home", bucket).groupBy("home")

    def cogroup_with_hits(
        step_exchange: Exchange, messages: DataFrame
    ) -> PandasCogroupedOps:
        return grouped_texts.cogroup(step_exchange.match(messages).groupBy("target"))

    probes = map_chunks(texts, search.index_and_probe, PARCEL)
    extended = cogroup_with_hits(search.anchors, probes).applyInArrow(
        lambda bucket_docs, hits: search.extend_hits(bucket_docs, hits), PARCEL
    )
    return cogroup_with_hits(search.extensions, extended).applyInArrow(
        lambda bucket_docs, hits: search.cut_repeats(bucket_docs, hits), RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """The probe, extend and remove steps, each applied to one bounded batch of documents."""

    window: int
    anchors: Exchange
    extensions: Exchange

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def index_and_probe(self, docs: pa.RecordBatch) -> list[pa.Array]:
        docs = docs.filter(docs["doc_id"].is_valid()).sort_by("doc_id")
        words = split_on_whitespace(docs["text"])
        rows, starts = words.windows(self.block)
        ids = docs["doc_id"].to_numpy()[rows]
        keys = RollingHash(words.hashes()).of(starts, self.block)
        first, last = first_and_last_indices(keys)
        blocks = np.flatnonzero((starts - words.bounds[rows]) % self.block == 0)
        blocks = blocks[~pd.Index(keys[blocks]).duplicated()]
        is_probe = last == np.arange(len(keys))
        is_local_hit = ids[first] < ids[last]
        messages = [
            self.anchors.parcels(INDEXED, ids[blocks], keys[blocks], keys[blocks]),
            self.anchors.parcels(PROBE, ids[is_probe], keys[is_probe], keys[is_probe]),
            self.anchors.settled(ids[is_local_hit], keys[is_local_hit]),
        ]
        return [
            column.combine_chunks() for column in pa.concat_tables(messages).columns
        ]

    def extend_hits(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        hits = self.anchors.hits(messages)
        docs = docs.filter(pc.is_in(docs["doc_id"], pa.array(hits.ids))).sort_by(
            "doc_id"
        )
        doc_ids = docs["doc_id"].to_numpy()
        words = split_on_whitespace(docs["text"])
        hashes, (rows, starts) = words.hashes(), words.windows(self.block)
        rolling_hash = RollingHash(hashes)
        hit_starts = starts[
            hits.include(doc_ids[rows], rolling_hash.of(starts, self.block))
        ]
        is_candidate = coverage_mask(
            np.maximum(hit_starts - self.block + 1, 0), hit_starts + 1, len(hashes)
        )

        rows, starts = words.windows(self.window)
        rows = rows[is_candidate[starts]]
        starts = starts[is_candidate[starts]]
        ids = doc_ids[rows]
        keys = rolling_hash.of(starts, self.window)
        first, _ = first_and_last_indices(keys)
        is_first = first == np.arange(len(keys))
        is_local_hit = ids[first] < ids
        shard_keys = RollingHash(hashes, MIX_SECOND).of(starts[is_first], self.window)
        indexed = self.extensions.parcels(
            INDEXED, ids[is_first], keys[is_first], shard_keys
        )
        return pa.concat_tables(
            [indexed, self.extensions.settled(ids[is_local_hit], keys[is_local_hit])]
        )

    def cut_repeats(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        words = split_on_whitespace(docs["text"])
        rows, starts = words.windows(self.window)
        ids = docs["doc_id"].fill_null(0).to_numpy()
        has_id = docs["doc_id"].is_valid().to_numpy()
        keys = RollingHash(words.hashes()).of(starts, self.window)
        hit_starts = starts[
            self.extensions.hits(messages).include(ids[rows], keys) & has_id[rows]
        ]
        is_removed = coverage_mask(
            hit_starts, hit_starts + self.window, len(words.starts)
        )
        columns = [docs["doc_id"], words.counts, list_sums(is_removed, words.bounds)]
        names = ["doc_id", "n_words", "n_removed", "repeats", "text"]
        return pa.table([*columns, *_remove_words(words, is_removed)], names)


def _remove_words(
    words: Words, is_removed: np.ndarray
) -> tuple[pa.ListArray, pa.StringArray]:
    """Return the maximal removed spans, and each text without them or their trailing whitespace."""
    rows = parent_indices(words.bounds)
    runs = run_offsets(rows, is_removed)
    starts = runs[:-1][is_removed[runs[:-1]]]
    ends = runs[1:][is_removed[runs[:-1]]]
    doc_first_word = words.bounds[rows[starts]]
    doc_end_byte = words.origins[rows[starts] + 1]
    spans = pa.StructArray.from_arrays(
        [starts - doc_first_word, ends - doc_first_word], ["start", "end"]
    )

    byte_ends = np.minimum(
        np.append(words.starts, len(words.units))[ends], doc_end_byte
    )
    is_kept = np.ones(len(words.units), bool)
    is_kept[words.origins[1:] - 1] = False
    for start, end in zip(words.starts[starts], byte_ends):
        is_kept[start:end] = False
    remaining = to_binary_array(
        words.units[is_kept], counts_to_offsets(list_sums(is_kept, words.origins))
    )
    return to_list_array(spans, np.searchsorted(starts, words.bounds)), remaining.view(
        pa.string()
    )
