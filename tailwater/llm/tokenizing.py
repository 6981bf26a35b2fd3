"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tailwater.llm.arrays import to_list_array, counts_to_offsets

# A worker clears its word cache when either limit is exceeded, capping it at roughly 100 MB.
MEMO_WORDS, MEMO_BYTES = 2_000_000, 96 << 20
WORDS_PER_CALL = 128
# Edge-case words and separators used to detect whether a tokenizer is whitespace-sensitive.
PROBE_WORDS = ("It's", "a", "42", "...", "́é", "'s", "世界", "Σ", "end.")
PROBE_GAPS = (" ", "  ", "\t", "\n", "\v", "\f", "\r\n")


class TextEncoder:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer ignores whitespace, a text's ids are the concatenation of its words' ids. Most
    words repeat, so each is then encoded once and cached. Padding and truncation are disabled.
    """

    def __init__(self, vocabulary_file: str):
        self._tokenizer = Tokenizer.from_file(vocabulary_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self.by_word = self._ignores_gaps()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        texts = _sanitize_utf8(texts.fill_null(""))
        if not self.by_word:
            ids = pa.array(
                map(self._encode_whole, texts.to_pylist()), pa.list_(pa.uint32())
            )
            return ids.flatten().to_numpy(), counts_to_offsets(
                ids.value_lengths().to_numpy()
            )
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.take(words.offsets).to_numpy()

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up token ids for distinct ``words`` in the cache, encoding and caching any misses."""
        if (
            len(self._words) > MEMO_WORDS
            or self._words.nbytes + self._ids.nbytes > MEMO_BYTES
        ):
            self._forget()
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(new_words.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, counts = [], []
        for batch in batched(words, WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return to_list_array(np.array(ids, np.uint32), counts_to_offsets(counts))

    def _ignores_gaps(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        expected_ids = self._encode_words(["", *PROBE_WORDS]).flatten().to_pylist()
        texts = (sep + sep.join(PROBE_WORDS) + sep for sep in PROBE_GAPS)
        return all(self._encode_whole(text) == expected_ids for text in texts)


def _sanitize_utf8(texts: pa.Array) -> pa.StringArray:
    """Replace invalid UTF-8 bytes, which Spark strings may contain, with U+FFFD."""
    try:
        return texts.cast(pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [raw.decode(errors="replace") for raw in texts.cast("binary").to_pylist()]
        )
