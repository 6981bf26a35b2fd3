from __future__ import annotations

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tailwater.llm import queries, token_files, tokenizing
from tailwater.llm.bit_packing import required_bits, pack, unpack
from tailwater.llm.tables import read_table
from tailwater.llm.token_files import TokenShard, read_tokens, write_tokens
from tailwater.llm.tokenizing import TextEncoder
from tests.building import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    vocabulary_file,
)

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "́",
    "'s",
    "Σ",
    "İ",
    "<|endoftext|>",
    "7",
    "the",
    ".",
]


def make_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("bits", range(1, 33))
def test_pack_produces_little_endian_bitstream(bits):
    values = np.random.default_rng(bits).integers(0, 1 << bits, 130, np.uint32)
    stream = sum(int(value) << (i * bits) for i, value in enumerate(values))
    assert pack(values, bits) == stream.to_bytes(3 * 8 * bits, "little")
    assert unpack(pack(values, bits), bits)[:130].tolist() == values.tolist()


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [required_bits(max_id) for max_id in (0, 31_999, 49_407, 65_536)] == [
        1,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_WORDS", 50)
    encoder = TextEncoder(vocabulary_file(BY_WORD))
    reference_encode = make_reference_encoder(BY_WORD)
    assert encoder.by_word and not TextEncoder(vocabulary_file(BY_BYTE)).by_word

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
            *map(reference_encode, texts)
        ]

    assert_matches_reference()


def test_replaces_invalid_utf8_bytes():
    ids, _ = TextEncoder(vocabulary_file(BY_WORD)).encode(
        pa.array([b"a\xff"]).view(pa.string())
    )
    assert ids.tolist() == make_reference_encoder(BY_WORD)("a�")


@pytest.mark.parametrize(
    "name, end_id, bits", [(BY_WORD, 2, 16), (BY_BYTE, 70_000, 17)]
)
def test_edge_case_documents_round_trip(spark, tmp_path, name, end_id, bits):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=-2),
        (9, "b again"),
        (9, "a twin"),
        (9, "a twin"),
    ]
    output_dir = f"{tmp_path}/odd name"
    docs_df = documents(spark, [*rows, (None, "no id")])
    manifest = write_tokens(
        docs_df, output_dir, vocabulary_file(name), end_id, n_shards=3
    ).collect()
    # Simulate a partial file left by a lost executor.
    (tmp_path / "odd name" / "shards" / "from-0-lost.tokens").write_bytes(b"cut short")

    expected = []
    start = 0
    encode = make_reference_encoder(name)
    for doc_id, text in sorted(rows):
        ids = [*encode(text), end_id]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows_of(read_tokens(spark, output_dir)) == expected
    with TokenShard(f"{output_dir}/{manifest[0].file}") as shard:
        assert shard.bits == bits and len(manifest) == 3
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(f"{output_dir}/shards/from-0-lost.tokens")


def test_shard_supports_random_access_reads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tailwater.llm.token_files.BLOCK_TEXT_BYTES", 1000)
    random = Random(3)
    encode = make_reference_encoder(BY_WORD)
    texts = [
        " ".join(generate_random_words(random, random.randrange(60))) for _ in range(40)
    ]
    docs_df = documents(spark, enumerate(texts))
    (entry,) = write_tokens(
        docs_df, str(tmp_path), vocabulary_file(BY_WORD), 2, n_shards=1
    ).collect()
    stream = [token for text in texts for token in (*encode(text), 2)]
    with TokenShard(f"{tmp_path}/{entry.file}") as shard:
        assert len(shard.block_starts) > 10
        for _ in range(200):
            start, stop = sorted(random.choices(range(len(stream) + 1), k=2))
            assert shard.tokens(start, stop).tolist() == stream[start:stop]
        assert shard.document(17).tolist() == [*encode(texts[17]), 2]
        with pytest.raises(KeyError):
            shard.document(40)


def test_empty_input_writes_no_tokens(spark, tmp_path):
    assert write_tokens(
        documents(spark, []), str(tmp_path), vocabulary_file(BY_WORD), 2
    ).isEmpty()
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_token_checksums_match_reference_encoder(spark, medium_tables):
    expected = []
    start = 0
    encode = make_reference_encoder(BY_WORD)
    for doc_id, text in rows_of(
        read_table(spark, medium_tables, "documents"), "doc_id", "text"
    ):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert rows_of(queries.token_checksums(spark, medium_tables)) == expected


def test_shard_count_scales_with_corpus_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_DOCS", 10)
    docs_df = documents(spark, [(n, "the") for n in range(70)])
    manifest_df = write_tokens(docs_df, str(tmp_path), vocabulary_file(BY_WORD), 2)
    assert rows_of(manifest_df, "start", "n_docs") == [(20 * n, 10) for n in range(7)]
    tokens_df = read_tokens(spark, str(tmp_path))
    assert rows_of(tokens_df, "doc_id", "start") == [(n, 2 * n) for n in range(70)]
