from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tailwater.llm import fingerprints
from tailwater.llm.arrays import mix64
from tailwater.llm.fingerprints import PROBE, Exchange, range_widths
from tailwater.llm.repeats import remove_duplicate_spans
from tailwater.llm.tables import read_table
from tests.building import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    capture_query_plan,
)


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_indices = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        expected.append((doc_id, len(words), len(removed_indices), remaining_words))
        seen.update(ngrams)
    return expected


def summary(result_df) -> list[tuple]:
    rows = rows_of(result_df, "doc_id", "n_words", "n_removed", "text")
    return [(*fields, text.encode().split()) for *fields, text in rows]


@pytest.mark.parametrize(
    "home_bytes", [300, 1 << 20], ids=["through shards", "within homes"]
)
@pytest.mark.parametrize("window, n_distinct_words", [(50, 500), (9, 2), (1, 2000)])
def test_removes_duplicate_spans_at_every_alignment(
    spark, monkeypatch, home_bytes, window, n_distinct_words
):
    monkeypatch.setattr(fingerprints, "HOME_TEXT_BYTES", home_bytes)
    monkeypatch.setattr(fingerprints, "SHARD_TEXT_BYTES", 50_000)
    random = Random(window)
    vocabulary = generate_random_words(random, n_distinct_words)
    passage = random.choices(vocabulary, k=400)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for n in range(120):
        start = random.randrange(300)
        shared_span = passage[start : start + window + random.choice([-1, 0, 0, 1, 30])]
        texts.append(
            " ".join(
                random.choices(vocabulary, k=n % 30) + shared_span + vocabulary[: n % 3]
            )
        )
    rows = list(zip(random.sample(range(-(1 << 61), 1 << 61), len(texts)), texts))
    assert summary(
        remove_duplicate_spans(documents(spark, rows), window)
    ) == brute_force_repeats(rows, window)


def test_finds_single_window_duplicate_across_partitions_at_any_block_offset(spark):
    random = Random(0)
    passages = [generate_random_words(random, 50) for _ in range(25)]
    originals = [
        (n, " ".join(generate_random_words(random, n) + passage))
        for n, passage in enumerate(passages)
    ]
    duplicates = [(100 + n, " ".join(passage)) for n, passage in enumerate(passages)]
    docs_df = documents(spark, originals, 1).union(documents(spark, duplicates, 2))
    assert summary(remove_duplicate_spans(docs_df)) == brute_force_repeats(
        originals + duplicates, 50
    )


def test_multi_stage_shuffle_preserves_all_fingerprints(spark, monkeypatch, capsys):
    sizes = {
        "FAN_OUT": 5,
        "POOL_BYTES": 2000,
        "SHARD_TEXT_BYTES": 6000,
        "HOME_TEXT_BYTES": 2000,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(fingerprints, name, size)
    random = Random(3)
    passages = [
        generate_random_words(random, random.randint(49, 70)) for _ in range(40)
    ]
    texts = [
        " ".join(generate_random_words(random, n % 30) + random.choice(passages))
        for n in range(90)
    ]
    rows = list(zip(random.sample(range(-(1 << 61), 1 << 61), len(texts)), texts))
    result_df = remove_duplicate_spans(documents(spark, rows))
    assert "relay_parcels" in capture_query_plan(result_df, capsys)
    assert summary(result_df) == brute_force_repeats(rows, 50)


def test_shuffle_batch_count_is_bounded_with_millions_of_shards():
    counts, n_words = (4_000_000, 50_000_000), 150_000
    exchange = Exchange(*counts, *map(range_widths, counts))
    keys = mix64(np.arange(n_words))
    assert (exchange.shard_widths, exchange.home_widths) == ([2000, 1], [7072, 1])
    assert len(exchange.parcels(PROBE, np.arange(n_words) // 300, keys, keys)) == 2000


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c"),
        (2, "c d e f"),
        (3, " x\n\na b\tc d e f  y\na b c"),
        (4, "A b c"),
    ]
    *_, deduplicated, other_case = sorted(
        remove_duplicate_spans(documents(spark, rows), 3).collect()
    )
    assert (deduplicated.text, [tuple(span) for span in deduplicated.repeats]) == (
        " x\n\ny\n",
        [(1, 7), (8, 11)],
    )
    assert other_case.text == "A b c"


def test_deduplicates_only_against_smaller_doc_ids(spark):
    rows = [(None, "a b a b"), (5, "a b a b"), (5, "a b a b"), (6, "a b " * 300_000)]
    result_df = remove_duplicate_spans(documents(spark, rows), 2)
    assert rows_of(result_df, "doc_id", "n_removed") == [
        (None, 0),
        (5, 0),
        (5, 0),
        (6, 600_000),
    ]


def test_texts_are_shuffled_once(spark, small_tables, capsys):
    result_df = remove_duplicate_spans(read_table(spark, small_tables, "documents"))
    assert result_df.collect() and "ReusedExchange" in capture_query_plan(
        result_df, capsys
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).isEmpty()
