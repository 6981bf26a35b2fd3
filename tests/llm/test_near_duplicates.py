from __future__ import annotations

from functools import partial
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tailwater.llm import near_duplicates
from tailwater.llm.components import contract_to_stars
from tailwater.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tailwater.llm.shingles import EMPTY_BIN, ShingleSets
from tailwater.sources.tables import create_local_df
from tests.building import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingle_sets = [get_shingles(text) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingles), roots[n], roots[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("n_shingles", [4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(n_shingles):
    rng = Random(7)
    word_lists = [generate_random_words(rng, n_shingles + 4) for _ in range(50)]
    texts = [
        " ".join(words[: 4 + quarters * n_shingles // 4])
        for quarters in (4, 3)
        for words in word_lists
    ]
    sketches = ShingleSets.of(pa.array(texts), 5).sketches(240)
    jaccard_estimates = (sketches[:50] == sketches[50:]).mean(axis=1)
    assert (sketches != EMPTY_BIN).all()
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.015)
    assert jaccard_estimates.std() < 1.3 * np.sqrt(0.75 * 0.25 / 240)


def test_handles_edge_case_texts_threshold_boundaries_and_transitive_matches(spark):
    words = generate_random_words(Random(8), 300)
    spans = [
        (0, 8),
        (0, 7),
        (10, 17),
        (10, 16),
        *((offset, offset + 60) for offset in range(200, 20, -6)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é É İ ß 💧 世界",
        "a  B\tc",
        "A b c",
        "a b c d",
    ]
    texts += [" ".join(words[start:end]) for start, end in spans]
    assert rows_of(
        near_duplicate_groups(documents(spark, enumerate(texts)))
    ) == brute_force_near_duplicates(texts)


def test_finds_near_threshold_matches_across_blocks(spark):
    rng = Random(9)
    base_words = generate_random_words(rng, 120)
    variants = [
        apply_random_edits(rng, base_words, rng.randint(2, 7)) for _ in range(150)
    ]
    texts = [
        " ".join(words)
        for words in variants + [apply_random_edits(rng, v, 2) for v in variants[:80]]
    ]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(block_weight=8000)
    )
    expected = brute_force_near_duplicates(texts)
    assert (
        rows_of(groups_df) == expected
        and 20 < sum(is_kept for *_, is_kept in expected) < 200
    )


@pytest.mark.parametrize("n_own_words, n_groups", [(1, 1), (20, 2000)])
def test_templated_documents_need_only_one_verification_pass(
    spark, monkeypatch, n_own_words, n_groups
):
    verify_calls = []
    original_verify = near_duplicates._verify
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda *args: verify_calls.append(1) or original_verify(*args),
    )
    rng = Random(10)
    template = generate_random_words(rng, 100)
    texts = (
        " ".join(template + generate_random_words(rng, n_own_words))
        for _ in range(2000)
    )
    docs_df = documents(spark, enumerate(texts))
    groups_df = near_duplicate_groups(docs_df, SimilarityConfig(block_weight=40_000))
    assert groups_df.where("kept").count() == n_groups and len(verify_calls) == 1


def test_finds_templated_matches_that_depend_on_one_shingle_across_chunks(
    spark, monkeypatch
):
    # Any two documents share 96 of 130 shingles; within a trio, 97 of 129, just above the threshold.
    # Many trios have two documents in one chunk and the third in a different chunk and block.
    monkeypatch.setattr(
        near_duplicates, "chunks", partial(near_duplicates.chunks, size=1 << 17)
    )
    rng = Random(12)
    template = generate_random_words(rng, 100)
    suffixes = [
        [f"trio{n // 3}", f"page{n}", *generate_random_words(rng, 15)]
        for n in range(300)
    ]
    rng.shuffle(suffixes)
    texts = [" ".join(template + suffix) for suffix in suffixes]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(block_weight=8000)
    )
    rows = rows_of(groups_df)
    assert sum(
        is_kept for *_, is_kept in rows
    ) == 100 and rows == brute_force_near_duplicates(texts)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "c"),
        (3, "c"),
    ]
    docs_df = documents(spark, rows)
    groups = rows_of(near_duplicate_groups(docs_df), "component_id", "kept")
    assert groups == [(None, True)] * 2 + [(1, False)] * 3 + [(1, True)] * 2
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and rows_of(deduplicated_df, "doc_id", "text") == rows[:3]
    )


def test_empty_input_returns_no_documents(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_contracts_long_chains_and_hubs_to_star_graphs(spark):
    rng = Random(11)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(300, 400)),
        (500, 501),
        (7, 7),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows_of(contract_to_stars(edges_df)) == sorted(
        pair for pair in roots.items() if pair[0] > pair[1]
    )
