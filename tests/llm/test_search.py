from __future__ import annotations

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tailwater.llm.arrays import counts_to_offsets
from tailwater.llm.search import PostingLists, quantize, top_k
from tailwater.sources.tables import create_local_df
from tests.building import rows_of
from tests.llm.corpora import with_conflicting_columns

VECTORS = st.dictionaries(st.integers(0, 6), st.integers(-3, 3))


def brute_force_top_k(
    query: dict, corpus: dict[int, dict], k: int, query_id: int
) -> list[tuple]:
    scores = {
        vec_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
        for vec_id, vector in corpus.items()
        if vec_id != query_id
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


def build_posting_lists(corpus: dict[int, dict]) -> PostingLists:
    postings = np.array(
        [item for vector in corpus.values() for item in vector.items()], np.int64
    )
    offsets = counts_to_offsets([len(vector) for vector in corpus.values()])
    return PostingLists(np.array(list(corpus)), offsets, *postings.reshape(-1, 2).T)


def search(index: PostingLists, query: dict, k: int, query_id: int) -> list[tuple]:
    entries = np.array(list(query.items()), np.int64).reshape(-1, 2)
    return list(zip(*index.search(*entries.T, k, query_id)))


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id bigint, vector map<int, int>")
    )


@settings(deadline=None, max_examples=400)
@given(
    VECTORS, st.dictionaries(st.integers(0, 99), VECTORS, min_size=1), st.integers(1, 3)
)
def test_pruning_is_exact_with_ties_and_negative_weights(query, corpus, k):
    assert search(build_posting_lists(corpus), query, k, 0) == brute_force_top_k(
        query, corpus, k, 0
    )


def test_low_weight_posting_lists_are_not_traversed(monkeypatch):
    corpus = {
        n: {0: 1, 1: 1 + n % 2} | ({2: 50 + n} if n % 100 == 0 else {})
        for n in range(1000)
    }
    index = build_posting_lists(corpus)
    traversed = []
    original_traverse = PostingLists._traverse

    def spy(self, lists, *args):
        traversed.extend(lists)
        original_traverse(self, lists, *args)

    monkeypatch.setattr(PostingLists, "_traverse", spy)
    query = {0: 1, 1: 1, 2: 1}
    assert search(index, query, 3, -1) == brute_force_top_k(query, corpus, 3, -1)
    assert traversed == [2]


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    random = Random(4)
    corpus = {
        n: {random.randrange(12): random.randint(-4, 4) for _ in range(n % 6)}
        for n in range(150)
    }
    vectors_df = make_vectors_df(
        spark, [*corpus.items(), (10, corpus[10]), (None, {1: 9}), (900, None)]
    )
    expected = [
        (query_id, rank, *hit)
        for query_id in range(0, 150, 5)
        for rank, hit in enumerate(
            brute_force_top_k(corpus[query_id], corpus, 4, query_id), start=1
        )
    ]
    assert (
        rows_of(
            top_k(vectors_df.where("vec_id % 5 = 0"), vectors_df, 4, shard_postings=40)
        )
        == expected
    )


def test_skips_invalid_embeddings_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf")], [1e30]]
    rows = enumerate([[0.5, -0.001], [1.0], [], *invalid_embeddings])
    quantized_df = quantize(
        create_local_df(spark, rows, "vec_id bigint, embedding array<float>")
    )
    assert rows_of(top_k(quantized_df.where("vec_id = 0"), quantized_df)) == [
        (0, 1, 1, 32768),
        (0, 2, 2, 0),
    ]
    assert quantized_df.where("vec_id = 0").first().vector == {0: 128, 1: -1}


def test_empty_queries_or_corpus_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, {1: 1})])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(vectors_df, empty_df).isEmpty() and top_k(empty_df, vectors_df).isEmpty()
    )
