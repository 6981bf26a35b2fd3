from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailwater.llm.decontamination import (
    PieceIndex,
    find_best_match_end,
    drop_contaminated,
    find_matches,
    flag_contaminated,
)
from tailwater.sources.tables import create_local_df
from tests.building import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
)

# A synthetic benchmark question.
QUESTION = "Which of the four rivers reaches the sea at Ödmere first?"


def compute_substring_edit_distances(pattern: list, text: list) -> list[int]:
    """Return the minimum substring edit distance at each end position, using full dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90), st.lists(st.integers(0, 3))
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    distances = compute_substring_edit_distances(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize("n_distinct_words", [3, 500])
def test_search_returns_exactly_the_items_within_max_edit_distance(n_distinct_words):
    rng = Random(5)
    vocabulary = generate_random_words(rng, n_distinct_words)
    items = [rng.choices(vocabulary, k=rng.randint(1, 70)) for _ in range(12)]
    texts = [
        rng.choices(vocabulary, k=n % 4)
        + apply_random_edits(rng, item, rng.randrange(len(item) // 3 + 1))
        for n, item in enumerate(items * 6)
    ]
    index = PieceIndex(
        pa.table({"item_id": range(12), "text": [*map(" ".join, items)]}), 0.2
    )
    matches = index.search(pa.array(map(" ".join, texts))).T.tolist()
    assert sorted(match[:3] for match in matches) == [
        [row_index, item_id, distance]
        for row_index, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := min(compute_substring_edit_distances(item, text)))
        <= len(item) // 5
    ]


@pytest.mark.parametrize("index_bytes", [400, 1 << 20])
def test_drops_fuzzy_matches_and_keeps_clean_edge_case_rows(spark, index_bytes):
    perturbed_question = "WHICH of the “five” rivers\nreaches the sea, at ÖDMERE first"
    contaminated_rows = [
        (10, f"💧 Quiz: {perturbed_question}? B."),
        (11, QUESTION),
        (11, QUESTION),
        (None, QUESTION),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (12, "Which of the four rivers is the longest?"),
    ]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = benchmark(
        spark, [(1, QUESTION), (2, None), (3, "?!"), (None, "never said at all")]
    )

    matches_df = find_matches(docs_df, benchmark_df, index_bytes=index_bytes)
    assert rows_of(matches_df.where("doc_id = 10")) == [
        (10, 1, 1, 8, 8 + len(perturbed_question))
    ]
    flags = dict(rows_of(flag_contaminated(docs_df, matches_df), "doc_id", "n_items"))
    assert flags == {
        doc_id: int((doc_id, text) in contaminated_rows)
        for doc_id, text in contaminated_rows + clean_rows
    }
    clean_df = drop_contaminated(docs_df, benchmark_df, index_bytes=index_bytes)
    assert (
        clean_df.columns == docs_df.columns
        and rows_of(clean_df, "doc_id", "text") == clean_rows
    )


def test_empty_inputs_return_no_matches(spark):
    assert find_matches(
        documents(spark, []), benchmark(spark, [(1, QUESTION)])
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )
