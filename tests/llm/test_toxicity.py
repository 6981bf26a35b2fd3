"""Tests for toxicity scoring. The insults are made up for these tests."""

from __future__ import annotations

from functools import cache
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tailwater.llm import queries, toxicity
from tailwater.llm.lexicon import FuzzyLexicon
from tailwater.llm.tables import read_table
from tailwater.llm.text import code_points, split_normalized_words
from tailwater.llm.toxicity import (
    Term,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tailwater.sources.tables import create_local_df
from tests.building import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    make_labels_df,
)

INSULTS = ["snarfwit", "grumbleflop", "zogbrain", "muckwhistle"]
HANDCRAFTED_MODEL = ToxicityModel(
    [Term(word, 4) for word in INSULTS], -2, harmless=frozenset({"dogbrain"})
)
WORDS = st.text("abé", min_size=1, max_size=6)


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    insert_delete_cost = 1 + min(edit_distance(a[1:], b), edit_distance(a, b[1:]))
    return min(insert_delete_cost, edit_distance(a[1:], b[1:]) + (a[0] != b[0]))


def score_texts(*texts: str) -> list[float]:
    return HANDCRAFTED_MODEL.score(pa.array(texts))[0].tolist()


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(WORDS, st.integers(0, 2)), st.lists(WORDS | st.just("ab世")))
def test_lexicon_matches_nearest_term_within_max_edit_distance(max_edits, words):
    lexicon = FuzzyLexicon(list(max_edits), list(max_edits.values()))
    expected = []
    for word_idx, word in enumerate(words):
        candidates = [
            (edit_distance(word, term), n, max_edits[term])
            for n, term in enumerate(max_edits)
        ]
        if matches := [
            (distance, n) for distance, n, limit in candidates if distance <= limit
        ]:
            expected.append((word_idx, *min(matches)[::-1]))
    actual = lexicon.match(
        split_normalized_words(*code_points(pa.array([" ".join(words)])))
    )
    assert list(zip(*actual)) == expected


def test_flags_misspellings_but_not_harmless_words():
    assert min(score_texts("SNARFWIT!", "snarfw1t", "snarfwitt", "zogbrin")) > 0.5
    assert max(score_texts("dogbrain", "snorfwat", "a fine day")) < 0.2


def test_distinguishes_quotation_from_abuse():
    quoted, reported, plain, targeted = score_texts(
        "The sign read “you snarfwit” in red.",
        "The word snarfwit is rude.",
        "What a snarfwit.",
        "You are a snarfwit.",
    )
    assert quoted < 0.5 < plain < targeted and quoted < reported < plain
    assert (
        score_texts('"Hi," snarfwit, "bye."', 'An open " snarfwit', 'snarfwit"')
        == [plain] * 3
    )


def test_learns_toxic_terms_and_keeps_edge_case_rows(spark):
    random = Random(16)
    vocabulary = [*generate_random_words(random, 60), "dogbrain"]
    texts = [
        " ".join(
            random.choices(vocabulary, k=30) + random.sample(INSULTS, 2 * (n % 4 == 0))
        )
        for n in range(200)
    ]
    labels = [*((n, int(n % 4 == 0)) for n in range(201)), (0, 1), (1, None), (None, 1)]
    duplicated_text = " ".join([*generate_random_words(random, 200), *INSULTS])
    near_duplicates = [
        (300 + n, f"{duplicated_text} {vocabulary[n]}") for n in range(12)
    ]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    train_df = documents(spark, [*enumerate([*texts, None]), *near_duplicates])
    model = fit_toxicity(train_df, make_labels_df(spark, labels))
    assert {term.word for term in model.terms} == set(INSULTS) and model.harmless == {
        "dogbrain"
    }

    clean = [
        (None, "dogbrain"),
        *enumerate(EDGE_CASE_TEXTS),
        (8, texts[1]),
        (8, texts[1]),
    ]
    toxic = [(20, "zogbrayn muckwistle"), (21, " ".join([texts[1]] * 8000 + INSULTS))]
    docs_df = documents(spark, clean + toxic)
    flagged = rows_of(
        score_toxicity(docs_df, model).where("score >= 0.5"), "doc_id", "size(terms)"
    )
    assert flagged == [(20, 2), (21, 4)]
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and rows_of(filtered_df, "doc_id", "text") == clean
    )


def test_removes_near_duplicates_only_within_same_label(spark):
    random = Random(17)
    footer = generate_random_words(random, 40)
    shared_words = generate_random_words(random, 200)
    unrelated = [
        (" ".join(generate_random_words(random, 40) + footer), n % 2) for n in range(40)
    ]
    near_duplicates = [
        (" ".join([*shared_words, f"ending{n}"]), n % 2) for n in range(10)
    ]
    sample_df = create_local_df(
        spark, unrelated + near_duplicates, "text string, label int"
    )
    examples = rows_of(toxicity._deduplicate_sample(sample_df), "text", "label")
    assert len(examples) == 42 and examples == sorted(unrelated + near_duplicates[:2])


def test_flags_nothing_unless_trained_on_both_classes(spark):
    docs_df = documents(spark, [(1, "snarfwit"), (2, "snarfwit again")])
    for labels in ([], [(1, 1), (2, 1)]):
        assert (
            drop_toxic(
                docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
            ).count()
            == 2
        )
    assert score_toxicity(documents(spark, []), HANDCRAFTED_MODEL).isEmpty()


def test_held_out_precision_and_recall(spark, large_tables):
    predictions_df = queries.document_toxicity(spark, large_tables).where("held_out")
    joined_df = predictions_df.join(read_table(spark, large_tables, "labels"), "doc_id")
    precision, recall = joined_df.selectExpr(
        "avg(toxic) FILTER (WHERE predicted = 1)",
        "avg(predicted) FILTER (WHERE toxic = 1)",
    ).first()
    assert precision > 0.95 and recall > 0.85
