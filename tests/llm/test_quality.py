from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from tailwater.llm import queries
from tailwater.llm.crf import LinearChainCRF, fit_crf
from tailwater.llm.quality import fit_quality, score_quality
from tailwater.llm.tables import read_table
from tests.building import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    make_labels_df,
)


def prose(random: Random, n_words: int = 12) -> str:
    return " ".join(generate_random_words(random, n_words)).capitalize() + "."


def junk(random: Random, n_words: int = 12) -> str:
    """Generate a synthetic low-quality line."""
    return "### | ".join(generate_random_words(random, n_words)).upper()


def test_crf_marginals_match_brute_force():
    random = np.random.default_rng(12)
    offsets = np.array([0, 0, 1, 6, 9])
    model = LinearChainCRF(random.normal(size=3), random.normal(size=(2, 2)))
    features = random.normal(size=(9, 3))
    expected = []
    for start, end in zip(offsets[1:], offsets[2:]):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        potentials = np.exp(
            paths @ features[start:end] @ model.weights + transition_scores
        )
        expected += list(potentials @ paths / potentials.sum())
    np.testing.assert_allclose(model.marginals(features, offsets), expected)


def test_crf_outperforms_baseline_on_noisy_features():
    random = np.random.default_rng(13)
    offsets = np.arange(0, 4001, 50)
    labels = np.cumsum(random.random(4000) < 0.03) % 2
    features = (2 * labels - 1 + random.normal(scale=1.5, size=4000))[:, None]
    model = fit_crf(features[:2000], labels[:2000], offsets[:41])
    crf_correct = (model.marginals(features, offsets) > 0.5) == labels
    baseline_correct = (features[:, 0] > 0) == labels
    assert crf_correct[2000:].mean() > 0.9 > 0.8 > baseline_correct[2000:].mean()


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    random = Random(14)
    texts = [
        "\n".join([junk, prose][n % 2](random) for _ in range(5)) for n in range(60)
    ]
    labels = [*((n, n % 2) for n in range(61)), (1, 1), (2, None), (None, 1), (999, 0)]
    model = fit_quality(
        documents(spark, enumerate([*texts, None])), make_labels_df(spark, labels), 50
    )

    lines = [
        prose(random),
        prose(random),
        junk(random, 40),
        junk(random),
        prose(random),
    ]
    long_text = "\n".join([prose(random)] * 15_000 + [junk(random)] * 15_000)
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, "\n\n".join(lines)), (21, long_text)]
    rows += [(None, "a"), rows[3]]
    scored = rows_of(score_quality(documents(spark, rows), model))
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score, _ in scored)
    assert [row[1:] for row in scored[1:4]] == [(0, [])] * 3 and scored[4] == scored[5]
    (_, score, line_scores), (_, long_score, _) = scored[-2:]
    assert np.round(line_scores).tolist() == [1, 1, 0, 0, 1]
    assert score == pytest.approx(
        np.average(line_scores, weights=[len(x) + 1 for x in lines])
    )
    assert 0.2 < long_score < 0.6


def test_empty_training_set_yields_neutral_scores(spark):
    model = fit_quality(documents(spark, []), make_labels_df(spark, []))
    assert rows_of(score_quality(documents(spark, [(1, "a\nb")]), model)) == [
        (1, 0.5, [0.5, 0.5])
    ]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_tables):
    predictions_df = queries.document_quality(spark, medium_tables).where("held_out")
    joined_df = predictions_df.join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97
