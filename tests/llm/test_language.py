from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tailwater.llm import language, queries
from tailwater.llm.language import fit_languages, identify_languages, text_vectors
from tailwater.llm.tables import read_table
from tailwater.sources.tables import create_local_df
from tests.building import rows_of
from tests.llm.corpora import documents, generate_random_words, with_conflicting_columns

# Synthetic languages with disjoint alphabets.
ALPHABETS = {
    "north": "ptkaiu",
    "south": "bdgeoy",
    "greek": "αβγδεζ",
    "han": "山川水木火土",
}


def make_examples_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "lang string, text string")
    )


def cosine_similarity(text_a: str, text_b: str) -> float:
    a, b = text_vectors(pa.array([text_a, text_b]), 2048)
    return a @ b / np.linalg.norm(a) / np.linalg.norm(b)


def test_text_vectors_are_order_sensitive_and_case_insensitive():
    assert abs(cosine_similarity("abc", "cba")) < 0.1
    assert cosine_similarity("Éte, 12 ÉTE!", "éte éte") == pytest.approx(1)


def test_language_identification_handles_edge_case_texts(spark):
    rng = Random(6)

    def generate_text(lang: str, n_words: int) -> str:
        return " ".join(generate_random_words(rng, n_words, ALPHABETS[lang]))

    rows = [(lang, generate_text(lang, 300)) for lang in ALPHABETS]
    rows += [(None, "abc"), ("mute", None), ("mute", "42"), ("twin", rows[0][1])]
    profiles = fit_languages(make_examples_df(spark, rows).repartition(3))
    assert profiles.languages == ("greek", "han", "north", "south", "twin")
    assert (
        profiles.prototypes
        == fit_languages(make_examples_df(spark, rows[::-1])).prototypes
    ).all()

    undetermined_texts = [None, "", "12 💧 ?"]
    texts = [
        *undetermined_texts,
        *(generate_text(lang, 5) for lang in ALPHABETS),
        generate_text("south", 200_000),
    ]
    docs_df = documents(spark, [*enumerate(texts), (3, texts[3]), (None, texts[4])])
    predictions = rows_of(identify_languages(docs_df, profiles))
    assert [row[1] for row in predictions] == [
        "south",
        *["und"] * 3,
        "north",
        *ALPHABETS,
        "south",
    ]
    assert all(
        (score == 0) == (lang == "und") and score <= 1 for _, lang, score in predictions
    )


def test_returns_undetermined_without_training_examples(spark):
    profiles = fit_languages(make_examples_df(spark, []))
    assert rows_of(identify_languages(documents(spark, [(1, "abc")]), profiles)) == [
        (1, "und", 0)
    ]
    assert identify_languages(documents(spark, []), profiles).isEmpty()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(make_examples_df(spark, [("a", "a"), ("b", "b")]))


def test_held_out_accuracy(spark, medium_tables):
    predictions_df = queries.document_languages(spark, medium_tables).where("held_out")
    joined_df = predictions_df.join(
        read_table(spark, medium_tables, "documents"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
