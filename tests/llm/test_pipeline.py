"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from random import Random

import corpus_pipeline
from tailwater.sources.tables import create_local_df
from tests.building import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, output_dir, documents=(), labels=(), benchmark=()) -> str:
    tables = {
        "documents": with_conflicting_columns(
            create_local_df(spark, documents, DOCUMENT_SCHEMA)
        ),
        "labels": create_local_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_local_df(spark, benchmark, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(17)
    vocabulary = generate_random_words(rng, 80)
    benchmark_text = " ".join(generate_random_words(rng, 20))
    texts = dict(enumerate(" ".join(rng.choices(vocabulary, k=80)) for _ in range(200)))
    toxic_ids = set(range(0, 200, 4))
    texts |= {n: f"{texts[n]} snarfwit zogbrain" for n in toxic_ids}
    texts |= {
        300: texts[1].upper(),
        301: f"{texts[1]} more",
        302: f"{texts[2][:99]} {benchmark_text}",
    }
    # This document is retained because its toxic near-duplicate is filtered out before deduplication.
    texts[303] = texts[4].removesuffix(" snarfwit zogbrain")
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=400))
    rows = [(n, text, None, [None, "a", "b"][n % 3], None) for n, text in texts.items()]
    labels = [(n, int(n in toxic_ids)) for n in range(200)]
    tables_dir = write_tables(
        spark, tmp_path, [*rows, rows[3]], labels, [(0, benchmark_text)]
    )

    token_rows = rows_of(
        corpus_pipeline.run_pipeline(spark, tables_dir, f"{tmp_path}/out")
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {tuple(df.columns) for df in stage_dfs} == {
        tuple(spark.read.parquet(f"{tables_dir}/documents.parquet").columns)
    }
    non_toxic, deduplicated, decontaminated, mixed = (
        Counter(n for (n,) in rows_of(df, "doc_id")) for df in stage_dfs
    )
    assert set(non_toxic) == set(texts) - toxic_ids
    assert deduplicated == Counter(set(non_toxic) - {300, 301})
    assert decontaminated == Counter(set(deduplicated) - {302})
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    assert 1.4 < mixed.total() / decontaminated.total() < 1.6
    assert Counter(row[0] for row in token_rows) == mixed
    assert [row[1] for row in token_rows] == [
        0,
        *accumulate(row[2] for row in token_rows[:-1]),
    ]


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_tables(spark, tmp_path)).isEmpty()
