from __future__ import annotations

import re
from collections import Counter, defaultdict
from math import comb
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailwater.llm import mixing, queries
from tailwater.llm.mixing import MixConfig, mix_sources, apply_mix
from tailwater.llm.splitting import sample_hypergeometric, split_quotas
from tailwater.llm.stages import build_production_mix
from tailwater.llm.tables import read_table
from tailwater.sources.tables import create_local_df
from tests.building import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    capture_query_plan,
    with_conflicting_columns,
)


def make_source_docs_df(spark, rows, n_partitions: int = 3):
    df = create_local_df(spark, rows, "doc_id bigint, source string, text string")
    return with_conflicting_columns(df.repartition(n_partitions))


def draws(
    spark, population_size: int, n_successes: int, sample_size: int, n_trials: int
) -> list[int]:
    param_cols = (
        F.lit(value).cast("long")
        for value in (population_size, n_successes, sample_size)
    )
    samples_df = spark.range(n_trials).select(
        sample_hypergeometric(*param_cols, F.col("id"))
    )
    return [n for (n,) in samples_df.collect()]


def test_samples_follow_hypergeometric_distribution(spark):
    observed_counts = Counter(draws(spark, 12, 9, 6, 20_000))
    expected_pmf = {n: comb(9, n) * comb(3, 6 - n) / comb(12, 6) for n in range(3, 7)}
    assert {n: count / 20_000 for n, count in observed_counts.items()} == pytest.approx(
        expected_pmf, abs=0.01
    )

    samples = np.array(draws(spark, 10**12, 10**4, 5 * 10**11, 500))
    assert samples.mean() == pytest.approx(
        5000, abs=8
    ) and samples.std() == pytest.approx(50, rel=0.12)


def test_split_quotas_meets_shard_and_source_totals_with_disjoint_ranks(spark):
    quotas = [1000, 0, 1, 250]
    shares = [
        {"source_no": n, "first": 0, "count": quota} for n, quota in enumerate(quotas)
    ]
    schema = "shares array<struct<source_no: int, first: long, count: long>>"
    root_df = create_local_df(spark, [(shares,)], schema)
    counts_by_shard = Counter()
    ranks_by_source = defaultdict(list)
    for shard, source_no, first_rank, count in rows_of(
        split_quotas(root_df, sum(quotas), 70, seed=1)
    ):
        counts_by_shard[shard] += count
        ranks_by_source[source_no] += range(first_rank, first_rank + count)
    assert [counts_by_shard[shard] for shard in range(70)] == [18] * 61 + [17] * 9
    assert [ranks_by_source[n] for n in range(4)] == [
        list(range(quota)) for quota in quotas
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 1000, "é": 400, None: 100}
    rows = [
        (hash((source, n)), source, "w " * 10)
        for source in sizes
        for n in range(sizes[source] // 10)
    ]
    by_source = build_production_mix(
        make_source_docs_df(spark, rows)
    ).documents.groupBy("source", "target")
    totals = rows_of(by_source.agg(F.sum(F.col("size") * F.col("copies"))))
    assert [row[:2] for row in totals] == [
        (None, 200),
        ("B", 20),
        ("a", 1245),
        ("é", 800),
    ]
    assert all(abs(sampled_words - target) <= 5 for _, target, sampled_words in totals)


def test_shards_are_balanced_interleaved_and_independent_of_input_partitioning(
    spark, capsys
):
    rng = Random(15)
    rows = [
        (n, "hot" if n % 3 else f"s{n % 4}", "w " * rng.randint(1, 30))
        for n in range(1500)
    ]
    config = MixConfig(volume=1.5, block_words=50, shard_blocks=100)
    mix = mix_sources(make_source_docs_df(spark, rows), F.lit(1), config)
    schedule = rows_of(mix.schedule)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    repartitioned_mix = mix_sources(
        make_source_docs_df(session, rows[::-1], 5), F.lit(1), config
    )
    assert schedule == rows_of(repartitioned_mix.schedule)
    assert not re.search(
        "Python|Arrow|Pandas", capture_query_plan(mix.schedule, capsys)
    )

    copies = dict(rows_of(mix.documents.where("copies > 0"), "doc_id", "copies"))
    assert Counter(row[2] for row in schedule) == copies
    shards = [
        [row for row in schedule if row[0] == shard]
        for shard in range(schedule[-1][0] + 1)
    ]
    word_counts = [sum(row[4] for row in shard) for shard in shards]
    assert len(shards) > 5 and max(word_counts) < 1.1 * min(word_counts)
    for shard in shards:
        assert [row[1] for row in shard] == list(range(len(shard)))
        assert len({row[3] for row in shard[:60]}) == 5


def test_handles_edge_case_rows_and_null_source_weights(spark):
    rows = [(n, "a", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[3], (None, None, "no id"), (20, "unwanted", "b c")]
    docs_df = make_source_docs_df(spark, rows)
    weight = F.expr("IF(source <=> 'unwanted', NULL, 1)")
    mix = mix_sources(docs_df, weight, MixConfig(volume=9))
    assert rows_of(mix.documents, "doc_id", "size", "copies") == [
        (None, 2, 2),
        *[(0, 0, 0), (1, 0, 0), (2, 0, 0), (3, 1, 2), (4, 3, 2), (5, 6, 2), (6, 1, 2)],
        (20, 2, 0),
    ]
    mixed_df = apply_mix(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    assert Counter(rows_of(mixed_df, *docs_df.columns[:3])) == dict.fromkeys(
        rows[3:-1], 2
    )


def test_distinct_texts_with_same_id_are_separate_documents(spark):
    rows = [([None, 7][n % 2], "a", f"text{n} " * (1 + n % 3)) for n in range(60)]
    docs_df = make_source_docs_df(spark, rows + [rows[0]] * 30)
    mixed_df = apply_mix(docs_df, mix_sources(docs_df, F.lit(1), MixConfig(volume=1.5)))
    copies = Counter(rows_of(mixed_df, *docs_df.columns[:3]))
    assert set(copies) == set(rows) and set(copies.values()) == {1, 2}
    assert sum(len(text.split()) for *_, text in copies.elements()) == pytest.approx(
        180, abs=1.5
    )


def test_empty_input_returns_empty_mix(spark):
    mix = build_production_mix(make_source_docs_df(spark, []))
    assert mix.documents.isEmpty() and mix.schedule.isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="more than 1 sources"):
        build_production_mix(make_source_docs_df(spark, [(1, "a", "x"), (2, "b", "y")]))


def test_source_totals_are_within_half_a_document_of_targets(spark, medium_tables):
    docs_df = read_table(spark, medium_tables, "documents")
    mix_pdf = (
        queries.source_mix(spark, medium_tables)
        .join(docs_df, "doc_id")
        .toArrow()
        .to_pandas()
    )
    by_source = mix_pdf.groupby("source")
    assert (
        len(mix_pdf) == docs_df.count() and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    )
    assert by_source.target.max().sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        abs(by_source.taken.sum() - by_source.target.max())
        <= by_source["size"].max() / 2
    ).all()
