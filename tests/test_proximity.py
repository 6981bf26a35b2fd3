"""Tests for proximity searches on dense point clusters, checked against brute-force results."""

from __future__ import annotations

import math
from random import Random

import pytest

from tailwater.functions.times import HOUR, SECOND
from tailwater.operators import neighbours, proximity
from tailwater.operators.components import connected_components
from tailwater.sources.tables import create_local_df
from tests.building import rows_of

SOURCES_SCHEMA = "provider string, monitor_id string, x double, y double"
SITES_SCHEMA = "collection_id bigint, feature_idx int, x double, y double"
SPANS_SCHEMA = "provider string, monitor_id string, seq bigint, state string, start bigint, stop bigint"


def test_nearest_sources_match_brute_force_around_dense_cluster(spark):
    rng = Random(4)
    points = [
        (5000 + rng.uniform(0, 20), 5000 + rng.uniform(0, 20)) for _ in range(900)
    ]
    points += [(5010.0, 5030.0)] * 200 + [(7000.0, 5000.0)]
    sources = [("ab"[n % 2], f"m{n}", *point) for n, point in enumerate(points)]
    sites = [
        (5010, 5010),
        (5010, 5031),
        (4100, 5000),
        (6010, 5010),
        (8000, 5000),
        (8001, 5000),
    ]
    result_df = proximity.nearest_sources(
        create_local_df(
            spark, [(1, n, *site) for n, site in enumerate(sites)], SITES_SCHEMA
        ),
        create_local_df(spark, sources, SOURCES_SCHEMA),
    )
    expected = []
    for n, site in enumerate(sites):
        ranked = sorted(
            (math.dist(site, source[2:]), *source[:2]) for source in sources
        )
        expected += [
            (1, n, rank, *source, pytest.approx(distance_m))
            for rank, (distance_m, *source) in enumerate(ranked[:3], start=1)
            if distance_m <= 1000
        ]
    assert rows_of(result_df) == expected


@pytest.mark.parametrize("part_size", [1, 1000])
def test_clustering_finds_edge_between_non_extreme_points(
    spark, monkeypatch, part_size
):
    monkeypatch.setattr(proximity, "SOURCES_PER_PART", part_size)
    southwest_points = [(1000, 1099), (1099, 1000), (1095, 1095)]
    northeast_points = [(1200, 1299), (1299, 1200), (1201, 1201)]
    distant_points = [(800, 1200), (899, 1299)]
    sources = [
        ("a", f"m{n}", *point)
        for n, point in enumerate(southwest_points + northeast_points + distant_points)
    ]
    result_df = proximity.cluster_sources(
        create_local_df(spark, sources, SOURCES_SCHEMA)
    )
    assert (
        rows_of(result_df, "cluster_id", "n_members")
        == [("m0", 6)] * 6 + [("m6", 2)] * 2
    )


def test_connected_components_merge_long_chains_across_blocks(spark):
    vertices = [f"v{n:03}" for n in Random(1).sample(range(1000), 60)]
    chains = [vertices[:45], vertices[45:]]
    edges = [
        ("a", n // 2, *chain[n : n + 2])
        for chain in chains
        for n in range(len(chain) - 1)
    ]
    edges = create_local_df(
        spark, edges, "provider string, block int, a string, b string"
    )
    assert rows_of(connected_components(edges), "vertex", "root") == sorted(
        (vertex, min(chain)) for chain in chains for vertex in chain
    )


def test_concurrent_discharge_overlap_for_chattering_and_continuous_monitors(spark):
    intervals_by_monitor = {
        "early": [(10 * n, 10 * n + 5) for n in range(500)],
        "late": [(10 * n + 3, 10 * n + 9) for n in range(500)],
        "steady": [(0, 400_000)],
    }
    spans = [
        ("a", name, start, "discharging", start * SECOND, stop * SECOND)
        for name, intervals in intervals_by_monitor.items()
        for start, stop in intervals
    ]
    positions_df = create_local_df(
        spark, [("a", name, 100, 100) for name in intervals_by_monitor], SOURCES_SCHEMA
    )
    result_df = neighbours.find_concurrent_discharges(
        create_local_df(spark, spans, SPANS_SCHEMA), positions_df
    )
    assert rows_of(
        result_df, "monitor_a", "monitor_b", f"round(both_hours * {HOUR // SECOND})"
    ) == [
        ("early", "late", 1000),
        ("early", "steady", 2500),
        ("late", "steady", 3000),
    ]
