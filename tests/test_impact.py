from __future__ import annotations

import math
from itertools import groupby

import pytest

from tailwater.operators import impact, status
from tailwater.queries.impact import simplify_reaches
from tailwater.queries.inputs import AS_OF
from tests.building import ago, make_status_row, rows_of, table, make_valley_rasters

MONITORS = [
    make_status_row("A", 0),
    make_status_row("B", 2, "idle", stopped=ago(hours=48)),
    make_status_row("C", 9, " Discharging", named=False),
    make_status_row("D", 0, "offline", stopped=ago(hours=12), east_m=400),
    make_status_row("E", 1, "idle", stopped=ago(hours=48, seconds=1)),
    make_status_row("F", 11),
    make_status_row("G", 2, east_m=1000),
    make_status_row("H", 4, record_id=1),
    make_status_row("H", 4, "idle", record_id=2),
    make_status_row("left", 3, poll=ago(minutes=15)),
    make_status_row("ahead", 3, poll=ago(minutes=-15)),
]


@pytest.fixture(scope="module")
def traced(spark):
    snapshot_df = status.latest_snapshot(
        table(spark, "monitor_status", MONITORS), AS_OF
    )
    sources_df, network = make_valley_rasters(spark).trace(
        status.get_recent_discharges(snapshot_df)
    )
    return status.with_scenarios(sources_df), network


def test_downstream_points_include_count_density_and_labels(traced):
    points_df = impact.downstream_info(*traced, ["scenario"])
    current_labels = ["A", "permit-C"]
    all_labels = ["A", "B", "D", "permit-C"]
    shared = {6: ["permit-C"], 9: ["permit-C"], 11: ["F"]}
    expected_labels = {
        "excl_48hrs": shared
        | {0: ["A"], 4: current_labels, 7: current_labels, 10: current_labels},
        "incl_48hrs": shared
        | {0: ["A", "D"], 2: ["B"], 4: all_labels, 7: all_labels, 10: all_labels},
    }
    area_km2 = {4: 9, 6: 2, 7: 10, 10: 11}
    assert rows_of(
        points_df, "scenario", "node_id", "labels", "n_upstream", "per_km2"
    ) == [
        (
            scenario,
            node,
            labels,
            len(labels),
            pytest.approx(len(labels) / area_km2.get(node, 1)),
        )
        for scenario, nodes in expected_labels.items()
        for node, labels in sorted(nodes.items())
    ]


def distance_to_segment(point, start, end) -> float:
    (x, y), (x1, y1), (x2, y2) = point, start, end
    fraction = ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / math.dist(
        start, end
    ) ** 2
    fraction = min(max(fraction, 0), 1)
    return math.dist(point, (x1 + fraction * (x2 - x1), y1 + fraction * (y2 - y1)))


def count_simplified_vertices(line: list) -> int:
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    if max(distances) <= 50:
        return 2
    split = distances.index(max(distances))
    return (
        count_simplified_vertices(line[: split + 1])
        + count_simplified_vertices(line[split:])
        - 1
    )
