"""River operator tests on a small, hand-checkable drainage network.

Cells 0, 1, 2, 3, 5, 6 and 8 drain to cell 4 (corner cells diagonally), and 9 drains to 6.
From 4, the river flows through 7 to the outlet at 10. Cell 11 is a separate basin.
"""

from __future__ import annotations

import json
from datetime import date
from math import hypot, sqrt

import pytest

from tailwater.functions.times import DAY, HOUR, MINUTE
from tailwater.operators import exposure, hydrography, impact, overlay, placement
from tailwater.sources.geojson import select_areas, read_features, select_sites
from tailwater.sources.tables import create_local_df
from tests.building import (
    NORTH,
    POSITION_SCHEMA,
    WEST,
    assert_rows,
    spans,
    table,
    make_valley_rasters,
)

KM = 1000
DIAGONAL = 1000 * sqrt(2)
KM2 = 1_000_000


def get_cell_centre(node_id: int) -> list[float]:
    return [WEST + node_id % 3 * KM + 500, NORTH - node_id // 3 * KM - 500]


def create_points(spark, **positions):
    rows = [("a", name, *position) for name, position in positions.items()]
    return create_local_df(spark, rows, POSITION_SCHEMA)


def create_monitors(spark, **node_ids: int):
    return create_points(
        spark, **{name: get_cell_centre(node_id) for name, node_id in node_ids.items()}
    )


def create_layer(spark, geometry_type: str, *coordinates):
    features = [
        {"geometry": {"type": geometry_type, "coordinates": coords}}
        for coords in coordinates
    ]
    document = json.dumps({"features": features})
    return read_features(table(spark, "geo_collections", [(1, "a", document)]))


@pytest.fixture(scope="module")
def network(spark):
    return make_valley_rasters(spark).of_provider("a").whole().materialized()


def test_segment_ends_before_confluence(network):
    segments = hydrography.build_channel_segments(network.nodes).where(
        "segment_id IN (0, 4, 9, 11)"
    )
    assert_rows(
        segments.drop("provider"),
        (0, 0, 1, DIAGONAL, 4, KM2),
        (4, 10, 3, 2 * KM, None, 11 * KM2),
        (9, 6, 2, KM + DIAGONAL, 4, 2 * KM2),
        (11, 11, 1, 0, None, KM2),
    )


def test_stream_order_increments_once_when_equal_order_streams_merge(spark, network):
    assert_rows(
        hydrography.impact_by_order(create_monitors(spark, A=9, B=7), network),
        ("a", 1, 9, 4 * KM + 4 * DIAGONAL, 2, KM + DIAGONAL, 1),
        ("a", 2, 3, 2 * KM, 3, 2 * KM, 1),
    )


def test_main_stem_follows_largest_inflow(spark, network):
    assert_rows(
        hydrography.main_stem_profile(create_monitors(spark, A=0, B=6), network).drop(
            "provider"
        ),
        (10, 0, 10, 0, 11 * KM2, 2),
        (10, 1, 7, KM, 10 * KM2, 2),
        (10, 2, 4, 2 * KM, 9 * KM2, 2),
        (10, 3, 6, 2 * KM + DIAGONAL, 2 * KM2, 1),
        (10, 4, 9, 3 * KM + DIAGONAL, KM2, 0),
        (11, 0, 11, 0, KM2, 0),
    )


def test_catchment_ends_at_next_upstream_outfall(spark, network):
    catchments = hydrography.catchments(
        *network.trace(create_monitors(spark, A=6, B=6, C=7))
    )
    assert_rows(
        catchments.drop("provider"),
        (6, 2, 2 * KM2, 2 * KM2, 7, DIAGONAL + KM),
        (7, 1, 8 * KM2, 10 * KM2, None, None),
    )


def test_trace_downstream_accumulates_steps_and_distance(spark, network):
    sources = create_monitors(spark, A=0, B=11).selectExpr("*", "true AS is_current")
    assert_rows(
        impact.trace_downstream(*network.trace(sources)).drop("provider", "is_current"),
        ("A", 0, 0, 0),
        ("A", 4, 1, DIAGONAL),
        ("A", 7, 2, DIAGONAL + KM),
        ("A", 10, 3, DIAGONAL + 2 * KM),
        ("B", 11, 0, 0),
    )


def test_hotspots_are_nodes_where_source_count_increases(spark, network):
    result = impact.hotspots(*network.trace(create_monitors(spark, A=9, B=9, C=6, D=7)))
    assert_rows(
        result.select("hotspot_rank", "node_id", "per_km2"), (1, 6, 1.5), (2, 7, 0.4)
    )


def test_impact_changes_detects_replaced_source(spark, network):
    older = create_monitors(spark, A=0, C=7, D=11).selectExpr("*", "false AS is_newer")
    newer = create_monitors(spark, B=2, C=7, D=11).selectExpr("*", "true AS is_newer")
    assert_rows(
        impact.impact_changes(*network.trace(older.union(newer))).drop("provider"),
        (0, 1, 0, 0, 1, "cleared"),
        (2, 0, 1, 1, 0, "new"),
        (4, 1, 1, 1, 1, "changed"),
        (7, 2, 2, 1, 1, "changed"),
        (10, 2, 2, 1, 1, "changed"),
    )


def test_basin_summary_counts_shared_river_length_once(spark, network):
    monitors = create_monitors(spark, A=1, B=9, C=11).selectExpr(
        "*",
        "monitor_id = 'C' AS is_offline",
        "monitor_id = 'A' AS is_current",
        "monitor_id < 'C' AS is_recent",
    )
    assert_rows(
        impact.basin_summary(*network.trace(monitors)).drop("provider"),
        (10, 11 * KM2, 2, 0, 1, 2, 3 * KM, 4 * KM + DIAGONAL),
        (11, KM2, 1, 1, 0, 0, 0, 0),
    )


def test_nearest_source_breaks_ties_by_name(spark, network):
    nearest = impact.nearest_source(
        *network.trace(create_monitors(spark, A=9, C=1, B=5))
    )
    assert_rows(nearest.where("node_id = 7"), ("a", 7, "B", 2 * KM, 2 * KM + DIAGONAL))


def test_shared_river_length_is_split_among_sources(spark, network):
    assert_rows(
        impact.length_per_source(
            network.place(create_monitors(spark, A=1, B=1, C=0))
        ).drop("provider"),
        ("A", 3 * KM, 0, KM / 2 + 2 * KM / 3),
        ("B", 3 * KM, 0, KM / 2 + 2 * KM / 3),
        ("C", DIAGONAL + 2 * KM, DIAGONAL, DIAGONAL + 2 * KM / 3),
    )


def test_impact_at_affected_unaffected_and_off_grid_sites(spark, network):
    sources = create_monitors(spark, A=0, B=1).selectExpr(
        "*", "monitor_id = 'A' AS is_current"
    )
    sites = select_sites(
        create_layer(spark, "Point", get_cell_centre(7), get_cell_centre(11), [1, 1])
    )
    result = overlay.impact_at_sites(sites, network.place(sources), network)
    assert_rows(
        result.drop("collection_id", "provider"),
        (0, 7, 1, 2, 2 * KM),
        (1, 11, 0, 0, None),
        (2, None, None, None, None),
    )


def test_area_includes_boundaries_and_excludes_hole_interiors(spark, network):
    (x, y), outer_ring = get_cell_centre(4), [
        get_cell_centre(node_id) for node_id in (0, 2, 8, 6, 0)
    ]
    enclosing_hole = [[x - 9, y - 9], [x + 9, y - 9], [x, y + 9], [x - 9, y - 9]]
    touching_hole = [[x, y], [x + 9, y], [x, y + 9], [x, y]]
    polygons = select_areas(
        create_layer(
            spark,
            "Polygon",
            [outer_ring, enclosing_hole],
            [outer_ring[::-1], touching_hole],
            [],
        )
    )
    assert_rows(
        overlay.impact_by_area(
            polygons, *network.trace(create_monitors(spark, A=9, B=10))
        ),
        (1, 0, 2, DIAGONAL + KM, 1),
        (1, 1, 3, DIAGONAL + 2 * KM, 1),
        (1, 2, 0, 0, 0),
    )


def test_source_is_counted_once_when_river_reenters_tile(spark, network):
    tiles = overlay.impact_by_tile(
        *network.trace(create_monitors(spark, A=9, B=1)), sizes_m=[2000]
    )
    assert_rows(
        tiles,
        (2000, 250, 98, 4, 2 * KM + DIAGONAL, 2, 2),
        (2000, 250, 99, 2, 2 * KM, 2, 2),
    )


def test_point_on_cell_edge_snaps_east_or_south_without_wrapping(spark):
    rasters = make_valley_rasters(spark)
    result = placement.snap_to_network(
        create_points(
            spark,
            corner=(WEST + KM, NORTH - KM),
            east=(WEST + 3 * KM, NORTH - 1),
            hole=get_cell_centre(11),
            unknown=(float("nan"), NORTH),
        ),
        rasters.flow_cells.where("NOT (r = 3 AND c = 2)"),
        rasters.grid_meta,
    )
    assert_rows(
        result.drop("provider"),
        ("corner", "placed", 4, hypot(500, 500)),
        ("east", "off_grid", None, None),
        ("hole", "no_cell", None, None),
        ("unknown", "no_position", None, None),
    )


def test_snap_to_channels_includes_max_distance_and_breaks_ties_by_lowest_id(
    spark, network
):
    x, y = get_cell_centre(4)
    outfalls = create_points(
        spark, between=(x, y - 500), beyond=(x + 500.01, y), unknown=(None, y)
    )
    result = placement.snap_to_channels(
        outfalls, network.nodes.where("n_cells > 2"), max_m=500
    )
    assert_rows(
        result.drop("provider"),
        ("between", 4, 500, 9 * KM2),
        ("beyond", None, None, None),
        ("unknown", None, None, None),
    )


def test_overlapping_discharges_sum_for_load_but_count_once_for_exposure(
    spark, network
):
    snapped, _ = network.trace(create_monitors(spark, A=4, B=7, C=11))
    discharges = spans(
        spark,
        *(("A", 22 * HOUR, DAY), ("A", 30 * HOUR, 31 * HOUR)),
        *(("B", DAY, 25 * HOUR), ("B", 30 * HOUR, 31 * HOUR), ("C", HOUR, HOUR)),
    )
    assert_rows(
        exposure.daily_impact(discharges, snapped).drop("provider"),
        (date(1970, 1, 1), 1, 3, 2, 1),
        (date(1970, 1, 2), 2, 3, 2, 2),
    )
    assert_rows(
        exposure.upstream_hours(discharges, snapped, network).drop("provider"),
        *(
            (4, 1, 2, 3, 3 / 9),
            (7, 2, 4, 5, 5 / 10),
            (10, 2, 4, 5, 5 / 11),
            (11, 1, 1, 0, 0),
        ),
    )
    assert_rows(
        exposure.exposure_hours(discharges, snapped, network).drop("provider"),
        *((4, 2, 3, 2), (7, 2, 4, 3), (10, 2, 4, 3)),
    )


def test_isolated_discharge_requires_min_duration_and_gap_over_one_day(spark, network):
    timeline = spans(
        spark,
        *(
            ("A", 0, HOUR),
            ("B", DAY, DAY),
            ("A", 2 * DAY + 1, 2 * DAY + 1 + 30 * MINUTE),
        ),
        *(("B", 9 * DAY, 9 * DAY + 30 * MINUTE - 1), ("C", 5 * DAY, 6 * DAY)),
    )
    snapped = network.place(create_monitors(spark, A=0, B=9, C=11))
    result = exposure.isolated_discharges(timeline, snapped, min_monitors=2)
    assert_rows(result.drop("provider", "start_ts"), ("A", 2, 30, 10, 2))
