from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailwater.operators.network import upstream_area
from tailwater.operators.network.forest import NO_PARENT, Forest
from tailwater.operators.network.tiles import D8_STEPS
from tailwater.session import BLOCK_BITS, BROADCAST_BYTES, TILE_BITS
from tailwater.sources.tables import create_local_df
from tests.awkward_tables import random_raster
from tests.building import NORTH, WEST, rasters, rows_of, make_valley_rasters

GRID_SIZE = 26
POINTS_SCHEMA = "provider string, x double, y double"


def trace_downstream_path(cells: dict, cell: tuple[int, int]) -> list[tuple[int, int]]:
    path = [cell]
    while cells[cell] in D8_STEPS:
        row_offset, col_offset = D8_STEPS[cells[cell]]
        if (cell := (cell[0] + row_offset, cell[1] + col_offset)) not in cells:
            break
        path.append(cell)
    return path


def compute_expected_nodes(cells: dict) -> list[tuple]:
    """Return (node_id, next_id, n_cells, outlet_id, hops, distance_m, route stems) per cell."""
    cell_paths = {
        r * GRID_SIZE + c: trace_downstream_path(cells, (r, c)) for r, c in cells
    }
    node_paths = {
        node: [r * GRID_SIZE + c for r, c in path] for node, path in cell_paths.items()
    }
    upstream_counts = Counter(node for path in node_paths.values() for node in path)
    main_inflow = {}
    for node in sorted(node_paths, key=lambda node: (upstream_counts[node], -node)):
        if len(node_paths[node]) > 1:
            main_inflow[node_paths[node][1]] = node
    return [
        (
            node,
            path[1] if len(path) > 1 else None,
            upstream_counts[node],
            path[-1],
            len(path) - 1,
            pytest.approx(
                1000 * sum(map(math.dist, cell_paths[node], cell_paths[node][1:]))
            ),
            [src for src, dst in zip(path, path[1:]) if main_inflow[dst] != src]
            + path[-1:],
        )
        for node, path in sorted(node_paths.items())
    ]


@pytest.mark.parametrize(("tile_bits", "block_bits"), [(8, 13), (1, 13), (2, 3)])
def test_nodes_match_reference_traversal_regardless_of_tiling(
    spark, tune, tile_bits, block_bits
):
    tune(TILE_BITS, tile_bits)
    tune(BLOCK_BITS, block_bits)
    cells = random_raster(Random(tile_bits), GRID_SIZE)
    nodes_df = rasters(spark, cells, GRID_SIZE).whole().nodes.where("provider = 'b'")
    columns = (
        "node_id",
        "next_id",
        "n_cells",
        "outlet_id",
        "hops",
        "distance_m",
        "route.stem",
    )
    assert rows_of(nodes_df, *columns) == compute_expected_nodes(cells)


def test_upstream_area_includes_cell_itself(spark):
    flow_rasters = make_valley_rasters(spark)
    areas_df = upstream_area(flow_rasters.flow_cells, flow_rasters.grid_meta).where(
        "provider = 'a'"
    )
    areas_km2 = [area for _, area in rows_of(areas_df, "node_id", "upstream_m2 / 1e6")]
    assert areas_km2 == [1, 1, 1, 1, 9, 1, 2, 10, 1, 1, 11, 1]


def test_outlets_have_reason_codes_and_do_not_wrap_across_rows(spark):
    cells = {(0, 0): 0, (0, 1): 1, (1, 0): 16, (1, 1): 3, (2, 0): None, (2, 1): 4}
    nodes_df = rasters(spark, cells, n_cols=2).of_provider("a").whole().nodes
    reasons = ["sink", "no_target", "no_target", "bad_code", "bad_code", "no_target"]
    assert rows_of(nodes_df, "node_id", "next_id", "outlet_reason") == [
        (node_id, None, reason) for node_id, reason in enumerate(reasons)
    ]


@pytest.mark.parametrize(
    "column", [0, 1, 3], ids=["in a tile", "across tiles", "across blocks"]
)
def test_network_build_fails_on_cycle(spark, tune, column):
    tune(TILE_BITS, 1)
    tune(BLOCK_BITS, 2)
    cells = {(0, c): 1 if c <= column else 16 for c in range(12)}
    with pytest.raises(Exception, match="flow runs in a circle"):
        rasters(spark, cells, n_cols=12).whole().nodes.collect()


def test_stored_network_trace_matches_raster_trace(spark, tune, tmp_path):
    tune(TILE_BITS, 3)
    tune(BROADCAST_BYTES, 0)
    flow_rasters = rasters(spark, random_raster(Random(5), GRID_SIZE), GRID_SIZE)
    points = [("a", WEST + 3100 * n, NORTH - 2300 * n) for n in range(12)]
    points = create_local_df(spark, points, POINTS_SCHEMA)
    located_df, network = flow_rasters.trace(points)
    stored_located_df, stored_network = flow_rasters.store(
        str(tmp_path / "network")
    ).trace(points)
    assert rows_of(stored_located_df) == rows_of(located_df) != []
    assert rows_of(stored_network.nodes, *network.nodes.columns) == rows_of(
        network.nodes
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 6), min_size=1, max_size=60))
def test_pointer_doubling_matches_naive_traversal(parent_offsets):
    parents = np.maximum(np.arange(len(parent_offsets)) - parent_offsets, NO_PARENT)
    paths = []
    for node, parent in enumerate(parents):
        paths.append([node] + (paths[parent] if parent != NO_PARENT else []))
    forest = Forest(parents)
    weights = np.array(parent_offsets)
    assert forest.roots().tolist() == [path[-1] for path in paths]
    assert forest.downstream_sums(weights).tolist() == [
        weights[path].sum() for path in paths
    ]
    assert forest.upstream_sums(weights).tolist() == [
        sum(weights[path[0]] for path in paths if node in path)
        for node in range(len(paths))
    ]
