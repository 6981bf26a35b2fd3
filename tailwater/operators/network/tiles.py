"""Flow routing within a single raster tile.

A tile is a square block of cells, so its size is bounded regardless of basin or provider size.
During the network build, each cell is identified by the key ``r << 32 | c``. This key sorts like
``node_id``, needs no grid metadata, and cannot wrap into another row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.operators.network.forest import NO_PARENT, Forest, Paths, find

# D8 direction codes mapped to (row, column) offsets: E, SE, S, SW, W, NW, N, NE.
D8_STEPS = {
    1: (0, 1),
    2: (1, 1),
    4: (1, 0),
    8: (1, -1),
    16: (0, -1),
    32: (-1, -1),
    64: (-1, 0),
    128: (-1, 1),
}
SINK, BAD_CODE = 0, 255

# A packed cell is one int: 11 bits each for its row and column in the tile, then 8 for its code.
MAX_TILE_BITS = 11
CODE_BITS = 8

KEY_STEP = np.zeros(1 << CODE_BITS, np.int64)
KEY_STEP[list(D8_STEPS)] = [
    (row_step << 32) + col_step for row_step, col_step in D8_STEPS.values()
]

BOUNDARY_SCHEMA = "provider string, cell long, next long, n_cells long, n_seeds long"
CROSSING_SCHEMA = f"{BOUNDARY_SCHEMA}, {Paths.SCHEMA}"


@dataclass(frozen=True)
class CellFilter:
    """Minimum numbers of cells and seeds that must drain through a cell for it to be kept.

    A seed is a cell whose downstream path a job needs, usually because it contains a monitor.
    """

    min_cells: int = 1
    min_seeds: int = 0


def square_mask(bits: int) -> int:
    """Return the bitmask that maps a cell key to the corner key of its square of side 2**bits."""
    low_mask = (1 << bits) - 1
    return ~(low_mask << 32 | low_mask)


def square_key(cell: str, bits: int) -> str:
    return f"({cell} & {square_mask(bits)})"


def pack_tiles(
    flow_cells: DataFrame, bits: int, seeds: DataFrame | None = None
) -> DataFrame:
    """Pack cells and seeds (provider, r, c) into int arrays ``cells`` and ``seeds``, one row per tile.

    Packing starts map-side, so shuffling the raster moves only four bytes per cell.
    """
    if not 0 < bits <= MAX_TILE_BITS:
        raise ValueError(f"tile bits must be from 1 to {MAX_TILE_BITS}, not {bits}")
    low_mask = (1 << bits) - 1
    tile_expr = f"{square_key('(shiftleft(bigint(r), 32) + c)', bits)} AS tile"
    position_expr = (
        f"int(shiftleft(r & {low_mask}, {MAX_TILE_BITS}) + (c & {low_mask}))"
    )
    code_expr = f"IF(direction IN {(SINK, *D8_STEPS)}, direction, {BAD_CODE})"
    encoded = flow_cells.selectExpr(
        "provider",
        tile_expr,
        f"shiftleft({position_expr}, {CODE_BITS}) + {code_expr} AS cell",
        "int(NULL) AS seed",
    )
    if seeds is not None:
        encoded = encoded.union(
            seeds.selectExpr("provider", tile_expr, "int(NULL)", position_expr)
        )
    packed = encoded.groupBy("tile", "provider").agg(
        *aliased_exprs(cells="collect_list(cell)", seeds="collect_set(seed)")
    )
    return packed.where("size(cells) > 0")


class Tile:
    """An unpacked tile: its own cells in key order, then the external cells that flow into it.

    ``cell`` holds each cell's key and ``target`` the key of its downstream neighbour. ``n_cells``
    and ``n_seeds`` are flow accumulation weights: a local cell contributes only itself, while an
    external cell contributes its upstream totals.
    """

    def __init__(
        self, packed: pa.Table | pa.RecordBatch, crossings: pa.Table | None = None
    ):
        self.provider = packed["provider"][0]
        self.corner = packed["tile"][0].as_py()
        packed_cells = np.sort(packed["cells"][0].values.to_numpy()).astype(np.int64)
        position = packed_cells >> CODE_BITS
        self.direction = packed_cells & ((1 << CODE_BITS) - 1)
        self.row = position >> MAX_TILE_BITS
        self.column = position & ((1 << MAX_TILE_BITS) - 1)
        self.cell = self.own = self.corner + (self.row << 32) + self.column
        key_offset = KEY_STEP[self.direction]
        self.target = np.where(key_offset, self.own + key_offset, NO_PARENT)
        self.n_cells = np.ones(len(packed_cells), np.int64)
        self.n_seeds = np.isin(position, packed["seeds"][0].values.to_numpy())
        if crossings is not None:
            self.inflows = crossings.filter(
                find(self.own, crossings["next"].to_numpy()) != NO_PARENT
            )
            self.cell = np.append(self.own, self.inflows["cell"].to_numpy())
            self.target = np.append(self.target, self.inflows["next"].to_numpy())
            self.n_cells = np.append(self.n_cells, self.inflows["n_cells"].to_numpy())
            self.n_seeds = np.append(self.n_seeds, self.inflows["n_seeds"].to_numpy())
        self.forest = Forest(find(self.own, self.target))

    def choose(self, cell_filter: CellFilter) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of cells that pass the filter, and every cell's flow accumulation.

        All cells downstream of a selected cell are also selected.
        """
        accumulation = self.forest.upstream_sums(self.n_cells)
        is_selected = accumulation >= cell_filter.min_cells
        if cell_filter.min_seeds:
            is_selected &= (
                self.forest.upstream_sums(self.n_seeds) >= cell_filter.min_seeds
            )
        return np.flatnonzero(is_selected), accumulation

    def first_steps(self, accumulation: np.ndarray) -> Paths:
        """Return each cell's step within the tile, marked as a mouth unless it is the main inflow.

        The main inflow has the highest flow accumulation. Ties are broken by the lowest cell key.
        """
        parent = self.forest.parent
        has_parent = parent != NO_PARENT
        # Each array has an extra trailing slot, indexed by cells whose parent is NO_PARENT.
        max_inflow = np.zeros(len(parent) + 1, np.int64)
        main_inflow_key = np.full(len(parent) + 1, np.iinfo(np.int64).max)
        np.maximum.at(max_inflow, parent, accumulation)
        is_largest = accumulation == max_inflow[parent]
        np.minimum.at(main_inflow_key, parent[is_largest], self.cell[is_largest])
        is_mouth = has_parent & (self.cell != main_inflow_key[parent])
        return Paths.of_steps(
            self.cell, has_parent, has_parent & self.is_diagonal(), is_mouth
        )

    def is_diagonal(self) -> np.ndarray:
        return ~np.isin(np.abs(self.target - self.cell), (1, 1 << 32))


def find_boundary_cells(
    batches: Iterator[pa.RecordBatch], bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's boundary cells whose flow eventually leaves the tile.

    An exit cell points into the adjacent tile and holds the counts of local cells and seeds that
    drain through it. Every other boundary cell points to its exit and has zero counts.
    """
    edge_indices = (0, (1 << bits) - 1)
    for tile in (
        Tile(batch.slice(row, 1)) for batch in batches for row in range(batch.num_rows)
    ):
        root = tile.forest.roots()
        is_exit = (tile.target >= 0) & (tile.target & square_mask(bits) != tile.corner)
        on_boundary = np.isin(tile.row, edge_indices) | np.isin(
            tile.column, edge_indices
        )
        boundary = np.flatnonzero(on_boundary & is_exit[root])
        yield pa.record_batch(
            {
                "provider": pa.repeat(tile.provider, len(boundary)),
                "cell": tile.cell[boundary],
                "next": np.where(is_exit, tile.target, tile.cell[root])[boundary],
                "n_cells": np.bincount(root, minlength=len(root))[boundary],
                "n_seeds": np.bincount(root[tile.n_seeds], minlength=len(root))[
                    boundary
                ],
            }
        )


def cross_tile(packed: pa.Table, crossings: pa.Table) -> pa.Table:
    """Return each inbound crossing with its path through the tile."""
    if not packed.num_rows or not crossings.num_rows:
        return pa.table({})
    tile = Tile(packed, crossings)
    is_external = np.arange(len(tile.cell)) >= len(tile.own)
    reachable = np.flatnonzero(tile.forest.upstream_sums(is_external))
    steps = tile.first_steps(tile.forest.upstream_sums(tile.n_cells))
    paths = (
        steps.take(reachable)
        .chained(tile.forest.within(reachable))
        .take(np.flatnonzero(is_external[reachable]))
    )
    passthrough_columns = ("provider", "cell", "next", "n_cells", "n_seeds")
    return pa.table(
        {name: tile.inflows[name] for name in passthrough_columns} | paths.columns()
    )


def count_cells(packed: pa.Table, crossings: pa.Table) -> pa.Table:
    """Compute the flow accumulation of each cell in a tile, including inflows from other tiles."""
    if not packed.num_rows:
        return pa.table({})
    tile = Tile(packed, crossings)
    accumulation = tile.forest.upstream_sums(tile.n_cells)[: len(tile.own)]
    provider = pa.repeat(tile.provider, len(accumulation))
    return pa.table({"provider": provider, "cell": tile.own, "n_cells": accumulation})


def list_nodes(
    packed: pa.Table, crossings: pa.Table, cell_filter: CellFilter
) -> pa.Table:
    """Build node rows for the cells in a tile that pass ``cell_filter``.

    ``crossings`` must contain the complete paths of the tile's inbound and outbound crossings.
    """
    tile = Tile(packed, crossings)
    selected, accumulation = tile.choose(cell_filter)
    selected = selected[selected < len(tile.own)]
    # Exit cells use the crossing's complete path instead of a first step.
    exits = find(tile.own, crossings["cell"].to_numpy())
    path_indices = np.arange(len(tile.cell))
    path_indices[exits[exits != NO_PARENT]] = len(tile.cell) + np.flatnonzero(
        exits != NO_PARENT
    )
    steps = tile.first_steps(accumulation).followed_by(Paths.of_table(crossings))
    paths = steps.take(path_indices[selected]).chained(tile.forest.within(selected))

    cell_m, n_cols = (packed[name][0].as_py() for name in ("cell_m", "n_cols"))

    def to_node_id(cell: np.ndarray) -> np.ndarray:
        return (cell >> 32) * n_cols + (cell & 0xFFFFFFFF)

    def to_metres(hops: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        # Derive lengths from integer step counts so that equal paths have exactly equal lengths.
        return cell_m * (hops - diagonals + diagonals * math.sqrt(2))

    # A route lists the path's mouths followed by the main stem, which ends at the outlet itself.
    stem, hops, diagonals = (
        np.insert(
            paths.mouths.values.field(name).to_numpy(),
            paths.mouths.offsets[1:],
            outlet_value,
        )
        for name, outlet_value in (
            ("cell", paths.anchor),
            ("hops", -1),
            ("diagonals", 0),
        )
    )
    leg_fields = [
        to_node_id(stem),
        (hops + 1).astype(np.int32),
        to_metres(hops.clip(0), diagonals),
    ]
    offsets = paths.mouths.offsets.to_numpy() + np.arange(
        len(selected) + 1, dtype=np.int32
    )
    parent = tile.forest.parent
    return pa.table(
        {
            "provider": pa.repeat(tile.provider, len(selected)),
            "cell": tile.cell[selected],
            "direction": tile.direction[selected],
            "n_inflows": np.bincount(
                parent[parent != NO_PARENT], minlength=len(parent)
            )[selected],
            "n_cells": accumulation[selected],
            "outlet_id": to_node_id(paths.anchor),
            "hops": paths.hops,
            "distance_m": to_metres(paths.hops, paths.diagonals),
            "route": pa.ListArray.from_arrays(
                offsets,
                pa.StructArray.from_arrays(
                    leg_fields, ["stem", "mouth_hops", "below_m"]
                ),
            ),
        }
    )
