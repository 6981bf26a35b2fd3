"""Build the node table used for all tracing from flow-direction rasters.

In addition to the flow graph, the table decomposes each basin into *stems* (heavy-path
decomposition). A stem starts at an outlet, or at the mouth where it joins a larger river, and
follows the inflow with the largest drainage area upstream. The drainage area at least doubles at
each mouth, so any flow path crosses at most log2(cells) stems (Sleator and Tarjan 1983). Each node
lists them in ``route``, so tracing downstream is an ``explode`` and a join, with no iteration.

The build makes three passes over packed tiles. Only the *crossings*, the cells that drain across a
tile boundary, are exchanged between passes. Tiles are unpacked to one row per cell in the last
pass, and those rows are never shuffled.

Node columns:

``node_id``, ``next_id``, ``outlet_reason``, ``n_inflows``
    The flow graph. ``next_id`` is null at an outlet, and ``outlet_reason`` gives the cause.
``x``, ``y``, ``area_m2``, ``step_m``
    The cell's centre, its area, and the distance to the next centre (0 at an outlet).
``n_cells``, ``upstream_m2``
    The upstream cell count and drainage area, including the cell itself.
``outlet_id``, ``hops``, ``distance_m``
    The cell's outlet and the distance to it.
``stem``, ``route``
    The ``node_id`` of the stem's lowest cell, and for each stem on the downstream path: ``stem``,
    ``mouth_hops`` (the ``hops`` of that lowest cell) and ``below_m`` (the distance remaining after
    leaving the stem).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, PandasCogroupedOps

from tailwater.functions.columns import aliased_exprs
from tailwater.operators.network import borders, tiles
from tailwater.operators.placement import with_grid_cell
from tailwater.session import BLOCK_BITS, TILE_BITS, materialize
from tailwater.sources.tables import join_provider

ROUTE_TYPE = "array<struct<stem: bigint, mouth_hops: int, below_m: double>>"
LISTED_SCHEMA = (
    "provider string, cell long, direction long, n_inflows long, n_cells long, outlet_id long, "
    f"hops long, distance_m double, route {ROUTE_TYPE}"
)
ROW = "shiftright(cell, 32)"
COLUMN = f"(cell & {(1 << 32) - 1})"
NODE_ID = f"{ROW} * n_cols + {COLUMN}"
UPSTREAM_M2 = "n_cells * cell_m * cell_m"


def build_network(
    flow_cells: DataFrame,
    grid_meta: DataFrame,
    below: DataFrame | None = None,
    min_cells: int = 1,
) -> DataFrame:
    """The node table of the rasters. Computing it fails if flow runs in a circle.

    A one-off job seldom needs every cell. ``below`` (provider, x, y) keeps only the cells on or
    downstream of those points, and ``min_cells`` only those that drain so many cells. The values
    of the cells that are kept still describe the whole network.
    """
    seeds = (
        None
        if below is None
        else with_grid_cell(below, grid_meta).where("node_id IS NOT NULL")
    )
    cell_filter = tiles.CellFilter(min_cells, min_seeds=int(below is not None))
    tiled = _TiledRasters.pack(flow_cells, grid_meta, seeds)
    tile_paths = tiled.meeting(tiled.crossings(), "next").applyInArrow(
        tiles.cross_tile, tiles.CROSSING_SCHEMA
    )
    resolved_paths = borders.resolve_crossing_paths(tile_paths, tiled.block_bits)
    raw_nodes = tiled.meeting(resolved_paths, "next", "cell").applyInArrow(
        lambda packed, crossings: tiles.list_nodes(packed, crossings, cell_filter),
        LISTED_SCHEMA,
    )
    return _to_nodes(raw_nodes, grid_meta)


def upstream_area(flow_cells: DataFrame, grid_meta: DataFrame) -> DataFrame:
    """Compute each cell's upstream cell count and area without building the full node table."""
    tiled = _TiledRasters.pack(flow_cells, grid_meta)
    counts = tiled.meeting(tiled.crossings(), "next").applyInArrow(
        tiles.count_cells, "provider string, cell long, n_cells long"
    )
    return join_provider(counts, grid_meta).select(
        "provider",
        *aliased_exprs(node_id=NODE_ID, n_cells="n_cells", upstream_m2=UPSTREAM_M2),
    )


@dataclass(frozen=True)
class _TiledRasters:
    packed: DataFrame
    tile_bits: int
    block_bits: int

    @classmethod
    def pack(
        cls, flow_cells: DataFrame, grid_meta: DataFrame, seeds: DataFrame | None = None
    ) -> _TiledRasters:
        tile_bits = TILE_BITS.get(flow_cells.sparkSession)
        block_bits = max(tile_bits, BLOCK_BITS.get(flow_cells.sparkSession))
        packed = join_provider(
            tiles.pack_tiles(flow_cells, tile_bits, seeds), grid_meta
        )
        return cls(materialize(packed), tile_bits, block_bits)

    def crossings(self) -> DataFrame:
        """Return the cells that drain across a tile boundary, with their total upstream loads."""
        tile_bits = self.tile_bits
        boundary_cells = self.packed.mapInArrow(
            lambda batches: tiles.find_boundary_cells(batches, tile_bits),
            tiles.BOUNDARY_SCHEMA,
        )
        return borders.accumulate_boundary_loads(boundary_cells, self.block_bits).where(
            f"{tiles.square_key('next', tile_bits)} != {tiles.square_key('cell', tile_bits)}"
        )

    def meeting(self, crossings: DataFrame, *endpoint_cols: str) -> PandasCogroupedOps:
        """Cogroup each tile with the crossings that have one of ``endpoint_cols`` in that tile."""
        tile_keys = ", ".join(
            tiles.square_key(name, self.tile_bits) for name in endpoint_cols
        )
        keyed_crossings = crossings.selectExpr(
            "*", f"explode(array({tile_keys})) AS tile"
        )
        return self.packed.groupBy("tile", "provider").cogroup(
            keyed_crossings.groupBy("tile", "provider")
        )


def _to_nodes(raw_nodes: DataFrame, grid_meta: DataFrame) -> DataFrame:
    steps = tiles.D8_STEPS.items()
    id_offset_cases = " ".join(
        f"WHEN {code} THEN {r}L * n_cols + {c}" for code, (r, c) in steps
    )
    diagonal_codes = tuple(code for code, (r, c) in steps if r and c)
    return join_provider(raw_nodes, grid_meta).selectExpr(
        "provider",
        f"{NODE_ID} AS node_id",
        f"IF(hops > 0, {NODE_ID} + CASE direction {id_offset_cases} END, NULL) AS next_id",
        f"""IF(hops > 0, NULL, CASE direction WHEN {tiles.SINK} THEN 'sink'
            WHEN {tiles.BAD_CODE} THEN 'bad_code' ELSE 'no_target' END) AS outlet_reason""",
        "int(n_inflows) AS n_inflows",
        f"x0 + ({COLUMN} + 0.5D) * cell_m AS x",
        f"y0 - ({ROW} + 0.5D) * cell_m AS y",
        "bigint(cell_m) * cell_m AS area_m2",
        f"IF(hops = 0, 0, cell_m * IF(direction IN {diagonal_codes}, sqrt(2), 1)) AS step_m",
        "n_cells",
        f"{UPSTREAM_M2} AS upstream_m2",
        "outlet_id",
        "int(hops) AS hops",
        "distance_m",
        "route[0].stem AS stem",
        "route",
    )
