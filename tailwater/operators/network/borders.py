"""Cross-tile flow accumulation and path resolution.

Tile boundary cells form their own forest, far smaller than the raster (Barnes 2017,
"Parallel non-divergent flow accumulation for trillion cell digital elevation models"). It is
solved per block. Cross-block flow is then resolved by pointer doubling with Spark joins
(Wyllie 1979), in log2(crossings) iterations, so no task ever holds more than one block.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tailwater.functions.columns import aliased_exprs
from tailwater.operators.network.forest import CYCLE_ERROR_MESSAGE, Forest, Paths, find
from tailwater.operators.network.tiles import (
    CROSSING_SCHEMA,
    BOUNDARY_SCHEMA,
    square_key,
)
from tailwater.session import materialize_and_count, materialize_iteration

CELL_KEY = ["provider", "cell"]
PATH_COLUMNS = ["anchor", "hops", "diagonals", "mouths"]
LOAD_COLUMNS = ["n_cells", "n_seeds"]
LOAD_SUMS = {load: f"sum({load})" for load in LOAD_COLUMNS}


def accumulate_boundary_loads(rims: DataFrame, block_bits: int) -> DataFrame:
    """Replace each boundary cell's tile-local loads with its total upstream loads."""
    block_loads, n_cross_block = materialize_and_count(
        _accumulate_blocks(rims, block_bits), _leaves_block("next", block_bits)
    )
    if not n_cross_block:
        return block_loads.drop("beyond")
    combined_loads = (
        rims.unionByName(
            _loads_entering_blocks(block_loads, block_bits), allowMissingColumns=True
        )
        .groupBy(*CELL_KEY)
        .agg(*aliased_exprs(next="max(next)", **LOAD_SUMS))
    )
    return _accumulate_blocks(combined_loads, block_bits).drop("beyond")


def resolve_crossing_paths(crossings: DataFrame, block_bits: int) -> DataFrame:
    """Extend each crossing's single-tile path downstream to its outlet."""
    paths = _group_by_block(crossings, block_bits).applyInArrow(
        _resolve_block_paths, CROSSING_SCHEMA
    )
    paths, n_cross_block = materialize_and_count(
        paths.selectExpr("*", f"{_leaves_block('anchor', block_bits)} AS extended"),
        "extended",
    )
    if not n_cross_block:
        return paths.drop("extended")
    entry_cells = (
        paths.where("extended").selectExpr("provider", "anchor AS cell").distinct()
    )
    entry_paths, n_active = materialize_iteration(
        paths.join(entry_cells, CELL_KEY, "left_semi"), "extended"
    )
    while n_active:
        extended_paths = _extend_paths(entry_paths.where("extended"), entry_paths)
        entry_paths, n_active = materialize_iteration(
            extended_paths.unionByName(entry_paths.where("NOT extended")), "extended"
        )
    return _extend_paths(paths, entry_paths).drop("extended")


def _extend_paths(paths: DataFrame, downstream_paths: DataFrame) -> DataFrame:
    """Append the downstream path starting at each path's anchor, flagging matches as ``extended``."""
    tails = downstream_paths.selectExpr(
        "provider", "cell AS anchor", f"struct({', '.join(PATH_COLUMNS)}) AS tail"
    )
    return paths.join(tails, ["provider", "anchor"], "left").select(
        *(name for name in paths.columns if name not in (*PATH_COLUMNS, "extended")),
        *aliased_exprs(
            anchor="coalesce(tail.anchor, anchor)",
            hops="hops + coalesce(tail.hops, 0)",
            diagonals="diagonals + coalesce(tail.diagonals, 0)",
            mouths="""IF(tail IS NULL, mouths, concat(
                transform(mouths, m -> named_struct('cell', m.cell, 'hops', m.hops + tail.hops,
                                                    'diagonals', m.diagonals + tail.diagonals)),
                tail.mouths))""",
            extended="tail IS NOT NULL",
        ),
    )


def _leaves_block(target_col: str, block_bits: int) -> str:
    return f"{square_key(target_col, block_bits)} != {square_key('cell', block_bits)}"


def _group_by_block(df: DataFrame, block_bits: int) -> GroupedData:
    block_expr = f"{square_key('cell', block_bits)} AS block"
    return df.selectExpr("*", block_expr).groupBy("provider", "block")


def _accumulate_blocks(rims: DataFrame, block_bits: int) -> DataFrame:
    return _group_by_block(rims, block_bits).applyInArrow(
        _accumulate_block, f"{BOUNDARY_SCHEMA}, beyond long"
    )


def _loads_entering_blocks(rims: DataFrame, block_bits: int) -> DataFrame:
    """Return the total inflow from other blocks for each block entry cell."""
    direct_inflows = (
        rims.where(_leaves_block("next", block_bits))
        .groupBy("provider", *aliased_exprs(cell="next"))
        .agg(*aliased_exprs(**LOAD_SUMS))
    )
    entry_loads, n_active = materialize_iteration(
        direct_inflows.join(rims.selectExpr(*CELL_KEY, "beyond AS jump"), CELL_KEY)
    )
    for _ in range(n_active.bit_length() + 2):
        if not n_active:
            return entry_loads.drop("jump")
        successors = entry_loads.selectExpr(
            "provider", "cell AS jump", "jump AS further"
        )
        active_entries = entry_loads.where("jump IS NOT NULL").join(
            successors, ["provider", "jump"]
        )
        propagated_loads = active_entries.selectExpr(
            "provider", "jump AS cell", *LOAD_COLUMNS
        )
        doubled_pointers = active_entries.selectExpr(*CELL_KEY, "further AS jump")
        entry_loads, n_active = materialize_iteration(
            entry_loads.drop("jump")
            .unionByName(propagated_loads)
            .unionByName(doubled_pointers, allowMissingColumns=True)
            .groupBy(*CELL_KEY)
            .agg(*aliased_exprs(jump="max(jump)", **LOAD_SUMS)),
            "jump IS NOT NULL",
        )
    raise ValueError(CYCLE_ERROR_MESSAGE)


def _accumulate_block(rims: pa.Table) -> pa.Table:
    """Accumulate loads within a block. ``beyond`` is the first downstream cell not in ``rims``."""
    rims = rims.sort_by("cell")
    next_cells = rims["next"].to_numpy()
    forest = Forest(find(rims["cell"].to_numpy(), next_cells))
    return pa.table(
        {name: rims[name] for name in (*CELL_KEY, "next")}
        | {load: forest.upstream_sums(rims[load].to_numpy()) for load in LOAD_COLUMNS}
        | {"beyond": next_cells[forest.roots()]}
    )


def _resolve_block_paths(crossings: pa.Table) -> pa.Table:
    """Concatenate consecutive paths that start within a block."""
    crossings = crossings.sort_by("cell")
    paths = Paths.of_table(crossings)
    chained = paths.chained(Forest(find(crossings["cell"].to_numpy(), paths.anchor)))
    return pa.table(
        {name: crossings[name] for name in (*CELL_KEY, "next", *LOAD_COLUMNS)}
        | chained.columns()
    )
