"""Downstream tracing on the river network's node table.

Tracing operates on ranges rather than individual cells. A *leg* is the part of one source's path
along a single stem. A *stretch* is a run of consecutive cells on a stem with the same upstream
sources. Both are ranges of ``hops`` from ``top`` down to ``bottom``. Their count scales with the
number of sources, not with river length, and they are expanded only for cell-level results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.operators.network.build import ROUTE_TYPE, build_network
from tailwater.operators.placement import with_grid_cell
from tailwater.operators.sequences import CUMULATIVE_FRAME, window_clause
from tailwater.schemas import NODE_KEY, STEM_KEY
from tailwater.session import (
    materialize,
    materialize_lookup,
    materialize_and_check_size,
    get_parallelism,
)

NODE_SCHEMA = (
    "provider string, node_id bigint, next_id bigint, outlet_reason string, n_inflows int, "
    "x double, y double, area_m2 bigint, step_m double, n_cells bigint, upstream_m2 bigint, "
    f"outlet_id bigint, hops int, distance_m double, stem bigint, route {ROUTE_TYPE}"
)
PLACE_COLUMNS = ["outlet_id", "stem", "hops", "distance_m", "route"]
RANGE_COLUMNS = ["top", "bottom", "top_m", "below_m"]

# Bucket size, in hops, for range joins to cells. Bucketing spreads a long stem over many tasks.
HOPS_PER_KEY = 32


@dataclass(frozen=True)
class RiverNetwork:
    """A node table and its grid metadata. Every cell downstream of a node is also in the table."""

    nodes: DataFrame
    grid_meta: DataFrame
    is_small: bool = False

    @classmethod
    def load(cls, path: str, grid_meta: DataFrame) -> RiverNetwork:
        return cls(
            grid_meta.sparkSession.read.schema(NODE_SCHEMA).parquet(path), grid_meta
        )

    def materialized(self) -> RiverNetwork:
        """Return a materialized copy of the network, with a broadcast hint if it is small enough."""
        nodes, is_small = materialize_and_check_size(self.nodes)
        return RiverNetwork(
            F.broadcast(nodes) if is_small else nodes, self.grid_meta, is_small
        )

    def of_provider(self, provider: str) -> RiverNetwork:
        return replace(self, nodes=self.nodes.where(F.col("provider") == provider))

    def place(self, points: DataFrame) -> DataFrame:
        """Add network positions to points (provider, x, y), dropping those that match no node."""
        return self._join_places(self._located(points))

    def count_points(self, points: DataFrame) -> DataFrame:
        """Return all nodes with ``n_points``, the number of points in each node's cell."""
        counts = (
            self._located(points)
            .groupBy(*NODE_KEY)
            .agg(*aliased_exprs(n_points="count(*)"))
        )
        return self.nodes.join(materialize_lookup(counts), NODE_KEY, "left").fillna(
            {"n_points": 0}
        )

    def trace(self, points: DataFrame) -> tuple[DataFrame, RiverNetwork]:
        """Return the placed points and their downstream network. Small networks are not pruned."""
        if self.is_small:
            return materialize(self.place(points)), self
        placed_points = materialize(
            self._join_places(materialize_lookup(self._located(points)))
        )
        stem_tops = (
            explode_legs(placed_points)
            .groupBy(*STEM_KEY)
            .agg(*aliased_exprs(top="max(top)"))
        )
        downstream_nodes = (
            self.nodes.join(materialize_lookup(stem_tops), STEM_KEY)
            .where("hops <= top")
            .drop("top")
        )
        return placed_points, replace(self, nodes=downstream_nodes).materialized()

    def cells(self, ranges: DataFrame) -> DataFrame:
        """Expand each leg or stretch to one row per cell, adding the node columns."""
        bucketed_ranges = ranges.selectExpr(
            "*",
            f"explode(sequence(bottom div {HOPS_PER_KEY}, top div {HOPS_PER_KEY})) AS hop_key",
        )
        nodes = self.nodes.selectExpr("*", f"hops div {HOPS_PER_KEY} AS hop_key")
        range_cells = bucketed_ranges.join(nodes, [*STEM_KEY, "hop_key"]).where(
            "hops BETWEEN bottom AND top"
        )
        return range_cells.drop("hop_key", *RANGE_COLUMNS)

    def cells_of_pieces(self, pieces: DataFrame) -> DataFrame:
        """Like ``cells``, for ranges from ``top`` to the end of a stem's hop bucket (``piece``)."""
        nodes = self.nodes.selectExpr("*", f"hops div {HOPS_PER_KEY} AS piece")
        return (
            pieces.join(nodes, ["piece", *STEM_KEY])
            .where("hops <= top")
            .drop("piece", "top")
        )

    def _located(self, points: DataFrame) -> DataFrame:
        located = with_grid_cell(points, self.grid_meta).where("node_id IS NOT NULL")
        return located.drop("x", "y", "r", "c", "offset_m")

    def _join_places(self, located: DataFrame) -> DataFrame:
        return located.join(self.nodes.select(*NODE_KEY, *PLACE_COLUMNS), NODE_KEY)


@dataclass(frozen=True)
class Rasters:
    """Flow-direction rasters from which a river network is built on demand."""

    flow_cells: DataFrame
    grid_meta: DataFrame

    def of_provider(self, provider: str) -> Rasters:
        return Rasters(
            self.flow_cells.where(F.col("provider") == provider), self.grid_meta
        )

    def whole(self, min_cells: int = 1) -> RiverNetwork:
        """Build the network of cells with a flow accumulation of at least ``min_cells``.

        The result is not materialized, so it is recomputed on each use.
        """
        nodes = build_network(self.flow_cells, self.grid_meta, min_cells=min_cells)
        return RiverNetwork(nodes, self.grid_meta)

    def below(self, points: DataFrame) -> RiverNetwork:
        """Build only the subnetwork at and downstream of the points (provider, x, y)."""
        nodes = build_network(self.flow_cells, self.grid_meta, below=points)
        return RiverNetwork(nodes, self.grid_meta).materialized()

    def trace(self, points: DataFrame) -> tuple[DataFrame, RiverNetwork]:
        """Return the placed points and their downstream network."""
        points = materialize(points)
        network = self.below(points)
        return network.place(points), network

    def store(self, path: str) -> RiverNetwork:
        """Write the full network to a new Parquet directory, partitioned by provider, for reuse."""
        self.whole().nodes.write.partitionBy("provider").parquet(path)
        return RiverNetwork.load(path, self.grid_meta)


# Jobs can trace sources on either type. A stored network avoids the cost of building one.
Rivers = Rasters | RiverNetwork


def explode_legs(placed_points: DataFrame) -> DataFrame:
    """Explode each placed point into one row per stem on its downstream route.

    ``top_m`` and ``below_m`` are the distances to the outlet on entering and after leaving the
    stem. ``via`` is the previous stem, or null on the point's own stem. The point's ``hops`` and
    ``distance_m`` are renamed to ``source_hops`` and ``source_m``.
    """
    passthrough_columns = [
        name
        for name in placed_points.columns
        if name not in ("node_id", *PLACE_COLUMNS)
    ]
    return placed_points.selectExpr(
        "*", "posexplode(route) AS (leg_no, leg)"
    ).selectExpr(
        *passthrough_columns,
        "hops AS source_hops",
        "distance_m AS source_m",
        "get(route, leg_no - 1).stem AS via",
        "leg.stem AS stem",
        "coalesce(get(route, leg_no - 1).mouth_hops - 1, hops) AS top",
        "leg.mouth_hops AS bottom",
        "coalesce(get(route, leg_no - 1).below_m, distance_m) AS top_m",
        "leg.below_m AS below_m",
    )


def split_legs(source_legs: DataFrame) -> DataFrame:
    """Split legs into buckets of ``HOPS_PER_KEY`` hops, indexed by ``piece``.

    ``top_m`` and ``below_m`` are set to null. Each piece is independent of those upstream, so
    multiple tasks can process one stem in parallel.
    """
    piece_expr = (
        f"explode(sequence(bottom div {HOPS_PER_KEY}, top div {HOPS_PER_KEY})) AS piece"
    )
    return source_legs.selectExpr("*", piece_expr).selectExpr(
        f"* EXCEPT ({', '.join(RANGE_COLUMNS)})",
        f"least(top, (piece + 1) * {HOPS_PER_KEY} - 1) AS top",
        f"greatest(bottom, piece * {HOPS_PER_KEY}) AS bottom",
        "double(NULL) AS top_m",
        "double(NULL) AS below_m",
    )


@dataclass(frozen=True)
class Measure:
    """An aggregate over the legs entering at a cell, and the SQL that accumulates it downstream."""

    entering: str
    running: str


def total(value: str) -> Measure:
    return Measure(f"sum({value})", "sum({name}) {window}")


def min_measure(value: str) -> Measure:
    return Measure(f"min({value})", "min({name}) {window}")


def max_measure(value: str) -> Measure:
    return Measure(f"max({value})", "max({name}) {window}")


def first_cell_measure(aggregate: str) -> Measure:
    """Return a non-cumulative measure over the legs entering at a stretch's first cell."""
    return Measure(aggregate, "{name}")


def aggregate_stretches(
    source_legs: DataFrame, by: Sequence[str] = (), **measures: Measure
) -> DataFrame:
    """Split stems at each leg's entry cell and aggregate the sources upstream of each stretch.

    Each group of the ``by`` columns, such as a scenario or a day, is processed independently. Legs
    are pre-aggregated map-side per entry cell, so a window partition never has more rows than its
    stem has cells, regardless of the number of sources.
    """
    partition_columns = [*by, *STEM_KEY]
    downstream_order = ["top DESC"]
    entries = source_legs.groupBy(*partition_columns, *RANGE_COLUMNS).agg(
        *aliased_exprs(**{name: measure.entering for name, measure in measures.items()})
    )
    window = window_clause(partition_columns, downstream_order, CUMULATIVE_FRAME)
    # An explicit partition count prevents AQE coalescing: these few rows expand to many cells.
    return entries.repartition(
        get_parallelism(entries.sparkSession), *partition_columns
    ).selectExpr(
        *partition_columns,
        "top",
        f"coalesce(lead(top) {window_clause(partition_columns, downstream_order)} + 1, bottom) AS bottom",
        "top_m",
        f"coalesce(lead(top_m) {window_clause(partition_columns, downstream_order)}, below_m) AS below_m",
        *(
            f"{measure.running.format(name=name, window=window)} AS {name}"
            for name, measure in measures.items()
        ),
    )
