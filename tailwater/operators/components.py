"""Connected components of a graph whose edges are mostly local."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.operators.network.forest import NO_PARENT, Forest
from tailwater.session import materialize, materialize_and_count, materialize_iteration

VERTEX_KEY = ["provider", "vertex"]


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``vertex`` in ``links`` with the smallest vertex in its component, as ``root``.

    ``links`` is an edge list with ``provider``, string vertices ``a`` and ``b``, and a ``block``
    key shared by a bounded number of edges. Each block is solved in a single pass. Only components
    that span multiple blocks require iterative merging.
    """
    local_components = materialize(
        links.groupBy("provider", "block")
        .applyInArrow(_block_components, "provider string, vertex string, root string")
        .groupBy(*VERTEX_KEY)
        .agg(*aliased_exprs(root="min(root)", roots="collect_set(root)"))
    )
    cross_block_links, n_cross_block = materialize_and_count(
        local_components.selectExpr(
            "provider", "explode(array_remove(roots, root)) AS vertex", "root"
        )
    )
    if not n_cross_block:
        return local_components.drop("roots")
    global_roots = _contract_to_stars(cross_block_links).selectExpr(
        "provider", "vertex AS root", "root AS overall"
    )
    return local_components.join(global_roots, ["provider", "root"], "left").selectExpr(
        *VERTEX_KEY, "coalesce(overall, root) AS root"
    )


def _contract_to_stars(links: DataFrame) -> DataFrame:
    """Rewire edges from a ``vertex`` to a smaller ``root`` until each component is a star.

    This alternates the large-star and small-star steps of Kiveris et al. (2014), "Connected
    components in MapReduce and beyond". The number of edges never grows.
    """
    while True:
        bidirectional = links.selectExpr(
            "provider", "stack(2, vertex, root, root, vertex) AS (vertex, other)"
        )
        min_neighbours = bidirectional.groupBy(*VERTEX_KEY).agg(
            *aliased_exprs(low="least(min(other), vertex)")
        )
        links, n_large_moved = _relink(
            bidirectional.where("other > vertex").join(min_neighbours, VERTEX_KEY),
            "other",
            moved="low != vertex",
        )
        min_neighbours = links.groupBy(*VERTEX_KEY).agg(*aliased_exprs(low="min(root)"))
        links, n_small_moved = _relink(
            links.join(min_neighbours, VERTEX_KEY),
            "IF(root = low, vertex, root)",
            moved="low != root",
        )
        if not n_large_moved and not n_small_moved:
            return links


def _relink(df: DataFrame, vertex_expr: str, moved: str) -> tuple[DataFrame, int]:
    links = df.groupBy("provider", *aliased_exprs(vertex=vertex_expr, root="low"))
    materialized, n_moved = materialize_iteration(
        links.agg(*aliased_exprs(moved=f"max({moved})")), "moved"
    )
    return materialized.drop("moved"), n_moved


def _block_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links[name].to_numpy() for name in ("a", "b")])
    vertices, endpoint_indices = np.unique(endpoints, return_inverse=True)
    a, b = np.split(endpoint_indices, 2)
    vertex_indices = root = np.arange(len(vertices))
    while (root[a] != root[b]).any():
        parent = root.copy()
        np.minimum.at(
            parent, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        )
        root = Forest(np.where(parent == vertex_indices, NO_PARENT, parent)).roots()
    provider = pa.repeat(links["provider"][0], len(vertices))
    return pa.table({"provider": provider, "vertex": vertices, "root": vertices[root]})
