"""Connected components of a graph with integer vertex IDs, using only joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.session import materialize_lookup, materialize_iteration


def contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Rewrite ``high`` -> ``low`` edges until each points to its component's minimum ID.

    Every other ID in a component then appears as ``high`` exactly once. Uses the connect, shortcut
    and alter algorithm of Liu and Tarjan (2019), in which the edge count never increases.
    """
    while True:
        edges_df, _ = materialize_iteration(edges_df.where("high != low").distinct())
        parents_df = materialize_lookup(
            edges_df.selectExpr("explode(array(high, low)) AS id", "low")
            .groupBy("id")
            .agg(*aliased_exprs(parent="min(low)", degree="count(*)"))
            .where("parent < id AND degree > 1")
            .drop("degree")
        )
        if parents_df.isEmpty():
            return edges_df
        endpoints_df = (
            edges_df.join(parents_df.toDF("high", "above_high"), "high", "left")
            .join(parents_df.toDF("low", "above_low"), "low", "left")
            .selectExpr(
                "IF(above_high != low, above_high, high) AS one",
                "coalesce(above_low, low) AS other",
            )
        )
        edges_df = endpoints_df.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        )
