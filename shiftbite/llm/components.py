"""Connected components using minimum-neighbour linking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from shiftbite.scratch import stage_as_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``root``, the smallest in its component.

    Implements the connect, shortcut and alter scheme of Liu and Tarjan (2019), which converges in
    a polylogarithmic number of iterations on any graph. A node's parent is its smallest neighbour
    with a lower id. Each iteration redirects parent edges to the grandparent and all other edges
    to the parents of their endpoints, until every component is a star.

    No iteration collects a whole component: minima are aggregated map-side, and both sides of each
    join are materialized, so Spark can split the skewed partition of a high-degree node.
    """
    edges = stage_as_parquet(
        _canonicalize_edges(input_edges.withColumn("moved", lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        parents = stage_as_parquet(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        with_parents = edges.join(parents, "high").join(
            parents.toDF("low", "above"), "low", "left"
        )
        is_parent_edge = col("low") == col("parent")
        updated_edges = with_parents.select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("a"),
            coalesce("above", "low").alias("b"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        edges = stage_as_parquet(_canonicalize_edges(updated_edges))
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from ``high`` to ``low``, and deduplicate."""
    return (
        edges.filter(col("a") != col("b"))
        .groupBy(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .agg(F.max("moved").alias("moved"))
    )
