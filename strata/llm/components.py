"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from strata.llm.common import store


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """The pairs (u, v) with m, the smallest of u and all its neighbours."""
    return pairs.join(pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "u")


def _contract(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones and itself, onto the smallest node in reach."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _with_smallest(large).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u <> v").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other, on which nothing else but such nodes hangs."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("hangs")),
                                          F.struct(F.col("v").alias("node"), F.lit(0).alias("hangs")))).alias("e")).select("e.*")
    return ends.groupBy("node").agg(F.sum("hangs").alias("up"), F.min("hangs").alias("low")).where("up > 1 OR up = 1 AND low = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of the settled links (a, b).

    The rounds end when all links are stars around their smallest node. Groups are only
    aggregated and joined, so a node with very many links is split like any skewed key.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    while not _are_stars(edges):
        edges = store(_contract(edges))
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return edges.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))
