"""Connected components of an edge table by repeated joins, without collecting any group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvrelay.config import written_copy


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or to itself)."""
    ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return edges.join(least, "a").select(F.col("root").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("root"))
    smaller = edges.join(least, "b").select("root", F.col("a").alias("b"))
    return (
        smaller.unionByName(least.select("root", "b"))
        .filter(F.col("root") != F.col("b"))
        .select(F.col("root").alias("a"), "b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every endpoint of ``edges (a, b)`` to the smallest one it reaches: ``(node, root)``.

    Alternates two steps that relink neighbours to smaller ones and never add edges, until every
    component is a star around its smallest node; the number of steps grows with the logarithm of
    the longest path.  Aggregates are partial and every join has one row per key on one side, so
    a node with very many edges can be split.  Each step's edges are written to the checkpoint
    folder.  Self-loops, repeated edges and edges with a null end are ignored; no edges give no
    rows.
    """
    edges = written_copy(
        edges.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(),
        "components",
    )
    while True:
        nested = edges.select("b").join(edges.select(F.col("a").alias("b")), "b", "left_semi")
        split = edges.groupBy("b").count().filter("count > 1").select("b")
        if nested.unionByName(split).isEmpty():
            break
        edges = written_copy(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )
