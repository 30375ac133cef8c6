"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps on the edge table until it stops changing: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows (the large-star and small-star
    steps).  The table never grows by more than one edge per node, each step is a grouped minimum and a
    join, and the number of steps grows with the logarithm of the longest chain.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        edges = _to_smallest(both, larger=True)
        edges = written(_to_smallest(edges, larger=False), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _to_smallest(pairs: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or all) listed neighbours ``b`` of ``a`` to the smallest of ``a`` and them."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = pairs.join(smallest, "a")
    linked = joined.where("b > a") if larger else joined.where("b <> m")
    linked = linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        linked = linked.union(smallest.select("a", F.col("m").alias("b")))
    return linked.where("a <> b").distinct()
