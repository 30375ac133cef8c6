"""Importance of the nodes of a graph, where links from important nodes weigh more.

The importance r of N nodes solves r = (1 - d)/N + d * (S + D/N): S adds up what the nodes that link to a node pass on, each an
equal part of its importance to every link, and D is what nodes without links hold.  As D reaches all nodes alike, r is
the solution of x = 1 + d * S(x), divided by its sum.  That one is approached from below by applying it again and
again, until a bound on what is still missing at any node is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.sources.sinks import stored_table

DAMPING = 0.85
# Largest relative error of any node.
TOLERANCE = 2e-4
# Steps between two written tables.
STEPS = 4


def importance(nodes: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(node, importance) for (node, links), with all links of a node in one distinct array of other nodes."""
    nodes = stored_table(nodes.select("node", F.coalesce("links", F.array().cast("array<string>")).alias("links")), "links")
    now = nodes.select("node", F.lit(1.0).alias("x"))
    while True:
        for _ in range(STEPS):
            part = F.col("x") / F.size("links")
            sent = F.transform("links", lambda to: F.struct(to.alias("node"), part.alias("s"), F.lit(None).cast("double").alias("old")))
            own = F.array(F.struct("node", F.lit(0.0).alias("s"), F.col("x").alias("old")))
            received = now.select("node", "x").join(nodes, "node").select(F.inline(F.concat(own, sent)))
            now = received.groupBy("node").agg((1 + damping * F.sum("s")).alias("x"), F.max("old").alias("old"))
        now = stored_table(now, "importance")
        # If no node grew by more than ``grown`` of its value, and a step keeps at most ``kept`` of any node's, all later steps add less than this series.
        grown, kept, total = now.agg(F.max(F.col("x") / F.col("old") - 1), F.max((F.col("x") - 1) / F.col("old")), F.sum("x")).first()
        if total is None or (kept < 1 and grown * kept <= tolerance * (1 - kept)):
            return now.select("node", (F.col("x") / F.lit(total)).alias("importance"))
