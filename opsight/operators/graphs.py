"""Connected groups of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsight.sources.sinks import ReplacedTable


def _hung_on_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger, or else the smaller, neighbours of each node on its smallest neighbour."""
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.select(F.inline(F.array(there, back) if larger else F.array(back)))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    met = near.join(least, "a").where("b > a" if larger else "b != least").select(F.col("least").alias("a"), "b")
    own = least.select(F.col("least").alias("a"), F.col("a").alias("b"))
    return (met if larger else met.union(own)).where("a != b")


def connected_groups(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (``a``, ``b``) with the smallest node that it is connected to.

    Returns ``node`` and ``first_node``, one row per node that has an edge to another. Nodes are
    of any type that Spark orders. Loops, repeated edges and edges with a NULL end change
    nothing. Each pass replaces the edges by shorter ones, until every node hangs on the
    smallest of its group; the number of passes grows with the logarithm of the longest chain.
    """
    table = ReplacedTable(edges.sparkSession, "connected_groups")
    now = table.write(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = table.write(_hung_on_least(_hung_on_least(now, larger=True), larger=False).distinct())
    roots = now.select(F.col("a").alias("node"), F.col("a").alias("first_node")).distinct()
    return now.select(F.col("b").alias("node"), F.col("a").alias("first_node")).union(roots)
