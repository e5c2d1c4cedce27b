"""Connected components of a distributed graph, by alternating star contractions.

Every edge is kept as ``(node, smaller node)``.  One round first lets each node
hand its larger neighbours the smallest node it knows, then lets it do the same
with its smaller neighbours.  The edges turn into stars around the smallest node
of each component in a number of rounds that grows with the logarithm of the
graph, long chains included.  Minima are aggregated before the shuffle, and the
hub of a star is only ever a join key, never a collected group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize


def _hand_over(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step over ``(u, v)`` with ``u > v``."""
    if larger:
        known = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = known.groupBy("u").agg(F.min("v").alias("m"))
        smallest = smallest.withColumn("m", F.least("u", "m"))
        handed = known.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # A node without larger neighbours keeps its link through the neighbours that hold it.
        return handed.filter("u > v").distinct()
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(smallest, "u")
    return (linked.filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another node; component is its smallest member.

    Edges may repeat and point either way.  Edges with a null end or from a node to
    itself are ignored.  Nodes are compared by value, so they need an ordered type.
    """
    edges = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    edges, before = materialize(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = materialize(_hand_over(_hand_over(edges, larger=True), larger=False))
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
