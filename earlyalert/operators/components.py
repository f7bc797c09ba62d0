"""Connected components of an edge table, in few rounds whatever the shape of the graph.

Alternates two steps until the edges no longer change.  The *large star* step
links every neighbour above a node to the smallest node around it; the *small
star* step does the same for the node and its neighbours below it.  Both keep
components intact and pull long chains together at an exponential pace, so the
number of rounds grows with the logarithm of the longest path.

A node with very many neighbours is no problem.  Its minimum is a partially
aggregated ``min``.  The minima are stored before a join hands them back to the
neighbours: small ones are sent to all tasks, and in a shuffle join adaptive
execution can split the node's neighbours over several tasks, which it can't
while the aggregation is part of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlyalert.session import store


def _star(edges: DataFrame) -> DataFrame:
    """Each (node, neighbour) row with the smallest node in the node's neighbourhood, itself included."""
    lowest = store(edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "components-lowest")
    return edges.join(lowest, "a")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Smallest reachable node of every node that can reach a smaller one.

    Returns (node, component).  Nodes that do not appear are the smallest of
    their component.  ``src`` and ``dst`` are columns of one orderable type;
    null ends, loops and repeated edges are ignored.
    """
    a, b = F.col(src), F.col(dst)
    state = store(
        edges.where((a != b) & a.isNotNull() & b.isNotNull())
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct(),
        "components",
    )
    before = None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        small = _star(large)
        state = store(
            small.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(small.select("a", F.col("m").alias("b")))
            .distinct(),
            "components",
        )
        after = state.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if after == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
