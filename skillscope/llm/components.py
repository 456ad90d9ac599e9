"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, functions as F

from skillscope.llm.storage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest node ``least`` that ``a`` touches, itself included."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return edges.join(least, "a")


def _state(edges: DataFrame) -> Row:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for all nodes of the links (a, b); the root is the smallest node reachable.

    Each pass hangs every node's larger neighbours, then its smaller ones, below the smallest
    node it touches, until every node hangs directly below its root. The number of passes
    grows with the logarithm of the longest path. Loops and repeated links change nothing.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    before, now = None, _state(edges)
    while now != before:
        both = _with_least(edges.union(edges.select("b", "a")))
        hung = both.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hung = _with_least(hung)
        edges = stored(hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(hung.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "edges")
        before, now = now, _state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
