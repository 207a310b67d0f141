"""Connected components of a graph of any size, as joins and aggregations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legworks.workspace import new_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read again, so that nothing recomputes it."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: rows (node, component) from edges (a, b).

    Alternates two steps until nothing changes: every node hangs its larger neighbours on its
    smallest one, then its smaller neighbours and itself. The number of rounds grows with the
    logarithm of a component's diameter, and the number of edges never grows. Nodes that are their
    component's smallest, or have no edge, are left out.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(edges.select("e.*").where("a <> b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state


def clusters(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label of each of n items: the first item of its cluster.

    ``near(i, others)`` marks those of ``others`` that link with item i. Only items without a label
    are compared, so a dense cluster takes about one comparison per item.
    """
    labels, rest = np.arange(n), np.arange(n)
    while len(rest):
        first, front, rest = rest[0], [rest[0]], rest[1:]
        while front and len(rest):
            hit = near(front.pop(), rest)
            labels[rest[hit]] = first
            front += rest[hit].tolist()
            rest = rest[~hit]
    return labels
