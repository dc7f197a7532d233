"""Connected components of a graph that no machine has to hold."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.stored import stored

#: So many edges, or fewer, are joined in one task instead of in further rounds.
FEW_EDGES = 10_000


def _roots(batches):
    """``old`` and ``new`` for every node of a few edges that isn't its component's root."""
    root = {}

    def find(node: int) -> int:
        while (up := root.setdefault(node, node)) != node:
            root[node] = root[up]
            node = up
        return node

    for frame in batches:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            root[find(a)] = find(b)
    moved = [(n, find(n)) for n in list(root) if find(n) != n]
    yield pd.DataFrame(moved, columns=["old", "new"], dtype="int64")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the edges ``a``, ``b`` (long): equal roots are connected.

    Nodes are ordered anew at random in every round, and each joins its first
    neighbour in that order, so a constant share of the nodes disappears per
    round even in long chains. The last few edges, a fixed number, are joined
    at once. Only the number of edges left reaches the driver.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    labels = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), "labels")
    move = lambda df, c: df.join(joined, df[c] == joined["old"], "left").withColumn(c, F.coalesce("new", c)).drop("old", "new")
    step = 0
    while (left := edges.count()) > FEW_EDGES:
        step += 1
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(step)).alias("at"), F.col(c).alias("node"))
        ends = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = ends.select("a", order("b").alias("to")).groupBy("a").agg(F.min("to").alias("to"))
        joined = stored(near.select(F.col("a").alias("old"), F.least(F.col("to"), order("a"))["node"].alias("new")).where("old != new"), "joined")
        labels = stored(move(labels, "root"), "labels")
        moved = move(move(edges, "a"), "b").where("a != b")
        edges = stored(moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    if left:
        joined = stored(edges.coalesce(1).mapInPandas(_roots, "old long, new long"), "joined")
        labels = stored(move(labels, "root"), "labels")
    return labels
