"""Connected components of a graph given as a DataFrame of edges.

Each round points every node at its smallest neighbour and moves the others'
edges there, first towards larger and then towards smaller neighbours. Groups
become stars around their smallest member within a few rounds. Nodes are only
counted, joined and reduced to minima, never listed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.session import materialize


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """One half of a round: every node's neighbours on one side get its
    smallest neighbour as theirs."""
    if larger:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                            F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``a`` and ``b`` (the smallest member of its component) for every node
    that isn't itself the smallest, from undirected edges ``a``, ``b``."""
    state, before = materialize(edges.where(F.col("a") != F.col("b")).distinct()), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state
        before = now
        state = materialize(star(star(state, larger=True), larger=False))
