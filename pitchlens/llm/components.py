"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.llm.storage import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of `edges` (a, b); label is the component's smallest node.

    Each round points every node at its smallest neighbour and replaces the edges by edges
    between those targets, so the graph shrinks until no edge is left. Groups reduce to a
    minimum before the shuffle; no component is gathered in one place.
    """
    edges = edges.select("a", "b").where("a <> b")
    rounds = []
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        target = staged(both.groupBy("a").agg(F.min("b").alias("b"))
                        .select(F.col("a").alias("node"), F.least("a", "b").alias("label")), "targets")
        if target.isEmpty():
            break
        rounds.append(target)
        left, right = (target.select(F.col("node").alias(c), F.col("label").alias(f"new_{c}")) for c in "ab")
        edges = staged(edges.join(left, "a").join(right, "b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .where("a <> b").distinct(), "edges")
    if not rounds:
        return target
    labels = rounds[-1]
    for earlier in reversed(rounds[:-1]):
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("root"))
        labels = earlier.join(later, "label", "left").select("node", F.coalesce("root", "label").alias("label"))
    return staged(labels, "labels")
