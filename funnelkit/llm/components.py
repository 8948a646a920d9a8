"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    import pandas as pd

#: Graphs of up to this many edges, some tens of megabytes, are one task's work.
SMALL_GRAPH = 200_000


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every node, and the node
    itself, to the least node among its neighbours and itself."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sides = both if larger else both.where("b < a")
    least = sides.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
    tied = sides.join(least, F.col("a") == F.col("of"))
    if larger:
        new = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("of").alias("a"), F.col("least").alias("b"))
        )
    return new.where("a != b").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node points to one other, which points nowhere."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.where("out > 1 or (out = 1 and into = 1)").agg(F.count("*")).first()[0] == 0


def least_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``node`` and ``component`` of a small graph, by union-find."""
    import pandas as pd

    above: dict = {}

    def top(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    yield pd.DataFrame([(node, top(node)) for node in list(above)], columns=["node", "component"])


def components(edges: DataFrame, small: int = SMALL_GRAPH) -> DataFrame:
    """``node`` and ``component`` (its least node) for all nodes of the edges.

    ``edges`` has columns ``a`` and ``b`` and is cheap to read twice. A
    graph of at most ``small`` edges is solved by one task. In larger ones, large-star and small-star steps
    take turns until each component is a star around its least node; the
    number of turns grows with the logarithm of the graph's size, and each
    state is checkpointed.
    """
    edges = edges.select("a", "b").where("a != b")
    if edges.count() <= small:
        kind = edges.schema["a"].dataType.simpleString()
        return edges.coalesce(1).mapInPandas(least_nodes, f"node {kind}, component {kind}").checkpoint()
    now = edges.distinct()
    while True:
        now = _stars(_stars(now, larger=True), larger=False).checkpoint()
        if _settled(now):
            break
    tied = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tied.union(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
