"""Connected components of a graph held in a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the undirected links ``a``-``b`` (longs).

    Nodes are in one component exactly if they have the same root, which is one of them.
    Random contraction: each node steps to the neighbour (or itself) that a fresh hash puts
    first, and links move along, until none is left. Every pass removes a constant share of
    the nodes on average, for long chains as well as for stars.
    """
    edges = staged(links.where("a <> b").select("a", "b").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        order = F.xxhash64("to", F.lit(len(steps)))
        both = edges.select(F.explode(F.array(F.struct("a", F.col("b").alias("to")), F.struct(F.col("b").alias("a"), F.col("a").alias("to")), F.struct("a", F.col("a").alias("to")), F.struct(F.col("b").alias("a"), F.col("b").alias("to")))).alias("e")).select(F.col("e.a").alias("node"), "e.to")
        step = staged(both.groupBy("node").agg(F.min_by("to", F.struct(order, "to")).alias("next")))
        steps.append(step)
        one = edges.join(step.toDF("a", "x"), "a").select("x", "b")
        two = one.join(step.toDF("b", "y"), "b").where("x <> y")
        edges = staged(two.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        return found.join(step.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))

    return reduce(follow, steps[1:], steps[0].toDF("node", "root"))
