"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that each node of links (a, b) is connected with, itself included.

    In each round every node joins the neighbour that comes first, and links
    between joined nodes vanish.  First means smallest in the first round, which
    collapses stars at once, and first by a new random order later, which halves
    chains.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    labels = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), "labels")
    turn = 0
    while not links.isEmpty():
        order = lambda c: F.struct((F.xxhash64(F.lit(turn), c) if turn else F.lit(0)).alias("order"), c.alias("node"))
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")
        first = both.groupBy("a").agg(F.min(order(F.col("b"))).alias("best"))
        joins = stored(first.select(F.col("a").alias("node"), F.least("best", order(F.col("a")))["node"].alias("to")), "joins")
        a, b = joins.toDF("a", "to_a"), joins.toDF("b", "to_b")
        labels = stored(labels.join(joins.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root")), "labels")
        links = stored(links.join(a, "a").join(b, "b").where("to_a != to_b").select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        turn += 1
    names = stored(labels.groupBy("root").agg(F.min("node").alias("component")), "components")
    return labels.join(names, "root").select("node", "component")
