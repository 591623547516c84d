"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved
from tillroll.operators.skew import join_spread


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (``a``, ``b``).

    Alternates two star steps until nothing changes: each node passes the smallest node near it
    to its larger neighbours, then to its smaller ones. Chains halve with each round, the number
    of links never grows, and every round is written out, so plans stay short. The links of a node with
    very many are joined in several tasks. Repeated links and
    links of a node to itself are allowed.
    """
    tree = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = None
    while True:
        both = tree.union(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = join_spread(both, least, ["a"], "inner").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # A node that is the smallest near it keeps its larger neighbours; others hand them on.
        large = large.where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = join_spread(large, low, ["a"], "inner").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tree = saved(small.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    roots = tree.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
