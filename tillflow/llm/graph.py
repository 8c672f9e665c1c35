"""Connected components of an undirected graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``), by the smallest node reachable.

    Alternates two steps that hang neighbours on the smallest one nearby, first the
    larger neighbours of a node, then the smaller ones and the node itself. Every
    component turns into a star around its smallest node after few rounds, and no task
    needs to hold all neighbours of a node.
    """
    def hung(pairs: DataFrame, smaller: bool) -> DataFrame:
        both = pairs if smaller else pairs.union(pairs.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("m"))
        near = both.join(least, F.col("a") == F.col("node"))
        if smaller:  # pairs have a > b
            near = near.select(F.col("b").alias("x"), "m").union(least.select(F.col("node").alias("x"), "m"))
        else:
            near = near.where("b > a").select(F.col("b").alias("x"), "m").union(
                least.where("m < node").select(F.col("node").alias("x"), "m"))
        return near.where("x != m").select(F.col("x").alias("a"), F.col("m").alias("b")).distinct()

    pairs = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "components")
    last = None
    while True:
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == last or not state[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct())
        last = state
        pairs = written(hung(hung(pairs, smaller=False), smaller=True), "components")
