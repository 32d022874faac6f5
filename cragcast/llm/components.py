"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cragcast.llm.common import save


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one orderable type; the result has ``node`` and
    ``component``.  Nodes without a link to another node are absent, null ends
    are ignored.  Distributed union-find: each round first points all larger
    neighbours of a node at its smallest neighbour, then all smaller ones, so
    chains shorten by a constant factor and every component ends as a star
    around its smallest node.  Neighbours are streamed through joins and partial
    aggregates, never held together.  Those of one node share a join key, so a
    task may read them all unless Spark's adaptive execution splits them.
    """
    left, right = (F.col(c) for c in links.columns)
    edges = save(links.select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
                 .where("hi <> lo").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct())
        state = now
        edges = save(_small_star(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    return both.where("other > node").join(lowest, "node").select(F.col("other").alias("hi"), F.col("low").alias("lo"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("hi").agg(F.min("lo").alias("low"))
    joined = edges.join(lowest, "hi")
    return joined.select(F.explode(F.array(
        F.struct("hi", F.col("low").alias("lo")),
        F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo")))).alias("e")).select("e.*").where(
            "hi <> lo").distinct()
