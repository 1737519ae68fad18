"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import discard, written


def is_settled(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node at most, and none has links both ways."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.where("up > 1 OR (up = 1 AND least = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that each node of ``links`` (a, b) reaches.

    Every round ties a node's larger neighbours, then its smaller ones, to the
    smallest node known among them, so the number of rounds grows with the
    logarithm of the longest path. No node's neighbours are ever gathered in one
    row: joins and minima do the work, and each round is stored.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = written(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct())
    while not is_settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        before, links = links, written(smaller.where("a <> b").unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        discard(before)
    known = links.unionByName(links.select(F.col("b").alias("a"), "b"))
    return known.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
