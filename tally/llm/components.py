"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.staging import staged

PARTS = 16


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest node it can reach.

    ``links`` has bigint columns ``a`` and ``b``; direction, repeats and links
    of a node with itself don't matter, rows with a null are ignored.  Returns
    ``node`` and ``component``, where a component's own label is listed too.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until every node points straight at its component's smallest node.  Each
    step is an aggregate and a join on the node.  The links of one node are
    dealt to ``PARTS`` tasks, each with a copy of its one minimum.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    stars = links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct()
    stars, before = staged(stars, "links"), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        stars = staged(_small_star(_large_star(stars)), "links")
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Join each link with the minimum of its node ``a``.

    Spark's size estimates leave out that the minima are copied, so the join is
    never left to choose a broadcast of them.
    """
    copies = least.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)).cast("int")).join(copies.hint("merge"), ["a", "part"])


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least of node and neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _with_least(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = _with_least(links, least).where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
