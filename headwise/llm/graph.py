"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwise.llm.crowds import join_crowded
from headwise.session import materialize

#: Links that one task can join at ease, even if all have one node in common.
ONE_TASK = 2_000_000


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("links"))
    least = least.select("a", F.least("a", "m").alias("m"), "links")
    return (join_crowded(both, least, ["a"], "links", 2 * total).where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("links"))
    moved = join_crowded(edges, least, ["a"], "links", total).where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _both_stars(edges: DataFrame) -> DataFrame:
    """A large and then a small star, for links that one task could hold.

    All links of a node meet in its window, which takes one shuffle for each star.
    """
    least = F.min("b").over(Window.partitionBy("a"))

    def link(a: str, b: str) -> Column:
        return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))

    large = (edges.select(F.inline(F.array(link("a", "b"), link("b", "a")))).withColumn("m", F.least("a", least))
             .where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")))
    small = large.withColumn("m", least).select(F.inline(F.array(link("a", "m"), link("b", "m"))))
    return small.where(F.col("a") != F.col("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and checksum that tell two distinct link tables apart."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for linked nodes.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; self-links,
    nulls, repeats and either direction are fine.  In large tables both stars
    pre-aggregate before they shuffle, and links of crowded nodes stay where they
    are.  The loop ends when a pair of stars changes nothing.
    """
    edges = edges.where(F.col("a") != F.col("b"))
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(edges)
    while before[0]:
        total = before[0]
        stars = _both_stars(edges) if total <= ONE_TASK else _small_star(_large_star(edges, total), total)
        edges = materialize(stars, "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
