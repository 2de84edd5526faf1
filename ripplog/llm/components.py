"""Connected components of a link table, found by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplog.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node itself, to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
    return moved.union(smallest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every ``node`` that reaches a smaller one than itself.

    ``links`` has columns ``a`` and ``b``; links of a node to itself and null ends are ignored.
    Large-star and small-star steps alternate until every node links straight to its root.
    Each step is written to the shared checkpoint folder, so that a lost executor costs one step.
    """
    larger_first = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    now = materialize(links.filter("a <> b").select(*larger_first).distinct())
    before = None
    while True:
        now = materialize(_small_star(_large_star(now)))
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
