"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeed.sources.tables import shared_folder


def _turned(first: tuple[str, str], second: tuple[str, str]) -> Column:
    """Two edges ``(a, b)`` made from the columns of one row."""
    return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (first, second)]))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other node at most, and on none that hangs on another."""
    ends = F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
                            F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))))
    return (links.select(ends).groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
            .where("hangs > 0 and hangs + holds > 1").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; component is its smallest node.

    Each round hangs every node on the smallest node next to it, then on that node's own choice
    (large star, then small star), which ends after about log2 of the longest path. Only minima are
    gathered per node, so a node with very many edges costs one row per task. Rounds are cut by
    checkpoints in the shared folder, and end once all edges point to the smallest node of their
    component. Nulls and loops are no edges.
    """
    shared_folder(edges.sparkSession)
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    while not _are_stars(links):
        both = links.select(_turned(("a", "b"), ("b", "a")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        links = large.join(low, "a").select(_turned(("b", "low"), ("a", "low"))).where("a > b").distinct().checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
