"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``a, b``) that is linked to another; the root is its group's smallest node.

    Every node in turn links its larger neighbours, then itself and its smaller
    ones, to the smallest node it knows, until each group is a star around its
    smallest node.  A round moves one row per link, and long chains shrink by a
    constant factor a round.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct().checkpoint()
    while True:
        both = stars.union(stars.select("root", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        larger = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), "root").distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("first"))
        smaller = larger.join(smallest, "node")
        moved = smaller.select("node", F.col("first").alias("root")).union(smaller.where("root <> first").select("root", "first"))
        moved = moved.distinct().checkpoint()
        if moved.count() == stars.count() and moved.exceptAll(stars).isEmpty():
            return moved
        stars = moved
