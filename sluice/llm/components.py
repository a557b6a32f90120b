"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``); the component is its smallest node.

    In each round every node looks at its neighbour that comes first in an
    order drawn anew by hash, and at that one's own such neighbour, and joins
    the earlier of the two.  A star thus becomes one node at once, and any
    other graph, long chains included, loses a share of its nodes, so the
    number of rounds grows with the logarithm of its size at most.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b)
    edges = stored(edges.union(edges.select(b, a)).distinct(), "links")
    nodes = edges.select(a.alias("node"), a.alias("root")).distinct()
    seed = 0
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(seed), c).alias("h"), c.alias("id"))
        first = stored(edges.groupBy("a").agg(F.min(order(b))["id"].alias("next")).select(a.alias("old"), "next"), "neighbours")
        second = first.toDF("next", "beyond")
        moved = stored(first.join(second, "next").select("old", F.least(order(F.col("next")), order(F.col("beyond")))["id"].alias("new")), "moves")
        nodes = stored(
            nodes.join(moved, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root")),
            "roots",
        )
        left, right = moved.toDF("a", "new_a"), moved.toDF("b", "new_b")
        edges = stored(
            edges.join(left, "a").join(right, "b").where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(),
            "links",
        )
        seed += 1
    smallest = nodes.groupBy("root").agg(F.min("node").alias("component"))
    return stored(nodes.join(smallest, "root").select("node", "component"), "components")
