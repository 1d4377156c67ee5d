"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: rows (node, root), for edges (a, b).

    Each pass links the larger neighbours of a node, and then the smaller
    ones, to the smallest node around it. Chains so shrink by a constant
    factor, and the passes end when every node hangs directly on its root. A
    pass makes no more edges than it was given, and only a sum of them reaches
    the driver, as all joins are shuffled. Nodes without an edge do not appear;
    loops are ignored.
    """
    def both_ways(links: DataFrame) -> DataFrame:
        return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def sums(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint"))).first())

    links = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    seen = sums(links)
    while seen[0]:
        around = both_ways(links)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (around.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        links = stage(small, "links")
        before, seen = seen, sums(links)
        if seen == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
