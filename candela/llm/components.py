"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node in `links` (a, b), the smallest node it reaches.

    Each pass hangs a node's neighbours, and the node itself, on the smallest
    of them. Only minima are aggregated, so a node with very many links is no
    special case, and long chains shrink by half or more in a pass.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = (both.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                .union(least.select("a", F.col("m").alias("b")))
                .filter("a > b").distinct())
        hung = stored(hung, "links")
        # Done when every node has one link and no node that others hang on hangs itself.
        state = (hung.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
                 .join(hung.select(F.col("b").alias("a")).distinct().withColumn("root", F.lit(1)), "a", "left")
                 .filter("n > 1 or root = 1"))
        links = hung
        if state.isEmpty():
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
