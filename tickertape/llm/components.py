"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node of its component, for every node of `links` (columns a and b).

    Each round hangs the larger neighbours of a node, and then the smaller ones, on the
    smallest (alternating stars).  The number of links never grows, and a component of any
    size takes a logarithmic number of rounds.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
        hung = links.select(F.col("a").alias("up"), F.col("b").alias("node")).join(least, "node")
        hung = hung.select(F.col("up").alias("a"), F.col("low").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        joined = hung.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
        stars = joined.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        stars = stars.distinct().checkpoint()
        # Done when no node hangs on a node that hangs itself, and each hangs on one only.
        low = stars.select(F.col("b").alias("node")).distinct()
        chained = stars.join(low, F.col("a") == F.col("node"), "left_semi").limit(1).count()
        split = stars.groupBy("a").count().where("count > 1").limit(1).count()
        links = stars
        if not chained and not split:
            break
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
