"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for all ends of ``a``-``b`` edges.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node around it. Components become stars within a few rounds,
    however large they are, and only sums reach the driver.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct()

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    links = links.checkpoint()
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        larger = (links.withColumnRenamed("low", "node").join(least, "node")
                  .select("high", F.col("least").alias("low")).where("high != low").distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        links = (smaller.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high != low")
                 .union(least.select("high", "least")).distinct().checkpoint())
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
