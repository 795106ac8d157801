"""Connected components of a link table, by repeatedly linking nodes to smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.common import lookup_side, stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another; the component is its smallest node.

    Links are kept as (larger, smaller). In each round every node's links move to its smallest neighbour, and
    links to a node follow that node's own smallest neighbour, until each node has one link, to a node
    without any. Rounds grow with the logarithm of the longest chain. Hubs cost no more than their links:
    minima are aggregated per task first, and joined from a stored table.
    """
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).filter("hi > lo").distinct()
    pairs = stored(pairs, "links")
    while True:
        least = stored(pairs.groupBy("hi").agg(F.min("lo").alias("low"), F.count(F.lit(1)).alias("n")), "least_links")
        side = lookup_side(least)
        inner = pairs.join(side.select("hi").withColumnRenamed("hi", "lo"), "lo", "left_semi").limit(1).count()
        if not inner and not least.filter("n > 1").limit(1).count():
            return least.select(F.col("hi").alias("node"), F.col("low").alias("component"))
        near = pairs.join(side.select("hi", "low"), "hi")
        moved = near.select(F.explode(F.array(F.struct("hi", F.col("low").alias("lo")),
                                              F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo"))))
                            .alias("p")).select("p.*").filter("hi > lo").distinct()
        moved = stored(moved, "links")
        least = stored(moved.groupBy("hi").agg(F.min("lo").alias("low")), "least_links")
        ahead = moved.join(lookup_side(least).withColumnRenamed("hi", "_next"), F.col("lo") == F.col("_next"), "left")
        pairs = stored(ahead.select("hi", F.coalesce("low", "lo").alias("lo")).distinct(), "links")
