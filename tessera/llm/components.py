"""Connected components by alternating large-star and small-star steps.

Each step hangs a node's neighbours on the smallest node it knows of, the large step those
above the node and the small step those below.  The links end as stars around the smallest
node of each component, after a number of steps that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.lineage import cut


def large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("high"), F.col("least").alias("low")).distinct())


def small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select("low", "least")
    return moved.union(least.select("high", "least")).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected ``links`` (two id columns): ``node`` and ``component``.

    A component is named by its smallest node, which itself has no row.  Repeated links and
    links of a node with itself change nothing; no links give no rows.
    """
    a, b = (F.col(name) for name in links.columns)
    links = cut(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        links = cut(small_star(large_star(links)))
