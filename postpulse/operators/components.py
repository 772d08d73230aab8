"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame) -> DataFrame:
    """One round: nodes point to the least node in reach, first of larger neighbours, then of smaller ones.

    Least neighbours are found by grouping, which adds up before the
    shuffle, and joined back, where Spark splits the links of a large hub.
    """
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    large = (both.join(least, F.col("high") == F.col("node")).filter("low > high")
             .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
    least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    small = large.join(least, F.col("high") == F.col("node")).filter("low <> least")
    return (small.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """node, root: the smallest node that each linked node reaches, by itself or others.

    ``links`` has the long columns high and low with high > low. Nodes without
    a link are left out; no links give no rows. Each round cuts the lineage
    with a checkpoint in the shared folder; the number of rounds grows
    with the logarithm of the longest path.
    """
    def state(table: DataFrame) -> tuple:
        mixed = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        return tuple(table.agg(F.count(F.lit(1)), mixed).first())

    links = links.select("high", "low").distinct().checkpoint()
    before, now = None, state(links)
    while now != before and now[0]:
        links = _star(links).checkpoint()
        before, now = now, state(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return roots.unionByName(links.select(F.col("high").alias("node"), F.col("low").alias("root")))
