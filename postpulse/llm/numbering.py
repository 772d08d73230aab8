"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... among the rows that share ``keys``.

    A group is dealt out over cells by a hash of ``order``; cells are
    numbered on their own and start where the cells before them end. So a
    group that holds most rows is numbered by many tasks. ``rows`` is read
    twice and must give the same rows each time: pass a checkpointed or
    stored table. ``order`` should tell rows apart; rows equal in it fall into
    one cell.
    """
    cells = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    sizes = dealt.groupBy(*keys, "_cell").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_cell", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy(*order)) - 1
    return (dealt.withColumn("_within", within)
            .join(starts, [*keys, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_cell", "_start", "_within"))
