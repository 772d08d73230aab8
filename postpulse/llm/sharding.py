"""Assignment of documents to shards of nearly equal size in bytes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.numbering import numbered
from postpulse.sources.tables import read_table

#: Equal texts stay together. Their groups are ordered by hash. The driver sees the sizes of at most
#: CELLS ranges of hashes at first, then of those ranges in parts where it matters for a cut.
SHARDS, CELLS = 8, 1 << 16


def runs_within(sizes: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Ends of the runs that take ``sizes`` in order up to ``capacity`` each; at most ``shards`` of them."""
    sums, found = np.cumsum(sizes), [0]
    while found[-1] < len(sizes) and len(found) <= shards:
        before = sums[found[-1] - 1] if found[-1] else 0
        found.append(int(np.searchsorted(sums, before + capacity, "right")))
    return found[1:]


def smallest_capacity(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where to cut ``sizes``, in order, into runs so that the largest run is as small as possible.

    Returns the end of each run. A binary search over the capacity asks each
    time whether filling runs greedily needs no more than ``shards`` of them.
    """
    low, high = int(sizes.max(initial=0)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if (runs_within(sizes, middle, shards) or [0])[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return np.array(runs_within(sizes, low, shards), dtype=np.int64)


def cells_of(groups: DataFrame, ranges: list[tuple[int, int]], cells: int) -> pd.DataFrame:
    """first, last, size: the groups (hash, size) in each range of hashes, added up over ``cells`` equal parts of it."""
    parts = [F.when(F.col("hash").between(first, last), F.struct(F.lit(first).cast("long").alias("range"), F.expr(
        f"(hash - {first}) div {(last - first) // cells + 1}").alias("part"))) for first, last in ranges]
    return (groups.withColumn("cell", F.coalesce(*parts)).where("cell is not null").groupBy("cell")
            .agg(F.min("hash").alias("first"), F.max("hash").alias("last"), F.sum("size").alias("size"))
            .select("first", "last", "size").toPandas())


def first_hashes(groups: DataFrame, shards: int, cells: int = CELLS) -> list[int]:
    """The first hash of each shard but the first, such that the largest shard is as small as whole groups allow.

    The search runs over cells of several groups. Its capacity is the smallest for single groups too if with
    one byte less every run stops at a cell of one group, since then single groups would
    stop there as well. Until that holds, the cells where runs stop are split.
    """
    found = cells_of(groups, [(0, (1 << 63) - 1)], cells)
    while True:
        found = found.sort_values("first", ignore_index=True)
        sizes = found["size"].to_numpy(dtype=np.int64)
        ends = smallest_capacity(sizes, shards)
        capacity = max((part.sum() for part in np.split(sizes, ends)), default=0)
        stops = sorted({e for e in runs_within(sizes, capacity - 1, shards) if e < len(sizes)})
        mixed = found.iloc[stops].query("first < last")
        if mixed.empty:
            return [int(found["first"].iloc[e]) for e in ends if e < len(found)]
        split = cells_of(groups, [(int(a), int(b)) for a, b in zip(mixed["first"], mixed["last"], strict=True)], cells)
        found = pd.concat([found.drop(index=mixed.index), split])


def sharded(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """shard, slot, document: every row of ``docs``, whole, with its shard and its place there.

    A document's size is its text's UTF-8 length plus one; a null text counts as empty. Equal
    texts share a shard, so a group of copies larger than a fair share makes its
    shard larger. Slots number a shard's documents without gaps from 0. ``docs`` is
    read more than once and must be a stored or checkpointed table.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.struct("*").alias("document"), F.col(id_column).alias("_id"), F.shiftrightunsigned(F.xxhash64(text), 1).alias("_hash"),
                       (F.octet_length(text) + 1).cast("long").alias("_size"))
    groups = rows.groupBy(F.col("_hash").alias("hash")).agg(F.sum("_size").alias("size")).checkpoint()
    # As many comparisons as there are shards.
    shard = sum((F.when(F.col("_hash") >= first, 1).otherwise(0) for first in first_hashes(groups, shards)), F.lit(0))
    return numbered(rows.withColumn("shard", shard), ["shard"], ["_id", "_hash"], "slot").select("shard", "slot", "document")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    text = F.coalesce("document.text", F.lit(""))
    return sharded(read_table(spark, data_dir, "documents")).select(
        "document.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
