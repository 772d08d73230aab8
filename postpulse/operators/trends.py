"""Trending hashtags: occurrences, sliding-window counts and per-window top ten.

The window count is a plain grouped aggregate, so Spark combines partial
counts on the map side before the shuffle: a hot tag costs one row per
window and task, not one per post. The top ten uses a row-number limit that
Spark plans as a WindowGroupLimit, which also trims each window's tags before
the shuffle, so no task ever holds a window's full tag list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_LENGTH = "60 seconds"
WINDOW_SLIDE = "10 seconds"
TOP_K = 10
TRENDS_CHANNEL = "topHashtags"


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag entry: id, received_at, created_at, pos, tag (lower-cased)."""
    return (posts.select("id", "received_at", "created_at",
                         F.posexplode("hashtags").alias("pos", "h"))
            .select("id", "received_at", "created_at", "pos",
                    F.lower(F.col("h.text")).alias("tag")))


def window_counts(occurrences: DataFrame, time_col: str = "created_at",
                  length: str = WINDOW_LENGTH, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Occurrences per sliding window [end - length, end) and tag."""
    return (occurrences.groupBy(F.window(time_col, length, slide).alias("w"), "tag")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "tag", "n"))


def top_tags(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most used tags of each window: n descending, then tag ascending."""
    w = Window.partitionBy("window_end").orderBy(F.col("n").desc(), F.col("tag").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("window_end", F.col("rank").cast("int").alias("rank"), "tag", "n"))


def top_tags_json(top: DataFrame) -> DataFrame:
    """One JSON array per window, in rank order, of {"_1": n, "_2": tag} pairs."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "n", "tag")))
    pairs = F.transform(ranked, lambda r: F.struct(r["n"].alias("_1"), r["tag"].alias("_2")))
    return top.groupBy("window_end").agg(F.to_json(pairs).alias("payload"))


def trend_messages(top: DataFrame, channel: str = TRENDS_CHANNEL) -> DataFrame:
    """Outbox rows of the trends channel: channel, window_end, payload."""
    return top_tags_json(top).select(F.lit(channel).alias("channel"), "window_end", "payload")
