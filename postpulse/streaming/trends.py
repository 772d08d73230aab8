"""The trend stream: hashtag counts over sliding minutes and the top-ten feed.

Each micro-batch stores its own counts per ten-second slot and tag. Readers add
up the slots of all batches and spread the sums over the six windows that hold a
slot, so every landed post counts, however late. One setting, the delay, decides
when a window's top ten is published: once, when its end lies that far behind the
latest post seen. Posts that land later still change ``top``, not the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from postpulse.operators.trends import (TOP_K, TRENDS_CHANNEL, WINDOW_LENGTH, WINDOW_SLIDE,
                                        explode_hashtags, top_tags, trend_messages)
from postpulse.streaming.tables import BatchTables, Compactor

# Posts land up to some hours late; a window is published after this long.
DEFAULT_DELAY = "7 hours"

SLOTS = StructType([StructField("slot", TimestampType()), StructField("tag", StringType()),
                    StructField("n", LongType())])
PROGRESS = StructType([StructField("latest_us", LongType())])
MESSAGES = StructType([StructField("channel", StringType()), StructField("window_end", TimestampType()),
                       StructField("payload", StringType())])


def _interval_micros(spark: SparkSession, interval: str) -> int:
    return spark.sql(f"select unix_micros(timestamp_micros(0) + interval '{interval}')").first()[0]


class TrendStore:
    def __init__(self, spark: SparkSession, root: str, delay: str = DEFAULT_DELAY,
                 channel: str = TRENDS_CHANNEL, k: int = TOP_K):
        self.spark = spark
        self.tables = BatchTables(spark, root)
        self.delay_us = _interval_micros(spark, delay)
        self.window_us = _interval_micros(spark, WINDOW_LENGTH)
        self.channel = channel
        self.k = k

    def counts(self, upto: int | None = None, since_us: int | None = None, until_us: int | None = None) -> DataFrame:
        """window_end, tag, n over all batches, or those up to ``upto``.

        Slots that begin before ``since_us`` or after ``until_us`` are not read."""
        slots = self.tables.read("trend_slots", SLOTS, before=None if upto is None else upto + 1)
        if since_us is not None:
            slots = slots.where(F.col("slot") >= F.timestamp_micros(F.lit(since_us)))
        if until_us is not None:
            slots = slots.where(F.col("slot") <= F.timestamp_micros(F.lit(until_us)))
        summed = slots.groupBy("slot", "tag").agg(F.sum("n").alias("n"))
        return (summed.groupBy(F.window("slot", WINDOW_LENGTH, WINDOW_SLIDE).alias("w"), "tag")
                .agg(F.sum("n").alias("n")).select(F.col("w.end").alias("window_end"), "tag", "n"))

    def _latest_before(self, batch_id: int) -> int | None:
        """Time of the latest post of all earlier batches, as the batch before noted it."""
        return self.tables.read_batch("trend_progress", PROGRESS, batch_id - 1).agg(F.max("latest_us")).first()[0]

    def compact(self) -> None:
        """Merge the finished batches of every table."""
        for name, schema, order in (("trend_slots", SLOTS, ["slot"]), ("trend_progress", PROGRESS, None), ("trends", MESSAGES, ["window_end"])):
            self.tables.compact(name, schema, order)

    def write_batch(self, occurrences: DataFrame, batch_id: int) -> None:
        """Store the batch's counts, then publish the windows that it closes."""
        slots = (occurrences.groupBy(F.window("created_at", WINDOW_SLIDE).alias("w"), "tag")
                 .agg(F.count(F.lit(1)).alias("n"), F.max("created_at").alias("latest"))
                 .select(F.col("w.start").alias("slot"), "tag", "n", "latest").persist())
        try:
            latest = slots.agg(F.max(F.unix_micros("latest"))).first()[0]
            self.tables.write("trend_slots", slots.drop("latest"), batch_id, ["slot"])
        finally:
            slots.unpersist()
        before = self._latest_before(batch_id)
        now = max((t for t in (before, latest) if t is not None), default=None)
        self.tables.write("trend_progress", self.spark.createDataFrame([(now,)], PROGRESS), batch_id)
        if now is None or now == before:
            self.tables.write("trends", self.spark.createDataFrame([], MESSAGES), batch_id)
            return
        end_us = F.unix_micros("window_end")
        closing = end_us <= now - self.delay_us
        if before is not None:
            closing &= end_us > before - self.delay_us
        since = None if before is None else before - self.delay_us - self.window_us
        top = top_tags(self.counts(batch_id, since, now - self.delay_us).where(closing), self.k)
        self.tables.write("trends", trend_messages(top, self.channel), batch_id)

    def top(self) -> DataFrame:
        """The top tags of every window seen so far, closed or not."""
        return top_tags(self.counts(), self.k)

    def messages(self) -> DataFrame:
        return self.tables.read("trends", MESSAGES).drop("batch_id")


def start_trend_query(posts: DataFrame, trend_store: TrendStore, checkpoint: str,
                      trigger: dict | None = None, name: str | None = None,
                      compactor: Compactor | None = None) -> StreamingQuery:
    """Count every landed post's hashtags (no quality filter) by creation time."""
    compactor = compactor or Compactor(trend_store)

    def process(df: DataFrame, batch_id: int) -> None:
        trend_store.write_batch(df, batch_id)
        compactor.after(batch_id)

    writer = (explode_hashtags(posts).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
