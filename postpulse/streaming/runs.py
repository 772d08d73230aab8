"""Bounded runs of the streaming jobs over a folder of tables.

Each run follows the landed posts (or transport records) of ``data_dir`` as
a stream until it has caught up (``availableNow``), in a fresh work folder
below the session's checkpoint root, and returns the job's final result
read back from its sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.plans.inputs import Enrichment
from postpulse.session import new_work_dir
from postpulse.sources import tables
from postpulse.streaming.alerts import AlertStore
from postpulse.streaming.fan_out import PostStore
from postpulse.streaming.jobs import (MessageLog, MessageOutbox, WireLog, WireOutbox, start_consumer_job,
                                      start_direct_job, start_producer_job)
from postpulse.streaming.sources import message_stream, post_stream, wire_stream
from postpulse.streaming.tables import COMPACT_EVERY
from postpulse.streaming.trends import TrendStore, start_trend_query

CATCH_UP = {"availableNow": True}

ENRICHED_OUTPUT = ["id", "full_text", "location", "sentiment", "sentiment_ml", "created_at",
                   "hashtags", "user", "categories"]


def post_store_for(spark: SparkSession, data_dir: str, root: str) -> PostStore:
    """Sink tables of one run, over the stored tables of ``data_dir``."""
    return PostStore(spark, f"{root}/tables", tables.read_stored_users(spark, data_dir),
                     tables.read_stored_posts(spark, data_dir),
                     tables.read_stored_hashtags(spark, data_dir))


def run_direct(spark: SparkSession, data_dir: str, source: str | None = None,
               root: str | None = None, max_files_per_trigger: int | None = None,
               enrichment: Enrichment | None = None, compact_every: int = COMPACT_EVERY):
    """Run the direct job (with its trend branch) until caught up."""
    root = root or new_work_dir(spark, "direct-job")
    enrichment = enrichment or Enrichment(spark, data_dir)
    store = post_store_for(spark, data_dir, root)
    trends = TrendStore(spark, f"{root}/trends")
    posts = post_stream(spark, source or tables.stream_path(spark, data_dir, "posts_raw"),
                        max_files_per_trigger)
    job = start_direct_job(spark, posts, enrichment, store, trends, f"{root}/checkpoints", CATCH_UP, compact_every)
    job.wait()
    return store, trends


def direct_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The direct job's result: the enriched accepted posts, one row per id."""
    store, _ = run_direct(spark, data_dir)
    return store.enriched().select(*ENRICHED_OUTPUT)


def fan_out_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sink after the direct job has caught up."""
    store, _ = run_direct(spark, data_dir)
    return store.sink_counts()


def run_alerts(spark: SparkSession, data_dir: str, source: str | None = None, root: str | None = None,
               max_files_per_trigger: int | None = None, enrichment: Enrichment | None = None) -> tuple[PostStore, AlertStore]:
    """Run the direct job with its alerts, without trends, until caught up."""
    root = root or new_work_dir(spark, "alert-job")
    store, alerts = post_store_for(spark, data_dir, root), AlertStore(spark, f"{root}/alerts")
    posts = post_stream(spark, source or tables.stream_path(spark, data_dir, "posts_raw"), max_files_per_trigger)
    start_direct_job(spark, posts, enrichment or Enrichment(spark, data_dir), store, None, f"{root}/checkpoints", CATCH_UP,
                     alert_store=alerts).wait()
    return store, alerts


def topic_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative posts per topic and hour against the day before, and whether the hour raised an alert."""
    return run_alerts(spark, data_dir)[1].shifts()


def trend_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend stream's top ten per window after it has caught up."""
    root = new_work_dir(spark, "trend-job")
    trends = TrendStore(spark, f"{root}/trends")
    posts = post_stream(spark, tables.stream_path(spark, data_dir, "posts_raw"))
    start_trend_query(posts, trends, f"{root}/checkpoints/trends", trigger=CATCH_UP).awaitTermination()
    return trends.top()


def run_producer(spark: SparkSession, data_dir: str, with_trends: bool = True, as_messages: bool = False,
                 source: str | None = None, root: str | None = None, max_files_per_trigger: int | None = None):
    """Run the producer job (and its trend branch) until caught up."""
    root = root or new_work_dir(spark, "producer-job")
    enrichment = Enrichment(spark, data_dir, model=_no_model())
    outbox = (MessageOutbox if as_messages else WireOutbox)(spark, f"{root}/transport")
    trends = TrendStore(spark, f"{root}/trends") if with_trends else None
    posts = post_stream(spark, source or tables.stream_path(spark, data_dir, "posts_raw"), max_files_per_trigger)
    start_producer_job(spark, posts, enrichment, outbox, trends, f"{root}/checkpoints",
                       CATCH_UP).wait()
    return outbox, trends


def _no_model():
    """The producer scores nothing; it needs the terms only."""
    return _Unscored()


class _Unscored:
    def predict(self, *args, **kwargs):
        raise RuntimeError("the producer job does not score posts")


def producer_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transport records the producer job wrote, one per accepted post."""
    outbox, _ = run_producer(spark, data_dir)
    return outbox.records()


def wire_stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transport records written by the producer's sending branch alone."""
    outbox, _ = run_producer(spark, data_dir, with_trends=False)
    return outbox.records()


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Avro messages that the producer sends, one per accepted post that can be encoded."""
    outbox, _ = run_producer(spark, data_dir, with_trends=False, as_messages=True)
    return outbox.messages()


def read_topic(spark: SparkSession, source: str, root: str | None = None, max_files_per_trigger: int | None = None) -> MessageLog:
    """Decode the topic messages landed in a folder until caught up. The log holds records and damaged messages."""
    root = root or new_work_dir(spark, "topic-reader")
    log = MessageLog(spark, f"{root}/messages")
    messages = message_stream(spark, source, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            log.write_batch(batch, batch_id)
        finally:
            batch.unpersist()

    (messages.writeStream.option("checkpointLocation", f"{root}/checkpoints/reader")
     .foreachBatch(process).trigger(**CATCH_UP).start().awaitTermination())
    return log


def run_consumer(spark: SparkSession, data_dir: str, source: str | None = None,
                 root: str | None = None, max_files_per_trigger: int | None = None):
    """Run the consumer job until caught up."""
    root = root or new_work_dir(spark, "consumer-job")
    enrichment = Enrichment(spark, data_dir)
    store = post_store_for(spark, data_dir, root)
    log = WireLog(spark, f"{root}/wire-log")
    records = wire_stream(spark, source or tables.stream_path(spark, data_dir, "wire_records"),
                          max_files_per_trigger)
    start_consumer_job(spark, records, enrichment, log, store, f"{root}/checkpoints",
                       CATCH_UP).wait()
    return store, log


def consumer_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer job's result: the enriched posts, one row per id."""
    store, _ = run_consumer(spark, data_dir)
    return store.enriched().select(*ENRICHED_OUTPUT)


def wire_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport records consumed as a stream, one row per log position."""
    root = new_work_dir(spark, "wire-reader")
    log = WireLog(spark, f"{root}/wire-log")
    records = wire_stream(spark, tables.stream_path(spark, data_dir, "wire_records"))

    def process(batch, batch_id):
        log.write_batch(log.new_records(batch, batch_id), batch_id)

    (records.writeStream.option("checkpointLocation", f"{root}/checkpoints/reader")
     .foreachBatch(process).trigger(**CATCH_UP).start().awaitTermination())
    return log.positions()


def landed_posts(spark: SparkSession, data_dir: str, source: str | None = None,
                 root: str | None = None) -> DataFrame:
    """Landed raw posts ingested as a stream into an exactly-once file sink."""
    root = root or new_work_dir(spark, "post-reader")
    posts = post_stream(spark, source or tables.stream_path(spark, data_dir, "posts_raw"))
    out = posts.select("id", "received_at", "created_at", "lang", "text",
                       F.when(F.col("hashtags").isNotNull(), F.size("hashtags"))
                       .cast("int").alias("n_hashtags"))
    (out.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoints/reader")
     .trigger(**CATCH_UP).start(f"{root}/landed").awaitTermination())
    return spark.read.parquet(f"{root}/landed")


# Expected results as DuckDB SQL over the tables registered as views under their names,
# used by the tests.

LANDED_POSTS_SQL = """
select id, received_at, created_at, lang, text, len(hashtags)::int as n_hashtags from posts_raw
"""

WIRE_POSITIONS_SQL = """
select distinct wire_partition, wire_offset, id, full_text, location, created_at, "user".id as user_id
from wire_records
"""
