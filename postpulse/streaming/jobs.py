"""The streaming jobs: direct, producer and consumer, each with its sinks.

Every job reads its terms and model once at start, filters before any
per-batch work, and writes through replay-safe sinks; each streaming query
has its own checkpoint folder, so a restart resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from postpulse import schemas
from postpulse.functions.avro import SCHEMA_ID, decode_message, encode_message
from postpulse.operators.filters import first_delivery, quality_rule
from postpulse.operators.records import bad_wire_records, from_wire, to_wire
from postpulse.plans.inputs import Enrichment
from postpulse.streaming.alerts import AlertStore
from postpulse.streaming.fan_out import PostStore
from postpulse.streaming.tables import COMPACT_EVERY, BatchTables, Compactor
from postpulse.streaming.trends import TrendStore, start_trend_query

DIRECT_TRIGGER = {"processingTime": "10 seconds"}
CONSUMER_TRIGGER = {"processingTime": "2 seconds"}

POSITIONS = StructType([
    StructField("wire_partition", IntegerType()), StructField("wire_offset", LongType()),
    StructField("id", LongType()), StructField("full_text", StringType()),
    StructField("location", StringType()), StructField("created_at", StringType()),
    StructField("user_id", LongType())])
REJECTS = StructType([
    StructField("wire_partition", IntegerType()), StructField("wire_offset", LongType()),
    StructField("id", LongType()), StructField("created_at", StringType()),
    StructField("reason", StringType())])


def _id_bounds(batch: DataFrame):
    """Smallest and largest post id of a (persisted) micro-batch."""
    return batch.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()


def _without_earlier(df: DataFrame, earlier_ids: DataFrame, bounds) -> DataFrame:
    """Rows whose id no earlier batch took. The history read is limited to the
    batch's id range (ids grow with time), so its cost follows the batch,
    not the history."""
    if bounds["lo"] is None:
        return df
    seen = earlier_ids.where(F.col("id").between(bounds["lo"], bounds["hi"]))
    return df.join(seen, "id", "left_anti")


@dataclass
class RunningJob:
    queries: list[StreamingQuery] = field(default_factory=list)
    compactors: list[Compactor] = field(default_factory=list)

    def wait(self) -> None:
        for q in self.queries:
            q.awaitTermination()
        for c in self.compactors:
            c.wait()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()
        for c in self.compactors:
            c.wait()


def accepted_posts(batch: DataFrame, enrichment: Enrichment) -> DataFrame:
    """Tracked quality posts of a batch, first delivery per id."""
    return first_delivery(batch.where(quality_rule() & enrichment.terms.track(F.col("text"))))


def start_direct_job(spark: SparkSession, posts: DataFrame, enrichment: Enrichment,
                     post_store: PostStore, trend_store: TrendStore | None,
                     checkpoint_root: str, trigger: dict | None = None,
                     compact_every: int = COMPACT_EVERY, alert_store: AlertStore | None = None) -> RunningJob:
    """Follow landed posts: accept, enrich, store and publish, and raise alerts; trends alongside."""
    compactors = [Compactor(s, compact_every) for s in (post_store, alert_store) if s is not None]

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted = post_store.first_deliveries(accepted_posts(batch, enrichment), batch_id, _id_bounds(batch))
            enriched = enrichment.enrich_direct(accepted, ["id"], carry=["received_at"])
            post_store.write_batch(enriched, batch_id)
            if alert_store is not None:
                alert_store.write_batch(post_store.changes(batch_id), batch_id)
            for compactor in compactors:
                compactor.after(batch_id)
        finally:
            batch.unpersist()

    job = RunningJob(compactors=list(compactors))
    job.queries.append(
        posts.writeStream.option("checkpointLocation", f"{checkpoint_root}/direct")
        .foreachBatch(process).trigger(**(trigger or DIRECT_TRIGGER)).start())
    if trend_store is not None:
        job.compactors.append(Compactor(trend_store, compact_every))
        job.queries.append(start_trend_query(posts, trend_store, f"{checkpoint_root}/trends",
                                             trigger or DIRECT_TRIGGER, compactor=job.compactors[-1]))
    return job


# Spark's Avro file format, addressed by class name: the short name needs the
# external Avro module registered, the class ships with Spark.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


class WireOutbox:
    """Transport records written per batch: the folder form of the transport topic.

    Records carry no key. ``fmt`` is "parquet" or AVRO_FORMAT."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.tables = BatchTables(spark, root, fmt)

    def sent_before(self, batch_id: int) -> DataFrame:
        return self.tables.read("wire", schemas.WIRE_RECORD, before=batch_id).select("id")

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        self.tables.write("wire", records.select(*schemas.WIRE_RECORD.fieldNames()), batch_id, ["id"])

    def records(self) -> DataFrame:
        return self.tables.read("wire", schemas.WIRE_RECORD).drop("batch_id")

    def compact(self) -> None:
        self.tables.compact("wire", schemas.WIRE_RECORD, ["id"])


MESSAGE = StructType([StructField("id", LongType()), StructField("value", BinaryType())])
POST_ID = StructType([StructField("id", LongType())])


class MessageOutbox:
    """Transport records as Avro messages for a topic, written per batch.

    The ``value`` of ``messages`` is what Spark's topic writer sends; messages have no key. Posts with
    a null that the message schema forbids are set aside in ``rejects``."""

    def __init__(self, spark: SparkSession, root: str, schema_id: int = SCHEMA_ID):
        self.tables = BatchTables(spark, root)
        self.schema_id = schema_id

    def sent_before(self, batch_id: int) -> DataFrame:
        """Posts that need no message any more: those sent, and those that can't be."""
        return (self.tables.read("messages", MESSAGE, before=batch_id).select("id")
                .unionByName(self.tables.read("rejects", POST_ID, before=batch_id).select("id")))

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        value = encode_message(F.struct(*schemas.WIRE_MESSAGE.fieldNames()), schemas.WIRE_MESSAGE, self.schema_id)
        encoded = records.select("id", value.alias("value")).persist()
        try:
            self.tables.write("rejects", encoded.where(F.col("value").isNull()).select("id"), batch_id, ["id"])
            self.tables.write("messages", encoded.where(F.col("value").isNotNull()), batch_id, ["id"])
        finally:
            encoded.unpersist()

    def messages(self) -> DataFrame:
        return self.tables.read("messages", MESSAGE).drop("batch_id")

    def rejects(self) -> DataFrame:
        return self.tables.read("rejects", POST_ID).drop("batch_id")

    def compact(self) -> None:
        self.tables.compact("messages", MESSAGE, ["id"])
        self.tables.compact("rejects", POST_ID, ["id"])


def start_producer_job(spark: SparkSession, posts: DataFrame, enrichment: Enrichment,
                       outbox: WireOutbox | MessageOutbox, trend_store: TrendStore | None, checkpoint_root: str,
                       trigger: dict | None = None, compact_every: int = COMPACT_EVERY) -> RunningJob:
    """Follow landed posts and send the accepted ones as transport records, unscored."""
    compactor = Compactor(outbox, compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted = _without_earlier(accepted_posts(batch, enrichment), outbox.sent_before(batch_id), _id_bounds(batch))
            outbox.write_batch(to_wire(accepted), batch_id)
            compactor.after(batch_id)
        finally:
            batch.unpersist()

    job = RunningJob(compactors=[compactor])
    job.queries.append(
        posts.writeStream.option("checkpointLocation", f"{checkpoint_root}/producer")
        .foreachBatch(process).trigger(**(trigger or DIRECT_TRIGGER)).start())
    if trend_store is not None:
        job.compactors.append(Compactor(trend_store, compact_every))
        job.queries.append(start_trend_query(posts, trend_store, f"{checkpoint_root}/trends",
                                             trigger or DIRECT_TRIGGER, compactor=job.compactors[-1]))
    return job


def new_positions(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """One row per position of a (persisted) batch that is not among the ``earlier`` ones."""
    records = batch.dropDuplicates(["wire_partition", "wire_offset"])
    bounds = batch.agg(F.min("wire_offset").alias("lo"), F.max("wire_offset").alias("hi")).first()
    if bounds["lo"] is None:
        return records
    seen = (earlier.where(F.col("wire_offset").between(bounds["lo"], bounds["hi"]))
            .select("wire_partition", "wire_offset"))
    return records.join(seen, ["wire_partition", "wire_offset"], "left_anti")


DAMAGED = StructType([f for f in schemas.TOPIC_MESSAGE.fields if f.name != "wire_timestamp"])


class MessageLog:
    """Avro messages of a topic, decoded per batch; damaged ones are set aside with their bytes."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = BatchTables(spark, root)

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Decode the messages of a (persisted) batch whose positions no earlier one has."""
        position = ["wire_partition", "wire_offset"]
        earlier = (self.tables.read("records", schemas.WIRE_ENVELOPE, before=batch_id).select(*position)
                   .unionByName(self.tables.read("damaged", DAMAGED, before=batch_id).select(*position)))
        record = decode_message(F.col("value"), schemas.WIRE_MESSAGE)
        decoded = new_positions(messages, earlier).withColumn("record", record).persist()
        try:
            self.tables.write("damaged", decoded.where(F.col("record").isNull()).select(*DAMAGED.fieldNames()), batch_id, ["wire_offset"])
            whole = decoded.where(F.col("record").isNotNull()).select("record.*", *position, "wire_timestamp")
            self.tables.write("records", whole.select(*schemas.WIRE_ENVELOPE.fieldNames()), batch_id, ["wire_offset"])
        finally:
            decoded.unpersist()

    def batch_records(self, batch_id: int) -> DataFrame:
        return self.tables.read_batch("records", schemas.WIRE_ENVELOPE, batch_id)

    def records(self) -> DataFrame:
        return self.tables.read("records", schemas.WIRE_ENVELOPE).drop("batch_id")

    def damaged(self) -> DataFrame:
        return self.tables.read("damaged", DAMAGED).drop("batch_id")

    def compact(self) -> None:
        self.tables.compact("records", schemas.WIRE_ENVELOPE, ["wire_offset"])
        self.tables.compact("damaged", DAMAGED, ["wire_offset"])


class WireLog:
    """Record positions consumed so far and records rejected for a bad time."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = BatchTables(spark, root)

    def new_records(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row per position not consumed by an earlier batch."""
        return new_positions(batch, self.tables.read("positions", POSITIONS, before=batch_id))

    def write_batch(self, records: DataFrame, batch_id: int) -> None:
        positions = records.select("wire_partition", "wire_offset", "id", "full_text", "location",
                                   "created_at", F.col("user.id").alias("user_id"))
        self.tables.write("positions", positions, batch_id, ["wire_offset"])
        self.tables.write("rejects", bad_wire_records(records), batch_id)

    def positions(self) -> DataFrame:
        return self.tables.read("positions", POSITIONS).drop("batch_id")

    def rejects(self) -> DataFrame:
        return self.tables.read("rejects", REJECTS).drop("batch_id")

    def compact(self) -> None:
        self.tables.compact("positions", POSITIONS, ["wire_offset"])
        self.tables.compact("rejects", REJECTS)


def earliest_record_per_post(decoded: DataFrame) -> DataFrame:
    """A post re-sent at several positions: the record with the earliest
    wire_timestamp, then the smallest (wire_partition, wire_offset)."""
    from pyspark.sql import Window
    w = Window.partitionBy("id").orderBy("wire_timestamp", "wire_partition", "wire_offset")
    return decoded.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def start_consumer_job(spark: SparkSession, records: DataFrame, enrichment: Enrichment,
                       wire_log: WireLog, post_store: PostStore, checkpoint_root: str,
                       trigger: dict | None = None, compact_every: int = COMPACT_EVERY,
                       message_log: MessageLog | None = None) -> RunningJob:
    """Consume transport records: quarantine bad times, enrich all, store and publish.

    With a ``message_log``, ``records`` are the Avro messages of a topic, which it decodes first."""
    compactors = [Compactor(s, compact_every) for s in (post_store, wire_log, message_log) if s is not None]

    def process(batch: DataFrame, batch_id: int) -> None:
        if message_log is not None:
            message_log.write_batch(batch, batch_id)
            batch = message_log.batch_records(batch_id)
        batch = batch.persist()
        try:
            fresh = wire_log.new_records(batch, batch_id)
            wire_log.write_batch(fresh, batch_id)
            decoded = from_wire(fresh, extra=["wire_timestamp"])
            firsts = earliest_record_per_post(decoded).withColumn("received_at", F.col("wire_timestamp"))
            firsts = post_store.first_deliveries(firsts, batch_id, _id_bounds(batch))
            enriched = enrichment.enrich_decoded(firsts, ["id"], carry=["received_at"])
            post_store.write_batch(enriched, batch_id)
            for compactor in compactors:
                compactor.after(batch_id)
        finally:
            batch.unpersist()

    job = RunningJob(compactors=compactors)
    job.queries.append(
        records.writeStream.option("checkpointLocation", f"{checkpoint_root}/consumer")
        .foreachBatch(process).trigger(**(trigger or CONSUMER_TRIGGER)).start())
    return job
