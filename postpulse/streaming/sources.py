"""Streaming sources: landed raw-post files and transport records.

Both are read under fixed schemas (no inference). The file source records
which files each batch read in its checkpoint, so a restart reads every
landed file exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas


def post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Raw posts landed as files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.RAW_POST).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def wire_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Transport records with their log position, landed as files under ``path``."""
    reader = spark.readStream.schema(schemas.WIRE_ENVELOPE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Topic messages with their position, landed as files under ``path``."""
    reader = spark.readStream.schema(schemas.TOPIC_MESSAGE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str,
                         starting_offsets: str = "latest") -> DataFrame:
    """The messages of a Kafka topic in the same columns. Needs the Spark Kafka connector on the classpath."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load()
            .selectExpr("partition as wire_partition", "offset as wire_offset", "timestamp as wire_timestamp", "value"))


def kafka_wire_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """Transport records from a Kafka topic whose values are JSON transport records."""
    from pyspark.sql import functions as F
    rec = F.from_json(F.col("value").cast("string"), schemas.WIRE_RECORD).alias("r")
    return (kafka_message_stream(spark, servers, topic, starting_offsets)
            .select(rec, "wire_partition", "wire_offset", "wire_timestamp")
            .select("r.*", "wire_partition", "wire_offset", "wire_timestamp"))
