"""The topic term table, read once when a job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.operators.topics import TopicTerms
from postpulse.sources.tables import read_table


def read_terms(spark: SparkSession, base: str) -> DataFrame:
    """All terms, values unchanged: id, name, keywords (raw comma-separated)."""
    return read_table(spark, base, "topic_terms", schemas.TERM)


def read_terms_jdbc(spark: SparkSession, url: str, table: str = "Terms",
                    properties: dict | None = None) -> DataFrame:
    """The same table from a relational store."""
    return spark.read.jdbc(url, table, properties=properties or {}).select("id", "name", "keywords")


def load_terms(spark: SparkSession, base: str) -> TopicTerms:
    """Read the terms once and fold them into a value shared with every task."""
    return TopicTerms.load(read_terms(spark, base))
