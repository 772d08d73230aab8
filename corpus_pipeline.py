"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept, and its result is
stored as Parquet in the cluster's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import exact_dedup, near_dedup, packing, quality
from postpulse.session import new_work_dir
from postpulse.sources.tables import read_table


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return quality.cleaned(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.without_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token pieces with their places in sequences."""
    return packing.packed_documents(docs)


STAGES = [("quality", clean), ("exact_dedup", drop_copies), ("near_dedup", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
