"""Readers for stored tables under a base folder, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postpulse import schemas


def table_path(base: str, name: str) -> str:
    """Path of a stored table in a base folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """A Parquet table; with a schema, columns are selected and cast to it."""
    df = spark.read.parquet(table_path(base, name))
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_posts(spark: SparkSession, base: str) -> DataFrame:
    """Landed raw posts under the fixed schema."""
    return read_table(spark, base, "posts_raw", schemas.RAW_POST)


def read_wire_records(spark: SparkSession, base: str) -> DataFrame:
    """Transport records with their log positions."""
    return read_table(spark, base, "wire_records", schemas.WIRE_ENVELOPE)


def read_stored_users(spark: SparkSession, base: str) -> DataFrame:
    """The users table already stored."""
    return read_table(spark, base, "stored_users", schemas.USERS_TABLE)


def read_stored_posts(spark: SparkSession, base: str) -> DataFrame:
    """The posts table already stored."""
    return read_table(spark, base, "stored_posts", schemas.POSTS_TABLE)


def read_stored_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """The hashtag dimension already stored."""
    return read_table(spark, base, "stored_hashtags", schemas.HASHTAGS_TABLE)


def read_lexicon(spark: SparkSession, base: str) -> DataFrame:
    """Word weights of the sentence scorer."""
    return read_table(spark, base, "lexicon").select(F.col("word").cast("string"),
                                                     F.col("weight").cast("int"))


def read_heldout_posts(spark: SparkSession, base: str) -> DataFrame:
    """Labeled posts kept apart from training; a repeated id is the same row again and counts once."""
    return read_table(spark, base, "heldout_posts", schemas.HELDOUT_ROW).dropDuplicates(["id"])


def read_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """The stop list for optional stop-word removal."""
    return read_table(spark, base, "stop_words").select(F.col("word").cast("string"))


def stream_path(spark: SparkSession, base: str, name: str) -> str:
    """A path a file stream source can follow for a stored table.

    A table stored as a folder is followed as that folder. A table stored as
    one file is followed through a glob that matches just that file, since a
    file stream source needs a folder or a glob.
    """
    path = table_path(base, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"
