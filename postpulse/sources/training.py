"""The labeled training corpus: explicit six-column schema, usable rows and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.sources.tables import read_table


def read_training_table(spark: SparkSession, base: str) -> DataFrame:
    """The labeled corpus stored as a table, under the six-column schema."""
    return read_table(spark, base, "training_posts", schemas.TRAINING_ROW)


def read_training_csv(spark: SparkSession, path: str, encoding: str = "UTF-8",
                      escape: str = '"') -> DataFrame:
    """A headerless six-column CSV under the fixed schema.

    A field that is not an integer polarity reads as null and is then
    rejected, instead of failing the job. Doubled quotes inside a quoted
    field are read as one quote, and a quoted empty text stays an empty
    (usable) text; only a missing field is null.
    """
    return (spark.read.schema(schemas.TRAINING_ROW)
            .option("header", "false").option("mode", "PERMISSIVE")
            .option("nullValue", "\u0000")
            .option("encoding", encoding).option("escape", escape).csv(path))


def usable_rows(training: DataFrame) -> DataFrame:
    """Rows with an integer polarity and a present text; repeats kept."""
    return (training.where(F.col("polarity").isNotNull() & F.col("tweet").isNotNull())
            .select("polarity", "id", "tweet"))


def rejected_rows(training: DataFrame) -> DataFrame:
    """Rows that cannot be used, with the reason: bad_polarity or null_text."""
    return (training.where(F.col("polarity").isNull() | F.col("tweet").isNull())
            .select("id", "polarity", "tweet",
                    F.when(F.col("polarity").isNull(), "bad_polarity")
                    .otherwise("null_text").alias("reason")))
