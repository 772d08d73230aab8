"""Accuracy of the classifier against labeled rows, and label conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text, tokenize
from postpulse.operators.bayes import NaiveBayesModel

EVALUATION_SAMPLE_SIZE = 10_000


def label_to_polarity(label: Column) -> Column:
    """Both negative labels give 0.0, both positive labels 4.0, anything else 2.0."""
    return (F.when(label.isin("VERY_NEGATIVE", "NEGATIVE"), F.lit(0.0))
            .when(label.isin("POSITIVE", "VERY_POSITIVE"), F.lit(4.0))
            .otherwise(F.lit(2.0)))


def ml_label_polarity(label: Column) -> Column:
    """Polarity of a classifier label: NEGATIVE 0, POSITIVE 4, anything else 2."""
    return (F.when(label == "NEGATIVE", F.lit(0.0)).when(label == "POSITIVE", F.lit(4.0))
            .otherwise(F.lit(2.0)))


def evaluation_sample(usable: DataFrame, n: int = EVALUATION_SAMPLE_SIZE) -> DataFrame:
    """The first n usable rows by (id, polarity, tweet): a reproducible sample."""
    return usable.orderBy("id", "polarity", "tweet").limit(n).select("id", "polarity", "tweet")


def predict_labeled(rows: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """polarity, predicted, n: labeled rows grouped by (polarity, tweet) and predicted once."""
    grouped = (rows.groupBy("polarity", "tweet").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("tokens", tokenize(clean_text(F.col("tweet")))))
    scored = model.predict(grouped.withColumnRenamed("polarity", "label"),
                           ["label", "tweet"], "tokens", carry=["n"])
    return scored.select(F.col("label").alias("polarity"), F.col("polarity").alias("predicted"), "n")


def accuracy(predicted: DataFrame) -> DataFrame:
    """One row: n_rows, n_correct, accuracy (percent, null without rows)."""
    return predicted.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("polarity") == F.col("predicted"), F.col("n"))),
                   F.lit(0)).cast("long").alias("n_correct")
    ).select("n_rows", "n_correct",
             F.try_divide(F.lit(100.0) * F.col("n_correct"), F.col("n_rows").cast("double"))
             .alias("accuracy"))


def confusion(predicted: DataFrame) -> DataFrame:
    return (predicted.groupBy("polarity", "predicted").agg(F.sum("n").cast("long").alias("n")))
