"""Classifier jobs: training corpus, features, model, predictions and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text, tokenize
from postpulse.operators.bayes import NaiveBayesModel, hash_features, polarity_to_label
from postpulse.operators.evaluate import (accuracy, confusion, evaluation_sample,
                                          label_to_polarity, predict_labeled)
from postpulse.plans.inputs import train_model, training_documents
from postpulse.session import new_work_dir
from postpulse.sources.tables import read_posts, read_stored_posts
from postpulse.sources.training import read_training_table, rejected_rows, usable_rows


def usable_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows usable for training (integer polarity, present text), repeats kept."""
    return usable_rows(read_training_table(spark, data_dir))


def rejected_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows that cannot be used, with the reason."""
    return rejected_rows(read_training_table(spark, data_dir))


def _text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_posts(spark, data_dir).select("text").distinct()
            .withColumn("tokens", tokenize(clean_text(F.col("text")))))


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed raw token counts of every distinct landed text: text, feature, tf."""
    return hash_features(_text_tokens(spark, data_dir), ["text"])


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained model as rows: one per class and one per class and seen feature."""
    return train_model(spark, data_dir).model_rows()


def text_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's polarity for every distinct landed text."""
    model = train_model(spark, data_dir)
    return model.predict(_text_tokens(spark, data_dir), ["text"], "tokens")


def polarity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier label of every polarity value in the corpus."""
    pol = read_training_table(spark, data_dir).where(F.col("polarity").isNotNull())
    return pol.select("polarity").distinct().select(
        "polarity", polarity_to_label(F.col("polarity")).alias("label"))


def sentence_label_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polarity of every stored sentence label, for scoring it against labeled data."""
    return (read_stored_posts(spark, data_dir).select("sentiment").distinct()
            .select("sentiment", label_to_polarity(F.col("sentiment")).alias("polarity")))


def evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed evaluation sample: the first 10,000 usable rows by id, polarity and text."""
    return evaluation_sample(usable_training_rows(spark, data_dir))


def corpus_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy over every usable labeled row, repeats kept."""
    model = train_model(spark, data_dir)
    return accuracy(predict_labeled(usable_training_rows(spark, data_dir), model))


def sample_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on the fixed evaluation sample, with the model of the whole corpus."""
    model = train_model(spark, data_dir)
    return accuracy(predict_labeled(evaluation_rows(spark, data_dir), model))


def sample_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation-sample rows counted by true and predicted polarity."""
    model = train_model(spark, data_dir)
    return confusion(predict_labeled(evaluation_rows(spark, data_dir), model))


def train_and_save(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                   rejects_dir: str | None = None) -> DataFrame:
    """Train once: write rejected rows with their reason, save the model tables,
    and return the per-class summary of the saved model."""
    base = new_work_dir(spark, "training")
    training = read_training_table(spark, data_dir)
    rejected_rows(training).write.mode("overwrite").parquet(rejects_dir or f"{base}/rejected")
    model = NaiveBayesModel.train(training_documents(training))
    path = model_dir or f"{base}/model"
    model.save(path)
    return NaiveBayesModel.load(spark, path).summary()


# Expected results as DuckDB SQL over the tables registered as views under their names,
# used by the tests.

USABLE_TRAINING_ROWS_SQL = """
select polarity, id, tweet from training_posts where polarity is not null and tweet is not null
"""

REJECTED_TRAINING_ROWS_SQL = """
select id, polarity, tweet, case when polarity is null then 'bad_polarity' else 'null_text' end as reason
from training_posts where polarity is null or tweet is null
"""

POLARITY_LABELS_SQL = """
select distinct polarity, case when polarity = 0 then 'NEGATIVE' when polarity = 4 then 'POSITIVE'
                               else 'NEUTRAL' end as label
from training_posts where polarity is not null
"""

SENTENCE_LABEL_POLARITY_SQL = """
select distinct sentiment,
       case when sentiment in ('VERY_NEGATIVE', 'NEGATIVE') then 0.0
            when sentiment in ('POSITIVE', 'VERY_POSITIVE') then 4.0 else 2.0 end as polarity
from stored_posts
"""

EVALUATION_ROWS_SQL = f"""
select id, polarity, tweet from ({USABLE_TRAINING_ROWS_SQL}) order by id, polarity, tweet limit 10000
"""
