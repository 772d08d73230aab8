"""Choosing, learning and measuring sentiment models with labeled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text, remove_stop_words, tokenize
from postpulse.operators.bayes import NaiveBayesModel
from postpulse.operators.evaluate import label_to_polarity
from postpulse.operators.sentence_training import train_lexicon
from postpulse.operators.sentences import Lexicon, sentiment_columns
from postpulse.operators.tuning import cross_validate
from postpulse.plans.inputs import load_lexicon, train_model
from postpulse.session import new_work_dir
from postpulse.sources.tables import read_heldout_posts, read_stop_words
from postpulse.sources.training import read_training_table, usable_rows


def tune_and_save(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Cross-validate the classifier's settings, train the chosen one on all rows and save it for the scoring jobs."""
    stop_words = tuple(r.word for r in read_stop_words(spark, data_dir).where("word is not null").distinct().orderBy("word").collect())
    cleaned = usable_rows(read_training_table(spark, data_dir)).select("id", F.col("polarity").alias("label"), clean_text("tweet").alias("cleaned"))
    docs = cleaned.select("id", "label", tokenize("cleaned").alias("tokens"), tokenize(remove_stop_words("cleaned", stop_words)).alias("reduced")).checkpoint()
    settings = cross_validate(docs)
    best = settings.where("chosen").first()
    model = NaiveBayesModel.train(docs, tokens="reduced" if best.stop_words_removed else "tokens")
    model.smoothing, model.stop_words = best.smoothing, stop_words if best.stop_words_removed else ()
    model.save(model_dir or new_work_dir(spark, "tuned-model"))
    return settings


def train_sentence_scorer(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> Lexicon:
    """Learn a sentence scorer from the labeled corpus and save it. ``Lexicon.load`` reads it again; ``Enrichment`` takes it as its lexicon."""
    posts = usable_rows(read_training_table(spark, data_dir)).select(F.col("polarity").alias("label"), clean_text("tweet").alias("cleaned"))
    return train_lexicon(posts, model_dir or new_work_dir(spark, "sentence-scorer"))


def heldout_sentence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out post with the label that the learned sentence scorer gives it."""
    lexicon = train_sentence_scorer(spark, data_dir)
    posts = read_heldout_posts(spark, data_dir).where("tweet is not null").withColumn("cleaned", clean_text("tweet"))
    return sentiment_columns(posts, ["id"], lexicon=lexicon).select("id", "polarity", "sentiment")


def heldout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and precision of both analyzers for each polarity, over held-out posts whose cleaned text is not in the training corpus."""
    training = usable_rows(read_training_table(spark, data_dir)).select(clean_text("tweet").alias("cleaned")).distinct()
    posts = (read_heldout_posts(spark, data_dir).where("polarity is not null and tweet is not null")
             .select("id", F.col("polarity").alias("label"), clean_text("tweet").alias("cleaned")).join(training, "cleaned", "left_anti"))
    labeled = sentiment_columns(posts, ["id"], lexicon=load_lexicon(spark, data_dir))
    both = train_model(spark, data_dir).predict(labeled.withColumn("tokens", tokenize("cleaned")), ["id"], carry=["label", "sentiment"])
    predictions = both.select("label", F.explode(F.array(
        F.struct(F.lit("bayes").alias("analyzer"), F.col("polarity").alias("predicted")),
        F.struct(F.lit("sentence").alias("analyzer"), label_to_polarity(F.col("sentiment")).cast("int").alias("predicted")))).alias("p")).select("label", "p.*")
    # A row counts for its label and for its prediction.
    sides = predictions.where("predicted is not null").select("analyzer", F.explode(F.array(
        F.struct(F.col("label").alias("polarity"), F.lit(1).alias("labeled"), F.lit(0).alias("of"), (F.col("label") == F.col("predicted")).cast("int").alias("right")),
        F.struct(F.col("predicted").alias("polarity"), F.lit(0).alias("labeled"), F.lit(1).alias("of"), F.lit(0).alias("right")))).alias("s")).select("analyzer", "s.*")
    counts = sides.groupBy("analyzer", "polarity").agg(F.sum("labeled").alias("n_labeled"), F.sum("of").alias("n_predicted"), F.sum("right").alias("n_correct"))
    return counts.select("*", F.try_divide(F.lit(100.0) * F.col("n_correct"), F.col("n_labeled")).alias("recall"),
                         F.try_divide(F.lit(100.0) * F.col("n_correct"), F.col("n_predicted")).alias("precision"))
