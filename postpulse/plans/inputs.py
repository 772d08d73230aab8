"""Shared inputs of the batch jobs: accepted posts, the model and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text, tokenize
from postpulse.operators.bayes import NaiveBayesModel, polarity_to_label
from postpulse.operators.filters import first_delivery, quality_rule
from postpulse.operators.records import direct_records, enrich
from postpulse.operators.sentences import Lexicon
from postpulse.operators.topics import TopicTerms
from postpulse.session import new_work_dir
from postpulse.sources import tables
from postpulse.sources.terms import load_terms
from postpulse.sources.training import read_training_table, usable_rows


def passes_direct_filters(terms: TopicTerms):
    """The quality rules and keyword tracking, as one predicate.

    Conjuncts are evaluated left to right and stop at the first false one,
    so the cheap rules come first and the word split of tracking runs only
    on rows that pass them."""
    return quality_rule() & terms.track(F.col("text"))


def accepted_raw_posts(posts: DataFrame, terms: TopicTerms) -> DataFrame:
    """Raw rows passing tracking and quality, one per id (earliest passing delivery)."""
    return first_delivery(posts.where(passes_direct_filters(terms)))


def training_documents(training: DataFrame) -> DataFrame:
    """Usable labeled rows as (label, tokens) documents."""
    return usable_rows(training).select(F.col("polarity").alias("label"),
                                        tokenize(clean_text(F.col("tweet"))).alias("tokens"))


def train_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> NaiveBayesModel:
    """Train on every usable training row and save the model's table, in a fresh folder
    if none is given. Jobs that only score can load it from there with NaiveBayesModel.load."""
    model_dir = model_dir or new_work_dir(spark, "naive-bayes")
    NaiveBayesModel.train(training_documents(read_training_table(spark, data_dir))).save(model_dir)
    return NaiveBayesModel.load(spark, model_dir)


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The scorer's lexicon, read once and folded into plans when small."""
    return Lexicon(tables.read_lexicon(spark, data_dir))


class Enrichment:
    """Everything the enrichment of one job run needs, loaded once."""

    def __init__(self, spark: SparkSession, data_dir: str, model: NaiveBayesModel | None = None,
                 scorer=None, stop_words: list[str] | None = None, lexicon: Lexicon | None = None):
        self.spark = spark
        self.terms = load_terms(spark, data_dir)
        self.lexicon = lexicon or load_lexicon(spark, data_dir)
        # A job scores many batches, so the model's gain table is derived once.
        self.model = model or train_model(spark, data_dir).prepared(new_work_dir(spark, "naive-bayes-gains"))
        self.scorer = scorer
        self.stop_words = stop_words

    def enrich_direct(self, raw: DataFrame, keys: list[str], carry: list[str] | None = None):
        """Enrich raw posts on the direct path (tracked hashtags only)."""
        return self.enrich_decoded(direct_records(raw, self.terms), keys, carry)

    def enrich_decoded(self, decoded: DataFrame, keys: list[str], carry: list[str] | None = None):
        """Enrich decoded transport records (all hashtags kept)."""
        return enrich(decoded, keys, self.terms, self.lexicon, self.model, carry=carry,
                      scorer=self.scorer, stop_words=self.stop_words)


def accepted_labeled(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    """The accepted posts with the classifier's label and the columns ``carry`` of direct_records.

    Sentences are not scored, and other columns don't reach the shuffle."""
    terms, model = load_terms(spark, data_dir), train_model(spark, data_dir)
    posts = direct_records(accepted_raw_posts(tables.read_posts(spark, data_dir), terms), terms)
    posts = posts.select("id", *carry, model.tokens(clean_text("full_text")).alias("tokens"))
    return model.predict(posts, ["id"], carry=list(carry)).withColumn("sentiment_ml", polarity_to_label(F.col("polarity")))


def accepted_enriched(spark: SparkSession, data_dir: str,
                      enrichment: Enrichment | None = None) -> DataFrame:
    """The accepted posts of the whole landed table, enriched; one row per id."""
    e = enrichment or Enrichment(spark, data_dir)
    raw = accepted_raw_posts(tables.read_posts(spark, data_dir), e.terms)
    return e.enrich_direct(raw, ["id"], carry=["received_at"])
