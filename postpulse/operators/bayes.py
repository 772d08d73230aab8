"""Multinomial Naive Bayes over hashed token counts, as joins and aggregates.

Features are 2^20 hash buckets of the tokens (Murmur3, seed 42: Spark's
built-in ``hash``), counted with no weighting. With smoothing 1, N documents,
K classes, N_c documents and T_c tokens in class c, and n_cf occurrences of
feature f in class c, a text's score for class c is

    ln((N_c + 1) / (N + K)) + sum_f tf_f * ln((n_cf + 1) / (T_c + D))

The model is two small tables: one row per class and one per (class,
feature) seen in training, so it is saved once and loaded by scoring jobs.

Scoring rewrites the sum so only features seen in training join the model:
a text with n tokens scores ``prior_c + n * ln(1 / (T_c + D))`` plus, for each
seen feature, ``tf * (ln(n_cf + 1))``. The feature table has at most D rows per
class, a bound known in advance, so it is broadcast when that bound fits the
configured size and joined by shuffle otherwise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import explode_elements, remove_stop_words, tokenize
from postpulse.sources.manifests import names_in

NUM_FEATURES = 1 << 20
SMOOTHING = 1.0

# Broadcast the per-feature model when its worst-case size is below this.
MAX_BROADCAST_MODEL_BYTES = 256 << 20


def feature_of(token: Column) -> Column:
    return F.pmod(F.hash(token), F.lit(NUM_FEATURES)).cast("int")


def hash_features(df: DataFrame, keys: list[str], tokens: str = "tokens") -> DataFrame:
    """Raw term counts of each row: keys, feature, tf. Rows with no tokens give no rows.

    ``keys`` must identify rows. Counts are made within the row, so no key is shuffled or held once for each token.
    """
    ordered = df.select(*keys, F.array_sort(F.transform(tokens, feature_of)).alias("_f"))
    # Places (from 1) at which the run of a feature ends; none without tokens.
    ends = F.filter(F.sequence(F.lit(1), F.size("_f")), lambda i: ~F.get("_f", i).eqNullSafe(F.get("_f", i - 1)))
    runs = ordered.select(*keys, "_f", ends.alias("_ends"))
    counted = F.transform("_ends", lambda end, n: F.struct(
        F.get("_f", end - 1).alias("feature"),
        (end - F.when(n > 0, F.get("_ends", n - 1)).otherwise(0)).cast("long").alias("tf")))
    return explode_elements(runs, counted, *keys, alias="_run").select(*keys, "_run.*")


def polarity_to_label(polarity: Column) -> Column:
    """0 is NEGATIVE, 4 is POSITIVE, anything else NEUTRAL."""
    return (F.when(polarity == 0, "NEGATIVE").when(polarity == 4, "POSITIVE")
            .otherwise("NEUTRAL"))


# Feature value of the one marker row each document adds, so that document
# counts come out of the same aggregate as the token counts.
DOC_MARKER = -1


@dataclass
class NaiveBayesModel:
    """Counts per (label, feature), with one marker row per label holding the
    number of documents. Class and feature tables are derived from them:
    classes (label, n_docs, n_tokens, log_prior) and features (label, feature,
    n_cf, log_likelihood). ``gains`` is the stored gain table of a prepared model. A model trained
    without its ``stop_words`` leaves them out of the texts that it labels, too."""

    counts: DataFrame
    gains: DataFrame | None = None
    smoothing: float = SMOOTHING
    stop_words: tuple[str, ...] = ()

    # -- training -------------------------------------------------------------

    @classmethod
    def train(cls, docs: DataFrame, label: str = "label", tokens: str = "tokens") -> "NaiveBayesModel":
        """Fit on every row of ``docs`` (duplicates counted), in one pass over them."""
        features = F.concat(F.array(F.lit(DOC_MARKER)),
                            F.transform(F.col(tokens), lambda t: feature_of(t)))
        per_doc = docs.select(F.col(label).cast("int").alias("label"), features.alias("_f"))
        counts = (explode_elements(per_doc, "_f", "label", alias="feature")
                  .groupBy("label", "feature").agg(F.count(F.lit(1)).alias("n")))
        return cls(counts)

    def save(self, path: str) -> None:
        self.counts.repartition("label").write.mode("overwrite").parquet(f"{path}/counts")
        if self.smoothing != SMOOTHING or self.stop_words:
            settings = self.counts.sparkSession.createDataFrame(
                [(self.smoothing, list(self.stop_words))], "smoothing double, stop_words array<string>")
            settings.write.mode("overwrite").parquet(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        model = cls(spark.read.parquet(f"{path}/counts"))
        if "settings" in names_in(spark, path):
            settings = spark.read.parquet(f"{path}/settings").first()
            model = replace(model, smoothing=settings.smoothing, stop_words=tuple(settings.stop_words))
        return model

    def tokens(self, cleaned: Column) -> Column:
        """The tokens of cleaned text that this model looks at."""
        return tokenize(remove_stop_words(cleaned, self.stop_words) if self.stop_words else cleaned)

    def prepared(self, path: str) -> "NaiveBayesModel":
        """The same model with its gain table stored in the new folder ``path``, so that
        a job which scores many batches derives it once."""
        if not self.class_list():
            return self
        self.gain_table().write.parquet(path)
        return replace(self, gains=self.counts.sparkSession.read.parquet(path))

    @property
    def classes(self) -> DataFrame:
        per_class = (self.counts.groupBy("label").agg(
            F.sum(F.when(F.col("feature") == DOC_MARKER, F.col("n"))).cast("long").alias("n_docs"),
            F.coalesce(F.sum(F.when(F.col("feature") != DOC_MARKER, F.col("n"))), F.lit(0))
            .cast("long").alias("n_tokens")))
        # K rows; the totals over them are a one-row aggregate.
        totals = per_class.agg(F.sum("n_docs").alias("_n"), F.count(F.lit(1)).alias("_k"))
        return (per_class.crossJoin(F.broadcast(totals))
                .select("label", "n_docs", "n_tokens",
                        F.log((F.col("n_docs") + self.smoothing)
                              / (F.col("_n") + F.col("_k") * self.smoothing)).alias("log_prior")))

    @property
    def features(self) -> DataFrame:
        seen = self.counts.where(F.col("feature") != DOC_MARKER).select(
            "label", "feature", F.col("n").alias("n_cf"))
        # One row per class: adaptive execution broadcasts it once it sees its size.
        return (seen.join(self.classes.select("label", "n_tokens"), "label")
                .select("label", "feature", "n_cf",
                        F.log((F.col("n_cf") + self.smoothing)
                              / (F.col("n_tokens") + NUM_FEATURES * self.smoothing))
                        .alias("log_likelihood")))

    def model_rows(self) -> DataFrame:
        """Class rows (feature null) plus one row per class and seen feature."""
        class_rows = self.classes.select(
            "label", F.lit(None).cast("int").alias("feature"), F.lit(0).cast("long").alias("n_cf"),
            F.lit(None).cast("double").alias("log_likelihood"), "n_docs", "n_tokens", "log_prior")
        feature_rows = self.features.join(self.classes, "label").select(
            "label", "feature", "n_cf", "log_likelihood", "n_docs", "n_tokens", "log_prior")
        return class_rows.unionByName(feature_rows)

    def summary(self) -> DataFrame:
        """One row per class: label, n_docs, n_tokens, log_prior, n_features."""
        counts = self.features.groupBy("label").agg(F.count(F.lit(1)).alias("n_features"))
        return (self.classes.join(counts, "label", "left")
                .select("label", "n_docs", "n_tokens", "log_prior",
                        F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features")))

    # -- scoring --------------------------------------------------------------

    def class_list(self) -> list[tuple[int, float, float]]:
        """(label, log_prior, log of the unseen-feature likelihood) per class.

        The class table has one row per distinct label, so it is small. It is read once."""
        return self._class_list

    @cached_property
    def _class_list(self) -> list[tuple[int, float, float]]:
        rows = self.classes.orderBy("label").collect()
        return [(r["label"], r["log_prior"],
                 math.log(self.smoothing) - math.log(r["n_tokens"] + NUM_FEATURES * self.smoothing)) for r in rows]

    def gain_table(self) -> DataFrame:
        """One row per seen feature: the score gain of each class over an unseen
        feature, as columns _g0.._g{K-1} in label order. At most D rows."""
        classes = self.class_list()
        unseen = {label: u for label, _, u in classes}
        return (self.features.groupBy("feature")
                .agg(*[F.sum(F.when(F.col("label") == label,
                                    F.col("log_likelihood") - F.lit(unseen[label])))
                       .alias(f"_g{i}") for i, (label, _, _) in enumerate(classes)]))

    def word_weights(self, tokens: DataFrame, high: int = 4, low: int = 0) -> DataFrame | None:
        """``tokens`` (token) with weight: how much more likely a token is in class ``high`` than in
        ``low``, as a natural logarithm. None if the model lacks one of the classes."""
        places = {label: i for i, (label, _, _) in enumerate(self.class_list())}
        if not {high, low} <= places.keys():
            return None

        def log_likelihood(label: int) -> Column:
            return F.coalesce(F.col(f"_g{places[label]}"), F.lit(0.0)) + F.lit(self.class_list()[places[label]][2])

        gains = self.gain_table() if self.gains is None else self.gains
        return (tokens.withColumn("feature", feature_of(F.col("token"))).join(gains, "feature", "left")
                .select(*tokens.columns, (log_likelihood(high) - log_likelihood(low)).alias("weight")))

    def predict(self, df: DataFrame, keys: list[str], tokens: str = "tokens",
                carry: list[str] | None = None,
                max_broadcast_bytes: int = MAX_BROADCAST_MODEL_BYTES) -> DataFrame:
        """keys + carry + polarity: the most probable class of each row.

        ``keys`` must identify rows. ``carry`` columns travel with the row
        through the single shuffle on the keys, so callers need no join back.
        Every row gets a prediction, also rows without tokens (the prior
        decides). Exact ties go to the lowest label. A model of an empty
        corpus predicts null.
        """
        classes = self.class_list()
        carry = [c for c in (carry or []) if c not in keys]
        if not classes:
            return df.select(*keys, *carry, F.lit(None).cast("int").alias("polarity"))
        gains = self.gain_table() if self.gains is None else self.gains
        # The gain table is bounded by D rows of K + 1 numbers, a size known
        # before any data is read.
        if NUM_FEATURES * (8 + 8 * len(classes)) <= max_broadcast_bytes:
            gains = F.broadcast(gains)
        tok = (df.select(*keys, *carry, F.size(tokens).alias("_n"),
                         F.explode_outer(tokens).alias("_tok"))
               .withColumn("feature", feature_of(F.col("_tok"))))
        joined = tok.join(gains, "feature", "left")
        summed = (joined.groupBy(*keys, *carry)
                  .agg(F.max("_n").alias("_n"),
                       *[F.sum(F.coalesce(F.col(f"_g{i}"), F.lit(0.0))).alias(f"_g{i}")
                         for i in range(len(classes))]))
        n_tokens = F.greatest(F.col("_n"), F.lit(0))
        best = F.array_max(F.array(*[
            F.struct((F.lit(prior) + n_tokens * F.lit(u) + F.col(f"_g{i}")).alias("score"),
                     F.lit(-i).alias("ni"), F.lit(label).alias("label"))
            for i, (label, prior, u) in enumerate(classes)]))
        return summed.select(*keys, *carry, best["label"].cast("int").alias("polarity"))
