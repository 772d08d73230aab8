"""Word weights for the sentence scorer, learned from labeled posts.

A label belongs to a whole post, so a word is weighed by how much more often positive
posts hold it than negative ones. The limits between the five classes are then those under which most
posts get back their own label, once their sentences are rolled up.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import explode_elements, sentence_words
from postpulse.operators.evaluate import label_to_polarity
from postpulse.operators.sentences import Lexicon, score_to_label, sentence_table, sentence_totals

#: Weights are natural logarithms of odds, in thousandths.
UNIT = 1000
#: Words whose odds differ from even by fewer standard errors say nothing.
LEAST_ERRORS = 2.0
#: Limits tried: the shares of sentences that are very negative and very positive, and half the width of the neutral range.
VERY_NEGATIVE, VERY_POSITIVE, NEUTRAL = (0.002, 0.02, 0.1), (0.1, 0.3, 0.5), (0, 100, 300)


def word_weights(posts: DataFrame) -> DataFrame:
    """word, weight from posts (label 0 or 4, cleaned). Each post counts once for each of its words."""
    n_negative, n_positive = (F.sum((F.col("label") == label).cast("long")) for label in (0, 4))
    totals = posts.agg(n_negative.alias("all_negative"), n_positive.alias("all_positive"))
    found = posts.select("label", F.array_distinct(sentence_words("cleaned")).alias("_words"))
    counts = explode_elements(found, "_words", "label", alias="word").groupBy("word").agg(n_negative.alias("negative"), n_positive.alias("positive"))
    odds = F.log((F.col("positive") + 1) / (F.col("all_positive") + 2)) - F.log((F.col("negative") + 1) / (F.col("all_negative") + 2))
    error = F.sqrt(1 / (F.col("positive") + 1) + 1 / (F.col("negative") + 1))
    # The totals are one row.
    return (counts.crossJoin(F.broadcast(totals)).where(F.abs(odds) >= LEAST_ERRORS * error)
            .select("word", F.round(UNIT * odds).cast("int").alias("weight")))


def train_lexicon(posts: DataFrame, path: str) -> Lexicon:
    """Learn weights and limits from posts (label, cleaned), save them below the new folder ``path`` and return them.

    Only labels 0 and 4 are looked at. Without such posts every sentence is neutral."""
    spark = posts.sparkSession
    posts = posts.where("label in (0, 4)").withColumn("post", F.monotonically_increasing_id()).checkpoint()
    lexicon = Lexicon(word_weights(posts).checkpoint(), cuts=[-1, -1, 0, 0])
    sentences = sentence_totals(sentence_table(posts, ["post", "label"]), ["post", "label"], lexicon).checkpoint()
    shares = [*VERY_NEGATIVE, *(1 - s for s in VERY_POSITIVE)]
    limits = sentences.agg(F.percentile_approx("total", shares, 10000)).first()[0]
    if limits:
        lowest, highest = limits[:len(VERY_NEGATIVE)], limits[len(VERY_NEGATIVE):]
        tried = [(min(low - 1, -width - 1), -width - 1, width, max(high, width)) for low, width, high in product(lowest, NEUTRAL, highest)]
        length = F.sum("len")
        scored = sentences.groupBy("post", "label").agg(
            *[(F.sum(Lexicon.class_above(F.col("total"), cuts) * F.col("len")) / length).alias(f"_{i}") for i, cuts in enumerate(tried)])
        right = scored.agg(*[F.sum((label_to_polarity(score_to_label(F.col(f"_{i}"))) == F.col("label")).cast("long")).alias(f"_{i}") for i in range(len(tried))]).first()
        lexicon.cuts = [int(c) for c in tried[max(range(len(tried)), key=lambda i: right[i])]]
    lexicon.save(path)
    return Lexicon.load(spark, path)
