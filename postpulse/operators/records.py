"""Post records: transport projection, decoding and enrichment, and JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.formats import format_location, iso_instant, parse_wire_time
from postpulse.functions.text import clean_text, remove_stop_words
from postpulse.operators.bayes import NaiveBayesModel, polarity_to_label
from postpulse.operators.sentences import Lexicon, SentenceScorer, sentiment_columns
from postpulse.operators.topics import TopicTerms

EMPTY_TAGS = "array<struct<text:string>>"


def to_wire(posts: DataFrame) -> DataFrame:
    """Raw posts as transport records: text, location, ISO time, all hashtags, author."""
    return posts.select(
        "id",
        F.col("text").alias("full_text"),
        format_location(F.col("geo")).alias("location"),
        iso_instant(F.col("created_at")).alias("created_at"),
        F.coalesce(F.col("hashtags"), F.array().cast(EMPTY_TAGS)).alias("hashtags"),
        F.struct(F.col("user.id").alias("id"), F.col("user.screen_name").alias("screen_name"),
                 F.col("user.profile_image_https").alias("profile_image_https")).alias("user"))


def distinct_records(wire: DataFrame) -> DataFrame:
    """One row per transport position; a record read twice counts once."""
    return wire.dropDuplicates(["wire_partition", "wire_offset"])


def with_wire_time(records: DataFrame) -> DataFrame:
    return records.withColumn("_ts", parse_wire_time(F.col("created_at")))


def bad_wire_records(records: DataFrame) -> DataFrame:
    """Records whose creation time does not parse, with reason 'bad_time'."""
    return (with_wire_time(records).where(F.col("_ts").isNull())
            .select("wire_partition", "wire_offset", "id", "created_at",
                    F.lit("bad_time").alias("reason")))


def from_wire(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid transport records decoded into post rows (plus any ``extra`` columns)."""
    return (with_wire_time(records).where(F.col("_ts").isNotNull())
            .select("wire_partition", "wire_offset", *(extra or []), "id", "full_text", "location",
                    F.col("_ts").alias("created_at"),
                    F.col("hashtags"),
                    F.struct(F.col("user.id").alias("id"),
                             F.col("user.screen_name").alias("screen_name"),
                             F.col("user.profile_image_https").alias("profile_image_url_https"))
                    .alias("user")))


ENRICHED_COLUMNS = ["full_text", "location", "sentiment", "sentiment_ml", "created_at",
                    "hashtags", "user", "categories"]


def enrich(posts: DataFrame, keys: list[str], terms: TopicTerms, lexicon: Lexicon,
           model: NaiveBayesModel, carry: list[str] | None = None,
           scorer: SentenceScorer | None = None,
           stop_words: list[str] | None = None) -> DataFrame:
    """Label and categorize decoded posts (full_text, location, created_at,
    hashtags, user). ``keys`` must identify rows; one row out per row in.

    Cleaning, sentence scoring and topic matching run per row; the classifier
    adds the only shuffle, on the keys, and every other column rides along.
    Both analyzers see the cleaned text with its stop words; passing
    ``stop_words`` removes them first (this changes labels, since the usual
    lists hold negations).
    """
    carry = [c for c in (carry or []) if c not in keys]
    cleaned = clean_text(F.col("full_text"))
    if stop_words is not None:
        cleaned = remove_stop_words(cleaned, stop_words)
    df = (posts.withColumn("cleaned", cleaned)
          .withColumn("categories", terms.categorize(F.col("full_text"))))
    df = sentiment_columns(df, keys, "cleaned", lexicon=lexicon, scorer=scorer)
    df = df.withColumn("tokens", model.tokens(F.col("cleaned")))
    keep = [c for c in ["full_text", "location", "sentiment", "created_at", "hashtags", "user",
                        "categories", *carry] if c not in keys]
    scored = model.predict(df, keys, "tokens", carry=keep)
    labeled = scored.withColumn("sentiment_ml", polarity_to_label(F.col("polarity")))
    return labeled.select(*keys, *carry, *[c for c in ENRICHED_COLUMNS if c not in carry])


def direct_records(posts: DataFrame, terms: TopicTerms) -> DataFrame:
    """Raw posts in the decoded shape of the direct path: tracked hashtags only."""
    return posts.select(
        "id", "received_at",
        F.col("text").alias("full_text"),
        format_location(F.col("geo")).alias("location"),
        "created_at",
        terms.tracked_hashtags(F.col("hashtags")).alias("hashtags"),
        F.struct(F.col("user.id").alias("id"), F.col("user.screen_name").alias("screen_name"),
                 F.col("user.profile_image_https").alias("profile_image_url_https")).alias("user"))


def post_json(enriched: DataFrame) -> F.Column:
    """The feed message of an enriched post; null fields are omitted."""
    return F.to_json(F.struct(
        F.col("id").alias("id"),
        F.col("full_text").alias("fullText"),
        F.col("location").alias("location"),
        F.col("sentiment").alias("sentiment"),
        F.col("sentiment_ml").alias("sentimentML"),
        iso_instant(F.col("created_at")).alias("createdAt"),
        F.col("hashtags").alias("hashtags"),
        F.struct(F.col("user.id").alias("id"), F.col("user.screen_name").alias("screenName"),
                 F.col("user.profile_image_url_https").alias("profileImageURLHttps"))
        .alias("user"),
        F.col("categories").alias("categories")))
