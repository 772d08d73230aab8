"""Quality rules of the collector and first-delivery selection.

Each rule is a boolean Column, so filters combine into one predicate that
Catalyst pushes as far down as it can (language, retweet flag and follower
count reach the Parquet scan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import utf16_length

# Thresholds of the quality filter.
MAX_HASHTAGS = 5          # keep posts with fewer hashtag entities than this
MIN_TEXT_UNITS = 50       # keep posts whose text is longer than this (UTF-16 units)
MIN_FOLLOWERS = 200       # keep posts whose author has more followers than this
LANGUAGE = "en"


# Each rule is null where its field is null, which a filter treats as false.
# They stay plain comparisons so that Parquet scans can use them.

def is_language(lang: str = LANGUAGE) -> Column:
    return F.col("lang") == F.lit(lang)


def is_original() -> Column:
    return F.col("is_retweet") == F.lit(False)


def has_few_hashtags(limit: int = MAX_HASHTAGS) -> Column:
    return F.coalesce(F.size(F.col("hashtags")), F.lit(0)) < limit


def has_long_text(min_units: int = MIN_TEXT_UNITS) -> Column:
    return utf16_length(F.col("text")) > min_units


def has_followers(min_followers: int = MIN_FOLLOWERS) -> Column:
    return F.col("user.followers_count") > min_followers


def quality_rule(lang: str = LANGUAGE, max_hashtags: int = MAX_HASHTAGS,
                 min_text_units: int = MIN_TEXT_UNITS,
                 min_followers: int = MIN_FOLLOWERS) -> Column:
    """All five quality rules together; the text-length rule, the only one
    that reads the text, is evaluated last."""
    return (is_language(lang) & is_original() & has_followers(min_followers)
            & has_few_hashtags(max_hashtags) & has_long_text(min_text_units))


def quality_filter(posts: DataFrame, **thresholds) -> DataFrame:
    return posts.where(quality_rule(**thresholds))


def first_delivery(posts: DataFrame) -> DataFrame:
    """One row per post id: the delivery with the earliest received_at.

    Rows equal in id and received_at are copies, so the choice is exact. The
    window sort runs per id after one shuffle on id; a hot author does not
    skew it because ids, not authors, are the key.
    """
    w = Window.partitionBy("id").orderBy(F.col("received_at").asc())
    return (posts.withColumn("_delivery", F.row_number().over(w))
            .where(F.col("_delivery") == 1).drop("_delivery"))
