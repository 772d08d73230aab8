"""Relational tables: users, posts, topic links, the hashtag dimension and its links.

Every derivation is set-based and keyed, so writing a batch twice gives the
same rows: users are a latest-wins merge, posts skip known ids, and hashtag
rows take a stable id derived from the case-folded text with the earliest
spelling, a merge that does not depend on batch order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import explode_elements, strip_non_bmp

# New dimension ids live above 2^62, far from the stored sequential ids.
_ID_MASK = (1 << 62) - 1
_ID_BASE = 1 << 62


def hashtag_id_for(key: Column) -> Column:
    """Stable 64-bit id of a case-folded hashtag text."""
    return F.xxhash64(key).bitwiseAND(F.lit(_ID_MASK)).bitwiseOR(F.lit(_ID_BASE))


# The derivations of single posts take further columns of the post to ``carry`` along.

def user_candidates(enriched: DataFrame, *carry: str) -> DataFrame:
    return enriched.select(
        *carry,
        F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"),
        F.col("user.profile_image_url_https").alias("profile_image_url_https"),
        F.col("created_at").alias("last_created_at"), F.col("id").alias("last_post_id"))


def latest_users(candidates: DataFrame) -> DataFrame:
    """One row per user_id, from the candidate with the greatest (last_created_at,
    last_post_id). Of deliveries of the same post, if they have a received_at, the earliest
    counts. A partial aggregate, so a hot author does not skew it."""
    delivery = ["received_at"] if "received_at" in candidates.columns else []
    earlier = [(-F.unix_micros("received_at")).alias("earlier") for _ in delivery]
    best = F.max(F.struct("last_created_at", "last_post_id", *earlier, "screen_name",
                          "profile_image_url_https", *delivery)).alias("b")
    return (candidates.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(best)
            .select("user_id", "b.screen_name", "b.profile_image_url_https",
                    "b.last_created_at", "b.last_post_id", *[f"b.{c}" for c in delivery]))


def upsert_users(stored_users: DataFrame, enriched: DataFrame) -> DataFrame:
    """The users table after writing these posts' authors; the latest post wins."""
    stored = stored_users.select("user_id", "screen_name", "profile_image_url_https",
                                 "last_created_at", "last_post_id")
    return latest_users(stored.unionByName(user_candidates(enriched)))


def new_posts(enriched: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Posts whose id is not already stored."""
    return enriched.join(known_ids.select("id"), "id", "left_anti")


def post_rows(posts: DataFrame, *carry: str) -> DataFrame:
    """Rows of the posts table, with 4-byte characters removed from the text."""
    return posts.select(*carry, "id", strip_non_bmp(F.col("full_text")).alias("full_text"), "location",
                        "sentiment", "sentiment_ml", "created_at",
                        F.col("user.id").alias("user_id"))


def post_term_links(posts: DataFrame, *carry: str) -> DataFrame:
    return explode_elements(posts.withColumnRenamed("id", "post_id"), "categories", "post_id", *carry,
                            alias="c").select(*carry, "post_id", F.col("c.id").alias("term_id"))


def hashtag_occurrences(posts: DataFrame, *carry: str) -> DataFrame:
    return (explode_elements(posts.withColumnRenamed("id", "post_id"), "hashtags", "post_id",
                             "created_at", *carry, alias="h", with_pos=True)
            .select(*carry, "post_id", "created_at", F.col("pos").cast("int").alias("pos"),
                    F.col("h.text").alias("spelling"), F.lower(F.col("h.text")).alias("key")))


def new_hashtags(stored_dim: DataFrame, occurrences: DataFrame) -> DataFrame:
    """New dimension rows: one per case-folded text not yet stored, in the spelling of its
    earliest occurrence by (created_at, post id, position)."""
    first = F.min(F.struct("created_at", "post_id", "pos", "spelling")).alias("f")
    stored_keys = stored_dim.select(F.lower(F.col("text")).alias("key"))
    return (occurrences.groupBy("key").agg(first).join(stored_keys, "key", "left_anti")
            .select(hashtag_id_for(F.col("key")).alias("hashtag_id"), F.col("f.spelling").alias("text")))


def hashtag_additions(stored_dim: DataFrame, posts: DataFrame) -> DataFrame:
    """New dimension rows for the hashtags of these posts."""
    return new_hashtags(stored_dim, hashtag_occurrences(posts))


def dimension_resolver(dim: DataFrame) -> DataFrame:
    """key (case-folded text) -> the smallest hashtag_id and its spelling."""
    best = F.min(F.struct("hashtag_id", "text")).alias("b")
    return (dim.groupBy(F.lower(F.col("text")).alias("key")).agg(best)
            .select("key", F.col("b.hashtag_id").alias("hashtag_id"),
                    F.col("b.text").alias("hashtag_text")))


def resolved_links(occurrences: DataFrame, dim: DataFrame) -> DataFrame:
    """One link per hashtag occurrence: post_id, pos, hashtag_id, hashtag_text."""
    return (occurrences.join(dimension_resolver(dim), "key", "inner")
            .select("post_id", "pos", "hashtag_id", "hashtag_text"))


def post_hashtag_links(posts: DataFrame, dim: DataFrame) -> DataFrame:
    """The links of these posts' hashtags."""
    return resolved_links(hashtag_occurrences(posts), dim)


def resolve_spellings(spellings: DataFrame, dim: DataFrame) -> DataFrame:
    """Stored id of each exact spelling (text) that matches a dimension row."""
    return (spellings.withColumn("key", F.lower(F.col("text")))
            .join(dimension_resolver(dim), "key", "inner").select("text", "hashtag_id"))


def normalize_dimension(dim: DataFrame) -> DataFrame:
    """One row per case-folded text: the smallest id, its spelling, and the merged ids."""
    grouped = (dim.groupBy(F.lower(F.col("text")).alias("key_text"))
               .agg(F.min(F.struct("hashtag_id", "text")).alias("b"),
                    F.count(F.lit(1)).alias("n_variants"),
                    F.sort_array(F.collect_list("hashtag_id")).alias("_ids")))
    return grouped.select("key_text", F.col("b.hashtag_id").alias("hashtag_id"),
                          F.col("b.text").alias("text"), "n_variants",
                          F.slice("_ids", 2, F.greatest(F.size("_ids") - 1, F.lit(0)))
                          .alias("merged_ids"))


FEED_CHANNEL = "app:tweets"


def feed_messages(enriched: DataFrame, channel: str = FEED_CHANNEL) -> DataFrame:
    """Outbox rows of the posts channel: channel, post_id, payload."""
    from postpulse.operators.records import post_json
    return enriched.select(F.lit(channel).alias("channel"), F.col("id").alias("post_id"),
                           post_json(enriched).alias("payload"))
