"""Fan-out of enriched post batches to the relational tables and the feed.

Per batch, in foreign-key order: users, posts, post-term links, hashtag
occurrences, then the feed outbox. Every write replaces the batch's own rows, and every
derivation looks only at stored rows and earlier batches, so a retried batch gives the same rows.

The tables are kept as rows per batch and read through views that don't depend on
the batches' order. Each row of a post carries the time of its delivery. If an earlier delivery
of a stored post lands later, as after an outage, the batch names the stored one
as replaced, and all that came from it disappears from the views. Users are the latest
candidate per id. The hashtag dimension holds the stored rows plus, per case-folded text not
stored, the earliest spelling seen, under a stable hashed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from postpulse import schemas
from postpulse.operators import store
from postpulse.streaming.tables import KEEP_REPLACED, BatchTables

RECEIVED = StructField("received_at", TimestampType())

ENRICHED_POST = StructType([
    StructField("id", LongType()), RECEIVED,
    StructField("full_text", StringType()), StructField("location", StringType()),
    StructField("sentiment", StringType()), StructField("sentiment_ml", StringType()),
    StructField("created_at", TimestampType()),
    StructField("hashtags", schemas.HASHTAGS), StructField("user", schemas.ENRICHED_USER),
    StructField("categories", ArrayType(schemas.CATEGORY)),
])
DELIVERY = StructType([StructField("id", LongType()), RECEIVED])
FEED = StructType([StructField("channel", StringType()), StructField("post_id", LongType()),
                   StructField("payload", StringType())])

#: Tables kept per batch, with the column that their rows are sorted by.
TABLES = {
    "enriched": (ENRICHED_POST, "id"),
    "replaced": (DELIVERY, "id"),
    "users": (StructType([*schemas.USERS_TABLE.fields, RECEIVED]), "user_id"),
    "posts": (StructType([*schemas.POSTS_TABLE.fields, RECEIVED]), "id"),
    "post_terms": (StructType([StructField("post_id", LongType()), StructField("term_id", IntegerType()), RECEIVED]), "post_id"),
    "hashtag_occurrences": (StructType([
        StructField("post_id", LongType()), StructField("pos", IntegerType()), StructField("created_at", TimestampType()),
        StructField("spelling", StringType()), StructField("key", StringType()), RECEIVED]), "post_id"),
    "feed": (FEED, "post_id"),
}


class PostStore:
    """The relational tables and feed of one deployment."""

    def __init__(self, spark: SparkSession, root: str, stored_users: DataFrame,
                 stored_posts: DataFrame, stored_hashtags: DataFrame,
                 channel: str = store.FEED_CHANNEL, keep_replaced: float = KEEP_REPLACED,
                 deleted_authors: DataFrame | None = None):
        """Posts by ``deleted_authors`` (user_id) are not taken in."""
        self.spark = spark
        self.tables = BatchTables(spark, root, keep_replaced=keep_replaced)
        self.stored_users = stored_users
        self.stored_posts = stored_posts
        self.stored_hashtags = stored_hashtags
        self.channel = channel
        self.deleted_authors = deleted_authors

    # -- per-batch writes ------------------------------------------------------

    def _write(self, name: str, df: DataFrame, batch_id: int) -> None:
        schema, key = TABLES[name]
        self.tables.write(name, df.select(*schema.fieldNames()), batch_id, [key])

    def _read(self, name: str, before: int | None = None) -> DataFrame:
        return self.tables.read(name, TABLES[name][0], before).drop("batch_id")

    def stored_deliveries(self, batch_id: int, lowest_id: int | None, highest_id: int | None) -> DataFrame:
        """id, received_at of posts that earlier batches accepted, within a range of ids.

        Ids grow with time, so the cost of this read follows the batch, not the history."""
        return (self._read("enriched", before=batch_id).select("id", "received_at")
                .where(F.col("id").between(F.lit(lowest_id), F.lit(highest_id))))

    def first_deliveries(self, posts: DataFrame, batch_id: int, bounds) -> DataFrame:
        """``posts`` without those that an earlier batch has in the same or an earlier delivery, and those of deleted authors."""
        if self.deleted_authors is not None:
            posts = posts.join(self.deleted_authors, F.col("user.id") == F.col("user_id"), "left_anti")
        first = (self.stored_deliveries(batch_id, bounds["lo"], bounds["hi"])
                 .groupBy("id").agg(F.min("received_at").alias("_first")))
        return (posts.join(first, "id", "left")
                .where(F.col("_first").isNull() | (F.col("received_at") < F.col("_first"))).drop("_first"))

    def write_batch(self, enriched: DataFrame, batch_id: int) -> None:
        """Write one batch of enriched posts: one row per id, as ``first_deliveries`` leaves them."""
        self._write("enriched", enriched, batch_id)
        batch = self.tables.read_batch("enriched", ENRICHED_POST, batch_id)
        bounds = batch.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        replaced = self.stored_deliveries(batch_id, bounds["lo"], bounds["hi"]).join(batch.select("id"), "id", "left_semi")
        self._write("replaced", replaced, batch_id)
        in_range = F.col("id").between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
        new = store.new_posts(batch, self.stored_posts.select("id").where(in_range))

        self._write("users", store.latest_users(store.user_candidates(batch, "received_at")), batch_id)
        self._write("posts", store.post_rows(new, "received_at"), batch_id)
        self._write("post_terms", store.post_term_links(new, "received_at"), batch_id)
        self._write("hashtag_occurrences", store.hashtag_occurrences(new, "received_at"), batch_id)
        unsent = batch.join(self.tables.read_batch("replaced", DELIVERY, batch_id).select("id"), "id", "left_anti")
        self._write("feed", store.feed_messages(unsent, self.channel), batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """What a written batch changed: its posts with the sign 1, and the stored deliveries that they replace with -1."""
        batch = self.tables.read_batch("enriched", ENRICHED_POST, batch_id)
        bounds = batch.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
        in_range = F.col("id").between(F.lit(bounds["lo"]), F.lit(bounds["hi"]))
        gone = (self._read("enriched", before=batch_id).where(in_range).join(batch.select("id"), "id", "left_semi")
                .join(self._read("replaced", before=batch_id).where(in_range), ["id", "received_at"], "left_anti"))
        return batch.withColumn("sign", F.lit(1)).unionByName(gone.withColumn("sign", F.lit(-1)))

    def compact(self) -> None:
        """Merge the finished batches of every table. May run while a job writes further ones."""
        for name, (schema, key) in TABLES.items():
            self.tables.compact(name, schema, [key])

    # -- views -----------------------------------------------------------------

    def _kept(self, name: str, key: str = "post_id") -> DataFrame:
        """Rows of the table that come from no replaced delivery."""
        replaced = self._read("replaced").withColumnRenamed("id", key)
        return self._read(name).join(replaced, [key, "received_at"], "left_anti")

    def enriched(self) -> DataFrame:
        return self._kept("enriched", "id").select(*ENRICHED_POST.fieldNames())

    def users(self) -> DataFrame:
        stored = self.stored_users.withColumn("received_at", F.lit(None).cast("timestamp"))
        return store.latest_users(stored.unionByName(self._read("users"))).drop("received_at")

    def posts(self) -> DataFrame:
        return self.stored_posts.unionByName(self.added_posts())

    def added_posts(self) -> DataFrame:
        return self._kept("posts", "id").select(*schemas.POSTS_TABLE.fieldNames())

    def post_terms(self) -> DataFrame:
        return self._kept("post_terms").select("post_id", "term_id")

    def hashtags(self) -> DataFrame:
        return self.stored_hashtags.unionByName(store.new_hashtags(self.stored_hashtags, self._kept("hashtag_occurrences")))

    def post_hashtags(self) -> DataFrame:
        return store.resolved_links(self._kept("hashtag_occurrences"), self.hashtags())

    def feed(self) -> DataFrame:
        return self._read("feed")

    def joined_posts(self) -> DataFrame:
        """Every post with its author's name, its terms and its hashtags, as readers of the store see it.

        Posts that this store added have the time of their kept delivery as received_at."""
        def listed(links: DataFrame, order: str, value: str, name: str) -> DataFrame:
            pairs = F.sort_array(F.collect_list(F.struct(order, F.col(value).alias("_value"))))
            return links.groupBy(F.col("post_id").alias("id")).agg(F.transform(pairs, lambda p: p["_value"]).alias(name))

        terms = listed(self.post_terms(), "term_id", "term_id", "term_ids")
        hashtags = listed(self.post_hashtags(), "pos", "hashtag_text", "hashtags")
        stored = self.stored_posts.withColumn("received_at", F.lit(None).cast("timestamp"))
        return (stored.unionByName(self._kept("posts", "id")).join(self.users().select("user_id", "screen_name"), "user_id", "left")
                .join(terms, "id", "left").join(hashtags, "id", "left")
                .select(*schemas.POSTS_TABLE.fieldNames(), "received_at", "screen_name",
                        F.coalesce("term_ids", F.array().cast("array<int>")).alias("term_ids"),
                        F.coalesce("hashtags", F.array().cast("array<string>")).alias("hashtags")))

    def sink_counts(self) -> DataFrame:
        """Rows per sink: table sizes for users, posts and hashtags; rows added otherwise."""
        parts = [("users", self.users()), ("posts", self.posts()),
                 ("post_terms", self.post_terms()), ("hashtags", self.hashtags()),
                 ("post_hashtags", self._kept("hashtag_occurrences")),
                 ("feed", self.feed())]
        out = None
        for name, df in parts:
            row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("sink"), "n_rows")
            out = row if out is None else out.unionByName(row)
        return out
