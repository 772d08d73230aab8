"""Corrections of what is stored: new labels and topics for all posts, and deletion of authors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.text import clean_text
from postpulse.operators.bayes import NaiveBayesModel, polarity_to_label
from postpulse.operators.sentences import Lexicon, sentiment_columns
from postpulse.operators.store import post_term_links
from postpulse.operators.topics import TopicTerms
from postpulse.plans.inputs import load_lexicon, train_model
from postpulse.session import new_work_dir
from postpulse.sources.tables import read_stored_posts, read_stored_users
from postpulse.sources.terms import load_terms
from postpulse.sources.versions import TableVersions

#: An account that posts automatically.
BOT_AUTHOR = 381902455


def relabeled(posts: DataFrame, terms: TopicTerms, lexicon: Lexicon, model: NaiveBayesModel) -> DataFrame:
    """Stored posts with both sentiment labels and their categories computed anew from the stored text."""
    rows = posts.drop("sentiment", "sentiment_ml").withColumn("cleaned", clean_text(F.coalesce("full_text", F.lit("")))).withColumn("categories", terms.categorize(F.col("full_text")))
    rows = sentiment_columns(rows, ["id"], lexicon=lexicon).withColumn("tokens", model.tokens(F.col("cleaned")))
    kept = ["full_text", "location", "sentiment", "created_at", "user_id", "categories"]
    return model.predict(rows, ["id"], carry=kept).withColumn("sentiment_ml", polarity_to_label(F.col("polarity"))).drop("polarity")


def reprocess(store: TableVersions, terms: TopicTerms, lexicon: Lexicon, model: NaiveBayesModel) -> dict[str, DataFrame]:
    """Replace the tables posts and post_terms of a store together. A second run gives the same rows."""
    def change(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        # Scoring is the dear part; both tables come from its stored result.
        posts = relabeled(tables["posts"], terms, lexicon, model).checkpoint()
        return {"posts": posts.select(*schemas.POSTS_TABLE.fieldNames()), "post_terms": post_term_links(posts)}

    return store.replace(change)


def reprocessed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored posts after new labels and topic links, with the ids of their terms."""
    store = TableVersions(spark, new_work_dir(spark, "reprocessed"))
    store.replace(lambda tables: {"posts": read_stored_posts(spark, data_dir)})
    tables = reprocess(store, load_terms(spark, data_dir), load_lexicon(spark, data_dir), train_model(spark, data_dir))
    links = tables["post_terms"].groupBy(F.col("post_id").alias("id")).agg(F.sort_array(F.collect_list("term_id")).alias("term_ids"))
    return tables["posts"].join(links, "id", "left").withColumn("term_ids", F.coalesce("term_ids", F.array().cast("array<int>")))


def delete_authors(store: TableVersions, authors: Iterable[int]) -> dict[str, DataFrame]:
    """Delete authors from a store with all they posted: users, posts, and the links of these posts.

    The table deleted_authors remembers them. Jobs that add posts leave out its authors, so a replayed
    stream doesn't bring them back.
    """
    def change(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        spark = tables["posts"].sparkSession
        gone = spark.createDataFrame([(a,) for a in set(authors)], "user_id long")
        posts = tables["posts"].join(gone, "user_id", "left_semi").select(F.col("id").alias("post_id"))
        new = {name: tables[name].join(gone, "user_id", "left_anti").select(*tables[name].columns) for name in ("users", "posts")}
        for name in {"post_terms", "post_hashtags"} & tables.keys():
            new[name] = tables[name].join(posts, "post_id", "left_anti").select(*tables[name].columns)
        known = [tables["deleted_authors"]] if "deleted_authors" in tables else []
        new["deleted_authors"] = known[0].union(gone).distinct() if known else gone
        return new

    return store.replace(change)


def posts_without_authors(spark: SparkSession, data_dir: str, authors: Iterable[int] = (BOT_AUTHOR,)) -> DataFrame:
    """The posts table after some authors were deleted."""
    store = TableVersions(spark, new_work_dir(spark, "deletion"))
    store.replace(lambda tables: {"posts": read_stored_posts(spark, data_dir), "users": read_stored_users(spark, data_dir)})
    return delete_authors(store, authors)["posts"]


#: The posts that remain, as DuckDB SQL.
POSTS_WITHOUT_AUTHORS_SQL = f"select * from stored_posts where user_id is distinct from {BOT_AUTHOR}"
