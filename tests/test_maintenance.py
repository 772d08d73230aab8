"""Corrections of stored tables: labels and links anew, and deletion of authors."""

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from postpulse import schemas
from postpulse.operators.bayes import polarity_to_label
from postpulse.operators.sentences import sentiment_columns
from postpulse.functions.text import clean_text, tokenize
from postpulse.plans import maintenance
from postpulse.plans.inputs import load_lexicon, train_model
from postpulse.session import new_work_dir
from postpulse.sources.tables import read_stored_hashtags, read_stored_posts, read_stored_users
from postpulse.sources.terms import load_terms
from postpulse.sources.versions import TableVersions
from postpulse.streaming.fan_out import ENRICHED_POST, PostStore


def rows(df):
    return rows_of(df.collect(), df.columns)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reprocessed_posts_have_labels_of_their_text(spark, scale, sf0001, odd):
    folder = {"sf0.001": sf0001, "odd": odd}[scale]
    stored, terms = read_stored_posts(spark, folder), load_terms(spark, folder)
    found = maintenance.reprocessed_posts(spark, folder)
    kept = ["id", "full_text", "location", "created_at", "user_id"]
    assert rows(found.select(*kept)) == rows(stored.select(*kept))
    for r in found.select("full_text", "term_ids").collect():
        assert r.term_ids == sorted(t.id for t in terms.terms if any(k.lower() in r.full_text.lower() for k in t.keywords))
    texts = stored.select("full_text").distinct().withColumn("cleaned", clean_text("full_text")).withColumn("tokens", tokenize("cleaned"))
    labeled = sentiment_columns(texts, ["full_text"], lexicon=load_lexicon(spark, folder))
    labeled = train_model(spark, folder).predict(labeled, ["full_text"], carry=["sentiment"])
    expected = stored.select("id", "full_text").join(labeled, "full_text").select("id", "sentiment", polarity_to_label(F.col("polarity")).alias("sentiment_ml"))
    assert rows(found.select("id", "sentiment", "sentiment_ml")) == rows(expected)


def test_second_run_changes_nothing_and_old_version_stays_whole(spark, sf0001):
    store = TableVersions(spark, new_work_dir(spark, "versions"))
    before = store.replace(lambda _: {"posts": read_stored_posts(spark, sf0001)})
    parts = load_terms(spark, sf0001), load_lexicon(spark, sf0001), train_model(spark, sf0001)
    once = maintenance.reprocess(store, *parts)
    twice = maintenance.reprocess(store, *parts)
    assert rows(before["posts"]) == rows(read_stored_posts(spark, sf0001))
    assert all(rows(once[name]) == rows(twice[name]) for name in ("posts", "post_terms"))


def test_deleted_authors_take_their_posts_and_links_along(spark):
    # Made up: author 1 has a row and posts, author 2 only a post, and post 13 belongs to nobody.
    post = "id long, full_text string, user_id long"
    tables = {
        "users": spark.createDataFrame([(1, "a"), (3, "c")], "user_id long, screen_name string"),
        "posts": spark.createDataFrame([(10, "x", 1), (11, "y", 2), (12, "z", 3), (13, "w", None)], post),
        "post_terms": spark.createDataFrame([(10, 1), (12, 1), (11, 2), (13, 2)], "post_id long, term_id int"),
        "post_hashtags": spark.createDataFrame([(10, 0, 5), (12, 0, 5)], "post_id long, pos int, hashtag_id long"),
    }
    store = TableVersions(spark, new_work_dir(spark, "deletion"))
    store.replace(lambda _: tables)
    for authors in ([1, 2, 99], [1], []):
        left = maintenance.delete_authors(store, authors)
        assert [r.user_id for r in left["users"].collect()] == [3]
        assert sorted(r.id for r in left["posts"].collect()) == [12, 13]
        assert sorted(r.post_id for r in left["post_terms"].collect()) == [12, 13]
        assert [r.post_id for r in left["post_hashtags"].collect()] == [12]
        assert sorted(r.user_id for r in left["deleted_authors"].collect()) == [1, 2, 99]


def test_posts_of_deleted_authors_are_not_taken_in_again(spark, sf0001):
    gone = spark.createDataFrame([(7,)], "user_id long")
    store = PostStore(spark, new_work_dir(spark, "store"), read_stored_users(spark, sf0001), read_stored_posts(spark, sf0001),
                      read_stored_hashtags(spark, sf0001), deleted_authors=gone)
    posts = spark.createDataFrame([(1, (7, "a", None)), (2, (8, "b", None)), (3, None)], f"id long, user {schemas.ENRICHED_USER.simpleString()}")
    posts = posts.withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    found = store.first_deliveries(posts, 0, {"lo": 1, "hi": 3})
    assert sorted(r.id for r in found.collect()) == [2, 3] and set(found.columns) < set(ENRICHED_POST.fieldNames())
