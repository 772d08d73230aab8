"""Quality rules, topic matching and tracked hashtags on hand-made posts."""

from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import filters
from postpulse.operators.topics import TopicTerms, split_keywords

BASE = dict(id=1, text="x" * 51, lang="en", is_retweet=False, created_at=None, geo=None,
            hashtags=[{"text": "a"}] * 4, user=dict(id=1, screen_name="u", profile_image_https=None,
                                                    followers_count=201), received_at=None)


def _posts(spark, rows):
    return spark.createDataFrame([{**BASE, **r} for r in rows], schemas.RAW_POST)


def test_quality_rules(spark):
    kept = [dict(), dict(text="RT " + "x" * 48), dict(text="x" * 49 + "😀")]
    dropped = [dict(lang="EN"), dict(lang="fr"), dict(lang=None), dict(is_retweet=True),
               dict(hashtags=[{"text": "a"}] * 5), dict(text="x" * 50),
               dict(user={**BASE["user"], "followers_count": 200})]
    df = _posts(spark, [{**r, "id": i} for i, r in enumerate(kept + dropped)])
    out = sorted(r["id"] for r in filters.quality_filter(df).collect())
    assert out == list(range(len(kept)))


def test_null_hashtags_count_as_none(spark):
    df = _posts(spark, [dict(hashtags=None)])
    assert filters.quality_filter(df).count() == 1




def _terms(spark):
    df = spark.createDataFrame(
        [(1, "Bitcoin", "bitcoin,BTC"), (2, "Ethereum", "ethereum,eth"), (3, "Dogecoin", "doge,"),
         (4, "Cardano", "cardano, ada"), (5, "Unused", "zzzz")], "id int, name string, keywords string")
    return TopicTerms.load(df)


def test_keyword_split():
    assert split_keywords("doge,dogecoin,") == ["doge", "dogecoin"]
    assert split_keywords("cardano, ada") == ["cardano", " ada"]
    assert split_keywords(",a,,b,,") == ["", "a", "", "b"]


def test_categories(spark):
    terms = _terms(spark)
    texts = ["BTC and bitcoin", "something new", "#DOGE or btc", "buy ada", "ada rises"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    out = {r["text"]: [c["id"] for c in r["c"]]
           for r in df.select("text", terms.categorize(F.col("text")).alias("c")).collect()}
    assert out == {"BTC and bitcoin": [1], "something new": [2], "#DOGE or btc": [1, 3],
                   "buy ada": [4], "ada rises": []}


def test_tracked_hashtags_keep_spelling_and_repeats(spark):
    terms = _terms(spark)
    df = spark.createDataFrame([([{"text": t} for t in ["BTC", "ada", "news", "btc"]],)],
                               "hashtags array<struct<text:string>>")
    out = df.select(terms.tracked_hashtags(F.col("hashtags")).alias("t")).first()["t"]
    assert [h["text"] for h in out] == ["BTC", "btc"]


def test_tracking_matches_whole_words(spark):
    terms = _terms(spark)
    texts = ["#BTC to the moon", "something else", "Cardano!", "zzzz", "ADA_x"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    kept = {r["text"] for r in df.where(terms.track(F.col("text"))).collect()}
    assert kept == {"#BTC to the moon", "Cardano!", "zzzz"}
