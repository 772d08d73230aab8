"""Dashboard aggregates over accepted, enriched posts and the stored tables.

Each aggregate is grouped on its report key with map-side partial
aggregation, so the few very active authors and the top hashtags do not
pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.formats import hour_floor
from postpulse.functions.text import clean_text, explode_elements, tokenize
from postpulse.operators.coordination import LEAST_WORDINGS, WITHIN, author_groups, wording
from postpulse.operators.evaluate import label_to_polarity, ml_label_polarity
from postpulse.operators.filters import first_delivery, has_long_text, is_original
from postpulse.plans.filtering import UTF16_LENGTH_SQL
from postpulse.plans.inputs import accepted_enriched, accepted_labeled, accepted_raw_posts, train_model
from postpulse.plans.text import CLEANED_TEXT_SQL
from postpulse.sources.tables import read_posts, read_stored_posts
from postpulse.sources.terms import load_terms


def _is(col: str, value: str):
    return F.coalesce(F.col(col) == value, F.lit(False))


def term_sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted posts per topic term and UTC hour, split by classifier sentiment."""
    posts = accepted_enriched(spark, data_dir)
    rows = explode_elements(posts.select(F.col("categories.id").alias("ids"),
                                         hour_floor(F.col("created_at")).alias("hour"),
                                         "sentiment_ml", "sentiment"),
                            "ids", "hour", "sentiment_ml", "sentiment", alias="term_id")
    return rows.groupBy("term_id", "hour").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(_is("sentiment_ml", "POSITIVE")).alias("n_positive"),
        F.count_if(_is("sentiment_ml", "NEUTRAL")).alias("n_neutral"),
        F.count_if(_is("sentiment_ml", "NEGATIVE")).alias("n_negative"),
        F.count_if(~_is("sentiment", "NOT_UNDERSTOOD")).alias("n_understood"))


def hashtag_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked hashtag (any case): uses, posts, and posts by classifier sentiment."""
    posts = accepted_labeled(spark, data_dir, "hashtags")
    tags = posts.select("id", "sentiment_ml", F.col("hashtags.text").alias("tags"))
    per_post = (explode_elements(tags, "tags", "id", "sentiment_ml", alias="t")
                .groupBy(F.lower(F.col("t")).alias("tag"), "id", "sentiment_ml")
                .agg(F.count(F.lit(1)).alias("occ")))
    return per_post.groupBy("tag").agg(
        F.sum("occ").cast("long").alias("n_occurrences"),
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(_is("sentiment_ml", "POSITIVE")).alias("n_positive"),
        F.count_if(_is("sentiment_ml", "NEGATIVE")).alias("n_negative"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: latest name, accepted posts, active span and sentiment split."""
    posts = accepted_labeled(spark, data_dir, "created_at", "user")
    return (posts.groupBy(F.col("user.id").alias("user_id")).agg(
        F.max(F.struct("created_at", "id", F.col("user.screen_name").alias("screen_name")))
        .alias("latest"),
        F.count(F.lit(1)).alias("n_posts"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.count_if(_is("sentiment_ml", "POSITIVE")).alias("n_positive"),
        F.count_if(_is("sentiment_ml", "NEGATIVE")).alias("n_negative"))
        .select("user_id", F.col("latest.screen_name").alias("screen_name"), "n_posts",
                "first_at", "last_at", "n_positive", "n_negative"))


WORD_EFFECTS = "term_id int, side string, rank int, token string, n long, share double, share_all double, effect double"


def topic_sentiment_words(spark: SparkSession, data_dir: str, per_side: int = 10) -> DataFrame:
    """The words that make each topic's accepted posts read more positive, or more negative, than all accepted posts.

    A word's effect is its share of the topic's words, less its share of all words, times
    its weight in the classifier."""
    terms, model = load_terms(spark, data_dir), train_model(spark, data_dir)
    words = F.filter(tokenize(clean_text("text")), lambda token: token != "")
    posts = (accepted_raw_posts(read_posts(spark, data_dir), terms)
             .select(F.transform(terms.categorize(F.col("text")), lambda c: c["id"]).alias("terms"), words.alias("words")).checkpoint())
    tokens = posts.select("terms", F.explode("words").alias("token"))
    weights = model.word_weights(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n_all")))
    if weights is None:
        return spark.createDataFrame([], WORD_EFFECTS)
    total = posts.agg(F.sum(F.size("words"))).first()[0]
    totals = posts.select(F.explode("terms").alias("term_id"), F.size("words").alias("size")).groupBy("term_id").agg(F.sum("size").alias("total"))
    counts = tokens.select(F.explode("terms").alias("term_id"), "token").groupBy("term_id", "token").agg(F.count(F.lit(1)).alias("n"))
    share, share_all = F.col("n") / F.col("total"), F.col("n_all") / F.lit(total)
    effects = (counts.join(weights, "token").join(totals, "term_id")
               .select("term_id", "token", "n", share.alias("share"), share_all.alias("share_all"), ((share - share_all) * F.col("weight")).alias("effect"))
               .where("effect <> 0").withColumn("side", F.when(F.col("effect") > 0, "positive").otherwise("negative")))
    rank = F.row_number().over(Window.partitionBy("term_id", "side").orderBy(F.desc(F.abs("effect")), "token"))
    return effects.withColumn("rank", rank).where(F.col("rank") <= per_side).select("term_id", "side", "rank", "token", "n", "share", "share_all", "effect")


def coordinated_authors(spark: SparkSession, data_dir: str, least_wordings: int = LEAST_WORDINGS, within: int = WITHIN) -> DataFrame:
    """Groups of accounts that repeatedly post the same wording within a day, to keep campaigns out of sentiment figures.

    Retweets and short texts don't count, nor do posts whose wording is empty or whose author is unknown."""
    posts = first_delivery(read_posts(spark, data_dir).select("id", "received_at", "created_at", "is_retweet", "text", "user.id"
                                                              ).toDF("id", "received_at", "created_at", "is_retweet", "text", "author"))
    worded = (posts.where(is_original() & has_long_text() & F.col("author").isNotNull())
              .select("author", "created_at", wording("text").alias("wording")).where("wording <> ''"))
    hashed = worded.withColumn("wording", F.unhex(F.md5("wording")))
    return author_groups(hashed, least_wordings, within)


def stored_analyzer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts counted by both stored labels, with whether their polarities agree."""
    posts = read_stored_posts(spark, data_dir)
    return (posts.groupBy("sentiment", "sentiment_ml").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("agree", label_to_polarity(F.col("sentiment"))
                        == ml_label_polarity(F.col("sentiment_ml"))))


# Expected results as DuckDB SQL over the tables registered as views under their names,
# used by the tests.

STORED_ANALYZER_AGREEMENT_SQL = """
select sentiment, sentiment_ml, count(*) as n,
       (case when sentiment in ('VERY_NEGATIVE', 'NEGATIVE') then 0
             when sentiment in ('POSITIVE', 'VERY_POSITIVE') then 4 else 2 end)
     = (case when sentiment_ml = 'NEGATIVE' then 0 when sentiment_ml = 'POSITIVE' then 4 else 2 end)
       as agree
from stored_posts group by sentiment, sentiment_ml
"""

COORDINATED_AUTHORS_SQL = f"""
with recursive first_rows as (
  select * from posts_raw qualify row_number() over (partition by id order by received_at) = 1),
worded as (
  select "user".id as author, created_at, trim(regexp_replace({CLEANED_TEXT_SQL}, ' +', ' ', 'g'), ' ') as wording
  from first_rows where is_retweet = false and {UTF16_LENGTH_SQL} > 50 and "user".id is not null),
links as (
  select a.author as one, b.author as other
  from worded a join worded b on a.wording = b.wording and a.author <> b.author
       and abs(epoch_us(a.created_at) - epoch_us(b.created_at)) <= 86400000000
  where a.wording <> '' group by all having count(distinct a.wording) >= 2),
reached as (
  select one as author, one as other from links union select r.author, l.other from reached r join links l on l.one = r.other),
grouped as (select author, min(other) as group_id, count(*) as n_authors from reached group by author)
select author as user_id, group_id, n_authors, (select count(*) from links where one = author) as n_linked from grouped
"""
