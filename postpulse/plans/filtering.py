"""Batch reports of the collector's filters over the landed posts table.

Each returns the passing rows' (id, received_at), repeats kept, so a row
delivered twice and passing twice appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.formats import format_location
from postpulse.operators import filters
from postpulse.operators.records import to_wire
from postpulse.plans.inputs import accepted_raw_posts
from postpulse.sources.tables import read_posts
from postpulse.sources.terms import load_terms


def _passing(spark: SparkSession, data_dir: str, rule) -> DataFrame:
    return read_posts(spark, data_dir).where(rule).select("id", "received_at")


def tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that mention a tracked keyword phrase as whole words: id, received_at."""
    terms = load_terms(spark, data_dir)
    return _passing(spark, data_dir, terms.track(F.col("text")))


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose language code is exactly 'en': id, received_at."""
    return _passing(spark, data_dir, filters.is_language())


def original_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows not flagged as retweets (the text is not inspected): id, received_at."""
    return _passing(spark, data_dir, filters.is_original())


def posts_with_few_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with fewer than five hashtag entities (none counts as 0): id, received_at."""
    return _passing(spark, data_dir, filters.has_few_hashtags())


def posts_with_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose raw text is longer than 50 UTF-16 units: id, received_at."""
    return _passing(spark, data_dir, filters.has_long_text())


def posts_with_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose author had more than 200 followers at delivery: id, received_at."""
    return _passing(spark, data_dir, filters.has_followers())


def quality_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows passing all five quality rules: id, received_at."""
    return _passing(spark, data_dir, filters.quality_rule())


def tracked_hashtag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed row, its hashtags equal to a keyword (any case), in order, repeats kept."""
    terms = load_terms(spark, data_dir)
    return read_posts(spark, data_dir).select(
        "id", "received_at",
        F.transform(terms.tracked_hashtags(F.col("hashtags")), lambda h: h["text"]).alias("tracked"))


def post_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed row, its coordinates as 'lat,lon' text, or null."""
    return read_posts(spark, data_dir).select("id", "received_at",
                                              format_location(F.col("geo")).alias("location"))


def wire_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row as a transport record (text, location, ISO time, hashtags, author)."""
    return to_wire(read_posts(spark, data_dir))


def first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id from its first landed delivery, with the delivery count."""
    posts = read_posts(spark, data_dir)
    first = F.min(F.struct("received_at", "created_at", F.col("user.followers_count")
                           .alias("followers_count"))).alias("f")
    return (posts.groupBy("id").agg(first, F.count(F.lit(1)).alias("n_deliveries"))
            .select("id", "f.received_at", "f.created_at", "f.followers_count", "n_deliveries"))


FUNNEL_STAGES = ["landed", "tracked", "english", "original", "few_hashtags", "long_text",
                 "followers", "accepted"]


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each filter stage of the direct job, in order, in one pass."""
    terms = load_terms(spark, data_dir)
    rules = [terms.track(F.col("text")), filters.is_language(), filters.is_original(),
             filters.has_few_hashtags(), filters.has_long_text(), filters.has_followers()]
    posts = read_posts(spark, data_dir)
    cumulative, acc = [], F.lit(True)
    for r in rules:
        acc = acc & r
        cumulative.append(acc)
    counts = [F.count(F.lit(1))] + [F.count_if(c) for c in cumulative] + [
        F.count_distinct(F.when(cumulative[-1], F.col("id")))]
    row = posts.agg(F.array(*[F.struct(F.lit(i).cast("int").alias("stage_no"),
                                       F.lit(name).alias("stage"),
                                       c.cast("long").alias("n_rows"))
                              for i, (name, c) in enumerate(zip(FUNNEL_STAGES, counts))])
                    .alias("stages"))
    return row.select(F.inline("stages"))


def accepted_posts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows the direct job accepts: tracked, passing quality, first delivery per id."""
    return accepted_raw_posts(read_posts(spark, data_dir), load_terms(spark, data_dir))


# Expected results as DuckDB SQL over the tables registered as views under their names,
# used by the tests.

# Tracking phrases: the word runs of every keyword, phrases without words dropped.
TRACKING_PHRASES_SQL = """
select distinct regexp_extract_all(lower(keyword), '[\\p{L}\\p{Nd}_]+') as words
from (
  select unnest(case when regexp_replace(keywords, ',+$', '') = '' then []::varchar[]
                     else string_split(regexp_replace(keywords, ',+$', ''), ',') end) as keyword
  from topic_terms)
where len(regexp_extract_all(lower(keyword), '[\\p{L}\\p{Nd}_]+')) > 0
"""

TRACKED_POSTS_SQL = f"""
with phrases as ({TRACKING_PHRASES_SQL})
select p.id, p.received_at from posts_raw p
where not exists (select 1 from phrases)
   or exists (select 1 from phrases ph
              where list_has_all(regexp_extract_all(lower(p.text), '[\\p{{L}}\\p{{Nd}}_]+'), ph.words))
"""

ENGLISH_POSTS_SQL = "select id, received_at from posts_raw where lang = 'en'"

ORIGINAL_POSTS_SQL = "select id, received_at from posts_raw where is_retweet = false"

FEW_HASHTAGS_SQL = "select id, received_at from posts_raw where coalesce(len(hashtags), 0) < 5"

# UTF-16 length: code points plus one for each code point above U+FFFF.
UTF16_LENGTH_SQL = "(length(text) + length(regexp_replace(text, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

LONG_TEXT_SQL = f"select id, received_at from posts_raw where {UTF16_LENGTH_SQL} > 50"

FOLLOWERS_SQL = "select id, received_at from posts_raw where \"user\".followers_count > 200"

QUALITY_CONDITION_SQL = (f"lang = 'en' and is_retweet = false and coalesce(len(hashtags), 0) < 5 "
                         f"and {UTF16_LENGTH_SQL} > 50 and \"user\".followers_count > 200")

QUALITY_POSTS_SQL = f"select id, received_at from posts_raw where {QUALITY_CONDITION_SQL}"

TRACKED_HASHTAG_LISTS_SQL = """
with kws as (
  select list(lower(keyword)) as kw from (
    select unnest(case when regexp_replace(keywords, ',+$', '') = '' then []::varchar[]
                       else string_split(regexp_replace(keywords, ',+$', ''), ',') end) as keyword
    from topic_terms))
select p.id, p.received_at,
       list_transform(list_filter(coalesce(p.hashtags, []), lambda h: list_contains(kws.kw, lower(h.text))),
                      lambda h: h.text) as tracked
from posts_raw p, kws
"""

FIRST_DELIVERIES_SQL = """
select id, min(received_at) as received_at,
       arg_min(created_at, received_at) as created_at,
       arg_min("user".followers_count, received_at) as followers_count,
       count(*) as n_deliveries
from posts_raw group by id
"""

FILTER_FUNNEL_SQL = f"""
with phrases as ({TRACKING_PHRASES_SQL}),
flags as (
  select p.id,
         (not exists (select 1 from phrases) or exists (select 1 from phrases ph
            where list_has_all(regexp_extract_all(lower(p.text), '[\\p{{L}}\\p{{Nd}}_]+'), ph.words))) as s1,
         coalesce(lang = 'en', false) as s2,
         coalesce(is_retweet = false, false) as s3,
         coalesce(len(hashtags), 0) < 5 as s4,
         coalesce({UTF16_LENGTH_SQL} > 50, false) as s5,
         coalesce("user".followers_count > 200, false) as s6
  from posts_raw p),
c as (
  select count(*) as n0, count(*) filter (where s1) as n1, count(*) filter (where s1 and s2) as n2,
         count(*) filter (where s1 and s2 and s3) as n3,
         count(*) filter (where s1 and s2 and s3 and s4) as n4,
         count(*) filter (where s1 and s2 and s3 and s4 and s5) as n5,
         count(*) filter (where s1 and s2 and s3 and s4 and s5 and s6) as n6,
         count(distinct id) filter (where s1 and s2 and s3 and s4 and s5 and s6) as n7
  from flags)
select * from (
  select 0 as stage_no, 'landed' as stage, n0 as n_rows from c union all
  select 1, 'tracked', n1 from c union all select 2, 'english', n2 from c union all
  select 3, 'original', n3 from c union all select 4, 'few_hashtags', n4 from c union all
  select 5, 'long_text', n5 from c union all select 6, 'followers', n6 from c union all
  select 7, 'accepted', n7 from c)
"""

# Accepted posts: tracked, passing quality, first passing delivery per id.
ACCEPTED_POSTS_SQL = f"""
with phrases as ({TRACKING_PHRASES_SQL}),
passing as (
  select p.* from posts_raw p
  where ({QUALITY_CONDITION_SQL})
    and (not exists (select 1 from phrases) or exists (select 1 from phrases ph
         where list_has_all(regexp_extract_all(lower(p.text), '[\\p{{L}}\\p{{Nd}}_]+'), ph.words))))
select * exclude (rn) from (
  select *, row_number() over (partition by id order by received_at) as rn from passing)
where rn = 1
"""
