"""Relational tables and the feed after one run over the whole landed table.

The streaming jobs apply the same derivations per micro-batch; these batch
forms give the tables a single uninterrupted run ends with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import store
from postpulse.operators.filters import quality_rule
from postpulse.operators.records import bad_wire_records, direct_records, distinct_records, from_wire, post_json
from postpulse.plans.filtering import ACCEPTED_POSTS_SQL
from postpulse.plans.inputs import Enrichment, accepted_enriched, accepted_raw_posts
from postpulse.plans.topics import TERM_KEYWORDS_SQL
from postpulse.sources import tables
from postpulse.sources.terms import load_terms


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_enriched(spark, data_dir)


def _accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted posts with their topics, but without sentiment: enough for users, topics and hashtags."""
    terms = load_terms(spark, data_dir)
    records = direct_records(accepted_raw_posts(tables.read_posts(spark, data_dir), terms), terms)
    return records.withColumn("categories", terms.categorize(F.col("full_text")))


def _new(spark: SparkSession, data_dir: str, accepted: DataFrame) -> DataFrame:
    return store.new_posts(accepted, tables.read_stored_posts(spark, data_dir))


def users_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table after storing the accepted posts' authors (latest post wins)."""
    return store.upsert_users(tables.read_stored_users(spark, data_dir), _accepted_records(spark, data_dir))


def posts_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts table after appending the accepted posts not stored yet."""
    stored = tables.read_stored_posts(spark, data_dir)
    return stored.unionByName(store.post_rows(_new(spark, data_dir, _accepted(spark, data_dir))))


def post_term_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic links the run adds: one per new post and category."""
    return store.post_term_links(_new(spark, data_dir, _accepted_records(spark, data_dir)))


def hashtags_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashtag dimension after the run: stored rows plus one per new case-folded tag."""
    stored = tables.read_stored_hashtags(spark, data_dir)
    new = _new(spark, data_dir, _accepted_records(spark, data_dir))
    return stored.unionByName(store.hashtag_additions(stored, new))


def post_hashtag_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag links the run adds: one per tracked hashtag occurrence of each new post."""
    stored = tables.read_stored_hashtags(spark, data_dir)
    new = _new(spark, data_dir, _accepted_records(spark, data_dir))
    dim = stored.unionByName(store.hashtag_additions(stored, new))
    return store.post_hashtag_links(new, dim).select("post_id", "pos", "hashtag_text")


def feed_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed outbox rows: one JSON message per accepted post on the posts channel."""
    return store.feed_messages(_accepted(spark, data_dir))


def enriched_quality_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row passing the quality rules, enriched; repeats kept.

    Exact copies are enriched once and restored afterwards, so the classifier
    sees unique (id, received_at) keys.
    """
    e = Enrichment(spark, data_dir)
    raw = direct_records(tables.read_posts(spark, data_dir).where(quality_rule()), e.terms)
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    enriched = e.enrich_decoded(grouped, ["id", "received_at"], carry=["_copies"])
    out = enriched.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
    return out.select("id", "received_at", "full_text", "location", "sentiment", "sentiment_ml",
                      "created_at", "hashtags", "user", "categories")


def post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed message of every quality-passing landed row, repeats kept."""
    enriched = enriched_quality_posts(spark, data_dir)
    return enriched.select("id", "received_at", post_json(enriched).alias("payload"))


def hashtag_spelling_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored dimension id of every hashtag spelling seen in landed posts."""
    posts = tables.read_posts(spark, data_dir)
    spellings = posts.select(F.explode("hashtags.text").alias("text")).distinct()
    return store.resolve_spellings(spellings, tables.read_stored_hashtags(spark, data_dir))


def normalized_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hashtag dimension collapsed to one row per case-folded text."""
    return store.normalize_dimension(tables.read_stored_hashtags(spark, data_dir))


def wire_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport records whose creation time is not a valid UTC instant."""
    return bad_wire_records(distinct_records(tables.read_wire_records(spark, data_dir)))


def decoded_wire_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transport records decoded into post rows."""
    return from_wire(distinct_records(tables.read_wire_records(spark, data_dir)))


def enriched_wire_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded transport records labeled and categorized, all hashtags kept."""
    e = Enrichment(spark, data_dir)
    decoded = decoded_wire_posts(spark, data_dir)
    return e.enrich_decoded(decoded, ["wire_partition", "wire_offset"], carry=["id"]).select(
        "wire_partition", "wire_offset", "id", "full_text", "location", "sentiment",
        "sentiment_ml", "created_at", "hashtags", "user", "categories")


# Expected results as DuckDB SQL over the tables registered as views under their names,
# used by the tests.

USERS_AFTER_RUN_SQL = f"""
with acc as ({ACCEPTED_POSTS_SQL}),
cand as (
  select user_id, screen_name, profile_image_url_https, last_created_at, last_post_id from stored_users
  union all
  select "user".id, "user".screen_name, "user".profile_image_https, created_at, id from acc)
select user_id, screen_name, profile_image_url_https, last_created_at, last_post_id from (
  select *, row_number() over (partition by user_id
                               order by last_created_at desc, last_post_id desc) as rn
  from cand where user_id is not null)
where rn = 1
"""

_NEW_POSTS_SQL = f"""
select a.* from ({ACCEPTED_POSTS_SQL}) a where a.id not in (select id from stored_posts)
"""

POST_TERM_LINKS_SQL = f"""
with kw as ({TERM_KEYWORDS_SQL}), n as ({_NEW_POSTS_SQL})
select distinct n.id as post_id, kw.term_id::int as term_id
from n join kw on contains(lower(n.text), lower(kw.keyword))
"""

_NEW_TRACKED_OCCURRENCES_SQL = f"""
with kws as (select list(lower(keyword)) as kw from ({TERM_KEYWORDS_SQL})),
n as (select id, created_at,
             list_filter(coalesce(hashtags, []), lambda h: list_contains(kws.kw, lower(h.text))) as tracked
      from ({_NEW_POSTS_SQL}), kws)
select id as post_id, created_at, (i - 1)::int as pos, tracked[i].text as spelling,
       lower(tracked[i].text) as key
from n, range(1, len(tracked) + 1) as r(i)
"""

POST_HASHTAG_LINKS_SQL = f"""
with o as ({_NEW_TRACKED_OCCURRENCES_SQL}),
stored as (select lower(text) as key, arg_min(text, hashtag_id) as text from stored_hashtags group by 1),
added as (select key, arg_min(spelling, (created_at, post_id, pos)) as text from o
          where key not in (select key from stored) group by key),
dim as (select * from stored union all select * from added)
select o.post_id, o.pos, dim.text as hashtag_text from o join dim on dim.key = o.key
"""

HASHTAG_SPELLING_IDS_SQL = """
with s as (select distinct h.text as text from (select unnest(hashtags) as h from posts_raw)),
d as (select lower(text) as key, min(hashtag_id) as hashtag_id from stored_hashtags group by 1)
select s.text, d.hashtag_id from s join d on d.key = lower(s.text)
"""

NORMALIZED_HASHTAGS_SQL = """
select lower(text) as key_text, min(hashtag_id) as hashtag_id, arg_min(text, hashtag_id) as text,
       count(*) as n_variants,
       list_sort(list(hashtag_id))[2:] as merged_ids
from stored_hashtags group by 1
"""

_DISTINCT_RECORDS_SQL = """
select * from (select *, row_number() over (partition by wire_partition, wire_offset) as rn
               from wire_records) where rn = 1
"""

_VALID_WIRE_TIME_SQL = """(regexp_full_match(created_at, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?Z')
  and try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') is not null)"""

WIRE_REJECTS_SQL = f"""
select wire_partition, wire_offset, id, created_at, 'bad_time' as reason
from ({_DISTINCT_RECORDS_SQL}) where not coalesce({_VALID_WIRE_TIME_SQL}, false)
"""

DECODED_WIRE_POSTS_SQL = f"""
select wire_partition, wire_offset, id, full_text, location,
       make_timestamptz(epoch_us(strptime(substr(created_at, 1, 19) || '+00', '%Y-%m-%dT%H:%M:%S%z'))
         + coalesce(try_cast(rpad(substr(regexp_extract(created_at, '\\.(\\d+)Z$', 1), 1, 6), 6, '0') as bigint), 0))
         as created_at,
       hashtags,
       {{'id': "user".id, 'screen_name': "user".screen_name,
        'profile_image_url_https': "user".profile_image_https}} as "user"
from ({_DISTINCT_RECORDS_SQL}) where coalesce({_VALID_WIRE_TIME_SQL}, false)
"""
