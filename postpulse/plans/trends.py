"""Trending hashtag reports over the whole landed table (no quality filter)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators.trends import (explode_hashtags, top_tags, top_tags_json,
                                        trend_messages, window_counts)
from postpulse.sources.tables import read_posts


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lower-cased row per hashtag entry of every landed post."""
    return explode_hashtags(read_posts(spark, data_dir))


def hashtag_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag occurrences per one-minute window sliding every 10 s, by creation time."""
    return window_counts(hashtag_occurrences(spark, data_dir), "created_at")


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags of every sliding window, by creation time."""
    return top_tags(hashtag_window_counts(spark, data_dir))


def arrival_time_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags of every sliding window, by landing time."""
    return top_tags(window_counts(hashtag_occurrences(spark, data_dir), "received_at"))


def top_hashtags_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window's top ten as one JSON array message."""
    return top_tags_json(top_hashtags(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many posts land how far behind the newest post seen before them.

    lateness_s, n_rows and n_later: rows with a greater lateness, which a stream
    that waits for lateness_s would lose. The newest post so far is found per
    minute of landing first; only one row a minute is then put in order.
    """
    landed = read_posts(spark, data_dir).select(
        F.unix_micros("created_at").alias("created"), F.unix_micros("received_at").alias("received"),
        F.date_trunc("minute", "received_at").alias("minute"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = landed.groupBy("minute").agg(F.max("created").alias("newest")).select(
        "minute", F.max("newest").over(earlier).alias("before"))
    within = Window.partitionBy("minute").orderBy("received").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("before", F.max("created").over(within))
    late = F.greatest(F.ceil((newest - F.col("created")) / 1_000_000), F.lit(0))
    counts = (landed.join(minutes, "minute").select(F.coalesce(late, F.lit(0)).cast("long").alias("lateness_s"))
              .groupBy("lateness_s").agg(F.count(F.lit(1)).alias("n_rows")))
    greater = Window.orderBy(F.col("lateness_s").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("n_later", F.coalesce(F.sum("n_rows").over(greater), F.lit(0)))


def trends_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend outbox rows: one message per window on the trends channel."""
    return trend_messages(top_hashtags(spark, data_dir))


# Expected results as DuckDB SQL over the tables registered as views under their names,
# used by the tests.

HASHTAG_OCCURRENCES_SQL = """
select id, received_at, created_at, (i - 1)::int as pos, lower(hashtags[i].text) as tag
from posts_raw, range(1, coalesce(len(hashtags), 0) + 1) as r(i)
"""


def _window_counts_sql(time_col: str) -> str:
    # Each occurrence falls in the six windows [end - 60 s, end) whose end is
    # a multiple of 10 s after its time.
    return f"""
with o as ({HASHTAG_OCCURRENCES_SQL}),
e as (select tag, (floor(epoch_us({time_col}) / 10000000) + k) * 10000000 as end_us
      from o, range(1, 7) as r(k))
select make_timestamptz((end_us - 60000000)::bigint) as window_start,
       make_timestamptz(end_us::bigint) as window_end, tag, count(*) as n
from e group by end_us, tag
"""


HASHTAG_WINDOW_COUNTS_SQL = _window_counts_sql("created_at")


def _top_sql(counts_sql: str) -> str:
    return f"""
select window_end, rank::int as rank, tag, n from (
  select window_end, tag, n,
         row_number() over (partition by window_end order by n desc, tag asc) as rank
  from ({counts_sql}))
where rank <= 10
"""


TOP_HASHTAGS_SQL = _top_sql(HASHTAG_WINDOW_COUNTS_SQL)

ARRIVAL_TIME_TOP_HASHTAGS_SQL = _top_sql(_window_counts_sql("received_at"))

TOP_HASHTAGS_JSON_SQL = f"""
select window_end, to_json(list({{'_1': n, '_2': tag}} order by rank))::varchar as payload
from ({TOP_HASHTAGS_SQL}) group by window_end
"""

TRENDS_OUTBOX_SQL = f"select 'topHashtags' as channel, window_end, payload from ({TOP_HASHTAGS_JSON_SQL})"

LATENESS_PROFILE_SQL = """
with late as (
    select greatest(coalesce(ceil((epoch_us(max(created_at) over (
        order by received_at range between unbounded preceding and interval 1 microsecond preceding))
        - epoch_us(created_at)) / 1000000), 0), 0)::bigint as lateness_s
    from posts_raw)
select lateness_s, count(*) as n_rows, coalesce(sum(count(*)) over (
    order by lateness_s desc rows between unbounded preceding and 1 preceding), 0)::bigint as n_later
from late group by lateness_s
"""
