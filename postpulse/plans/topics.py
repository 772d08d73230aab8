"""Topic term reports: the term table, its keywords and per-text categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.filters import first_delivery
from postpulse.operators.topics import keyword_suggestions, term_keywords
from postpulse.sources.tables import read_posts
from postpulse.sources.terms import load_terms, read_terms


def terms_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracked topic terms, values unchanged."""
    return read_terms(spark, data_dir)


def keywords_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term's keywords, one row per keyword position."""
    return term_keywords(read_terms(spark, data_dir))


def text_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic terms of every distinct landed text, by keyword substring."""
    terms = load_terms(spark, data_dir)
    return (read_posts(spark, data_dir).select("text").distinct()
            .select("text", terms.categorize(F.col("text")).alias("categories")))


def suggested_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten new keywords for each topic: hashtags that its posts carry more often than others do."""
    return keyword_suggestions(first_delivery(read_posts(spark, data_dir)), load_terms(spark, data_dir))


# Expected results as DuckDB SQL over the tables registered as views under their names,
# used by the tests.

# Keywords of every term: cut at commas, trailing empty pieces dropped.
TERM_KEYWORDS_SQL = """
with pieces as (
  select id as term_id,
         case when regexp_replace(keywords, ',+$', '') = '' then []::varchar[]
              else string_split(regexp_replace(keywords, ',+$', ''), ',') end as kws
  from topic_terms)
select term_id, (i - 1)::int as pos, kws[i] as keyword
from pieces, range(1, len(kws) + 1) as r(i)
"""

TEXT_CATEGORIES_SQL = f"""
with kw as ({TERM_KEYWORDS_SQL}),
texts as (select distinct text from posts_raw),
hits as (
  select distinct t.text, k.term_id
  from texts t join kw k on contains(lower(t.text), lower(k.keyword))),
cats as (
  select h.text, list({{'id': h.term_id::int, 'text': tt.name}} order by h.term_id) as categories
  from hits h join topic_terms tt on tt.id = h.term_id group by h.text)
select t.text, coalesce(c.categories, []) as categories
from texts t left join cats c on c.text = t.text
"""

SUGGESTED_KEYWORDS_SQL = f"""
with posts as (select id, arg_min(text, received_at) as text, arg_min(hashtags, received_at) as hashtags from posts_raw group by id),
kw as (select term_id::int as term_id, lower(keyword) as keyword from ({TERM_KEYWORDS_SQL})),
tags as (select distinct id, lower(h.text) as tag from (select id, unnest(hashtags) as h from posts) where h.text is not null),
texts as (select text, list(id) as ids from posts group by text),
matches as (select distinct text, term_id from texts join kw on contains(lower(text), keyword)),
members as (select unnest(ids) as id, term_id from matches join texts using (text)),
n as (select count(*) as n from posts),
t as (select term_id, count(*) as t from members group by 1),
h as (select tag, count(*) as h from tags group by 1),
b as (select term_id, tag, count(*) as b from members join tags using (id) group by 1, 2),
found as (select term_id, tag, b, h, b * n - t * h as whole, n from b join t using (term_id) join h using (tag), n
          where not exists (select 1 from kw where contains(tag, keyword)))
select term_id, row_number() over (partition by term_id order by whole desc, tag)::int as rank, tag,
       b as n_both, h as n_tag, whole / n as excess
from found where whole > 0
qualify rank <= 10
"""

TERMS_TABLE_SQL = "select id, name, keywords from topic_terms"
