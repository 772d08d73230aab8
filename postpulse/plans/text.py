"""Per-text reports over the distinct texts of the landed posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators.bayes import polarity_to_label
from postpulse.operators.sentences import (score_sentence_table, score_to_label,
                                           sentence_table, sentiment_columns)
from postpulse.plans.inputs import load_lexicon, train_model
from postpulse.sources.tables import read_posts, read_stop_words


def distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct raw texts of the landed posts."""
    return read_posts(spark, data_dir).select("text").distinct()


def cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed text with its cleaned form."""
    return distinct_texts(spark, data_dir).select("text", T.clean_text(F.col("text")).alias("cleaned"))


def texts_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed text, cleaned, without the stored stop words."""
    stops = read_stop_words(spark, data_dir)
    words = [r["word"] for r in stops.distinct().collect()]
    return cleaned_texts(spark, data_dir).select(
        "text", T.remove_stop_words(F.col("cleaned"), words).alias("without_stop"))


def text_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed text with the tokens of its cleaned form."""
    return cleaned_texts(spark, data_dir).select("text", T.tokenize(F.col("cleaned")).alias("tokens"))


def texts_without_non_bmp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed text without characters above U+FFFF."""
    return distinct_texts(spark, data_dir).select("text", T.strip_non_bmp(F.col("text")).alias("stripped"))


def text_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentences of every distinct cleaned text, with position and length."""
    return sentence_table(cleaned_texts(spark, data_dir), ["text"])


def sentence_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon class (0..4) of every sentence."""
    lex = load_lexicon(spark, data_dir)
    scored = score_sentence_table(text_sentences(spark, data_dir), ["text"], lexicon=lex)
    return scored.select("text", "pos", "cls")


def _text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = load_lexicon(spark, data_dir)
    return sentiment_columns(cleaned_texts(spark, data_dir), ["text"], "cleaned", lexicon=lex)


def weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct text, the length-weighted mean sentence class (-1 without sentences)."""
    return _text_sentiment(spark, data_dir).select("text", "weighted")


def sentence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct text, the plain mean class and the class of the longest sentence."""
    return _text_sentiment(spark, data_dir).select("text", "mean_cls", "main_cls")


def sentence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct text, the weighted score and its sentiment label."""
    return _text_sentiment(spark, data_dir).select(
        "text", "weighted", score_to_label(F.col("weighted")).alias("label"))


def compare_analyzers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sentiment labels of every distinct text, side by side."""
    model = train_model(spark, data_dir)
    df = _text_sentiment(spark, data_dir).withColumn("tokens", T.tokenize(F.col("cleaned")))
    scored = model.predict(df, ["text"], "tokens", carry=["sentiment"])
    return scored.select("text", "sentiment",
                         polarity_to_label(F.col("polarity")).alias("sentiment_ml"))


# Expected results as DuckDB SQL over the tables registered as views under their names,
# used by the tests.
# \s and \w are spelled out as the ASCII classes the cleaning uses.
_S = "[ \\t\\n\\x0B\\f\\r]"
_W = "[A-Za-z0-9_]"

CLEANED_TEXT_SQL = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "regexp_replace(lower(text), '\\n', '', 'g'),"
    f" 'rt{_S}+@{_W}+', '', 'g'),"
    f" '{_S}+@{_W}+', '', 'g'),"
    f" '@{_W}+', '', 'g'),"
    f" '{_S}+#{_W}+', '', 'g'),"
    f" '#{_W}+', '', 'g'),"
    f" '(?:https?|http?)://[A-Za-z0-9_/%.-]+', '', 'g'),"
    f" '(?:https?|http?)://[A-Za-z0-9_/%.-]+{_S}+', '', 'g'),"
    f" '(?:https?|http?)//[A-Za-z0-9_/%.-]+{_S}+', '', 'g'),"
    f" '(?:https?|http?)//[A-Za-z0-9_/%.-]+', '', 'g'),"
    " '[^ ''a-zA-Z0-9,.?!]', '', 'g')")

CLEANED_TEXTS_SQL = f"select text, {CLEANED_TEXT_SQL} as cleaned from (select distinct text from posts_raw)"

TEXTS_WITHOUT_STOP_WORDS_SQL = f"""
with c as ({CLEANED_TEXTS_SQL}), s as (select list(distinct word) as stops from stop_words)
select text, array_to_string(list_filter(string_split_regex(cleaned, '[^A-Za-z0-9_]+'),
                                         lambda x: x <> '' and not list_contains(s.stops, x)), ' ')
       as without_stop
from c, s
"""

TEXT_TOKENS_SQL = f"""
select text, case when cleaned = '' then ['']
                  when rtrim(cleaned, ' ') = '' then []::varchar[]
                  else string_split(rtrim(cleaned, ' '), ' ') end as tokens
from ({CLEANED_TEXTS_SQL})
"""

TEXTS_WITHOUT_NON_BMP_SQL = """
select text, regexp_replace(text, '[\\x{10000}-\\x{10FFFF}]', '', 'g') as stripped
from (select distinct text from posts_raw)
"""

TEXT_SENTENCES_SQL = f"""
with c as ({CLEANED_TEXTS_SQL}),
l as (select text, list_filter(list_transform(
        string_split(regexp_replace(cleaned, '([.?!]) +', '\\1' || chr(1), 'g'), chr(1)),
        lambda s: trim(s, ' ')), lambda s: s <> '') as ss from c)
select text, (i - 1)::int as pos, ss[i] as sentence, length(ss[i])::int as len
from l, range(1, len(ss) + 1) as r(i)
"""

SENTENCE_CLASSES_SQL = f"""
with s as ({TEXT_SENTENCES_SQL}),
w as (select text, pos, unnest(regexp_extract_all(sentence, '[a-z0-9'']+')) as word from s),
ws as (select w.text, w.pos, sum(coalesce(x.weight, 0)) as total
       from w left join lexicon x on x.word = w.word group by w.text, w.pos)
select s.text, s.pos, s.len, least(greatest(2 + coalesce(ws.total, 0), 0), 4)::int as cls
from s left join ws on ws.text = s.text and ws.pos = s.pos
"""

TEXT_SENTIMENT_SQL = f"""
with sc as ({SENTENCE_CLASSES_SQL}),
agg as (select text, sum(cls * len)::double / sum(len) as weighted, avg(cls) as mean_cls,
               arg_max(cls, len * 1000000 - pos) as main_cls
        from sc group by text)
select t.text, coalesce(agg.weighted, -1) as weighted, coalesce(agg.mean_cls, -1) as mean_cls,
       coalesce(agg.main_cls, -1)::int as main_cls
from (select distinct text from posts_raw) t left join agg on agg.text = t.text
"""

SENTENCE_CLASS_ROWS_SQL = f"select text, pos, cls from ({SENTENCE_CLASSES_SQL})"

WEIGHTED_SENTIMENT_SQL = f"select text, weighted from ({TEXT_SENTIMENT_SQL})"

SENTENCE_STATS_SQL = f"select text, mean_cls, main_cls from ({TEXT_SENTIMENT_SQL})"

SENTENCE_LABELS_SQL = f"""
select text, weighted,
       case when weighted <= 0 then 'NOT_UNDERSTOOD' when weighted < 1 then 'VERY_NEGATIVE'
            when weighted < 2 then 'NEGATIVE' when weighted < 3 then 'NEUTRAL'
            when weighted < 4 then 'POSITIVE' when weighted < 5 then 'VERY_POSITIVE'
            else 'NOT_UNDERSTOOD' end as label
from ({TEXT_SENTIMENT_SQL})
"""
