"""Topic terms: keyword lists, keyword tracking and topic assignment.

The term table is a small curated list. It is read once when a job starts
and folded into the plan as literal values, so every task gets it with the
plan and posts are never shuffled to match terms.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.bind import let


def split_keywords(keywords: str) -> list[str]:
    """Cut at every comma; trailing empty pieces are dropped, others kept as they are."""
    pieces = keywords.split(",")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def keyword_list(keywords: Column) -> Column:
    """Spark form of split_keywords, for a column of comma-separated keywords."""
    pieces = F.split(keywords, ",", -1)
    kept_flags = F.transform(pieces, lambda p: p != "")
    last_kept = F.size(pieces) - F.array_position(F.reverse(kept_flags), True) + 1
    return F.when(F.array_contains(kept_flags, True),
                  F.slice(pieces, 1, last_kept)).otherwise(F.array().cast("array<string>"))


def term_keywords(terms: DataFrame) -> DataFrame:
    """One row per term and keyword position: term_id, pos, keyword (untrimmed)."""
    return terms.select(F.col("id").alias("term_id"),
                        F.posexplode(keyword_list(F.col("keywords"))).alias("pos", "keyword"))


@dataclass(frozen=True)
class Term:
    id: int
    name: str
    keywords: tuple[str, ...]


@dataclass(frozen=True)
class TopicTerms:
    """The tracked terms of one job run, as a value folded into plans."""

    terms: tuple[Term, ...]

    @classmethod
    def load(cls, terms: DataFrame) -> "TopicTerms":
        """Read the curated term table once; it becomes part of the plans that use it."""
        rows = terms.select("id", "name", "keywords").orderBy("id").collect()
        return cls(tuple(Term(r["id"], r["name"], tuple(split_keywords(r["keywords"])))
                         for r in rows))

    @property
    def keywords(self) -> list[str]:
        return [k for t in self.terms for k in t.keywords]

    @property
    def lower_keywords(self) -> list[str]:
        return sorted({k.lower() for k in self.keywords})

    @property
    def phrases(self) -> list[list[str]]:
        """Keyword phrases as word lists; phrases without words are dropped."""
        out = []
        for k in self.keywords:
            words = sorted(set(_tracking_words_py(k)))
            if words and words not in out:
                out.append(words)
        return out

    def track(self, text: Column) -> Column:
        """True when every word of at least one phrase occurs among the text's words."""
        from postpulse.functions.text import tracking_words
        phrases = self.phrases
        if not phrases:
            return F.lit(True)
        singles = sorted({p[0] for p in phrases if len(p) == 1})

        def matches(words: Column) -> Column:
            test = F.lit(False)
            if singles:
                test = F.arrays_overlap(words, F.array(*[F.lit(w) for w in singles]))
            for p in phrases:
                if len(p) > 1:
                    every = F.lit(True)
                    for w in p:
                        every = every & F.array_contains(words, F.lit(w))
                    test = test | every
            return test

        return F.coalesce(let(tracking_words(text), matches), F.lit(False))

    def categorize(self, text: Column) -> Column:
        """Terms with a keyword occurring in the lower-cased text, ordered by id."""
        if not self.terms:
            return F.array().cast("array<struct<id:int,text:string>>")
        empty = F.array().cast("array<struct<id:int,text:string>>")
        terms = sorted(self.terms, key=lambda t: t.id)

        def matching(lowered: Column) -> Column:
            parts = []
            for t in terms:
                hit = F.lit(False)
                for k in sorted(set(k.lower() for k in t.keywords)):
                    hit = hit | F.contains(lowered, F.lit(k))
                entry = F.array(F.struct(F.lit(t.id).cast("int").alias("id"),
                                         F.lit(t.name).alias("text")))
                parts.append(F.when(hit, entry).otherwise(empty))
            return F.concat(*parts)

        return F.when(text.isNotNull(), let(F.lower(text), matching))

    def tracked_hashtags(self, hashtags: Column) -> Column:
        """A post's hashtags whose lower-cased text equals a keyword, in order, repeats kept."""
        kws = F.array(*[F.lit(k) for k in self.lower_keywords]).cast("array<string>")
        return F.filter(F.coalesce(hashtags, F.array().cast("array<struct<text:string>>")),
                        lambda h: F.array_contains(kws, F.lower(h["text"])))


def keyword_suggestions(posts: DataFrame, terms: TopicTerms, per_term: int = 10) -> DataFrame:
    """Hashtags that a term's posts carry more often than chance and that hold no keyword yet.

    ``posts`` has one row per post with text and hashtags. Of n posts, t belong to a term, h
    carry a tag and b do both; tags are ranked by the excess b - t * h / n. Result: term_id,
    rank, tag, n_both, n_tag, excess.
    """
    tags = F.array_distinct(F.transform("hashtags", lambda h: F.lower(h["text"])))
    found = posts.select(F.transform(terms.categorize(F.col("text")), lambda c: c["id"]).alias("terms"),
                         F.filter(tags, lambda tag: tag.isNotNull()).alias("tags")).checkpoint()
    n = found.count()
    by_term = found.select(F.explode("terms").alias("term_id")).groupBy("term_id").agg(F.count(F.lit(1)).alias("n_term"))
    by_tag = found.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_tag"))
    by_both = (found.select(F.explode("terms").alias("term_id"), "tags").select("term_id", F.explode("tags").alias("tag"))
               .groupBy("term_id", "tag").agg(F.count(F.lit(1)).alias("n_both")))
    for keyword in terms.lower_keywords:
        by_both = by_both.where(~F.contains("tag", F.lit(keyword)))
    # Compared as whole numbers, since equal excesses may differ once divided. Products may pass 64 bits.
    whole = F.col("n_both").cast("decimal(19,0)") * F.lit(n) - F.col("n_term").cast("decimal(19,0)") * F.col("n_tag")
    rank = F.row_number().over(Window.partitionBy("term_id").orderBy(F.desc("whole"), "tag"))
    return (by_both.join(by_term, "term_id").join(by_tag, "tag").withColumn("whole", whole).where("whole > 0")
            .withColumn("rank", rank).where(F.col("rank") <= per_term)
            .select("term_id", "rank", "tag", "n_both", "n_tag", (F.col("whole").cast("double") / n).alias("excess")))


def _tracking_words_py(phrase: str) -> list[str]:
    """Word runs of a keyword phrase, matching the tracking-word pattern of the text side."""
    out, cur = [], []
    for ch in phrase.lower():
        if ch == "_" or ch.isalpha() or _is_decimal_digit(ch):
            cur.append(ch)
        else:
            if cur:
                out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def _is_decimal_digit(ch: str) -> bool:
    return unicodedata.category(ch) == "Nd"
