"""Sentence-level sentiment: split, score, roll up and label.

The default scorer weighs each sentence's words with a small lexicon and
clamps 2 + the sum to the classes 0..4. A small lexicon is folded into the
plan as a literal map and every step runs per row on arrays, with no shuffle.
A lexicon too large for that is joined instead. Callers may pass their own
scorer: any function from a sentence Column to an integer class Column, for
example a pandas UDF around a trained model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.bind import let
from postpulse.functions.text import explode_elements, sentence_words, sentences

# Lexicons up to this many words become a literal map; larger ones are joined.
MAX_LITERAL_LEXICON = 2_000

NOT_UNDERSTOOD = "NOT_UNDERSTOOD"

SentenceScorer = Callable[[Column], Column]


def clamp_class(total: Column) -> Column:
    return F.least(F.greatest(F.lit(2) + total, F.lit(0)), F.lit(4)).cast("int")


class Lexicon:
    """Word weights for the default sentence scorer.

    With ``cuts``, four numbers in order, a sentence's class is how many of them the sum of its weights exceeds."""

    def __init__(self, table: DataFrame, max_literal: int = MAX_LITERAL_LEXICON, cuts: Sequence[int] | None = None):
        self.cuts = cuts
        self.table = table.select(F.col("word").cast("string"), F.col("weight").cast("int"))
        n = self.table.count()
        self.literal = None
        if n <= max_literal:
            rows = self.table.collect()
            self.literal = F.create_map(*[x for r in rows for x in (F.lit(r["word"]),
                                                                     F.lit(r["weight"]))]) \
                if rows else F.create_map().cast("map<string,int>")

    def save(self, path: str) -> None:
        self.table.write.parquet(f"{path}/words")
        self.table.sparkSession.createDataFrame([(self.cuts,)], "cuts array<int>").write.parquet(f"{path}/cuts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lexicon":
        return cls(spark.read.parquet(f"{path}/words"), cuts=spark.read.parquet(f"{path}/cuts").first().cuts)

    def to_class(self, total: Column) -> Column:
        return clamp_class(total) if self.cuts is None else self.class_above(total, self.cuts)

    @staticmethod
    def class_above(total: Column, cuts: Sequence[int]) -> Column:
        return sum(((total > F.lit(cut)).cast("int") for cut in cuts), F.lit(0))

    def scorer(self) -> SentenceScorer | None:
        """A per-row scorer when the lexicon is small enough, else None."""
        if self.literal is None:
            return None
        lex = self.literal

        def score(sentence: Column) -> Column:
            weights = F.transform(sentence_words(sentence),
                                  lambda w: F.coalesce(F.element_at(lex, w), F.lit(0)))
            return self.to_class(F.aggregate(weights, F.lit(0), lambda a, x: a + x))
        return score


def sentence_table(df: DataFrame, keys: list[str], cleaned: str = "cleaned") -> DataFrame:
    """One row per sentence: keys, pos (0-based), sentence, len."""
    with_sentences = df.select(*keys, sentences(F.col(cleaned)).alias("_sentences"))
    return (explode_elements(with_sentences, "_sentences", *keys, alias="sentence", with_pos=True)
            .select(*keys, F.col("pos").cast("int").alias("pos"), "sentence",
                    F.length("sentence").cast("int").alias("len")))


def score_sentence_table(sent: DataFrame, keys: list[str], lexicon: Lexicon | None = None,
                         scorer: SentenceScorer | None = None) -> DataFrame:
    """Add cls to a sentence table, with the caller's scorer or the lexicon."""
    fn = scorer or (lexicon.scorer() if lexicon else None)
    if fn is not None:
        return sent.withColumn("cls", fn(F.col("sentence")))
    return sentence_totals(sent, keys, lexicon).withColumn("cls", lexicon.to_class(F.col("total"))).drop("total")


def sentence_totals(sent: DataFrame, keys: list[str], lexicon: Lexicon) -> DataFrame:
    """Add the sum of word weights to a sentence table, by a join for lexicons of any size."""
    words = explode_elements(sent.withColumn("_words", sentence_words("sentence")), "_words",
                             *keys, "pos", alias="word")
    sums = (words.join(lexicon.table, "word", "inner")
            .groupBy(*keys, "pos").agg(F.sum("weight").alias("total")))
    return sent.join(sums, [*keys, "pos"], "left").withColumn("total", F.coalesce(F.col("total"), F.lit(0)))


def _rollup_arrays(classes: Column, lengths: Column) -> dict[str, Column]:
    """weighted, mean_cls and main_cls from per-sentence classes and lengths."""
    bound = let(F.struct(classes.alias("c"), lengths.alias("l")),
                lambda s: F.struct(*[e.alias(n) for n, e in _rollup(s["c"], s["l"]).items()]))
    return {n: bound[n] for n in ("weighted", "mean_cls", "main_cls")}


def _rollup(classes: Column, lengths: Column) -> dict[str, Column]:
    pairs = F.arrays_zip(classes.alias("c"), lengths.alias("l"))
    n = F.size(classes)
    total_len = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, x: a + x)
    weighted_sum = F.aggregate(pairs, F.lit(0).cast("double"),
                               lambda a, p: a + p["c"].cast("double") * p["l"])
    weighted = F.when(n == 0, F.lit(-1.0)).otherwise(
        F.try_divide(weighted_sum, total_len.cast("double")))
    mean = F.when(n == 0, F.lit(-1.0)).otherwise(
        F.aggregate(classes, F.lit(0).cast("double"), lambda a, x: a + x) / n)
    # Longest sentence, earliest on equal lengths: max of (len, -index).
    indexed = F.transform(pairs, lambda p, i: F.struct(p["l"].alias("l"), (-i).alias("ni"),
                                                       p["c"].alias("c")))
    main = F.when(n == 0, F.lit(-1)).otherwise(F.array_max(indexed)["c"])
    return {"weighted": weighted, "mean_cls": mean, "main_cls": main.cast("int")}


def score_to_label(weighted: Column) -> Column:
    """Bucket a weighted score into six labels, rounding down."""
    return (F.when(weighted <= 0, NOT_UNDERSTOOD)
            .when(weighted < 1, "VERY_NEGATIVE")
            .when(weighted < 2, "NEGATIVE")
            .when(weighted < 3, "NEUTRAL")
            .when(weighted < 4, "POSITIVE")
            .when(weighted < 5, "VERY_POSITIVE")
            .otherwise(NOT_UNDERSTOOD))


def sentiment_columns(df: DataFrame, keys: list[str], cleaned: str = "cleaned",
                      lexicon: Lexicon | None = None,
                      scorer: SentenceScorer | None = None) -> DataFrame:
    """Add weighted, mean_cls, main_cls and sentiment to every row (none dropped).

    A caller's ``scorer`` sees one sentence per row, so it may be a pandas UDF."""
    fn = lexicon.scorer() if lexicon and scorer is None else None
    if fn is not None:
        def rollup(sents: Column) -> Column:
            arrays = _rollup_arrays(F.transform(sents, lambda s: fn(s)),
                                    F.transform(sents, lambda s: F.length(s)))
            return F.struct(*[e.alias(n) for n, e in arrays.items()])
        out = df.withColumn("_rollup", let(sentences(F.col(cleaned)), rollup))
        out = out.select("*", *[F.col("_rollup")[n].alias(n)
                                for n in ("weighted", "mean_cls", "main_cls")]).drop("_rollup")
        return out.withColumn("sentiment", score_to_label(F.col("weighted")))
    # Join path: score the sentence table and roll it up per key.
    scored = score_sentence_table(sentence_table(df, keys, cleaned), keys, lexicon, scorer)
    rolled = (scored.groupBy(*keys)
              .agg(F.sort_array(F.collect_list(F.struct("pos", "cls", "len"))).alias("_s")))
    rolled = rolled.select(*keys, *[e.alias(n) for n, e in _rollup_arrays(
        F.transform("_s", lambda s: s["cls"]), F.transform("_s", lambda s: s["len"])).items()])
    out = df.join(rolled, keys, "left")
    out = (out.withColumn("weighted", F.coalesce("weighted", F.lit(-1.0)))
           .withColumn("mean_cls", F.coalesce("mean_cls", F.lit(-1.0)))
           .withColumn("main_cls", F.coalesce("main_cls", F.lit(-1))))
    return out.withColumn("sentiment", score_to_label(F.col("weighted")))
