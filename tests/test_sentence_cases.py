"""Sentence roll-up and labels, with a scorer that reads the class from the text."""

import pytest
from pyspark.sql import functions as F

from postpulse.operators.sentences import Lexicon, sentiment_columns

# Each sentence is a class digit padded to a length, e.g. "3" + "a" * 9 + ".".
CASES = [
    ([], -1.0, -1.0, -1, "NOT_UNDERSTOOD"),
    ([(0, 10)], 0.0, 0.0, 0, "NOT_UNDERSTOOD"),
    ([(0, 10), (1, 10)], 0.5, 0.5, 0, "VERY_NEGATIVE"),
    ([(1, 30), (3, 10)], 1.5, 2.0, 1, "NEGATIVE"),
    ([(3, 90), (2, 10)], 2.9, 2.5, 3, "NEUTRAL"),
    ([(3, 10)], 3.0, 3.0, 3, "POSITIVE"),
    ([(4, 90), (3, 10)], 3.9, 3.5, 4, "POSITIVE"),
    ([(4, 10)], 4.0, 4.0, 4, "VERY_POSITIVE"),
]


def _text(sentences):
    return " ".join(str(c) + "a" * (n - 2) + "." for c, n in sentences)


def _digit_scorer(sentence):
    return F.substring(sentence, 1, 1).cast("int")


@pytest.mark.parametrize("sentences,weighted,mean,main,label", CASES)
def test_rollup(spark, sentences, weighted, mean, main, label):
    df = spark.createDataFrame([(1, _text(sentences))], "k int, cleaned string")
    r = sentiment_columns(df, ["k"], "cleaned", scorer=_digit_scorer).first()
    assert r["weighted"] == pytest.approx(weighted)
    assert r["mean_cls"] == pytest.approx(mean)
    assert r["main_cls"] == main
    assert r["sentiment"] == label


def test_lexicon_join_path_equals_literal_path(spark, sf001):
    from postpulse.plans.text import cleaned_texts
    from postpulse.sources.tables import read_lexicon
    table = read_lexicon(spark, sf001)
    texts = cleaned_texts(spark, sf001)
    small = sentiment_columns(texts, ["text"], lexicon=Lexicon(table))
    large = sentiment_columns(texts, ["text"], lexicon=Lexicon(table, max_literal=0))
    cols = ["text", "weighted", "mean_cls", "main_cls", "sentiment"]
    assert small.select(cols).exceptAll(large.select(cols)).count() == 0
    assert large.select(cols).exceptAll(small.select(cols)).count() == 0
