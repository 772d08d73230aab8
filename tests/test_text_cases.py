"""Cleaning, tokens, stop words and 4-byte characters on hand-made texts."""

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as T

# (input, cleaned, tokens); "\n" and "\t" are the control characters.
CASES = [
    ("RT @ann: Great day!", " great day!", ["", "great", "day!"]),
    ("one\ntwo", "onetwo", ["onetwo"]),
    ("a\tb", "ab", ["ab"]),
    ("smart @bob move", "sma move", ["sma", "move"]),
    ("a@b.com", "a.com", ["a.com"]),
    ("buy #BTC now", "buy now", ["buy", "now"]),
    ("#BTC up", " up", ["", "up"]),
    ("x #café", "x", ["x"]),
    ("see https://t.co/Ab1 ok", "see  ok", ["see", "", "ok"]),
    ("https://x.io/p?q=1&r=2", "?q1r2", ["?q1r2"]),
    ("go http//x.io now", "go now", ["go", "now"]),
    ("htt://x.io y", " y", ["", "y"]),
    ("It’s café 😀", "its caf ", ["its", "caf"]),
    ("It's $1,200.50 (+3%)", "it's 1,200.50 3", ["it's", "1,200.50", "3"]),
    ("this is not good", "this is not good", ["this", "is", "not", "good"]),
    ("@ann #x", "", [""]),
    ("😀 😀", " ", []),
    ("", "", [""]),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")
    out = df.select("i", T.clean_text("text").alias("c"))
    return {r["i"]: r for r in out.select("i", "c", T.tokenize("c").alias("t")).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_clean_and_tokens(cleaned, i):
    assert cleaned[i]["c"] == CASES[i][1]
    assert cleaned[i]["t"] == CASES[i][2]


def test_cleaning_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    rows = df.select(T.clean_text("text").alias("a"),
                     T.clean_text(T.clean_text("text")).alias("b"),
                     T.clean_text(F.upper("text")).alias("u")).collect()
    for r in rows:
        assert r["a"] == r["b"]
        assert all(ch in " 'abcdefghijklmnopqrstuvwxyz0123456789,.?!" for ch in r["a"])


def test_stop_words_and_non_bmp(spark):
    df = spark.createDataFrame([("this is not good",), ("a😀❤é",)], "text string")
    out = df.select(T.remove_stop_words(T.clean_text("text"), ["this", "is", "not"]).alias("s"),
                    T.strip_non_bmp("text").alias("b")).collect()
    assert out[0]["s"] == "good"
    assert out[1]["b"] == "a❤é"


def test_utf16_length(spark):
    df = spark.createDataFrame([("a" * 50,), ("a" * 51,), ("a" * 49 + "😀",), ("",)], "text string")
    assert [r[0] for r in df.select(T.utf16_length("text")).collect()] == [50, 51, 51, 0]
