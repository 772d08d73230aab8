"""Naive Bayes: hashing, the fixed three-document case, and a plain-Python model."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from murmur import feature
from postpulse.functions.text import clean_text, tokenize
from postpulse.operators.bayes import NUM_FEATURES, NaiveBayesModel, feature_of, hash_features
from postpulse.plans.inputs import training_documents
from postpulse.sources.training import read_training_table


def test_feature_hash_matches_plain_murmur(spark):
    tokens = ["", "good", "day!", "it's", "1,200.50", "a", "ab", "abc", "abcd", "abcde", "café", "😀"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = {r["t"]: r["f"] for r in df.select("t", feature_of(F.col("t")).alias("f")).collect()}
    assert got == {t: feature(t) for t in tokens}


def _model(spark, rows):
    docs = spark.createDataFrame(rows, "label int, text string").select(
        "label", tokenize(clean_text(F.col("text"))).alias("tokens"))
    return NaiveBayesModel.train(docs)


def test_three_documents(spark):
    model = _model(spark, [(0, "bad day"), (0, "bad"), (4, "good day")])
    priors = {r["label"]: r["log_prior"] for r in model.classes.collect()}
    assert priors[0] == pytest.approx(math.log(3 / 5))
    assert priors[4] == pytest.approx(math.log(2 / 5))
    texts = spark.createDataFrame([(1, "good"), (2, "bad"), (3, "good!"), (4, "😀 😀")],
                                  "k int, text string").withColumn(
        "tokens", tokenize(clean_text(F.col("text"))))
    out = {r["k"]: r["polarity"] for r in model.predict(texts, ["k"]).collect()}
    assert out == {1: 4, 2: 0, 3: 0, 4: 0}


def _plain_model(rows):
    docs = Counter()
    tokens = Counter()
    counts = defaultdict(Counter)
    for label, toks in rows:
        docs[label] += 1
        tokens[label] += len(toks)
        for t in toks:
            counts[label][feature(t)] += 1
    n, k = sum(docs.values()), len(docs)
    return docs, tokens, counts, n, k


def _plain_predict(model, toks):
    docs, tokens, counts, n, k = model
    best = None
    for label in sorted(docs):
        s = math.log((docs[label] + 1) / (n + k))
        for t in toks:
            s += math.log((counts[label][feature(t)] + 1) / (tokens[label] + NUM_FEATURES))
        if best is None or s > best[0] + 1e-9 * abs(best[0]):
            best = (s, label)
    return best[1]


def test_predictions_match_plain_python(spark, sf0001):
    training = training_documents(read_training_table(spark, sf0001))
    rows = [(r["label"], r["tokens"]) for r in training.collect()]
    plain = _plain_model(rows)
    model = NaiveBayesModel.train(training)
    summary = {r["label"]: r for r in model.summary().collect()}
    docs, tokens, counts, n, k = plain
    for label in docs:
        assert summary[label]["n_docs"] == docs[label]
        assert summary[label]["n_tokens"] == tokens[label]
        assert summary[label]["n_features"] == len(counts[label])
    posts = spark.read.parquet(f"{sf0001}/posts_raw.parquet").select("text").distinct() \
        .withColumn("tokens", tokenize(clean_text(F.col("text"))))
    got = {r["text"]: r["polarity"] for r in model.predict(posts, ["text"]).collect()}
    want = {r["text"]: _plain_predict(plain, r["tokens"]) for r in posts.collect()}
    assert got == want


def test_save_and_load_give_the_same_predictions(spark, sf0001, tmp_path):
    training = training_documents(read_training_table(spark, sf0001))
    model = NaiveBayesModel.train(training)
    model.save(str(tmp_path / "m"))
    loaded = NaiveBayesModel.load(spark, str(tmp_path / "m"))
    posts = spark.read.parquet(f"{sf0001}/posts_raw.parquet").select("text").distinct() \
        .withColumn("tokens", tokenize(clean_text(F.col("text"))))
    a = model.predict(posts, ["text"])
    b = loaded.predict(posts, ["text"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_features_are_counted_within_the_row(spark):
    rows = spark.createDataFrame([(1, ["b", "a", "b", ""]), (2, []), (3, None), (4, ["a"])], "id long, tokens array<string>")
    counted = hash_features(rows, ["id"])
    expected = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (1, "", 1), (4, "a", 1)], "id long, token string, tf long")
    assert sorted(counted.collect()) == sorted(expected.select("id", feature_of(F.col("token")), "tf").collect())
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
