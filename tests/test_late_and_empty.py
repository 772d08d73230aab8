"""Late posts, retried batches and empty corpora."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from compare import rows_of
from postpulse import schemas
from postpulse.functions.formats import parse_wire_time
from postpulse.operators.bayes import NaiveBayesModel
from postpulse.operators.evaluate import accuracy, confusion, predict_labeled
from postpulse.operators.sentences import sentiment_columns
from postpulse.operators.trends import explode_hashtags, top_tags, window_counts
from postpulse.session import new_work_dir
from postpulse.sources.tables import read_posts
from postpulse.streaming.tables import BatchTables
from postpulse.streaming.trends import TrendStore


def test_posts_later_than_the_delay_still_count(spark, sf0001):
    posts = read_posts(spark, sf0001).persist()
    cuts = posts.approxQuantile("id", [0.25, 0.5, 0.75], 0.01)
    part = sum((F.when(F.col("id") > c, 1).otherwise(0) for c in cuts), F.lit(0))
    store = TrendStore(spark, new_work_dir(spark, "late"), delay="10 minutes")
    for batch, own in enumerate((3, 0, 2, 1)):  # the newest posts land first
        store.write_batch(explode_hashtags(posts.where(part == own)), batch)
    expected = top_tags(window_counts(explode_hashtags(posts)))
    columns = expected.columns
    assert rows_of(store.top().select(columns).collect(), columns) == rows_of(expected.collect(), columns)


def test_retried_batch_without_rows_leaves_none(spark):
    tables = BatchTables(spark, new_work_dir(spark, "retry"))
    for batch, rows in ((0, [("a",)]), (1, [("b",)]), (1, [])):
        tables.write("t", spark.createDataFrame(rows, "tag string"), batch)
    found = tables.read("t", spark.createDataFrame([], "tag string").schema).collect()
    assert [tuple(r) for r in found] == [("a", 0)]


def test_wire_time_ends_at_its_last_character(spark):
    times = spark.createDataFrame([("2026-03-02T10:11:12Z",), ("2026-03-02T10:11:12Z\n",), ("2026-03-02T10:11:12.5Z\n",)], "t string")
    assert [r[0] for r in times.select(parse_wire_time("t")).collect()] == [dt.datetime(2026, 3, 2, 10, 11, 12), None, None]


def test_model_of_an_empty_corpus(spark):
    none = spark.createDataFrame([], schemas.TRAINING_ROW).select("polarity", "tweet")
    model = NaiveBayesModel.train(spark.createDataFrame([], "label int, tokens array<string>"))
    predicted = predict_labeled(none, model)
    assert [tuple(r) for r in accuracy(predicted).collect()] == [(0, 0, None)]
    assert confusion(predicted).count() == 0


def test_more_than_a_thousand_labels(spark):
    docs = spark.createDataFrame([(i, [f"w{i}"]) for i in range(1100)], "label int, tokens array<string>")
    model = NaiveBayesModel.train(docs)
    assert len(model.class_list()) == 1100


def test_scorer_may_be_a_pandas_udf(spark):
    @F.pandas_udf("int")
    def shout(sentence: pd.Series) -> pd.Series:
        return sentence.str.contains("!").astype("int32") * 4

    df = spark.createDataFrame([(1, "fine day! so it is."), (2, "")], "k int, cleaned string")
    found = {r.k: r.main_cls for r in sentiment_columns(df, ["k"], "cleaned", scorer=shout).collect()}
    assert found == {1: 4, 2: -1}
