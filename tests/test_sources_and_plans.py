"""The CSV corpus reader, the transport folder formats, outbox delivery and plan shapes."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text
from postpulse.operators.publish import publish_outbox
from postpulse.plans import classifier, filtering, store, trends
from postpulse.sources.training import read_training_csv, rejected_rows, usable_rows
from postpulse.streaming.jobs import AVRO_FORMAT, WireOutbox


def test_training_csv(spark, tmp_path):
    # Made-up corpus lines: a doubled quote, a non-integer polarity, an empty text.
    path = tmp_path / "corpus.csv"
    path.write_text('"0","1","Mon Feb 02 14:22:01 UTC 2026","NO_QUERY","ann","so ""bad"" today"\n'
                    '"x","2","Mon Feb 02 14:22:02 UTC 2026","NO_QUERY","bob","fine"\n'
                    '"4","3","Mon Feb 02 14:22:03 UTC 2026","NO_QUERY","cy",""\n'
                    '"4","4","Mon Feb 02 14:22:04 UTC 2026","NO_QUERY","dee"\n', encoding="utf-8")
    df = read_training_csv(spark, str(path))
    usable = {r["id"]: (r["polarity"], r["tweet"]) for r in usable_rows(df).collect()}
    rejected = {r["id"]: r["reason"] for r in rejected_rows(df).collect()}
    assert usable[1] == (0, 'so "bad" today')
    assert rejected[2] == "bad_polarity"
    assert usable[3] == (4, "")
    assert rejected[4] == "null_text"


@pytest.mark.parametrize("fmt", ["parquet", AVRO_FORMAT])
def test_transport_folder_round_trip(spark, sf0001, tmp_path, fmt):
    records = filtering.wire_projection(spark, sf0001).limit(50)
    outbox = WireOutbox(spark, str(tmp_path / fmt.rsplit(".", 1)[-1]), fmt)
    outbox.write_batch(records, 0)
    outbox.write_batch(records, 0)
    back = outbox.records()
    assert back.count() == records.count()
    assert sorted(r["id"] for r in back.collect()) == sorted(r["id"] for r in records.collect())


def test_outbox_is_drained_once_per_row(spark, sf0001, tmp_path):
    outbox = trends.trends_outbox(spark, sf0001)
    folder = str(tmp_path)

    # Defined here so that it travels to the Python workers with the closure.
    class FilePublisher:
        def __init__(self):
            import uuid
            self.fh = open(os.path.join(folder, f"part-{uuid.uuid4().hex}.txt"), "a", encoding="utf-8")

        def publish(self, channel, payload):
            self.fh.write(f"{channel}\t{payload}\n")

        def close(self):
            self.fh.close()

    publish_outbox(outbox, FilePublisher)
    lines = [line for f in os.listdir(folder) for line in open(os.path.join(folder, f), encoding="utf-8")]
    assert len(lines) == outbox.count()
    assert all(line.startswith("topHashtags\t[") for line in lines)


@pytest.mark.parametrize("query", [
    filtering.quality_posts, filtering.tracked_posts, trends.top_hashtags,
    classifier.text_polarity, store.enriched_quality_posts, store.users_after_run])
def test_default_plans_run_no_python(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "PythonRunner" not in plan


ALPHABET = set(" 'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789,.?!")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aB #@:/.\n\t'é😀rtRThtps,?!-_%1")),
                        max_size=40), min_size=1, max_size=20))
def test_cleaning_properties(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(clean_text("text").alias("a"), clean_text(clean_text("text")).alias("b")).collect()
    for r in rows:
        assert set(r["a"]) <= ALPHABET
        assert r["a"] == r["b"]
