"""Alerts of the running stream against plain Python over all accepted posts."""

import json
import math
import os
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plain import Rules
from postpulse.operators.alerts import sentiment_shifts
from postpulse.plans.inputs import Enrichment
from postpulse.session import new_work_dir
from postpulse.streaming import runs
from postpulse.streaming.alerts import AlertStore
from test_streaming import land

COUNTS = "term_id int, hour timestamp, n_posts long, n_negative long"


def compared(posts, negative):
    """term_id, hour, n_posts, n_negative, n_before, n_negative_before, z, alert from counts per term and hour."""
    for (term, hour), n in posts.items():
        day = [(term, hour - timedelta(hours=h)) for h in range(1, 25)]
        k, m, l = negative[term, hour], sum(posts.get(d, 0) for d in day), sum(negative.get(d, 0) for d in day)
        p = (k + l) / (n + m)
        z = (k / n - l / m) / math.sqrt(p * (1 - p) * (1 / n + 1 / m)) if m and 0 < p < 1 else None
        yield term, hour, n, k, m, l, None if z is None else round(z, 9), z is not None and abs(z) >= 3


def rows(shifts):
    return {(*r[:6], None if r["z"] is None else round(r["z"], 9), r["alert"]) for r in shifts.collect()}


@pytest.fixture(scope="module")
def expected(sf0001):
    rules, posts, negative = Rules(sf0001), Counter(), Counter()
    for post in map(rules.enriched, rules.accepted()):
        hour = post["created_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        for category in post["categories"]:
            posts[category["id"], hour] += 1
            negative[category["id"], hour] += post["sentiment_ml"] == "NEGATIVE"
    return set(compared(posts, negative))


def test_stream_equals_plain_python(spark, sf0001, expected):
    root = new_work_dir(spark, "test-alerts")
    paths = land(f"{sf0001}/posts_raw.parquet", f"{root}/landing", 3, "received_at")
    # The last file lands first, so that earlier deliveries land later and replace stored ones.
    tables = [pq.read_table(p) for p in paths]
    for path, table in zip(paths, reversed(tables), strict=True):
        pq.write_table(table, path)
    land_times = range(1_700_000_000, 1_700_000_000 + len(paths))
    for path, at in zip(paths, land_times, strict=True):
        os.utime(path, (at, at))
    store, alerts = runs.run_alerts(spark, sf0001, f"{root}/landing", root, 1, Enrichment(spark, sf0001))
    assert rows(alerts.shifts()) == expected
    messages = alerts.messages().collect()
    keys = [(m["term_id"], m["hour"]) for m in messages]
    assert len(keys) == len(set(keys)) and {r[:2] for r in expected if r[-1]} <= set(keys)
    # A batch that is written again, as after a crash, changes nothing.
    alerts.write_batch(store.changes(2), 2)
    assert rows(alerts.shifts()) == expected and alerts.messages().count() == len(messages)


def test_sudden_shift_raises_one_alert(spark):
    start = datetime(2026, 3, 2)
    posts = {(1, start + timedelta(hours=h)): 20 for h in range(30)} | {(2, start): 5, (2, start + timedelta(hours=25)): 5}
    negative = {key: 4 for key in posts} | {(1, start + timedelta(hours=26)): 18}
    counts = spark.createDataFrame([(*key, n, negative[key]) for key, n in posts.items()], COUNTS)
    got = rows(sentiment_shifts(counts))
    assert got == set(compared(posts, negative))
    assert [r[:2] for r in got if r[-1]] == [(1, start + timedelta(hours=26))]


def test_messages_are_sent_once(spark):
    store = AlertStore(spark, new_work_dir(spark, "test-alert-messages"))
    start = datetime(2026, 3, 2)
    # Made-up posts: a calm day, then an hour of negative posts in two batches.
    calm = [(start + timedelta(minutes=20 * i), "POSITIVE" if i % 5 else "NEGATIVE") for i in range(60)]
    bad = [(start + timedelta(hours=21, minutes=i), "NEGATIVE") for i in range(20)]
    for batch_id, posts in enumerate([calm, bad[:10], [], bad[10:]]):
        changes = (spark.createDataFrame(posts, "created_at timestamp, sentiment_ml string")
                   .withColumn("categories", F.expr("array(named_struct('id', 7, 'text', 'x'))")).withColumn("sign", F.lit(1)))
        store.write_batch(changes, batch_id)
    sent = store.messages().collect()
    assert [(m["term_id"], m["hour"]) for m in sent] == [(7, start + timedelta(hours=21))]
    assert json.loads(sent[0]["payload"])["n_posts"] == 10
    assert store.shifts().where("alert").first()["n_posts"] == 20
