"""Streaming jobs over landed files give the batch results, whatever the batches."""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import rows_of
from postpulse.operators.trends import top_tags_json
from postpulse.streaming.fan_out import ENRICHED_POST
from postpulse.plans import store as batch_store
from postpulse.plans import trends as batch_trends
from postpulse.plans.inputs import Enrichment, accepted_enriched
from postpulse.session import new_work_dir
from postpulse.streaming import runs


def land(table_file: str, folder: str, parts: int, order_by: str) -> list[str]:
    """Split a table into time-ordered files, landed one after another."""
    table = pq.read_table(table_file)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_by, "ascending")]))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))
        paths.append(path)
    return paths


def same(a, b):
    cols = a.columns
    return (rows_of(a.collect(), cols) == rows_of(b.select(*cols).collect(), cols))


@pytest.fixture(scope="module")
def direct_run(spark, sf001):
    root = new_work_dir(spark, "test-direct")
    landing = f"{root}/landing"
    land(f"{sf001}/posts_raw.parquet", landing, 5, "received_at")
    enrichment = Enrichment(spark, sf001)
    post_store, trend_store = runs.run_direct(spark, sf001, source=landing, root=root,
                                              max_files_per_trigger=1, enrichment=enrichment)
    return post_store, trend_store, enrichment


def test_direct_result_equals_batch(spark, sf001, direct_run):
    post_store, _, enrichment = direct_run
    cols = runs.ENRICHED_OUTPUT
    streamed = post_store.enriched().select(*cols)
    batch = accepted_enriched(spark, sf001, enrichment).select(*cols)
    assert streamed.select("id").distinct().count() == streamed.count()
    assert same(streamed, batch)


def test_tables_equal_batch(spark, sf001, direct_run):
    post_store = direct_run[0]
    assert same(post_store.users(), batch_store.users_after_run(spark, sf001))
    assert same(post_store.post_terms(), batch_store.post_term_links(spark, sf001))
    assert same(post_store.post_hashtags().select("post_id", "pos", "hashtag_text"),
                batch_store.post_hashtag_links(spark, sf001))
    assert post_store.hashtags().count() == batch_store.hashtags_after_run(spark, sf001).count()
    assert post_store.feed().count() == post_store.enriched().count()


def test_trends_equal_batch(spark, sf001, direct_run):
    trend_store = direct_run[1]
    assert same(trend_store.top(), batch_trends.top_hashtags(spark, sf001))
    messages = trend_store.messages()
    assert messages.select("window_end").distinct().count() == messages.count()
    expected = top_tags_json(batch_trends.top_hashtags(spark, sf001))
    joined = messages.join(expected.withColumnRenamed("payload", "want"), "window_end", "left")
    assert joined.where(F.col("want").isNull() | (F.col("want") != F.col("payload"))).count() == 0


def test_replayed_batch_adds_nothing(spark, direct_run):
    post_store = direct_run[0]
    before = {r["sink"]: r["n_rows"] for r in post_store.sink_counts().collect()}
    first_batch = post_store.tables.read("enriched", ENRICHED_POST).where("batch_id = 0")
    replay = spark.createDataFrame(first_batch.drop("batch_id").collect(), ENRICHED_POST)
    post_store.write_batch(replay, 0)
    after = {r["sink"]: r["n_rows"] for r in post_store.sink_counts().collect()}
    assert before == after


def test_landed_rows_kept(spark, sf001):
    root = new_work_dir(spark, "test-landed")
    land(f"{sf001}/posts_raw.parquet", f"{root}/landing", 4, "received_at")
    out = runs.landed_posts(spark, sf001, source=f"{root}/landing", root=root)
    raw = spark.read.parquet(f"{sf001}/posts_raw.parquet")
    assert same(out.select("id", "received_at", "text"), raw.select("id", "received_at", "text"))


def test_consumer_over_batches(spark, sf001):
    root = new_work_dir(spark, "test-consumer")
    land(f"{sf001}/wire_records.parquet", f"{root}/landing", 4, "wire_timestamp")
    post_store, log = runs.run_consumer(spark, sf001, source=f"{root}/landing", root=root,
                                        max_files_per_trigger=1)
    wire = spark.read.parquet(f"{sf001}/wire_records.parquet")
    assert log.positions().count() == wire.select("wire_partition", "wire_offset").distinct().count()
    assert same(log.rejects().select("wire_partition", "wire_offset"),
                batch_store.wire_rejects(spark, sf001).select("wire_partition", "wire_offset"))
    enriched = post_store.enriched()
    assert enriched.select("id").distinct().count() == enriched.count()
    decoded_ids = batch_store.decoded_wire_posts(spark, sf001).select("id").distinct()
    assert same(enriched.select("id"), decoded_ids)
    # The whole table at once: the earliest record of each post, enriched.
    from postpulse.operators.records import distinct_records, from_wire
    from postpulse.streaming.jobs import earliest_record_per_post
    decoded = from_wire(distinct_records(wire), extra=["wire_timestamp"])
    batch = Enrichment(spark, sf001).enrich_decoded(earliest_record_per_post(decoded), ["id"])
    assert same(enriched.select(*runs.ENRICHED_OUTPUT), batch.select(*runs.ENRICHED_OUTPUT))


def test_crash_in_the_middle_of_a_batch_then_resume(spark, sf0001, monkeypatch):
    from postpulse.streaming import tables as sink_tables
    root = new_work_dir(spark, "test-crash")
    landing = f"{root}/landing"
    land(f"{sf0001}/posts_raw.parquet", landing, 3, "received_at")
    enrichment = Enrichment(spark, sf0001)

    original = sink_tables.BatchTables.write
    calls = {"n": 0}

    def failing_write(self, name, df, batch_id, sort_by=None):
        if name == "post_terms" and batch_id == 1 and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("simulated loss of the job in the middle of a batch")
        return original(self, name, df, batch_id, sort_by)

    monkeypatch.setattr(sink_tables.BatchTables, "write", failing_write)
    with pytest.raises(Exception):
        runs.run_direct(spark, sf0001, source=landing, root=root, max_files_per_trigger=1,
                        enrichment=enrichment)
    monkeypatch.setattr(sink_tables.BatchTables, "write", original)
    resumed, resumed_trends = runs.run_direct(spark, sf0001, source=landing, root=root,
                                              max_files_per_trigger=1, enrichment=enrichment)

    other = new_work_dir(spark, "test-once")
    land(f"{sf0001}/posts_raw.parquet", f"{other}/landing", 3, "received_at")
    once, once_trends = runs.run_direct(spark, sf0001, source=f"{other}/landing", root=other,
                                        max_files_per_trigger=1, enrichment=enrichment)
    assert calls["n"] == 1
    def counts(s):
        return {r["sink"]: r["n_rows"] for r in s.sink_counts().collect()}

    assert counts(resumed) == counts(once)
    assert same(resumed.feed(), once.feed())
    assert same(resumed.post_hashtags(), once.post_hashtags())
    assert same(resumed_trends.top(), once_trends.top())


def test_consumer_restart_neither_skips_nor_repeats(spark, sf0001):
    root = new_work_dir(spark, "test-consumer-restart")
    staged = land(f"{sf0001}/wire_records.parquet", f"{root}/staged", 4, "wire_timestamp")
    landing = f"{root}/landing"
    os.makedirs(landing)
    for path in staged[:2]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    runs.run_consumer(spark, sf0001, source=landing, root=root, max_files_per_trigger=1)
    for path in staged[2:]:
        os.link(path, os.path.join(landing, os.path.basename(path)))
    post_store, log = runs.run_consumer(spark, sf0001, source=landing, root=root,
                                        max_files_per_trigger=1)
    wire = spark.read.parquet(f"{sf0001}/wire_records.parquet")
    positions = log.positions()
    assert positions.count() == wire.select("wire_partition", "wire_offset").distinct().count()
    assert positions.select("wire_partition", "wire_offset").distinct().count() == positions.count()
    feed = post_store.feed()
    assert feed.select("post_id").distinct().count() == feed.count()
