"""Merging old batches changes no row, whatever happens meanwhile."""

import os
import threading

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from compare import rows_of
from postpulse.plans import store as batch_store
from postpulse.plans.inputs import Enrichment
from postpulse.session import new_work_dir
from postpulse.sources.manifests import Manifests
from postpulse.streaming import runs
from postpulse.streaming.tables import BatchTables
from test_streaming import land, same

SCHEMA = StructType([StructField("id", LongType()), StructField("text", StringType())])


@pytest.fixture
def tables(spark):
    return BatchTables(spark, new_work_dir(spark, "merged"), keep_replaced=0)


def write(tables, batch_id, rows=3):
    df = tables.spark.createDataFrame([(10 * batch_id + i, f"t{batch_id}") for i in range(rows)], SCHEMA)
    tables.write("t", df.coalesce(1), batch_id, ["id"])


def content(tables, **options):
    return sorted((r.batch_id, r.id, r.text) for r in tables.read("t", SCHEMA, **options).collect())


def expected(batches, rows=3):
    return [(b, 10 * b + i, f"t{b}") for b in range(batches) for i in range(rows)]


def test_files_follow_the_data_not_the_batches(tables):
    opened = []
    for batch_id in range(64):
        write(tables, batch_id, rows=1)
        if batch_id % 4 == 3:
            assert tables.compact("t", SCHEMA, ["id"])
        opened.append(len(tables.read("t", SCHEMA).inputFiles()))
    assert max(opened[32:]) <= 4 + 1 + 6 and content(tables) == expected(64, 1)
    assert content(tables, before=10) == expected(10, 1)
    assert [r.id for r in tables.read_batch("t", SCHEMA, 7).collect()] == [70]
    # Replaced folders go with the next merge, so the folder itself stays small, too.
    assert len(os.listdir(tables.path("t").removeprefix("file:"))) < 20


def test_merged_batch_written_again_adds_nothing(tables):
    for batch_id in range(5):
        write(tables, batch_id)
    tables.compact("t", SCHEMA)
    write(tables, 1)
    write(tables, 4)
    assert not tables.compact("t", SCHEMA) and content(tables) == expected(5)


def test_merge_that_breaks_off_changes_nothing(tables, monkeypatch):
    for batch_id in range(5):
        write(tables, batch_id)

    def lost(*args):
        raise RuntimeError("simulated loss of the job before the merged folder is named")

    with monkeypatch.context() as patch:
        patch.setattr(Manifests, "add", lost)
        with pytest.raises(RuntimeError):
            tables.compact("t", SCHEMA)
    assert content(tables) == expected(5)
    restarted = BatchTables(tables.spark, tables.root, keep_replaced=0)
    assert restarted.compact("t", SCHEMA) and content(restarted) == content(tables) == expected(5)


def test_of_two_merges_one_gives_way(tables, monkeypatch):
    for batch_id in range(6):
        write(tables, batch_id)
    other, add = BatchTables(tables.spark, tables.root), Manifests.add

    def overtaken(self, *args):
        monkeypatch.setattr(Manifests, "add", add)
        assert other.compact("t", SCHEMA)
        return add(self, *args)

    monkeypatch.setattr(Manifests, "add", overtaken)
    assert not tables.compact("t", SCHEMA) and content(tables) == expected(6)


def test_readers_see_each_row_once_during_merges(spark):
    tables = BatchTables(spark, new_work_dir(spark, "merged"), keep_replaced=60)
    write(tables, 0)
    done = threading.Event()

    def keep_merging():
        while not done.is_set():
            tables.compact("t", SCHEMA, ["id"])

    merging = threading.Thread(target=keep_merging)
    merging.start()
    try:
        for batch_id in range(1, 15):
            write(tables, batch_id)
            assert content(tables) == expected(batch_id + 1)
    finally:
        done.set()
        merging.join()


def test_any_order_of_files_gives_the_same_store(spark, sf0001):
    """Latest files land first, so earlier deliveries replace stored ones; old batches are merged meanwhile."""
    root = new_work_dir(spark, "backwards")
    staged = land(f"{sf0001}/posts_raw.parquet", f"{root}/staged", 5, "received_at")
    os.makedirs(f"{root}/landing")
    for i, path in enumerate(reversed(staged)):
        os.link(path, f"{root}/landing/{i}.parquet")
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    store, trends = runs.run_direct(spark, sf0001, source=f"{root}/landing", root=root, max_files_per_trigger=1,
                                    enrichment=Enrichment(spark, sf0001), compact_every=2)
    assert same(store.users(), batch_store.users_after_run(spark, sf0001))
    assert same(store.posts(), batch_store.posts_after_run(spark, sf0001))
    assert same(store.post_terms(), batch_store.post_term_links(spark, sf0001))
    assert same(store.hashtags(), batch_store.hashtags_after_run(spark, sf0001))
    assert same(store.post_hashtags().select("post_id", "pos", "hashtag_text"), batch_store.post_hashtag_links(spark, sf0001))
    assert sorted(r.post_id for r in store.feed().collect()) == sorted(r.id for r in store.enriched().collect())
    joined = store.joined_posts()
    assert joined.count() == store.posts().count()
    assert rows_of(joined.select("id", "full_text").collect(), ["id", "full_text"]) == \
        rows_of(store.posts().select("id", "full_text").collect(), ["id", "full_text"])
