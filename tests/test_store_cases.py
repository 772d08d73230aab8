"""Table derivations on hand-made posts: users, new posts, hashtag dimension and links."""

import datetime as dt

from postpulse import schemas
from postpulse.operators import store
from postpulse.streaming.fan_out import ENRICHED_POST, PostStore

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _post(i, minutes, tags, user=(7, "ann"), text="hello 😀"):
    return (i, T0, text, None, "NEUTRAL", "POSITIVE", T0 + dt.timedelta(minutes=minutes),
            [{"text": t} for t in tags], {"id": user[0], "screen_name": user[1],
                                          "profile_image_url_https": None},
            [{"id": 1, "text": "Bitcoin"}] if "BTC" in tags else [])


def _batch(spark, rows):
    return spark.createDataFrame(rows, ENRICHED_POST)


def test_dimension_takes_earliest_spelling_and_links_resolve(spark):
    stored = spark.createDataFrame([(1, "BTC"), (2, "btc"), (3, "Eth")], "hashtag_id long, text string")
    posts = _batch(spark, [_post(10, 5, ["Pepe", "BTC"]), _post(11, 1, ["PEPE", "pepe", "ETH"])])
    added = store.hashtag_additions(stored, posts).collect()
    assert [r["text"] for r in added] == ["PEPE"]
    assert added[0]["hashtag_id"] >= 1 << 62
    dim = stored.unionByName(store.hashtag_additions(stored, posts))
    links = {(r["post_id"], r["pos"]): (r["hashtag_id"], r["hashtag_text"])
             for r in store.post_hashtag_links(posts, dim).collect()}
    pepe = added[0]["hashtag_id"]
    assert links == {(10, 0): (pepe, "PEPE"), (10, 1): (1, "BTC"), (11, 0): (pepe, "PEPE"),
                     (11, 1): (pepe, "PEPE"), (11, 2): (3, "Eth")}


def test_users_latest_post_wins(spark):
    stored = spark.createDataFrame([(7, "old", "u", T0, 1), (8, "bob", "v", T0, 2)], schemas.USERS_TABLE)
    posts = _batch(spark, [_post(10, 5, [], (7, "ann2")), _post(11, 9, [], (7, "ann3")),
                           _post(12, -9, [], (8, "bob0"))])
    out = {r["user_id"]: r["screen_name"] for r in store.upsert_users(stored, posts).collect()}
    assert out == {7: "ann3", 8: "bob"}


def test_new_posts_skip_known_ids_and_strip_emoji(spark):
    posts = _batch(spark, [_post(10, 1, []), _post(11, 2, [])])
    known = spark.createDataFrame([(11,)], "id long")
    rows = store.post_rows(store.new_posts(posts, known)).collect()
    assert [(r["id"], r["full_text"], r["user_id"]) for r in rows] == [(10, "hello ", 7)]


def test_batches_in_any_order_give_the_same_tables(spark, tmp_path):
    stored_users = spark.createDataFrame([], schemas.USERS_TABLE)
    stored_posts = spark.createDataFrame([], schemas.POSTS_TABLE)
    stored_tags = spark.createDataFrame([(1, "BTC")], schemas.HASHTAGS_TABLE)
    a = [_post(10, 5, ["Pepe", "BTC"], (7, "late"))]
    b = [_post(11, 1, ["PEPE"], (7, "early"))]
    results = []
    for order, name in (((a, b), "ab"), ((b, a), "ba")):
        s = PostStore(spark, str(tmp_path / name), stored_users, stored_posts, stored_tags)
        for i, rows in enumerate(order):
            s.write_batch(_batch(spark, rows), i)
        results.append((sorted(map(tuple, s.users().collect())),
                        sorted(map(tuple, s.hashtags().collect())),
                        sorted(map(tuple, s.post_hashtags().collect()))))
    assert results[0] == results[1]
    assert ("PEPE",) in {(r[1],) for r in results[0][1]}
