"""Sliding-window counts and the top ten on hand-made occurrences."""

import datetime as dt

from postpulse.operators.trends import top_tags, top_tags_json, window_counts

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def test_window_counts(spark):
    occ = spark.createDataFrame(
        [(T0 + dt.timedelta(seconds=s), tag) for s, tag in
         [(0, "btc"), (0, "btc"), (5, "eth"), (59, "eth"), (60, "ada")]],
        "created_at timestamp, tag string")
    got = {}
    for r in window_counts(occ).collect():
        got.setdefault(int((r["window_end"] - T0).total_seconds()), {})[r["tag"]] = r["n"]
    for end in (10, 20, 30, 40, 50):
        assert got[end] == {"btc": 2, "eth": 1}
    assert got[60] == {"btc": 2, "eth": 2}
    for end in (70, 80, 90, 100, 110):
        assert got[end] == {"ada": 1, "eth": 1}
    assert got[120] == {"ada": 1}
    assert sum(sum(v.values()) for v in got.values()) == 6 * 5


def test_top_ten_ties_by_tag(spark):
    rows = [(T0, f"t{i:02d}", 5) for i in range(12)] + [(T0, "zz", 9)]
    counts = spark.createDataFrame(rows, "window_end timestamp, tag string, n long")
    top = top_tags(counts).orderBy("rank").collect()
    assert [r["tag"] for r in top] == ["zz"] + [f"t{i:02d}" for i in range(9)]
    payload = top_tags_json(top_tags(counts)).first()["payload"]
    assert payload.startswith('[{"_1":9,"_2":"zz"},{"_1":5,"_2":"t00"}')
