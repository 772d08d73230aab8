"""Transport records, locations, times and feed messages against plain Python."""

import datetime as dt
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postpulse.functions.formats import format_location, iso_instant, parse_wire_time
from postpulse.plans import filtering, store


def java_double(x: float) -> str:
    """Shortest round-trip decimal with a fraction part; E-notation outside [1e-3, 1e7)."""
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    r = repr(x)
    if 1e-3 <= abs(x) < 1e7:
        return r if "." in r else r + ".0"
    sign, digits, exp = Decimal(r).normalize().as_tuple()
    ds = "".join(map(str, digits))
    mantissa = ds[0] + "." + (ds[1:] or "0")
    return ("-" if sign else "") + f"{mantissa}E{len(ds) - 1 + exp}"


def iso(ts: dt.datetime) -> str:
    base = ts.strftime("%Y-%m-%dT%H:%M:%S")
    if ts.microsecond == 0:
        return base + "Z"
    if ts.microsecond % 1000 == 0:
        return f"{base}.{ts.microsecond // 1000:03d}Z"
    return f"{base}.{ts.microsecond:06d}Z"


def test_number_format_examples(spark):
    df = spark.createDataFrame([(40.0, -74.006), (1.5e-4, 12345678.0), (None, 1.0)],
                               "latitude double, longitude double")
    out = [r[0] for r in df.select(format_location(F.struct("latitude", "longitude"))).collect()]
    assert out == ["40.0,-74.006", "1.5E-4,1.2345678E7", None]


def test_locations_match_plain_python(spark, odd):
    rows = filtering.post_locations(spark, odd).collect()
    raw = {(r["id"], r["received_at"]): r["geo"] for r in
           spark.read.parquet(f"{odd}/posts_raw.parquet").collect()}
    for r in rows:
        g = raw[(r["id"], r["received_at"])]
        want = None if g is None or g["latitude"] is None or g["longitude"] is None else \
            f"{java_double(g['latitude'])},{java_double(g['longitude'])}"
        assert r["location"] == want


def test_iso_instants(spark):
    times = [dt.datetime(2026, 3, 2, 10, 11, 12), dt.datetime(2026, 3, 2, 10, 11, 12, 123000),
             dt.datetime(2026, 3, 2, 10, 11, 12, 123456), dt.datetime(1969, 12, 31, 23, 59, 59, 500)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    assert [r[0] for r in df.select(iso_instant("ts")).collect()] == [iso(t) for t in times]


@pytest.mark.parametrize("text,ok", [
    ("2026-03-02T10:11:12Z", True), ("2026-03-02T10:11:12.123Z", True),
    ("2026-03-02T10:11:12.123456789Z", True), ("2026-02-30T10:11:12Z", False),
    ("2026-03-02T24:00:00Z", False), ("2026-03-02 10:11:12Z", False), ("", False),
    ("2026-03-02T10:11:12+01:00", False), ("1772449872", False), ("2026-03-02T10:11:12.Z", False)])
def test_wire_time_validity(spark, text, ok):
    r = spark.createDataFrame([(text,)], "s string").select(parse_wire_time("s").alias("t")).first()
    assert (r["t"] is not None) == ok


def test_wire_projection(spark, sf001):
    rows = filtering.wire_projection(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/posts_raw.parquet").collect()
    assert len(rows) == len(raw)
    by_id = {}
    for r in raw:
        by_id.setdefault(r["id"], []).append(r)
    for w in rows:
        cands = by_id[w["id"]]
        assert any(w["full_text"] == c["text"] and w["created_at"] == iso(c["created_at"])
                   and [h["text"] for h in w["hashtags"]] == [h["text"] for h in (c["hashtags"] or [])]
                   and w["user"]["screen_name"] == c["user"]["screen_name"] for c in cands)


def test_post_messages_are_json(spark, sf0001):
    rows = store.post_messages(spark, sf0001).collect()
    assert rows
    for r in rows:
        msg = json.loads(r["payload"])
        assert msg["id"] == r["id"]
        assert set(msg) >= {"id", "fullText", "sentiment", "sentimentML", "createdAt", "hashtags",
                            "user", "categories"}
        assert msg["createdAt"].endswith("Z")


def test_stop_words_are_opt_in_for_enrichment(spark, sf0001):
    from postpulse.plans.inputs import Enrichment
    # A made-up decoded post; "not" weighs -2 and "good" +1 in the lexicon.
    post = spark.createDataFrame(
        [(1, "this is not good", None, dt.datetime(2026, 3, 2), [], {"id": 1, "screen_name": "a",
                                                                     "profile_image_url_https": None})],
        "id long, full_text string, location string, created_at timestamp, "
        "hashtags array<struct<text:string>>, "
        "user struct<id:long,screen_name:string,profile_image_url_https:string>")
    plain = Enrichment(spark, sf0001).enrich_decoded(post, ["id"]).first()
    without = Enrichment(spark, sf0001, stop_words=["this", "is", "not"]).enrich_decoded(post, ["id"]).first()
    assert plain["sentiment"] == "NEGATIVE"
    assert without["sentiment"] == "POSITIVE"
