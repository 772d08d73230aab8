"""Avro messages against a plain encoder, and damaged ones."""

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.avro import avro_schema, decode_message, encode_message

#: Made-up records with texts and numbers of every encoded length.
RECORDS = [
    (n, text, location, "2026-03-02T10:11:12Z", [(t,) for t in tags], (-n, "name", "https://x/y.png"))
    for n, text, location, tags in [
        (0, "", None, []), (-1, "a", "1.0,2.0", ["BTC"]), (63, "é日\U0001F600\n\0", "", ["", "btc"]), (64, "x" * 63, None, ["a"] * 64),
        (-65, "x" * 64, None, ["y" * 9000]), (2 ** 63 - 1, "z" * 70000, None, []), (-2 ** 63 + 1, "end", None, [])]]


def number(n):
    n = (n << 1) ^ (n >> 63)
    out = b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def text(t):
    return number(len(t.encode())) + t.encode()


def message(record, schema_id=1):
    i, full_text, location, created_at, tags, user = record
    body = number(i) + text(full_text) + (b"\0" if location is None else b"\2" + text(location)) + text(created_at)
    body += (number(len(tags)) + b"".join(text(t[0]) for t in tags) if tags else b"") + b"\0"
    return b"\0" + schema_id.to_bytes(4, "big") + body + number(user[0]) + text(user[1]) + text(user[2])


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(RECORDS, schemas.WIRE_RECORD)


def encoded(posts, **options):
    return posts.select("id", encode_message(F.struct(*posts.columns), schemas.WIRE_MESSAGE, **options).alias("value"))


def test_messages_equal_a_plain_encoder(posts):
    expected = {r[0]: message(r, 70000) for r in RECORDS}
    assert {r.id: bytes(r.value) for r in encoded(posts, schema_id=70000).collect()} == expected


def test_messages_come_back(posts):
    again = encoded(posts).select(decode_message(F.col("value"), schemas.WIRE_MESSAGE).alias("r")).select("r.*")
    assert sorted(again.collect()) == sorted(posts.collect())


def test_forbidden_nulls_give_no_message(spark):
    good = RECORDS[1]
    rows = [good[:i] + (None,) + good[i + 1:] for i in range(1, 6)] + [good[:4] + ([("a",), (None,)],) + good[5:], good[:5] + ((1, "n", None),)]
    found = [r.value for r in encoded(spark.createDataFrame(rows, schemas.WIRE_RECORD)).collect()]
    assert [v is not None for v in found] == [False, True, False, False, False, False, False]


def test_only_whole_records_are_read(spark):
    good = message(RECORDS[1])
    tag = good.index(b"\x02\x06BTC")
    damaged = [good[:n] for n in range(len(good))] + [good + b"\0", b"\1" + good[1:], good.replace(b"BTC", b"\xff\xffC"), None,
                                                       good[:5] + b"\xff" * 11 + good[6:], good[:tag] + b"\x01\x0a" + good[tag + 1:]]
    # An array may also come in several blocks, or with its size in bytes.
    sized = good[:tag] + b"\x01\x08" + good[tag + 1:]
    parted = good[:tag] + b"\x02\x02a\x02\x02b\x00" + good[tag + 6:]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([good, sized, parted, *damaged])], "i int, value binary")
    found = rows.select("i", decode_message(F.col("value"), schemas.WIRE_MESSAGE).alias("r")).filter("r is not null").orderBy("i").collect()
    assert [(r.i, [t.text for t in r.r.hashtags]) for r in found] == [(0, ["BTC"]), (1, ["BTC"]), (2, ["a", "b"])]


def test_schema_to_register():
    schema = avro_schema(schemas.WIRE_MESSAGE, "post")
    assert [f["name"] for f in schema["fields"]] == schemas.WIRE_MESSAGE.fieldNames()
    assert schema["fields"][2]["type"] == ["null", "string"] and schema["fields"][4]["type"]["items"]["fields"] == [{"name": "text", "type": "string"}]
