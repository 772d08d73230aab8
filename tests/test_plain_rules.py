"""Whole results of the scoring, storing and sending jobs against the same rules in plain Python."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from murmur import feature
from plain import POLARITY, Rules, table, tokens
from postpulse import schemas
from postpulse.functions.avro import decode_message
from postpulse.plans import classifier, reports, store, text
from postpulse.streaming import runs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rules(request, sf0001, odd):
    return Rules({"sf0.001": sf0001, "odd": odd}[request.param])


@pytest.fixture(scope="module")
def accepted(rules):
    return [rules.enriched(p) for p in rules.accepted()]


def assert_rows(df, expected):
    """``expected``: dicts or tuples in the order of the columns."""
    columns = df.columns
    wanted = [[r[c] for c in columns] if isinstance(r, dict) else r for r in expected]
    found, wanted = rows_of(df.collect(), columns), rows_of(wanted, columns)
    assert not found - wanted and not wanted - found, (list((found - wanted).items())[:2], list((wanted - found).items())[:2])


def test_enriched_posts_and_messages(spark, rules):
    expected = [rules.enriched(p) for p in table(rules.folder, "posts_raw") if rules.passes(p)]
    assert_rows(store.enriched_quality_posts(spark, rules.folder), expected)
    names = {"id": "id", "full_text": "fullText", "location": "location", "sentiment": "sentiment", "sentiment_ml": "sentimentML", "created_at": "createdAt",
             "hashtags": "hashtags", "user": "user", "categories": "categories"}
    user = {"id": "id", "screen_name": "screenName", "profile_image_url_https": "profileImageURLHttps"}

    def message(post):
        own = {**post, "created_at": post["created_at"].strftime("%Y-%m-%dT%H:%M:%SZ"), "user": {user[k]: v for k, v in post["user"].items() if v is not None}}
        return json.dumps({names[k]: v for k, v in own.items() if k in names and v is not None}, sort_keys=True)

    found = Counter((r.id, json.dumps(json.loads(r.payload), sort_keys=True)) for r in store.post_messages(spark, rules.folder).collect())
    assert found == Counter((p["id"], message(p)) for p in expected)
    feed = store.feed_outbox(spark, rules.folder).collect()
    assert {r.channel for r in feed} == {"app:tweets"}
    assert Counter((r.post_id, json.dumps(json.loads(r.payload), sort_keys=True)) for r in feed) == Counter((p["id"], message(p)) for p in map(rules.enriched, rules.accepted()))


def test_features_model_and_accuracy(spark, rules):
    texts = {p["text"] for p in table(rules.folder, "posts_raw")}
    assert_rows(classifier.text_features(spark, rules.folder), [(t, f, n) for t in texts for f, n in Counter(map(feature, tokens(t))).items()])
    model = rules.model
    expected = [(c, None, 0, None, model.docs[c], model.n_tokens[c], model.log_prior(c)) for c in model.docs]
    expected += [(c, f, n, model.log_likelihood(c, f), model.docs[c], model.n_tokens[c], model.log_prior(c)) for c in model.docs for f, n in model.counts[c].items()]
    assert_rows(classifier.model_rows(spark, rules.folder), expected)
    assert_rows(text.compare_analyzers(spark, rules.folder), [(t, rules.sentiment(t), POLARITY.get(model.polarity(t), "NEUTRAL")) for t in texts])
    usable = [r for r in table(rules.folder, "training_posts") if r["polarity"] is not None and r["tweet"] is not None]
    right = sum(model.polarity(r["tweet"]) == r["polarity"] for r in usable)
    assert_rows(classifier.corpus_accuracy(spark, rules.folder), [(len(usable), right, 100 * right / len(usable))])


def test_stored_posts_after_a_run(spark, rules, accepted):
    stored = table(rules.folder, "stored_posts")
    known = {r["id"] for r in stored}
    new = [{**p, "full_text": "".join(c for c in p["full_text"] if ord(c) < 0x10000), "user_id": p["user"]["id"]} for p in accepted if p["id"] not in known]
    assert_rows(store.posts_after_run(spark, rules.folder), stored + new)


def test_sent_records_and_messages(spark, rules):
    def record(post):
        own = rules.enriched(post)
        return {"id": post["id"], "full_text": post["text"], "location": own["location"], "created_at": post["created_at"].strftime("%Y-%m-%dT%H:%M:%SZ"),
                "hashtags": post["hashtags"] or [], "user": {k: post["user"][k] for k in ("id", "screen_name", "profile_image_https")}}

    records = [record(p) for p in rules.accepted()]
    assert_rows(runs.wire_stream_records(spark, rules.folder), records)
    assert_rows(runs.producer_stream_job(spark, rules.folder), records)
    whole = [r for r in records if None not in [*r["user"].values(), *(h["text"] for h in r["hashtags"])]]
    outbox, _ = runs.run_producer(spark, rules.folder, with_trends=False, as_messages=True)
    sent = outbox.messages().select("id", decode_message(F.col("value"), schemas.WIRE_MESSAGE).alias("r"))
    assert sent.where("id <> r.id or r is null").count() == 0
    assert_rows(sent.select("r.*"), whole)
    assert sorted(r.id for r in outbox.rejects().collect()) == sorted({r["id"] for r in records} - {r["id"] for r in whole})


def test_sentiment_reports(spark, rules, accepted):
    hours, tags, users = defaultdict(list), defaultdict(list), defaultdict(list)
    for p in accepted:
        for c in p["categories"]:
            hours[c["id"], p["created_at"].replace(minute=0, second=0, microsecond=0)].append(p)
        for h in p["hashtags"]:
            tags[h["text"].lower()].append(p)
        users[p["user"]["id"]].append(p)

    def n(posts, label):
        return len({p["id"] for p in posts if p["sentiment_ml"] == label})

    assert_rows(reports.term_sentiment_by_hour(spark, rules.folder), [
        (*k, len(v), n(v, "POSITIVE"), n(v, "NEUTRAL"), n(v, "NEGATIVE"), sum(p["sentiment"] != "NOT_UNDERSTOOD" for p in v)) for k, v in hours.items()])
    assert_rows(reports.hashtag_sentiment_summary(spark, rules.folder), [
        (k, len(v), len({p["id"] for p in v}), n(v, "POSITIVE"), n(v, "NEGATIVE")) for k, v in tags.items()])
    assert_rows(reports.user_activity_summary(spark, rules.folder), [
        (k, max(v, key=lambda p: (p["created_at"], p["id"]))["user"]["screen_name"], len(v), min(p["created_at"] for p in v), max(p["created_at"] for p in v),
         n(v, "POSITIVE"), n(v, "NEGATIVE")) for k, v in users.items()])


def test_words_behind_topic_sentiment(spark, rules, accepted):
    words, everywhere = defaultdict(Counter), Counter()
    for p in accepted:
        own = [t for t in tokens(p["full_text"]) if t]
        everywhere.update(own)
        for c in p["categories"]:
            words[c["id"]].update(own)
    expected = {}
    for term, own in words.items():
        effects = {t: (n / own.total() - everywhere[t] / everywhere.total())
                   * (rules.model.log_likelihood(4, feature(t)) - rules.model.log_likelihood(0, feature(t))) for t, n in own.items()}
        for side, sign in (("positive", 1), ("negative", -1)):
            best = sorted((-sign * e, t) for t, e in effects.items() if sign * e > 0)[:10]
            expected |= {(term, side, i + 1): -sign * e for i, (e, _) in enumerate(best)}
            effects_of = effects
        expected |= {(term, t): (n, effects_of[t]) for t, n in own.items()}
    found = reports.topic_sentiment_words(spark, rules.folder).collect()
    assert {k for k in expected if len(k) == 3} == {(r.term_id, r.side, r.rank) for r in found}
    for r in found:
        assert r.effect == pytest.approx(expected[r.term_id, r.side, r.rank], rel=1e-7)
        assert (r.n, r.effect) == pytest.approx(expected[r.term_id, r.token], rel=1e-7)
