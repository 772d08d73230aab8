"""Tuned, learned and measured sentiment models against plain Python over the same tables."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from murmur import feature
from postpulse.functions.text import clean_text, remove_stop_words, tokenize
from postpulse.operators import sentences
from postpulse.operators.bayes import NaiveBayesModel
from postpulse.operators.tuning import cross_validate
from postpulse.plans import heldout
from postpulse.plans.inputs import Enrichment
from postpulse.session import new_work_dir
from postpulse.sources.tables import read_stop_words
from postpulse.sources.training import read_training_table, usable_rows


def best_label(tokens, counts, docs, smoothing):
    """The most probable label under the formula of the model, lowest first; None without classes."""
    total = {label: sum(counts[label].values()) for label in docs}
    scores = {label: math.log((n + smoothing) / (sum(docs.values()) + len(docs) * smoothing))
              + sum(math.log((counts[label][t] + smoothing) / (total[label] + smoothing * (1 << 20))) for t in tokens) for label, n in docs.items()}
    return max(sorted(scores), key=lambda label: round(scores[label], 9)) if scores else None


def learned(rows):
    counts, docs = defaultdict(Counter), Counter()
    for label, tokens in rows:
        docs[label] += 1
        counts[label].update(tokens)
    return counts, docs


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cross_validation_equals_models_trained_anew(spark, scale, sf0001, odd):
    folder = {"sf0.001": sf0001, "odd": odd}[scale]
    stops = [r.word for r in read_stop_words(spark, folder).distinct().collect() if r.word is not None]
    cleaned = usable_rows(read_training_table(spark, folder)).withColumn("c", clean_text("tweet"))
    rows = cleaned.select("id", "polarity", tokenize("c").alias("kept"), tokenize(remove_stop_words("c", stops)).alias("removed")).collect()
    expected = {}
    for removed in (False, True):
        data = [(r.id % 5, r.polarity, [feature(t) for t in r[3 if removed else 2]]) for r in rows]
        models = {fold: learned([d[1:] for d in data if d[0] != fold]) for fold in range(5)}
        for smoothing in (0.1, 1.0, 10.0):
            expected[smoothing, removed] = sum(best_label(tokens, *models[fold], smoothing) == label for fold, label, tokens in data)
    path = new_work_dir(spark, "tuned")
    found = heldout.tune_and_save(spark, folder, path).collect()
    assert {(r.smoothing, r.stop_words_removed): r.n_correct for r in found} == expected
    assert all(r.n_rows == len(rows) and r.accuracy == pytest.approx(100 * r.n_correct / len(rows)) for r in found)
    best, = (r for r in found if r.chosen)
    assert best == min(found, key=lambda r: (-r.n_correct, r.stop_words_removed, r.smoothing))
    # The saved model labels like one trained with the chosen settings on all rows.
    model = NaiveBayesModel.load(spark, path)
    assert model.smoothing == best.smoothing and bool(model.stop_words) == best.stop_words_removed
    labels = model.predict(cleaned.dropDuplicates(["id"]).withColumn("tokens", model.tokens(F.col("c"))), ["id"], carry=["tokens"]).limit(200).collect()
    counts, docs = learned([(r.polarity, [feature(t) for t in r[3 if best.stop_words_removed else 2]]) for r in rows])
    assert all(r.polarity == best_label([feature(t) for t in r.tokens], counts, docs, best.smoothing) for r in labels)


def test_cross_validation_of_one_fold_or_no_rows(spark):
    schema = "id long, label int, tokens array<string>, reduced array<string>"
    alone = cross_validate(spark.createDataFrame([(5, 0, ["a"], []), (-5, 4, ["b"], ["b"])], schema)).collect()
    assert [(r.n_rows, r.n_correct) for r in alone] == [(2, 0)] * 6 and [r.chosen for r in alone] == [True] + [False] * 5
    none = cross_validate(spark.createDataFrame([], schema)).collect()
    assert [(r.n_rows, r.accuracy) for r in none] == [(0, None)] * 6 and sum(r.chosen for r in none) == 1


def test_learned_sentence_scorer(spark, sf001):
    labels = heldout.heldout_sentence_labels(spark, sf001)
    assert labels.count() == labels.select("id").distinct().count()
    training = usable_rows(read_training_table(spark, sf001)).select(clean_text("tweet").alias("c")).distinct()
    texts = spark.read.parquet(f"{sf001}/heldout_posts.parquet").dropDuplicates(["id"]).select("id", clean_text("tweet").alias("c"))
    rows = labels.where("polarity in (0, 4)").join(texts.join(training, "c", "left_anti"), "id").collect()
    right = {0: ("VERY_NEGATIVE", "NEGATIVE"), 4: ("POSITIVE", "VERY_POSITIVE")}
    agreement = sum(r.sentiment in right[r.polarity] for r in rows) / len(rows)
    print("agreement", agreement)
    assert agreement >= 0.65
    assert labels.join(texts, "id").groupBy("c").agg(F.countDistinct("sentiment").alias("n")).where("n > 1").count() == 0


def test_saved_scorer_labels_enriched_posts(spark, sf0001):
    path = new_work_dir(spark, "scorer")
    heldout.train_sentence_scorer(spark, sf0001, path)
    lexicon = sentences.Lexicon.load(spark, path)
    posts = spark.createDataFrame([(1, "Good. Bad day!", None, None, [], None), (2, "", None, None, [], None)],
                                  "id long, full_text string, location string, created_at timestamp, hashtags array<struct<text:string>>, "
                                  "user struct<id:long,screen_name:string,profile_image_url_https:string>")
    found = Enrichment(spark, sf0001, lexicon=lexicon).enrich_decoded(posts, ["id"]).collect()
    assert {r.id: r.sentiment for r in found}[2] == "NOT_UNDERSTOOD" and len(found) == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_heldout_accuracy_equals_plain_counts(spark, scale, sf0001, odd):
    folder = {"sf0.001": sf0001, "odd": odd}[scale]
    training = usable_rows(read_training_table(spark, folder)).select("polarity", tokenize(clean_text("tweet")).alias("t"), clean_text("tweet").alias("c")).collect()
    counts, docs = learned([(r.polarity, [feature(t) for t in r.t]) for r in training])
    seen = {r.c for r in training}
    posts = spark.read.parquet(f"{folder}/heldout_posts.parquet").distinct().where("polarity is not null and tweet is not null").withColumn("c", clean_text("tweet"))
    from postpulse.plans.inputs import load_lexicon
    rows = [r for r in sentences.sentiment_columns(posts, ["id"], "c", lexicon=load_lexicon(spark, folder)).withColumn("t", tokenize("c")).collect() if r.c not in seen]
    side = {"VERY_NEGATIVE": 0, "NEGATIVE": 0, "POSITIVE": 4, "VERY_POSITIVE": 4}
    pairs = [("bayes", r.polarity, best_label([feature(t) for t in r.t], counts, docs, 1.0)) for r in rows]
    pairs += [("sentence", r.polarity, side.get(r.sentiment, 2)) for r in rows]
    expected = {}
    for analyzer, label in {(a, x) for a, *both in pairs for x in both}:
        own = [(p == label, q == label) for a, p, q in pairs if a == analyzer]
        labeled, predicted, right = sum(p for p, _ in own), sum(q for _, q in own), sum(p and q for p, q in own)
        expected[analyzer, label] = (labeled, predicted, right, 100 * right / labeled if labeled else None, 100 * right / predicted if predicted else None)
    found = {(r.analyzer, r.polarity): tuple(r)[2:] for r in heldout.heldout_accuracy(spark, folder).collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in found)
