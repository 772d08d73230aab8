"""Cross-validation of the classifier's settings from one table of counts per fold.

The model of all folds but one is the count of all documents less that fold's, so
no model is trained anew. Each row is scored once, under all smoothings together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.bayes import NUM_FEATURES, feature_of

FOLDS, SMOOTHINGS = 5, (0.1, 1.0, 10.0)
RESULT = "smoothing double, stop_words_removed boolean, n_rows long, n_correct long, accuracy double, chosen boolean"


def cross_validate(docs: DataFrame, smoothings: Sequence[float] = SMOOTHINGS, folds: int = FOLDS) -> DataFrame:
    """One row per smoothing, with and without stop words, and which of them labels most rows right.

    ``docs`` has the columns id, label, tokens and reduced: the tokens without stop words. An id's
    remainder by ``folds`` is its fold. Of equally good settings, kept stop words come first, then
    the smaller smoothing. If all other folds are empty, a row counts as wrong.
    """
    spark = docs.sparkSession
    variants = F.explode(F.array(*[F.struct(F.lit(removed).alias("removed"), F.transform(tokens, feature_of).alias("features"))
                                   for removed, tokens in ((False, "tokens"), (True, "reduced"))]))
    rows = (docs.select("label", F.pmod("id", F.lit(folds)).cast("int").alias("fold"), variants.alias("v"))
            .select("label", "fold", "v.*", F.monotonically_increasing_id().alias("row")).checkpoint())
    # One row per variant, fold and label.
    sizes = rows.groupBy("removed", "fold", "label").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("features")).alias("tokens")).collect()
    labels = sorted({r.label for r in sizes}) or [0]

    words = rows.select("removed", "fold", "label", "row", F.explode_outer("features").alias("feature"))
    own = words.where("feature is not null").groupBy("removed", "fold", "feature").agg(
        *[F.sum((F.col("label") == label).cast("long")).alias(f"own{i}") for i, label in enumerate(labels)])
    everywhere = own.groupBy("removed", "feature").agg(*[F.sum(f"own{i}").alias(f"all{i}") for i in range(len(labels))])
    others = own.join(everywhere, ["removed", "feature"]).select(
        "removed", "fold", "feature", *[(F.col(f"all{i}") - F.col(f"own{i}")).alias(f"n{i}") for i in range(len(labels))])

    def gain(label: int, smoothing: float):
        return F.coalesce(F.sum(F.log(F.col(f"n{label}") + smoothing)), F.lit(0.0)).alias(f"g{label}_{smoothings.index(smoothing)}")

    # A row's words meet before they are added up: tasks of the join would hold sums for nearly every single word.
    scored = (words.join(others, ["removed", "fold", "feature"], "left").repartition("row").groupBy("removed", "fold", "row", "label")
              .agg(F.count("feature").alias("length"), *[gain(i, s) for i in range(len(labels)) for s in smoothings]))
    right = []
    for s, smoothing in enumerate(smoothings):
        choice = F.lit(None).cast("int")
        for removed, fold in sorted({(r.removed, r.fold) for r in sizes}):
            docs_of, tokens_of = defaultdict(int), defaultdict(int)
            for r in sizes:
                if r.removed == removed and r.fold != fold:
                    docs_of[r.label] += r.n
                    tokens_of[r.label] += r.tokens
            scores = [F.struct((F.lit(math.log((docs_of[label] + smoothing) / (sum(docs_of.values()) + len(docs_of) * smoothing)))
                                - F.col("length") * F.lit(math.log(tokens_of[label] + smoothing * NUM_FEATURES)) + F.col(f"g{i}_{s}")).alias("score"),
                               F.lit(-i).alias("earlier"), F.lit(label).alias("label")) for i, label in enumerate(labels) if label in docs_of]
            if scores:
                here = (F.col("removed") == removed) & (F.col("fold") == fold)
                choice = F.when(here, F.array_max(F.array(*scores))["label"]).otherwise(choice)
        right.append(F.sum((choice == F.col("label")).cast("long")).alias(f"right{s}"))
    found = {r.removed: r for r in scored.groupBy("removed").agg(F.count(F.lit(1)).alias("n"), *right).collect()}
    settings = []
    for removed in (False, True):
        for s, smoothing in enumerate(smoothings):
            n, correct = (found[removed].n, found[removed][f"right{s}"] or 0) if removed in found else (0, 0)
            settings.append([float(smoothing), removed, n, correct, 100.0 * correct / n if n else None])
    best = min(settings, key=lambda x: (-x[3], x[1], x[0]))
    return spark.createDataFrame([(*x, x is best) for x in settings], RESULT)
