import os
import random
import re
from collections import Counter, defaultdict

import pytest

from postpulse.llm import phrases
from postpulse.sources.tables import read_table


def plainly(rows, least, kept):
    """The same phrases, from counts of all word sequences."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        inside = Counter()
        for p, a in frequent.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        found = []
        for p, a in frequent.items():
            score, _, left, right = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        found.sort()
        result += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(found[:kept])]
    return sorted(result)


def test_made_up_texts_equal_counts_of_all_sequences(spark):
    draw = random.Random(5)
    words = ["New", "york", "is", "ÉTÉ", "été", "a", "b\x1c", "日本", "x\t", "end.", "so,", "\n", "the", "old", "mill"]
    rows = [(draw.choice(["en", "fr", None, "und", ""]), " ".join(draw.choices(words, k=draw.choice([0, 1, 3, 40])))) for _ in range(400)]
    rows += [("en", None), ("en", ""), (None, " \t\n..")] + [("en", "new york is the old mill")] * 300 + [("xx", "alone")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    for size in (50, 100_000):
        found = phrases.collocations(docs, least=5, kept=40, size=size).collect()
        assert sorted(map(tuple, found)) == plainly(rows, 5, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents_equal_counts_of_all_sequences(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [(r.lang, r.text) for r in read_table(spark, folder, "documents").collect()]
    assert sorted(map(tuple, phrases.document_phrases(spark, folder).collect())) == plainly(rows, 30, 2000)
