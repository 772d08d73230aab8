"""The jobs' rules in plain Python, row by row, to compare results with."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import regex

from murmur import feature

LINK = r"(?:https?|http?)"
STEPS = [r"\n", r"rt\s+@\w+", r"\s+@\w+", r"@\w+", r"\s+#\w+", r"#\w+", LINK + r"://[\w/%.-]+", LINK + r"://[\w/%.-]+\s+",
         LINK + r"//[\w/%.-]+\s+", LINK + r"//[\w/%.-]+", r"[^ 'a-zA-Z0-9,.?!]"]
POLARITY = {0: "NEGATIVE", 4: "POSITIVE"}
LABELS = ["VERY_NEGATIVE", "NEGATIVE", "NEUTRAL", "POSITIVE", "VERY_POSITIVE"]


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def cleaned(text):
    text = text.lower()
    for step in STEPS:
        text = re.sub(step, "", text, flags=re.ASCII)
    return text


def tokens(text):
    text = cleaned(text)
    stripped = text.rstrip(" ")
    return stripped.split(" ") if stripped else [] if text else [""]


class Model:
    """Naive Bayes over hashed tokens, with smoothing 1."""

    def __init__(self, folder):
        self.docs, self.counts = Counter(), defaultdict(Counter)
        for row in table(folder, "training_posts"):
            if row["polarity"] is not None and row["tweet"] is not None:
                self.docs[row["polarity"]] += 1
                self.counts[row["polarity"]].update(map(feature, tokens(row["tweet"])))
        self.n_tokens = {label: sum(self.counts[label].values()) for label in self.docs}

    def log_prior(self, label):
        return math.log((self.docs[label] + 1) / (sum(self.docs.values()) + len(self.docs)))

    def log_likelihood(self, label, bucket):
        return math.log((self.counts[label][bucket] + 1) / (self.n_tokens[label] + (1 << 20)))

    @cache
    def polarity(self, text):
        own = [feature(t) for t in tokens(text)]
        return max(sorted(self.docs), key=lambda c: round(self.log_prior(c) + sum(self.log_likelihood(c, f) for f in own), 9), default=None)


class Rules:
    """Everything that a post gets from its text and the tables of one folder."""

    def __init__(self, folder):
        self.folder, self.model = folder, Model(folder)
        self.weights = {r["word"]: r["weight"] for r in table(folder, "lexicon")}
        self.terms = sorted((r["id"], r["name"], re.sub(",+$", "", r["keywords"]).split(",") if r["keywords"].strip(",") else [])
                            for r in table(folder, "topic_terms"))
        self.keywords = {k.lower() for _, _, own in self.terms for k in own}
        self.phrases = [words for k in self.keywords if (words := self.words(k))]

    @staticmethod
    def words(text):
        return set(regex.findall(r"[\p{L}\p{Nd}_]+", text.lower()))

    def sentiment(self, text):
        found = [s for s in (s.strip(" ") for s in re.split(r"(?<=[.?!]) +", cleaned(text))) if s]
        classes = [min(max(2 + sum(self.weights.get(w, 0) for w in re.findall(r"[a-z0-9']+", s)), 0), 4) for s in found]
        score = sum(c * len(s) for c, s in zip(classes, found, strict=True)) / sum(map(len, found)) if found else -1
        return LABELS[math.floor(score)] if score > 0 else "NOT_UNDERSTOOD"

    def passes(self, post):
        return (post["lang"] == "en" and post["is_retweet"] is False and len(post["hashtags"] or []) < 5
                and len(post["text"].encode("utf-16-le")) > 100 and (post["user"]["followers_count"] or 0) > 200)

    def tracked(self, post):
        words = self.words(post["text"])
        return not self.phrases or any(p <= words for p in self.phrases)

    def enriched(self, post):
        text, user, geo = post["text"], post["user"], post["geo"]
        located = geo and geo["latitude"] is not None and geo["longitude"] is not None
        return {
            "id": post["id"], "received_at": post["received_at"], "full_text": text,
            "location": f"{geo['latitude']},{geo['longitude']}" if located else None,
            "sentiment": self.sentiment(text), "sentiment_ml": POLARITY.get(self.model.polarity(text), "NEUTRAL"), "created_at": post["created_at"],
            "hashtags": [{"text": h["text"]} for h in post["hashtags"] or [] if h["text"] is not None and h["text"].lower() in self.keywords],
            "user": {"id": user["id"], "screen_name": user["screen_name"], "profile_image_url_https": user["profile_image_https"]},
            "categories": [{"id": i, "text": name} for i, name, own in self.terms if any(k.lower() in text.lower() for k in own)],
        }

    def accepted(self):
        """The raw posts that pass all filters, in their earliest passing delivery."""
        first = {}
        for post in table(self.folder, "posts_raw"):
            if self.passes(post) and self.tracked(post) and (post["id"] not in first or post["received_at"] < first[post["id"]]["received_at"]):
                first[post["id"]] = post
        return list(first.values())
