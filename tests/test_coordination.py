"""Links between authors against a comparison of all pairs of posts. All posts are made up for the test."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from postpulse.operators.coordination import author_groups, coordinated_groups, coordinated_links, wording

START = dt.datetime(2026, 3, 2)
POST = "author long, wording string, created_at timestamp"


def expected_links(posts, least, within):
    shared = defaultdict(set)
    for (a, w, s), (b, v, t) in combinations(posts, 2):
        if a != b and w == v and abs((s - t).total_seconds()) <= within:
            shared[min(a, b), max(a, b)].add(w)
    return {pair for pair, wordings in shared.items() if len(wordings) >= least}


@pytest.mark.parametrize("least,within", [(2, 86400), (3, 86400), (2, 600)])
def test_links_equal_those_of_all_pairs(spark, least, within):
    draw = random.Random(least * within)
    posts = [(draw.randrange(40), f"w{int(draw.paretovariate(0.7)) % 60}", START + dt.timedelta(seconds=draw.randrange(6 * within)))
             for _ in range(700)]
    # Exactly the limit apart, and one microsecond more.
    for author, late in ((101, 0), (102, 1)):
        for w in ("x", "y", "z"):
            posts += [(author, w, START + dt.timedelta(seconds=within, microseconds=late)), (author + 100, w, START)]
    # A greeting that everybody posts connects nobody by itself.
    posts += [(1000 + i, "good morning", START) for i in range(300)]
    table = spark.createDataFrame(posts, POST)
    links = coordinated_links(table, least, within)
    got = {tuple(r) for r in links.select("low", "high").collect()}
    assert got == expected_links(posts, least, within)
    assert (101, 201) in got and (102, 202) not in got and len(got) > 5
    assert sorted(author_groups(table, least, within).collect()) == sorted(coordinated_groups(links).collect())


@pytest.mark.parametrize("n", [2, 5000])
def test_links_of_common_greetings_are_counted(spark, n):
    # Everybody posts the same three greetings, which links each author with all others.
    posts = spark.range(3 * n).selectExpr(f"id % {n} as author", f"string(id div {n}) as wording", "timestamp_seconds(id) as created_at")
    groups = author_groups(posts).collect()
    assert len(groups) == n and {tuple(r)[1:] for r in groups} == {(0, n, n - 1)}


def test_groups(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (7, 9)], "low long, high long")
    assert {tuple(r) for r in coordinated_groups(links).collect()} == {(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1), (7, 7, 2, 1), (9, 7, 2, 1)}


def test_no_posts(spark):
    assert coordinated_groups(coordinated_links(spark.createDataFrame([], POST))).count() == 0


def test_wording_ignores_case_links_and_mentions(spark):
    texts = spark.createDataFrame([("Buy  NOW @ann http://t.co/1",), ("buy now #deal",), ("  @bob ",)], "text string")
    assert [r[0] for r in texts.select(wording("text")).collect()] == ["buy now", "buy now", ""]
