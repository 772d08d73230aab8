import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import neighbours
from postpulse.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, score string"


def nearest(rows, is_query, wanted=10):
    """query: its nearest other rows as (distance, id), from all distances."""
    rows = {i: v for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(rows))
    values = np.array([rows[i] for i in ids], dtype=np.float32).astype(float)
    result = {}
    for i in filter(is_query, ids.tolist()):
        distances = np.sqrt(((values - values[ids == i]) ** 2).sum(1))
        result[i] = [(distances[j], ids[j]) for j in np.lexsort((ids, distances)) if ids[j] != i][:wanted]
    return result


def recall(found, rows, is_query):
    """Share of the true neighbours found, after checking ranks and distances."""
    expected, own = nearest(rows, is_query), {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        own.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(own[r.query_id])
    values = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows if i is not None and v and None not in v}
    for query, pairs in own.items():
        assert pairs == sorted(pairs) and len(pairs) == len(expected[query])
        for score, i in pairs:
            assert score == pytest.approx(np.sqrt(((values[query] - values[i]) ** 2).sum()), abs=1e-9)
    assert own.keys() == {q for q, pairs in expected.items() if pairs}
    return np.mean([len({i for _, i in own[q]} & {i for _, i in expected[q]}) / len(expected[q]) for q in own])


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_stored_vectors(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, folder, "embeddings").collect()]
    assert recall(neighbours.vector_neighbours(spark, folder), rows, lambda i: i % 100 == 0) >= 0.95


def test_copies_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(1000, 1400)]
    rows += [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [1.0, None] * 4), (2004, [float("nan")] * 8), (2005, [float("inf")] * 8),
             (None, [1.0] * 8), (3000, [1e-30] * 8), (3001, [1e15] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*rows, rows[0]]], SCHEMA)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0)
    assert recall(found, rows, lambda i: i % 50 == 0) >= 0.95
    few = neighbours.nearest_neighbours(table.filter("vec_id < 3"), F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id) for r in few) == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_unknown_queries_reach_their_neighbours(spark):
    draw = np.random.default_rng(4)
    values = draw.normal(size=(3000, 6)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(values)], SCHEMA)
    nodes = neighbours.distinct_nodes(neighbours.usable(table), 11).checkpoint()
    asked = draw.normal(size=(20, 6)).astype(np.float32)
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(asked)], "query long, vector array<float>")
    found = neighbours.search(nodes, neighbours.neighbour_graph(nodes), queries).filter("place <= 30").collect()
    hits = 0
    for i, v in enumerate(asked):
        hits += len(set(np.argsort(((values - v) ** 2).sum(1))[:10].tolist()) & {r.node for r in found if r.query == i})
    assert hits >= 190
