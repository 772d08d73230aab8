"""Approximate nearest neighbours of vectors.

``neighbour_graph`` links each vector to its nearest ones: it starts from small
groups of vectors on the same sides of random planes, then lets neighbours of a
common neighbour meet, round by round. ``search`` walks the graph: each query looks
at the neighbours of the nearest vectors seen so far, until they bring nothing nearer.

Both compare vectors rounded to a byte per component. The nearest of each query are then
compared by their original values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.sources.tables import read_table

#: Neighbours kept for each vector, and links followed against their direction.
NEIGHBOURS, BACK_LINKS = 20, 12
#: Groupings by random planes, usual size of a group, and neighbours taken from each.
GROUPINGS, GROUP_SIZE, FIRST_NEIGHBOURS = 8, 512, 10
#: Rounds of meetings. To each come up to so many new and so many known neighbours, in both directions.
ROUNDS, INVITED = 2, 8
#: Vectors that a query keeps in view, and those whose neighbours it looks at in one step.
IN_VIEW, FOLLOWED = 400, 160
#: A query's nearest vectors by rounded values that are compared again, for each neighbour wanted.
COMPARED = 10
#: Vectors that one task compares with queries, and start vectors of a query that is not in the graph.
CELL_SIZE, STARTS = 8192, 64

LINK = "struct<distance:double,node:long,fresh:boolean>"


def usable(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """vec_id, vector: rows with an id and a vector of finite numbers, not all zero.

    Only vectors of the commonest length take part (the longest, if several are). Of
    rows with the same id, the one with the smallest vector does.
    """
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~wrong & F.exists("vector", lambda x: x != 0))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("vector") == (length.length if length else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def rounded(vector: Column) -> Column:
    """A vector in one byte per component, after the number that these stand in units of."""
    @F.arrow_udf("binary")
    def codes(vectors: pa.Array) -> pa.Array:
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
        units = np.abs(values).max(1, initial=0, keepdims=True) / 127
        steps = np.rint(values / np.where(units > 0, units, 1)).astype(np.int8)
        return pa.array([unit.tobytes() + own.tobytes() for unit, own in zip(units, steps, strict=True)], pa.binary())

    return codes(vector)


class Codes(NamedTuple):
    """Rounded vectors: units, whole numbers, and squared lengths."""

    units: np.ndarray
    steps: np.ndarray
    squares: np.ndarray

    @classmethod
    def read(cls, codes: list[bytes]) -> Codes:
        rows = np.frombuffer(b"".join(codes), [("unit", "<f8"), ("steps", "i1", len(codes[0]) - 8)])
        # Sums of products stay whole numbers below 2**24, so distances don't depend on the order of summing.
        steps = rows["steps"].astype(np.float32 if rows["steps"].shape[1] <= 1024 else np.float64)
        return cls(rows["unit"], steps, rows["unit"] ** 2 * (steps ** 2).sum(1))

    def take(self, chosen: np.ndarray) -> Codes:
        return Codes(*(column[chosen] for column in self))

    def distances(self, others: Codes) -> np.ndarray:
        """Squared distances of all vectors to all ``others``."""
        products = self.units[:, None] * others.units * (self.steps @ others.steps.T)
        return np.nan_to_num(self.squares[:, None] + others.squares - 2 * products, nan=math.inf).clip(0)


def link_lists(ends: np.ndarray, distance: np.ndarray, node: np.ndarray) -> pa.Array:
    """Lists of new links; the i-th ends before link ``ends[i]``."""
    links = pa.StructArray.from_arrays([pa.array(distance), pa.array(node), pa.array(np.ones(len(node), bool))], ["distance", "node", "fresh"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), links)


def distinct_nodes(vectors: DataFrame, copies: int) -> DataFrame:
    """node, vector, members, code: a row for each different vector, named by its smallest id. Members are its ``copies`` smallest ids."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    members = vectors.withColumn("_rank", rank).filter(F.col("_rank") <= copies).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
    return members.select(F.col("members")[0].alias("node"), "vector", "members", rounded(F.col("vector")).alias("code"))


def first_links(nodes: DataFrame, seed: int) -> DataFrame:
    """node, near: nearest vectors among those on the same sides of random planes. Groups above the usual size are dealt out."""
    sample = [r.code for r in nodes.orderBy(F.xxhash64("node")).select("code").limit(1000).collect()]
    if not sample:
        return nodes.select("node", F.array().cast(f"array<{LINK}>").alias("near"))
    codes = Codes.read(sample)
    centre = (codes.units[:, None] * codes.steps).mean(0)
    planes = max(0, round(math.log2(nodes.count() / GROUP_SIZE)))
    normals = np.random.default_rng(seed).normal(size=(len(centre), GROUPINGS * planes))

    @F.arrow_udf("array<long>")
    def sides(codes: pa.Array) -> pa.Array:
        own = Codes.read(codes.to_pylist())
        above = (own.units[:, None] * own.steps - centre) @ normals > 0
        return pa.array(list(above.reshape(len(codes), GROUPINGS, planes) @ (1 << np.arange(planes))), pa.list_(pa.int64()))

    def nearest(group: pa.Table) -> pa.Table:
        names, codes = group["node"].to_numpy(), Codes.read(group["code"].to_pylist())
        distances = codes.distances(codes)
        np.fill_diagonal(distances, math.inf)
        kept = min(FIRST_NEIGHBOURS, len(names) - 1)
        found = np.argpartition(distances, max(kept - 1, 0), 1)[:, :kept]
        ends = np.arange(1, len(names) + 1) * kept
        return pa.table({"node": names, "near": link_lists(ends, np.take_along_axis(distances, found, 1).ravel(), names[found].ravel())})

    dealt = nodes.select("node", "code", F.posexplode(sides("code")).alias("grouping", "side"))
    parts = dealt.groupBy("grouping", "side").agg(F.ceil(F.count(F.lit(1)) / (2 * GROUP_SIZE)).alias("parts"))
    groups = dealt.join(parts, ["grouping", "side"]).withColumn("part", F.pmod(F.xxhash64("node", "grouping"), "parts"))
    lists = groups.groupBy("grouping", "side", "part").applyInArrow(nearest, f"node long, near array<{LINK}>")
    near = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("near")))), 1, NEIGHBOURS)
    return lists.groupBy("node").agg(near.alias("near"))


def introductions(guests: pa.Array) -> pa.Array:
    """Pairs of guests, one of them new, that are nearer than the farthest link of the first."""
    nodes, others, found, ends = [], [], [], [0]
    names, fresh, worst = (guests.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("member", "fresh", "worst"))
    codes, start = Codes.read(guests.flatten().field("code").to_pylist()) if len(names) else None, 0
    for count in guests.value_lengths().to_pylist():
        own = slice(start, start + count)
        distances, new = codes.take(own).distances(codes.take(own)), fresh[own]
        nearer = (distances < worst[own, None]) & (new[:, None] | new) & ~np.eye(count, dtype=bool)
        first, second = np.nonzero(nearer)
        nodes.append(names[own][first])
        others.append(names[own][second])
        found.append(distances[first, second])
        ends.append(ends[-1] + len(first))
        start += count
    columns = [pa.array(np.concatenate([np.array([], kind), *parts])) for kind, parts in ((np.int64, nodes), (np.int64, others), (np.float64, found))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["node", "other", "distance"]))


def met(links: DataFrame, nodes: DataFrame, turn: int) -> DataFrame:
    """``links`` after the neighbours of each vector have met. Neighbours are invited by a hash, new ones and known ones."""
    def invited(fresh: bool) -> Column:
        own = F.filter("near", lambda x: x["fresh"] == fresh)
        return F.slice(F.array_sort(F.transform(own, lambda x: F.struct(F.xxhash64(x["node"], "node", F.lit(turn)), x["node"], x["fresh"]))), 1, INVITED)

    links = links.withColumn("invited", F.concat(invited(True), invited(False)))
    forward = links.select("node", F.explode("invited").alias("i")).select("node", F.col("i.node").alias("member"), F.col("i.fresh").alias("fresh"))
    order = Window.partitionBy("node", "fresh").orderBy(F.xxhash64("member", "node", F.lit(turn)))
    backward = (forward.select(F.col("member").alias("node"), F.col("node").alias("member"), "fresh")
                .withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= INVITED).drop("_rank"))
    members = forward.unionByName(backward).groupBy("node", "member").agg(F.max("fresh").alias("fresh"))
    worst = F.when(F.size("near") < NEIGHBOURS, math.inf).otherwise(F.element_at("near", -1)["distance"])
    known = links.select(F.col("node").alias("member"), worst.alias("worst")).join(nodes.select(F.col("node").alias("member"), "code"), "member")
    guests = members.join(known, "member").groupBy("node").agg(F.collect_list(F.struct("member", "fresh", "worst", "code")).alias("guests"))
    introduced = F.arrow_udf(introductions, "array<struct<node:long,other:long,distance:double>>")
    pairs = guests.select(F.explode(introduced("guests")).alias("p")).select("p.*").distinct()
    nearest = Window.partitionBy("node").orderBy("distance", "other")
    found = (pairs.withColumn("_rank", F.row_number().over(nearest)).filter(F.col("_rank") <= NEIGHBOURS)
             .groupBy("node").agg(F.collect_list(F.struct("distance", F.col("other").alias("node"), F.lit(True).alias("fresh"))).alias("found")))
    came = F.transform("invited", lambda x: x["node"])
    kept = F.transform("near", lambda x: F.struct(x["distance"], x["node"], (x["fresh"] & ~F.array_contains(came, x["node"])).alias("fresh")))
    own = F.transform("near", lambda x: x["node"])
    new = F.filter(F.coalesce("found", F.array().cast(f"array<{LINK}>")), lambda x: ~F.array_contains(own, x["node"]))
    return links.join(found, "node", "left").select("node", F.slice(F.array_sort(F.concat(kept, new)), 1, NEIGHBOURS).cast(f"array<{LINK}>").alias("near"))


def neighbour_graph(nodes: DataFrame, rounds: int = ROUNDS, seed: int = 42) -> DataFrame:
    """node, others: the neighbours of each node and some that it is a neighbour of. ``nodes`` must be a stored or checkpointed table."""
    links = first_links(nodes, seed).checkpoint()
    for turn in range(rounds):
        links = met(links, nodes, turn).checkpoint()
    ahead = links.select("node", F.explode("near.node").alias("other"))
    order = Window.partitionBy("node").orderBy(F.xxhash64("other", "node"))
    back = (ahead.select(F.col("other").alias("node"), F.col("node").alias("other"))
            .withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= BACK_LINKS).drop("_rank"))
    return ahead.unionByName(back).groupBy("node").agg(F.collect_set("other").alias("others")).checkpoint()


def compared(asked: pa.Table, cell: pa.Table) -> pa.Table:
    """query, node, distance: vectors of a cell that queries ask for, if within the query's reach."""
    names = cell["node"].to_numpy()
    order = np.argsort(names)
    names, codes = names[order], Codes.read(cell["code"].to_pylist()).take(order) if len(order) else None
    queries, nodes, found = [np.array([], np.int64)], [np.array([], np.int64)], [np.array([], np.float64)]
    for query, code, reach, wanted in zip(*(asked[c].to_pylist() for c in ("query", "code", "reach", "nodes")), strict=True):
        places = np.searchsorted(names, wanted)
        distances = Codes.read([code]).distances(codes.take(places))[0]
        near = distances < reach
        queries.append(np.full(near.sum(), query))
        nodes.append(names[places[near]])
        found.append(distances[near])
    return pa.table({"query": np.concatenate(queries), "node": np.concatenate(nodes), "distance": np.concatenate(found)})


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame) -> DataFrame:
    """query, node, distance, place: the vectors in view of each query at the end, nearest first by rounded values.

    ``queries`` has the columns query (an id) and vector. A query whose vector is in the
    graph starts there, any other at the same few nodes.
    """
    cells = max(1, nodes.count() // CELL_SIZE)
    cell = F.pmod(F.xxhash64("node"), F.lit(cells))
    stored = nodes.select(cell.alias("cell"), "node", "code").repartition("cell").checkpoint()
    entries = F.array(*[F.lit(r.node) for r in nodes.orderBy(F.xxhash64("node")).select("node").limit(STARTS).collect()]).cast("array<long>")
    queries = queries.join(nodes.select("vector", "node"), "vector", "left").select(
        "query", rounded(F.col("vector")).alias("code"), F.when(F.col("node").isNull(), entries).otherwise(F.array("node")).alias("starts")).checkpoint()
    asked = queries.select("query", F.lit(math.inf).alias("reach"), F.explode("starts").alias("node"))
    view = None
    by_distance = Window.partitionBy("query").orderBy("distance", "node")
    among_new = Window.partitionBy("query", "done").orderBy("distance", "node")
    while True:
        wanted = (asked.groupBy(cell.alias("cell"), "query", "reach").agg(F.collect_set("node").alias("nodes"))
                  .join(queries.select("query", "code"), "query"))
        seen = (wanted.groupBy("cell").cogroup(stored.groupBy("cell")).applyInArrow(compared, "query long, node long, distance double")
                .withColumn("done", F.lit(False)))
        if view is not None:
            seen = seen.unionByName(view.select("query", "node", "distance", (F.col("done") | F.col("next")).alias("done")))
        view = (seen.groupBy("query", "node").agg(F.min("distance").alias("distance"), F.max("done").alias("done"))
                .withColumn("place", F.row_number().over(by_distance)).filter(F.col("place") <= IN_VIEW)
                .withColumn("next", ~F.col("done") & (F.row_number().over(among_new) <= FOLLOWED)).checkpoint())
        if view.filter("next").isEmpty():
            return view.select("query", "node", "distance", "place")
        reach = view.groupBy("query").agg(F.when(F.count(F.lit(1)) < IN_VIEW, math.inf).otherwise(F.max("distance")).alias("reach"))
        asked = (view.filter("next").select("query", "node").join(graph, "node").select("query", F.explode("others").alias("node"))
                 .distinct().join(reach, "query"))


def nearest_neighbours(rows: DataFrame, is_query: Column, wanted: int = 10, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: the ``wanted`` nearest other rows found for each row that fulfils ``is_query``, a condition on vec_id.

    The score is the Euclidean distance of the original vectors. Rows that ``usable``
    leaves out take no part. Any number of equal vectors is one node of the graph.
    """
    vectors = usable(rows, id_column, vector_column).checkpoint()
    nodes = distinct_nodes(vectors, wanted + 1).checkpoint()
    queries = vectors.filter(is_query).select(F.col("vec_id").alias("query"), "vector")
    found = search(nodes, neighbour_graph(nodes), queries).filter(F.col("place") <= COMPARED * wanted)
    squares = F.zip_with("vector", "own", lambda a, b: F.pow(a.cast("double") - b.cast("double"), F.lit(2.0)))
    score = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    scored = (found.join(nodes.select("node", "vector", "members"), "node")
              .join(queries.withColumnRenamed("vector", "own"), "query")
              .select("query", F.explode("members").alias("vec_id"), score.alias("score")).filter("vec_id <> query"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    return scored.select(F.col("query").alias("query_id"), rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= wanted)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every vector whose id is divisible by 100."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
