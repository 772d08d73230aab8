"""Accounts that repeatedly post the same wording at about the same time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text
from postpulse.operators.components import components

#: Authors are linked when they share this many different wordings, each posted at most this many seconds apart.
LEAST_WORDINGS, WITHIN = 2, 24 * 3600
#: Authors are dealt into this many blocks, and each pair of blocks is compared by itself.
BLOCKS = 12


def wording(text: Column | str) -> Column:
    """Cleaned text with single spaces, so that copies with other links, mentions or tags have one wording."""
    return F.trim(F.regexp_replace(clean_text(text), " +", " "))


def _spans(posts: DataFrame, within: int) -> DataFrame:
    """author, wording, slot, first, last: the posts of an author with one wording in a time slot of ``within`` seconds.

    Two posts in the same slot are always close enough. Of neighbouring slots only the
    last post of one and the first of the other matter, so an author who repeats a wording adds few rows.
    """
    at = F.unix_micros("created_at")
    return (posts.groupBy("author", "wording", F.floor(at / (within * 1_000_000)).alias("slot"))
            .agg(F.min(at).alias("first"), F.max(at).alias("last")))


def _in_cells(posts: DataFrame, least_wordings: int, within: int,
              compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``compare`` makes of each cell: the spans of the authors of two blocks, or of one.

    Any two authors meet in one cell, so their pairs need not be shuffled. Authors with
    fewer than ``least_wordings`` wordings that others have too are left out.
    """
    if least_wordings < 2:
        raise ValueError("least_wordings must be 2 or more")
    spans = _spans(posts, within).where("slot is not null").checkpoint()
    own = spans.select("author", "wording").distinct()
    shared = own.groupBy("wording").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("wording")
    able = own.join(shared, "wording").groupBy("author").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_wordings)
    block = F.pmod(F.xxhash64("author"), F.lit(BLOCKS)).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.lit(BLOCKS - 1)), lambda other: F.least("block", other) * BLOCKS + F.greatest("block", other))
    return (spans.join(shared, "wording", "left_semi").join(able.select("author"), "author", "left_semi").withColumn("block", block)
            .select(F.explode(cells).alias("cell"), "block", "author", "wording", "slot", "first", "last")
            .repartition(BLOCKS * (BLOCKS + 1) // 2, "cell").groupBy("cell").applyInArrow(compare, schema))


def _linked(cell: pa.Table, least_wordings: int, within: int) -> tuple[np.ndarray, bool, Iterator[tuple[int, np.ndarray]]]:
    """The cell's authors, whether it has one block only, and for authors of its first block those linked with them, as places.

    An author is compared with all of the other block. Their spans are sorted by time, so those close
    enough to a span of the author are at most two slices: one from its slot on, one of the slot before.
    """
    authors, author = np.unique(cell["author"].to_numpy(), return_inverse=True)
    wording = cell["wording"].combine_chunks().dictionary_encode()
    wording = (wording.combine_chunks() if isinstance(wording, pa.ChunkedArray) else wording).indices.to_numpy().astype(np.int64)
    slot, first, last, block = (cell[name].to_numpy() for name in ("slot", "first", "last", "block"))
    # Slots of one wording are neighbours, those of two wordings are not. Slots and the gaps beside them are then numbered anew.
    slot = slot - slot.min() + 1
    slot += wording * (slot.max() + 2)
    slots = np.unique(np.concatenate([slot - 1, slot, slot + 1]))
    before, slot, after = (np.searchsorted(slots, slot + step) for step in (-1, 0, 1))
    blocks = divmod(cell["cell"][0].as_py(), BLOCKS)
    left, right = (np.flatnonzero(block == b) for b in blocks)
    left = left[np.lexsort((wording[left], author[left]))]

    def bounds(by: np.ndarray, of: np.ndarray, times: np.ndarray, side: str) -> tuple[np.ndarray, np.ndarray]:
        """The other block's authors by slot and time, and the places among them of the given slot and time of each left span."""
        order = right[np.lexsort((by[right], slot[right]))]
        # Slot and time as one number: the rank of the time is enough.
        ranks = np.unique(by[right])
        rank = np.searchsorted(ranks, times, side)
        keys = slot[order] * (len(ranks) + 1) + np.searchsorted(ranks, by[order])
        return author[order], np.searchsorted(keys, of[left] * (len(ranks) + 1) + rank)

    span = within * 1_000_000
    later, ends = bounds(first, after, last[left] + span, "right")
    starts = np.searchsorted(np.sort(slot[right]), slot[left])
    earlier, begins = bounds(last, before, first[left] - span, "left")
    edges = np.flatnonzero(np.diff(author[left], prepend=-1, append=-1))

    def found() -> Iterator[tuple[int, np.ndarray]]:
        shared = np.zeros(len(authors), dtype=np.int32)
        place = np.zeros(len(authors), dtype=np.int64)
        for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            me, met, i = int(author[left[lo]]), [], lo
            while i < hi:
                word, near = wording[left[i]], []
                while i < hi and wording[left[i]] == word:
                    near += [later[starts[i]:ends[i]], earlier[begins[i]:starts[i]]]
                    i += 1
                near = np.concatenate(near)
                # An author who is met several times under one wording counts once.
                shared[near] += 1
                met.append(near)
            met = np.concatenate(met)
            linked = met[shared[met] >= least_wordings]
            shared[met] = 0
            place[linked] = np.arange(len(linked))
            linked = linked[place[linked] == np.arange(len(linked))]
            linked = linked[linked != me]
            if len(linked):
                yield me, linked

    return authors, blocks[0] == blocks[1], found()


def coordinated_links(posts: DataFrame, least_wordings: int = LEAST_WORDINGS, within: int = WITHIN) -> DataFrame:
    """low, high: pairs of authors who share ``least_wordings`` (2 or more) different wordings.

    ``posts`` has author (long), wording and created_at. A wording counts for two authors if
    each has a post with it and these two are at most ``within`` seconds apart. Where a few greetings are
    common, pairs grow with the square of the number of authors; ``author_groups`` doesn't write them down.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        authors, alone, found = _linked(pa.Table.from_batches(batches), least_wordings, within)
        for me, linked in found:
            own, others = authors[me], authors[linked[linked > me] if alone else linked]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(others, own)), pa.array(np.maximum(others, own))], ["low", "high"])

    return _in_cells(posts, least_wordings, within, links, "low long, high long")


def _groups(links: DataFrame, n_linked: DataFrame) -> DataFrame:
    members = components(links).join(n_linked, "node")
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("n_authors"))
    return members.join(sizes, "root").select(
        F.col("node").alias("user_id"), F.col("root").alias("group_id"), "n_authors", "n_linked")


def coordinated_groups(links: DataFrame) -> DataFrame:
    """user_id, group_id, n_authors, n_linked: the authors of ``links`` in groups connected by them.

    A group is named by its smallest author; n_linked counts an author's own links.
    """
    links = links.checkpoint()
    ends = links.select(F.col("low").alias("node")).unionByName(links.select(F.col("high").alias("node")))
    return _groups(links, ends.groupBy("node").agg(F.count(F.lit(1)).alias("n_linked")))


def author_groups(posts: DataFrame, least_wordings: int = LEAST_WORDINGS, within: int = WITHIN) -> DataFrame:
    """``coordinated_groups`` of the ``coordinated_links`` of these posts, without a row for each link.

    Each cell counts the links of its authors and joins those connected to the smallest of them.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        authors, alone, found = _linked(pa.Table.from_batches(batches), least_wordings, within)
        n_linked, parent = np.zeros(len(authors), dtype=np.int64), np.arange(len(authors))

        def roots(of: np.ndarray) -> np.ndarray:
            at = parent[of]
            while (parent[at] != at).any():
                at = parent[at]
            return at

        for me, linked in found:
            n_linked[me] += len(linked)
            if not alone:
                n_linked[linked] += 1
            both = np.append(linked, me)
            tops = roots(both)
            parent[tops] = parent[both] = tops.min()
        some = np.flatnonzero(n_linked)
        yield pa.RecordBatch.from_arrays([pa.array(authors[some]), pa.array(authors[roots(some)]), pa.array(n_linked[some])],
                                         ["node", "least", "n_linked"])

    found = _in_cells(posts, least_wordings, within, joined, "node long, least long, n_linked long").checkpoint()
    links = found.where("node <> least").select(F.col("node").alias("high"), F.col("least").alias("low"))
    return _groups(links, found.groupBy("node").agg(F.sum("n_linked").alias("n_linked")))
