"""Phrases whose words occur together far more often than apart.

Texts are gathered into blocks of some million words, and each block gets an index of
its words (a Burrows-Wheeler transform for each reading direction). A set of
phrases is then a set of intervals, and one step extends all of them by one word,
on the left or on the right, with the number of occurrences. Spark sums these
numbers over the blocks. Few word pairs are frequent, so pairs are counted first, and
texts are cut between the other pairs before longer phrases are counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.sources.tables import read_table

LONGEST, LEAST_COUNT, KEPT = 4, 30, 2000
#: A phrase is dropped if a longer one has this percentage of its occurrences.
COVERED = 80
#: Words of a block. A text is never parted, so a block may be longer by one text.
BLOCK = 2_000_000
NO_LANGUAGE = "und"

#: A byte that no UTF-8 text holds stands for the end of a piece of text.
END = b"\xff"
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)


class Intervals(NamedTuple):
    """Phrases of an index, a row each: first place in the orders by following and by preceding words, number of places, words."""

    forward: np.ndarray
    backward: np.ndarray
    count: np.ndarray
    words: np.ndarray


class Direction:
    """The places of a text in the order of the words that follow."""

    def __init__(self, text: np.ndarray, depth: int):
        """The order looks at ``depth`` words at least, so intervals hold for phrases of that length."""
        key, known = text.astype(np.int64), 1
        order = np.argsort(key)
        while known < depth:
            rank = np.empty_like(key)
            rank[order] = np.cumsum(np.diff(key[order], prepend=0) != 0)
            key, known = rank * (len(text) + 1) + np.roll(rank, -known), 2 * known
            order = np.argsort(key)
        #: The word before each place.
        self.before = np.roll(text, 1)[order]

    @cached_property
    def place(self) -> np.ndarray:
        """Where the place that begins with the word before comes in this order."""
        place = np.empty(len(self.before), np.int64)
        place[np.argsort(self.before, kind="stable")] = np.arange(len(place))
        return place


class BlockIndex:
    """Counts of phrases in a text of word numbers from 1 on; 0 ends each piece and stands first and last."""

    def __init__(self, text: np.ndarray, depth: int = 1):
        self.text, self.depth = text, depth

    @cached_property
    def forward(self) -> Direction:
        return Direction(self.text, self.depth)

    @cached_property
    def backward(self) -> Direction:
        return Direction(self.text[::-1], self.depth)

    def words(self) -> Intervals:
        counts = np.bincount(self.text)
        first, found = np.cumsum(counts) - counts, np.flatnonzero(counts)[1:]
        return Intervals(first[found], first[found], counts[found], found[:, None])

    def extended(self, phrases: Intervals, to_left: bool, last: bool = False) -> Intervals:
        """All phrases that are one of ``phrases`` and one more word, on its left or on its right.

        After the ``last`` step only words and counts are of use: the intervals are left as they were.
        """
        index = self.forward if to_left else self.backward
        near, far = phrases[:2] if to_left else phrases[1::-1]
        start = np.cumsum(phrases.count) - phrases.count
        source = np.repeat(np.arange(len(near)), phrases.count)
        place = np.arange(len(source)) - start[source] + near[source]
        word = index.before[place].astype(np.int64)
        order = np.argsort(source * (word.max(initial=0) + 1) + word, kind=None if last else "stable")
        source, word, place = source[order], word[order], place[order]
        first = np.flatnonzero((np.diff(source, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
        counts = np.diff(first, append=len(word))
        new_near, new_far = near[source[first]], far[source[first]]
        if not last:
            # In the other order a phrase's places are sorted by this word, so those with smaller words come first.
            new_near, new_far = index.place[place[first]], new_far + first - start[source[first]]
        words = [word[first, None], phrases.words[source[first]]]
        columns = (new_near, new_far, counts, np.hstack(words)) if to_left else (new_far, new_near, counts, np.hstack(words[::-1]))
        return Intervals(*(column[word[first] > 0] for column in columns))


def text_blocks(docs: DataFrame, text_column: str = "text", language_column: str = "lang", size: int = BLOCK) -> DataFrame:
    """words, text: blocks of texts as word numbers, and the words in order of number, both compressed.

    The same word has another number in each language.
    """
    def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            numbered = sorted((number, lang, word) for lang, own in known.items() for word, number in own.items() if number)
            words = END.join(part for _, lang, word in numbered for part in (lang.encode(), word))
            packed = [zstandard.compress(words), zstandard.compress(np.concatenate(texts))]
            return pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in packed], ["words", "text"])

        def empty() -> tuple[dict, list, int]:
            number = count(1).__next__
            return defaultdict(lambda: defaultdict(number, {END: 0})), [np.zeros(1, np.int32)], 0

        known, texts, held = empty()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = (text.encode().translate(FOLDED) + END).replace(END, b" " + END + b" ").split()
                texts.append(np.fromiter(map(known[lang].__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held >= size:
                    yield block()
                    known, texts, held = empty()
        if held:
            yield block()

    return docs.select(F.coalesce(F.col(language_column), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(gathered, "words binary, text binary")


class Block(NamedTuple):
    """A block of texts: word numbers, and each number's language and word, from 1 on."""

    text: np.ndarray
    langs: list[bytes]
    words: list[bytes]

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int) -> Block:
        words, text = (zstandard.decompress(batch[name][row].as_py()) for name in ("words", "text"))
        parts = words.split(END) if words else []
        return cls(np.frombuffer(text, np.int32), [b"", *parts[::2]], [b"", *parts[1::2]])


def word_keys(block: Block) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang + END + word) for lang, word in zip(block.langs, block.words, strict=True)], np.uint64)


def pair_keys(keys: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit keys of word pairs, the same in all blocks. Two pairs might share one; they then count as more frequent than they are."""
    return (keys[first] * np.uint64(0x9E3779B97F4A7C15) + keys[second]).view(np.int64)


def block_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """block, pair, n: the word pairs of each block."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = Block.read(batch, row)
            index = BlockIndex(block.text)
            pairs = index.extended(index.words(), to_left=True, last=True)
            keys = pair_keys(word_keys(block), *pairs.words.T)
            names = np.full(len(keys), batch["block"][row].as_py(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (names, keys, pairs.count)], ["block", "pair", "n"])


def of_frequent_pairs(text: np.ndarray, keys: np.ndarray, pairs: pa.Array) -> np.ndarray:
    """The text cut between all words that are not one of ``pairs``, without words left alone."""
    linked = pc.is_in(pa.array(pair_keys(keys, text[:-1], text[1:])), pairs).to_numpy(zero_copy_only=False) & (text[:-1] > 0) & (text[1:] > 0)
    kept = np.flatnonzero(np.r_[linked, False] | np.r_[False, linked])
    starts = np.flatnonzero(~np.r_[False, linked][kept])
    return np.r_[np.insert(text[kept], starts, 0), np.int32(0)]


def block_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, phrase, n: the words of each block, the phrases made of frequent pairs, and the number of all words as phrase ''."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = Block.read(batch, row)
            langs, words = (pa.array(c, pa.binary()).cast(pa.string()) for c in (block.langs, block.words))

            def counted(phrases: Intervals) -> pa.RecordBatch:
                columns = [words.take(pa.array(column)) for column in phrases.words.T]
                joined = pc.binary_join_element_wise(*columns, " ") if len(columns) > 1 else columns[0]
                return pa.RecordBatch.from_arrays([langs.take(pa.array(phrases.words[:, 0])), joined, pa.array(phrases.count)], ["lang", "phrase", "n"])

            single = counted(BlockIndex(block.text).words())
            yield single
            sums = pa.table(single).group_by("lang").aggregate([("n", "sum")])
            yield from pa.table({"lang": sums["lang"], "phrase": [""] * len(sums), "n": sums["n_sum"]}).to_batches()
            pairs = batch["pairs"][row].values
            if pairs is not None:
                index = BlockIndex(of_frequent_pairs(block.text, word_keys(block), pairs), LONGEST)
                phrases = index.words()
                for length in range(2, LONGEST + 1):
                    phrases = index.extended(phrases, to_left=length < LONGEST, last=length == LONGEST)
                    yield counted(phrases)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, text_column: str = "text", language_column: str = "lang", size: int = BLOCK) -> DataFrame:
    """lang, phrase, n: words and phrases of up to four words that occur ``least`` times, and the number of all words as phrase ''.

    A null text counts as empty, a null language as "und". The result is checkpointed.
    """
    blocks = text_blocks(docs, text_column, language_column, size).withColumn("block", F.monotonically_increasing_id()).checkpoint()
    pairs = blocks.mapInArrow(block_pairs, "block long, pair long, n long")
    frequent = (pairs.withColumn("all", F.sum("n").over(Window.partitionBy("pair"))).filter(F.col("all") >= least)
                .groupBy("block").agg(F.collect_list("pair").alias("pairs")))
    found = (blocks.join(frequent, "block", "left").select("words", "text", "pairs")
             .mapInArrow(block_phrases, "lang string, phrase string, n long"))
    return (found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint())


def collocations(docs: DataFrame, least: int = LEAST_COUNT, kept: int = KEPT, covered: int = COVERED,
                 text_column: str = "text", language_column: str = "lang", size: int = BLOCK) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: each language's phrases whose parts occur least often without each other.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n`` all words of
    the language. The score is 2,000,000 a / (l + r), rounded down, so 1,000,000 means never apart.
    Phrases that mostly occur inside a longer one are dropped. No documents give no rows.
    """
    counts = phrase_counts(docs, least, text_column, language_column, size)
    words = F.split("phrase", " ", -1)
    phrases = counts.filter(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .withColumn("score", F.expr("cast(a as decimal(38, 0)) * 2000000 div (l + r)")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1)))
    longer = phrases.filter("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    exact = "cast({} as decimal(38, 0)) * {}"
    left = (weakest.join(longer, ["lang", "phrase"], "left")
            .filter(F.expr(f"longer is null or {exact.format('longer', 100)} < {exact.format('a', covered)}")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.filter("phrase = ''").select("lang", "n")
    return (left.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= kept).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
