"""Texts gathered into blocks of words, and counts of words and word pairs over all blocks.

A block asks once for each of its distinct words and pairs, and the answers come in the
order of its questions, so far fewer bytes are shuffled than with a row for each word of a text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a block. A text is never parted, so a block may be longer by one text.
BLOCK = 3_000_000
#: No word holds a line break, so this stands for the end of a text, and before a word for its start.
END = b"\n"
#: Counts up to this one are tallied.
TALLIED = 6
QUESTIONS = "size int, part int, block long, keys binary, numbers binary"
ANSWERS = "size int, part int, block long, numbers binary"


def packed(numbers: np.ndarray) -> bytes:
    """Numbers, compressed with their first bytes together, then their second ones, and so on."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


def word_blocks(docs: DataFrame, size: int = BLOCK) -> DataFrame:
    """block, doc_id, held_out (arrays), keys, text: ``docs`` (doc_id, held_out, text as binary) in blocks.

    The text is a row of word numbers in which 0 ends each document; keys has the 64-bit hash of
    each number's word. The result is checkpointed.
    """
    def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def empty() -> tuple[defaultdict, list, list, int]:
            return defaultdict(count(1).__next__, {END: 0}), [], [], 0

        def block() -> pa.RecordBatch:
            keys = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
            names = pa.Table.from_batches(rows).combine_chunks()
            lists = [pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names[c].combine_chunks()) for c in ("doc_id", "held_out")]
            binaries = [pa.array([b], pa.binary()) for b in (keys.tobytes(), packed(np.concatenate(texts)))]
            return pa.RecordBatch.from_arrays([*lists, *binaries], ["doc_id", "held_out", "keys", "text"])

        known, texts, rows, held = empty()
        for batch in batches:
            first = 0
            for row, text in enumerate(batch["text"]):
                words = text.as_py().lower().split()
                words.append(END)
                texts.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                held += len(words)
                if held >= size:
                    rows.append(batch.select(["doc_id", "held_out"])[first:row + 1])
                    yield block()
                    known, texts, rows, held = empty()
                    first = row + 1
            if first < len(batch):
                rows.append(batch.select(["doc_id", "held_out"])[first:])
        if held:
            yield block()

    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.select("doc_id", "held_out", "text").mapInArrow(
        gathered, f"doc_id array<{kind}>, held_out array<boolean>, keys binary, text binary")
    return blocks.withColumn("block", F.monotonically_increasing_id()).checkpoint()


class Block:
    """Words and distinct word pairs of a block, with their numbers of occurrences in texts that are not held out."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.name = batch["block"][row].as_py()
        self.doc_ids, held_out = batch["doc_id"][row].values, batch["held_out"][row].values
        self.held_out = held_out.to_numpy(zero_copy_only=False).astype(bool)
        self.word_keys = np.frombuffer(batch["keys"][row].as_py(), np.uint64)
        self.text = unpacked(batch["text"][row].as_py(), np.int32)
        self.ends = np.flatnonzero(self.text == 0)
        self.lengths = np.diff(self.ends, prepend=-1)
        codes, pair_of = np.unique(np.roll(self.text, 1) * np.int64(len(self.word_keys)) + self.text, return_inverse=True)
        self.pair_of = pair_of.astype(np.int32)
        #: The two words of each pair.
        self.before, self.word = np.divmod(codes, len(self.word_keys))

    @cached_property
    def pair_counts(self) -> np.ndarray:
        return np.bincount(self.pair_of[np.repeat(~self.held_out, self.lengths)], minlength=len(self.word))

    @cached_property
    def keys(self) -> dict[int, np.ndarray]:
        """64-bit keys of the words (1) and pairs (2), the same in all blocks."""
        return {1: self.word_keys, 2: self.word_keys[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.word_keys[self.word]}

    def questions(self, size: int, parts: int, *numbers: np.ndarray) -> Iterator[tuple]:
        """Rows of ``QUESTIONS``: the keys in order, cut into ``parts`` ranges, with the numbers of each."""
        order = np.argsort(self.keys[size], kind="stable")
        keys = self.keys[size][order]
        cuts = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64(2 ** 64 // parts))
        for part, places in enumerate(np.split(np.arange(len(keys)), cuts)):
            if len(places):
                asked = np.concatenate([n[order[places]] for n in numbers])
                yield size, part, self.name, packed(np.diff(keys[places], prepend=np.uint64(0))), packed(asked)

    def answers(self, size: int, rows: pa.Array, kind: type, columns: int = 1) -> list[np.ndarray]:
        """The numbers of ``rows`` (structs with size, part and numbers, in order), each at its word or pair."""
        parts = [unpacked(r["numbers"], kind).reshape(columns, -1) for r in rows.to_pylist() if r["size"] == size]
        found = np.empty((columns, len(self.keys[size])), kind)
        found[:, np.argsort(self.keys[size], kind="stable")] = np.concatenate(parts, axis=1)
        return list(found)


def as_batch(rows: Iterable[tuple], names: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split(" ") for field in names.split(", ")]
    return pa.RecordBatch.from_pylist([dict(zip((f[0] for f in fields), row, strict=True)) for row in rows],
                                      pa.schema([(name, kinds[kind]) for name, kind in fields]))


def each_block(rows: Callable[[Block, pa.RecordBatch, int], Iterable[tuple]], names: str) -> Callable:
    """A function for ``mapInArrow`` that gives the ``rows`` of each block."""
    def mapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield as_batch(rows(Block(batch, row), batch, row), names)
    return mapped


def summed(group: pa.Table, kind: type, columns: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All questions of a range of keys: where each row's questions end, the number of each key, the
    numbers asked with, and their sums by key."""
    keys = [np.cumsum(unpacked(k.as_py(), np.uint64), dtype=np.uint64) for k in group["keys"]]
    numbers = np.concatenate([unpacked(n.as_py(), kind).reshape(columns, -1) for n in group["numbers"]], axis=1)
    _, of = np.unique(np.concatenate(keys), return_inverse=True)
    return np.cumsum([len(k) for k in keys]), of, numbers, np.stack([np.bincount(of, weights=n) for n in numbers[:2]])


def answered(group: pa.Table, ends: np.ndarray, numbers: np.ndarray) -> list[tuple]:
    """Rows of ``ANSWERS``, one for each row of ``group``."""
    names = (group[c].to_pylist() for c in ("size", "part", "block"))
    return [(*row, packed(np.ascontiguousarray(part).ravel())) for *row, part in
            zip(*names, np.split(numbers, ends[:-1], axis=1), strict=True)]


def corpus_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """``ANSWERS`` with the corpus-wide count of each block's words and pairs, and tally.

    A range's tally is in one of its rows: how many keys occur once, twice and so on up to
    ``TALLIED`` times, then how many occur at all, and their occurrences.
    """
    def totals(group: pa.Table) -> pa.Table:
        ends, of, _, sums = summed(group, np.int64)
        sums = sums[0].astype(np.int64)
        tally = [*np.bincount(np.minimum(sums, TALLIED + 1), minlength=TALLIED + 2)[1:TALLIED + 1], np.count_nonzero(sums), sums.sum()]
        rows = answered(group, ends, sums[of][None])
        return pa.Table.from_batches([as_batch(((*row, None if n else tally) for n, row in enumerate(rows)), names)])

    names = f"{ANSWERS}, tally array<long>"
    asked = blocks.mapInArrow(each_block(lambda block, *_: [
        *block.questions(1, parts, np.bincount(block.word, block.pair_counts, len(block.word_keys)).astype(np.int64)),
        *block.questions(2, parts, block.pair_counts)], QUESTIONS), QUESTIONS)
    return asked.groupBy("size", "part").applyInArrow(totals, names).checkpoint()


def with_answers(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """``blocks`` with the column ``name``: the answers to each block, in order."""
    own = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("size", "part", "numbers"))).alias(name))
    # Blocks are too large to be broadcast. With merge joins they are shuffled once for all answers.
    return blocks.join(own.hint("merge"), "block")
