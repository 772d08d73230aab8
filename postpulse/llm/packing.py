"""Packing of tokenised documents into sequences of a fixed length.

Lengths are small whole numbers, so the driver needs only how many pieces
there are of each length to plan all sequences. The plan says, for runs of
pieces of one length, which sequences they go to; its size depends on the
sequence length alone. Tasks then look up each piece by length and number.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.numbering import numbered
from postpulse.sources.tables import read_table

CAPACITY, END_ID = 1024, 2
#: Large lengths are rounded up to at most so many sizes. Lengths count as large over these shares of a
#: sequence; a plan is made for each, and the shortest plan is used.
GROUPS, LARGE_OVER = 128, (1 / 2, 1 / 3)
#: Words whose ids a Python worker remembers, about 50 MB, the longest that it does, and texts whose pieces it sends on together.
REMEMBERED, LONGEST_WORD, TEXTS = 1 << 18, 64, 256


class Run(NamedTuple):
    """Pieces ``first`` to ``first + count - 1`` of one length, one to a sequence from ``sequence`` on."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


class Bins(NamedTuple):
    """Neighbouring sequences filled to the same height."""

    sequence: int
    count: int
    used: int


def best_column(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The multiset of sizes within ``capacity`` that is worth most."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = sizes <= room
        worth = np.where(fits, prices + value[np.where(fits, room - sizes, 0)], 0)
        best = int(worth.argmax())
        value[room], choice[room] = value[room - 1], -1
        if worth[best] > value[room]:
            value[room], choice[room] = worth[best], best
    column, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            column[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return column


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Fillings of a sequence and how often to use each, from the linear programme, rounded down.

    Columns are generated as long as one is worth more than a sequence.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        column = best_column(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
        if column @ np.linalg.solve(basis.T, np.ones(len(sizes))) <= 1 + 1e-4:
            break
        amount, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    amounts = np.floor(np.linalg.solve(basis, demand) + 1e-6).astype(int)
    return [(basis[:, i].astype(int), int(n)) for i, n in enumerate(amounts) if n > 0]


def plan_sequences(counts: dict[int, int], capacity: int, large_over: float) -> list[Run]:
    """Where the pieces of each length go, by linear grouping.

    Large lengths, sorted, are cut into groups of equal number and rounded up
    to the longest of their group. The best fillings of a sequence with these
    few sizes are found by linear programming. Actual pieces, no longer than
    the size they stand for, take the places. What rounding left over and all
    small pieces then go, longest first, where they fit best.
    """
    plan: list[Run] = []
    groups: dict[int, list[list[int]]] = defaultdict(list)  # size: [length, first, count]
    large = {n: c for n, c in counts.items() if n > large_over * capacity}
    each = max(1, -(-sum(large.values()) // GROUPS))
    rest: dict[int, list[list[int]]] = {n: [[n, 0, c]] for n, c in counts.items() if n not in large}
    room, size = 0, 0
    for length in sorted(large, reverse=True):
        first = 0
        while first < large[length]:
            if not room:
                room, size = each, length
            taken = min(room, large[length] - first)
            groups[size].append([length, first, taken])
            first, room = first + taken, room - taken
    bins: dict[int, list[Bins]] = defaultdict(list)  # by free room
    sequence = 0

    def take(pieces: list[list[int]], places: list[Bins]) -> list[Bins]:
        """Put one piece on each of ``places``."""
        filled = []
        for sequence, count, used in places:
            while count:
                length, first, left = pieces[-1]
                n = min(count, left)
                plan.append(Run(length, first, n, sequence, used))
                filled.append(Bins(sequence, n, used + length))
                pieces[-1] = [length, first + n, left - n]
                if n == left:
                    pieces.pop()
                sequence, count = sequence + n, count - n
        return filled

    if groups:
        sizes = np.array(sorted(groups, reverse=True))
        demand = np.array([sum(p[2] for p in groups[s]) for s in sizes], dtype=float)
        for filling, times in configurations(sizes, demand, capacity):
            places = [Bins(sequence, times, 0)]
            sequence += times
            for i in np.repeat(np.arange(len(sizes)), filling):
                places = take(groups[int(sizes[i])], places)
            for place in places:
                bins[capacity - place.used].append(place)
        for pieces in groups.values():
            for piece in pieces:
                rest.setdefault(piece[0], []).append(piece)
    for length in sorted(rest, reverse=True):
        pieces = rest[length]
        while pieces:
            fits = [free for free in bins if free >= length and bins[free]]
            if fits:
                place = bins[min(fits)].pop()
            else:
                needed = -(-sum(p[2] for p in pieces) // (capacity // length))
                place, sequence = Bins(sequence, needed, 0), sequence + needed
            n = min(place.count, sum(p[2] for p in pieces))
            for filled in take(pieces, [place._replace(count=n)]):
                bins[capacity - filled.used].append(filled)
            if n < place.count:
                bins[capacity - place.used].append(Bins(place.sequence + n, place.count - n, place.used))
    return plan


def packed(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset; column length must be 1 to ``capacity``.

    ``pieces`` is read more than once and must be a stored or checkpointed
    table; ``order`` names columns that tell pieces apart.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plans = [plan_sequences(counts, capacity, share) for share in LARGE_OVER]
    plan = min(plans, key=lambda runs: max((r.sequence + r.count for r in runs), default=0))
    runs = np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)
    starts = (runs[:, 0] << 44) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(starts, (length.to_numpy() << 44) + number.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + number.to_numpy() - run[:, 1], "offset": run[:, 4]})

    return (numbered(pieces, ["length"], order, "_number").withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


class ByteEncoder:
    """Ids of whole texts under a byte-level BPE vocabulary, with the ids of words remembered.

    Reads the vocabulary of a ``tokenizers`` file and gives that library's ids;
    the merging itself is done by ``tiktoken``, which is several times faster on
    single words. A space after a character that is not white space always
    begins a new token, so what lies between such spaces is encoded by itself.
    """

    boundary = re.compile(r"(?<=\S) ")
    #: White space before a space, where words can't simply be parted. Looking for each is faster than one pattern.
    wide_spaces = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]
    wide_ascii_spaces = [s for s in wide_spaces if s.isascii()]
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        # The file writes bytes as printable characters: printable Latin-1 as itself, the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("words", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        found = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(found)}I", *found)

    def after_space(self, chunk: str) -> bytes:
        found = self.ids(" " + chunk)
        if len(self.known) < REMEMBERED and len(chunk) <= LONGEST_WORD:
            self.known[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers."""
        if self.special.search(text):
            found = self.encoding.encode(text, allowed_special="all")
            return struct.pack(f"<{len(found)}I", *found)
        wide = text.startswith(" ") or any(s in text for s in (self.wide_ascii_spaces if text.isascii() else self.wide_spaces))
        first, *others = self.boundary.split(text) if wide else text.split(" ")
        known = self.known
        return self.ids(first) + b"".join([known.get(c) or self.after_space(c) for c in others])

@lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, piece, start, length, ids: documents as ids with an end id, cut to ``capacity``.

    Only documents longer than ``capacity`` are cut; their first piece takes
    what the full ones leave. A null text counts as empty: the end id alone.
    Ids are packed for the way through storage; ``unpacked`` gives them as numbers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_encoder(tokenizer_file), struct.pack("<I", end_id)
        for whole in batches:
            for first in range(0, whole.num_rows, TEXTS):
                rows, batch = [], whole.slice(first, TEXTS)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                    ids = np.frombuffer(encoder.encode(text or "") + end, "<u4")
                    start = 0
                    for piece, stop in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                        own = ids[start:stop]
                        rows.append((doc_id, piece, start, stop - start, own.astype("<u2" if own.max() < 1 << 16 else "<u4").tobytes()))
                        start = stop
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def unpacked(ids: Column, length: Column) -> Column:
    """The ``length`` ids of a piece as numbers; they are packed in two bytes each, or four where one needs more."""
    @F.arrow_udf("array<int>")
    def numbers(ids: pa.Array, length: pa.Array) -> pa.Array:
        own = [np.frombuffer(i, "<u2" if len(i) == 2 * n else "<u4").astype(np.int32)
               for i, n in zip(ids.to_pylist(), length.to_pylist(), strict=True)]
        ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.array([], np.int32), *own])))

    return numbers(ids, length)


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """All documents as pieces, token ids included, with their place in sequences of ``capacity`` tokens.

    The vocabulary file defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    placed = packed(token_pieces(docs, path, capacity).checkpoint(), ["doc_id", "piece", "ids"], capacity)
    return placed.withColumn("ids", unpacked(F.col("ids"), F.col("length")))


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of ids written as little-endian 32-bit numbers."""
    @F.arrow_udf("long")
    def digests(ids: pa.Array) -> pa.Array:
        values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())

    return digests(ids)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens, with a digest in place of each piece's ids."""
    return packed_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", ids_crc32(F.col("ids")).alias("ids_crc32"), "sequence_id", "offset")
