"""Encoding and decoding with merge-type SentencePiece vocabularies."""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postpulse.sources.tables import read_table

#: Words whose ids a Python worker remembers, about 100 MB.
REMEMBERED = 1 << 18
#: Texts encoded at a time.
TEXTS = 1000
#: Words of up to this many characters are merged together, longer ones one by one.
SHORT = 32
SPACE = "▁"


class PairTable:
    """Merges many words of equal length at once, as arrays."""

    def __init__(self, ids: dict[str, int], places: dict[str, float]):
        order = {place: n for n, place in enumerate(sorted(set(places.values())))}
        pairs = sorted((ids[name[:cut]] << 32 | ids[name[cut:]], order[places[name]], made) for name, made in ids.items()
                       for cut in range(1, len(name)) if name[:cut] in ids and name[cut:] in ids)
        self.none = len(order)
        self.keys, self.order, self.made = (np.array([*column, last], dtype=np.int64) for column, last in
                                            zip(zip(*pairs, strict=True), (1 << 62, self.none, -1), strict=True))
        self.characters = np.full(0x110000, -1, dtype=np.int64)
        for name in ids:
            if len(name) == 1:
                self.characters[ord(name)] = ids[name]

    def found(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place on the agenda and id of what each pair makes; ``none`` where it makes no piece or a side is missing (-1)."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        at[self.keys[at] != keys] = -1
        return self.order[at], self.made[at]

    def merged(self, words: list[str]) -> list[bytes | None]:
        """32-bit ids of ``words``, all of one length; None for a word with a character that is no piece.

        Every word has its row of symbols and its agenda, the places of its
        adjacent pairs. In each step all words merge their best pair, the leftmost of equals.
        """
        length = len(words[0])
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        # A column without a symbol at the end, which is also the one before the first.
        symbols = np.pad(self.characters[text].reshape(-1, length), ((0, 0), (0, 1)), constant_values=-1)
        whole = (symbols[:, :-1] >= 0).all(axis=1)
        after = np.tile(np.arange(1, length + 2), (len(words), 1))
        before = np.tile(np.arange(-1, length), (len(words), 1))
        agenda, made = self.found(symbols[:, :-1], symbols[:, 1:])
        rows = np.flatnonzero(whole)
        while len(rows):
            left = agenda[rows].argmin(axis=1)
            more = agenda[rows, left] < self.none
            rows, left = rows[more], left[more]
            right = after[rows, left]
            beyond, earlier = after[rows, right], before[rows, left]
            symbols[rows, left], symbols[rows, right] = made[rows, left], -1
            agenda[rows, right] = self.none
            after[rows, left], before[rows, beyond] = beyond, left
            for a, b in ((left, beyond), (earlier, left)):
                place, piece = self.found(symbols[rows, a], symbols[rows, b])
                there = a >= 0
                agenda[rows[there], a[there]], made[rows[there], a[there]] = place[there], piece[there]
        there = symbols >= 0
        ids, ends = symbols[there].astype(np.int32).tobytes(), 4 * np.cumsum(there.sum(axis=1))
        return [ids[a:b] if ok else None for a, b, ok in zip([0, *ends[:-1].tolist()], ends.tolist(), whole.tolist(), strict=True)]


class PieceEncoder:
    """Ids of texts by merging symbols, each word checked against the library when first met."""

    words = re.compile(f"\n[^{SPACE}\n]*|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.vocab_size())
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        names = self.library.id_to_piece(list(ids))
        self.ids = {names[i]: i for i in ids if i not in special}
        self.places = {names[i]: -self.library.get_score(i) for i in ids if i not in special}
        self.pairs = PairTable(self.ids, self.places)
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Words can be encoded by themselves as long as no piece reaches from one into the next.
        self.separable = not any(SPACE in name.lstrip(SPACE) or "\n" in name for name in self.ids)
        self.known: dict[str, bytes] = {}
        self.corrected: set[str] = set()

    def merged(self, word: str) -> list[int]:
        """Ids of normalised text.

        All adjacent pairs that form a piece wait on an agenda, the best score
        first, the leftmost of equals. Merging a pair makes its neighbours
        adjacent to the new symbol; entries about symbols gone since are skipped.
        """
        symbols: list[str] = list(word)
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        place = self.places.get
        agenda = [(at, i, i + 1, pair) for i, pair in enumerate(map(add, symbols, symbols[1:])) if (at := place(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if not symbols[left] or symbols[left] + symbols[right] != pair or after[left] != right:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = beyond = after[right]
            if beyond < len(symbols):
                before[beyond] = left
                if (at := place(joined := pair + symbols[beyond])) is not None:
                    heappush(agenda, (at, left, beyond, joined))
            if (earlier := before[left]) >= 0 and (at := place(joined := symbols[earlier] + pair)) is not None:
                heappush(agenda, (at, earlier, left, joined))
        found: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found += [self.bytes[b] for b in symbol.encode()]
        return found

    def merged_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids as 32-bit numbers, in any order."""
        by_length = defaultdict(list)
        for word in words:
            by_length[len(word)].append(word)
        for length, alike in by_length.items():
            found = self.pairs.merged(alike) if length <= SHORT else [None] * len(alike)
            for word, ids in zip(alike, found, strict=True):
                yield word, array("i", self.merged(word)).tobytes() if ids is None else ids

    def split(self, text: str) -> list[str]:
        """Words of a normalised text, each without the space before it or with the line feed it follows."""
        if not self.separable or not text:
            return [text[1:]] if text else []
        parted = text[1:].replace("\n", SPACE + "\n")
        if parted.startswith(SPACE) or SPACE + SPACE in parted:
            return [word.removeprefix(SPACE) for word in self.words.findall(text)]
        return parted.split(SPACE)

    def starts_line(self, word: str) -> bool:
        return self.separable and word.startswith("\n")

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers.

        Words that are new in the batch are merged, then compared with the library's
        result in one call. Should they differ, the library's ids are used
        and the word is noted in ``corrected``.
        """
        split = [self.split(t) for t in self.library.normalize(texts)]
        words = set().union(*split)
        spaced = {w if self.starts_line(w) else SPACE + w: w for w in words.difference(self.known)}
        ids = {spaced[word]: found for word, found in self.merged_words(spaced)}
        # The library itself puts a space first, and writes spaces as SPACE.
        plain = [w.replace(SPACE, " ") for w in ids]
        for (word, found), whole in zip(ids.items(), self.library.encode(plain, num_threads=1), strict=True):
            expected = array("i", whole[1:] if self.starts_line(word) else whole).tobytes()
            # A text's last space is a word by itself, which the library can't be given alone.
            if found != expected and word:
                self.corrected.add(word)
                ids[word] = expected
        if len(self.known) < REMEMBERED:
            self.known.update(ids)
            ids = self.known
        else:
            ids |= {w: self.known[w] for w in words if w in self.known}
        return [b"".join([ids[w] for w in words]) for words in split]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encoded(docs: DataFrame, model_file: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, ids (with an end id), decoded: the text that the library makes of the ids again.

    A null text counts as empty. The model defaults to piece_bpe_32k.model in the
    folder TOKENIZER_DIR.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    kind = docs.schema[id_column].dataType

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(path)
        end = np.array([encoder.library.eos_id()], dtype=np.int32).tobytes()
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(start, TEXTS)
                found = [np.frombuffer(ids + end, dtype=np.int32)
                         for ids in encoder.encode_batch([t or "" for t in batch["text"].to_pylist()])]
                offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(offsets, np.concatenate(found))
                decoded = encoder.library.decode([x.tolist() for x in found], num_threads=1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        encode, f"doc_id {kind.simpleString()}, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the text decoded from them."""
    return encoded(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
