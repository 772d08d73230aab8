"""SimHash fingerprints and the search for fingerprints few bits apart.

A fingerprint has eight bytes. When at most k bits differ, at least 8 - k
bytes agree in value and place. The inverted index maps byte values at given
places to fingerprints; shared bytes are tallied for each pair that meets
there, pairs with 8 - k of them or more are kept, and their bits are counted.

A single byte has only 256 values, so lists of single bytes would hold a fixed
share of all fingerprints each and pairs would grow with the square of the
input. The index therefore uses up to three places together, chosen so
that any 8 - k places hold one of the chosen sets: no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 16  # shingles whose bits are unpacked at a time


def majority_bits(hashes: np.ndarray) -> int:
    """The signed 64-bit number whose bits are set in more than half of ``hashes``; 0 if there are none."""
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i:i + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def majority_bits_of_groups(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``majority_bits`` of neighbouring groups of ``hashes``, none of them empty."""
    starts = np.cumsum(sizes) - sizes
    if len(hashes) > BLOCK:
        return np.array([majority_bits(part) for part in np.split(hashes, starts[1:])], dtype=np.int64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view("<i8").ravel()


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles (A-Z lower-cased, repeats counted); 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[shingle_words - 1:] or ends[-1:], strict=False)
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans]
    return majority_bits(np.array(hashes, dtype=np.uint64))


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Column of ``text_fingerprint``, computed in Arrow batches."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def indexed_places(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of up to three byte places such that any ``8 - max_bits`` places hold one of them."""
    shared = 8 - max_bits
    missing = [set(c) for c in combinations(range(8), shared)]
    chosen = []
    while missing:
        chosen.append(max(combinations(range(8), min(3, shared)), key=lambda c: sum(m.issuperset(c) for m in missing)))
        missing = [m for m in missing if not m.issuperset(chosen[-1])]
    return chosen


def index_keys(fingerprint_column: Column, max_bits: int) -> Column:
    """The index entries of a fingerprint: number of the set of places, then the bytes there."""
    keys = []
    for number, places in enumerate(indexed_places(max_bits)):
        key = F.lit(number).cast("long")
        for place in places:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned(fingerprint_column, 8 * place).bitwiseAND(F.lit(255)))
        keys.append(key)
    return F.array(*keys)


def spanning_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs of positions that join all fingerprints connected under one key; ``keys`` must be sorted.

    Every pair under a key is compared, at growing distance in the list, but
    a link is returned only where it joins two parts not yet connected: a
    dense group of n fingerprints gives n - 1 links.
    """
    links: list[tuple[int, int]] = []
    part = np.arange(len(keys))
    left, distance = part.copy(), 0
    while True:
        distance += 1
        left = left[left + distance < len(keys)]
        left = left[keys[left] == keys[left + distance]]
        if not len(left):
            return links
        a = left[part[left] != part[left + distance]]
        differing = prints[a] ^ prints[a + distance]
        tally = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        a, differing = a[tally >= 8 - max_bits], differing[tally >= 8 - max_bits]
        for i in a[np.bitwise_count(differing.view(np.uint64)) <= max_bits]:
            j = i + distance
            if part[i] != part[j]:
                lo, hi = np.searchsorted(keys, keys[i]), np.searchsorted(keys, keys[i], "right")
                part[lo:hi][part[lo:hi] == part[j]] = part[i]
                links.append((int(i), int(j)))


def near_links(prints: DataFrame, keys: Column, max_bits: int) -> DataFrame:
    """high, low: links between nodes whose fingerprints are at most ``max_bits`` (0 to 7) apart.

    ``prints`` has the long columns node (distinct) and fingerprint; ``keys`` is
    an array of long index entries, at least one of them common to any such pair. The
    links connect exactly the nodes that all such pairs connect.
    """
    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({name: np.array([], "int64") for name in ("key", "node", "fingerprint")})
        for batch in _and_last(batches):
            # The last key of a batch may go on in the next one.
            rows = held if batch is None else pd.concat([held, batch], ignore_index=True)
            whole = len(rows) if batch is None else int(np.searchsorted(rows["key"].values, rows["key"].values[-1]))
            held, rows = rows.iloc[whole:], rows.iloc[:whole]
            found = spanning_links(rows["key"].to_numpy(), rows["fingerprint"].to_numpy(), max_bits)
            nodes = rows["node"].to_numpy()[np.array(found, dtype=np.int64).reshape(-1, 2)]
            yield pd.DataFrame({"high": nodes.max(axis=1), "low": nodes.min(axis=1)})

    return (prints.select(F.explode(keys).alias("key"), "node", "fingerprint")
            .repartition("key").sortWithinPartitions("key").mapInPandas(search, "high long, low long"))


def _and_last(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from (b for b in batches if len(b))
    yield None
