import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from conftest import duck_for
from rows import DOCUMENTS, SCHEMA

from postpulse.llm import exact_dedup, near_dedup, simhash
from postpulse.operators.components import components


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCUMENTS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups_equal_brute_force(docs, none):
    key = {r: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in DOCUMENTS}
    sizes = Counter(key[r] for r in DOCUMENTS)
    first = {}
    for r in sorted((r for r in DOCUMENTS if r[0] is not None), key=lambda r: -r[0]):
        first[key[r]] = r[0]
    expected = Counter((r[0], first.get(key[r]), sizes[key[r]], r[0] == first.get(key[r])) for r in DOCUMENTS)
    found = exact_dedup.duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == expected
    assert exact_dedup.duplicate_groups(none).count() == 0


def test_exact_groups_equal_sql(spark, sf001):
    found = exact_dedup.document_copies(spark, sf001).orderBy("doc_id").collect()
    duck = duck_for(sf001)
    duck.execute(f"create view documents as select * from '{sf001}/documents.parquet'")
    assert [tuple(r) for r in found] == duck.execute(exact_dedup.DOCUMENT_COPIES_SQL + " order by 1").fetchall()


def test_one_row_of_each_text_stays_with_its_columns(docs):
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in DOCUMENTS})


def plain_fingerprint(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}
    for a, b in combinations(nodes, 2):
        if linked(a, b) and root[a] != root[b]:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {n: new if r == old else r for n, r in root.items()}
    return root


def test_near_groups_equal_brute_force(docs, none):
    found = near_dedup.near_duplicate_groups(docs).collect()
    prints = {r[1]: plain_fingerprint(r[1], 4) for r in DOCUMENTS}
    root = plain_components(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for r in sorted((r for r in DOCUMENTS if r[0] is not None), key=lambda r: -r[0]):
        least[root[prints[r[1]]]] = r[0]
    expected = Counter((r[0], f"{prints[r[1]]:016x}", least.get(root[prints[r[1]]])) for r in DOCUMENTS)
    assert Counter(map(tuple, found)) == expected
    assert near_dedup.near_duplicate_groups(none).count() == 0


def test_one_document_of_each_near_group_stays(docs):
    left = near_dedup.without_near_copies(exact_dedup.without_copies(docs))
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert 1 in ids and not {2, 3} & set(ids) and len(ids) == len(set(ids))


def test_every_close_pair_shares_an_index_entry():
    for max_bits in range(8):
        places = simhash.indexed_places(max_bits)
        for equal in combinations(range(8), 8 - max_bits):
            assert any(set(p) <= set(equal) for p in places)


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63 - 1, 20)
    values = {int(c) for c in centres}
    for c in centres:  # a dense group around each centre
        for _ in range(30):
            flips = sum(1 << int(b) for b in rng.choice(63, 3, replace=False))
            values.add(int(c) ^ flips)
    nodes = sorted(values)
    table = spark.createDataFrame([(v, v) for v in nodes], "node long, fingerprint long")
    keys = simhash.index_keys(table["fingerprint"], 4)
    found = {r.node: r.root for r in components(simhash.near_links(table, keys, 4)).collect()}
    assert {n: found.get(n, n) for n in nodes} == plain_components(nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(101, 100)], "high long, low long")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]
