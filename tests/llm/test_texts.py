import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from conftest import duck_for
from pyspark.sql import functions as F
from rows import DOCUMENTS, PROSE, SCHEMA
from tokenizers import Tokenizer

from postpulse.llm import chat, katz, packing, pieces, quality, sharding, url_filter
from postpulse.sources.tables import read_table

VOCABULARIES = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCUMENTS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return [w.decode() for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())]


def test_quality_counts_equal_brute_force(docs, none):
    def counts(text):
        own, text = words(text), text or ""
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {j for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if words(line)]
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        return (len(own), sum(map(len, own)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated), failed)

    found = quality.judged(docs).select("text", "quality.*").collect()
    assert [tuple(r)[1:7] for r in found] == [counts(r.text) for r in found]
    assert quality.judged(none).count() == 0


def test_clean_documents_pass_and_lose_only_notices(docs):
    left = quality.cleaned(docs)
    assert left.columns == docs.columns
    found = {r.doc_id: r.text for r in left.collect()}
    assert found[1] == PROSE and found[9] == PROSE and not {5, 6, 7, 8, 10, 13, None} & set(found)


def test_packing_is_gapless_and_keeps_all_ids(docs, none):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    found = packing.packed_documents(docs, path, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    lengths = Counter(len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in DOCUMENTS)
    assert found["length"].sum() == sum(k * n for k, n in lengths.items()) and found["length"].max() <= 64
    placed = found.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id")["length"].cumsum()
    assert (ends - placed["length"] == placed["offset"]).all() and ends.max() <= 64
    assert packing.packed_documents(none, path).count() == 0


def test_packed_pieces_hold_the_ids_of_their_documents(docs):
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.packed_documents(docs.dropDuplicates(["doc_id"]), path, capacity=64)
    found = packed.withColumn("crc", packing.ids_crc32(F.col("ids"))).orderBy("doc_id", "piece").collect()
    assert all(len(r.ids) == r.length and r.crc == zlib.crc32(np.array(r.ids, "<i4").tobytes()) for r in found)
    ids = {r[0]: [] for r in DOCUMENTS}
    for r in found:
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += r.ids
    assert ids == {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, packing.END_ID] for r in DOCUMENTS}


def test_word_ids_equal_the_tokenizer():
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    texts = [r[1] or "" for r in DOCUMENTS] + [" a", "a ", "  ", "it's  'll\n x\t y \x1c z\xa0 q \x85 r"]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoder = packing.ByteEncoder(path)
    assert [np.frombuffer(encoder.encode(t), "<u4").tolist() for t in texts] == [e.ids for e in expected]


@pytest.mark.parametrize("seed", range(3))
def test_plans_place_every_piece_once_near_the_bound(seed):
    rng = np.random.default_rng(seed)
    counts = Counter((rng.integers(1, 1025, 4000) if seed else np.full(4000, 400)).tolist())
    for share in packing.LARGE_OVER:
        plan = packing.plan_sequences(counts, 1024, share)
        for length, n in counts.items():
            assert sorted(i for r in plan if r.length == length for i in range(r.first, r.first + r.count)) == list(range(n))
    used = min(max(r.sequence + r.count for r in packing.plan_sequences(counts, 1024, s)) for s in packing.LARGE_OVER)
    assert used <= (2000 if not seed else 1.01 * sum(k * n for k, n in counts.items()) / 1024 + 1)


def test_smallest_capacity_equals_trying_all_cuts():
    sizes = np.array([5, 1, 9, 2, 2, 7, 3])
    ends = sharding.smallest_capacity(sizes, 3)
    runs = [sizes[a:b].sum() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
    best = min(max(sizes[:i].sum(), sizes[i:j].sum(), sizes[j:].sum()) for i in range(8) for j in range(i, 8))
    assert max(runs) == best and ends[-1] == len(sizes) and len(ends) <= 3


def test_shards_hold_equal_texts_together(docs, none):
    found = sharding.sharded(docs, shards=4).select("shard", "slot", F.coalesce("document.text", F.lit("")).alias("text")).toPandas()
    assert len(found) == len(DOCUMENTS) and found["text"].map(str.encode).map(len).sum() == sum(len((r[1] or "").encode()) for r in DOCUMENTS)
    assert found.groupby("text")["shard"].nunique().max() == 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.sharded(none).count() == 0


@pytest.mark.parametrize("cells", [2, 7, 1 << 16])
def test_largest_shard_is_as_small_as_whole_groups_allow(spark, cells):
    draw = np.random.default_rng(cells)
    sizes = draw.integers(1, 100, 60)
    sizes[draw.integers(60)] = 900  # a large group of copies
    hashes = np.sort(np.concatenate([draw.integers(0, 1 << 63, 40), draw.integers(5000, 6000, 20)]))
    groups = spark.createDataFrame(list(zip(hashes.tolist(), sizes.tolist(), strict=True)), "hash long, size long")
    firsts = sharding.first_hashes(groups, 4, cells)
    largest = max(sum(part) for part in np.split(sizes, np.searchsorted(hashes, firsts)))
    ways = (np.split(sizes, cuts) for cuts in combinations(range(1, 60), 3))
    assert largest == min(max(part.sum() for part in way) for way in ways) and len(firsts) <= 3


def test_shards_hold_whole_documents(docs):
    found = sharding.sharded(docs, shards=4).select("document.*")
    assert found.columns == docs.columns and Counter(map(tuple, found.collect())) == Counter(DOCUMENTS)


def test_pieces_equal_the_library(docs, none):
    path = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = pieces.encoded(docs).collect()
    for row, source in zip(found, DOCUMENTS, strict=True):
        assert row.ids == library.encode(source[1] or "") + [2] and row.decoded == library.decode(row.ids)
    encoder = pieces.PieceEncoder(path)
    texts = [" ", "", " a ", "  a", "\n \n", "a \nb", "\n\nx", "<s> <0x41>", "▁", "1234 56", *(r[1] or "" for r in DOCUMENTS)]
    assert [np.frombuffer(x, np.int32).tolist() for x in encoder.encode_batch(texts)] == library.encode(texts)
    assert not encoder.corrected
    assert pieces.encoded(none).count() == 0


def test_conversations_come_back_from_their_windows(spark):
    # Made-up turns, some of them written like the template's own marks.
    marks = "\\### Assistant: </turn>\n ok ## #\\"
    rows = [(1, 0, "system", "Be brief."), *((1, i, ("assistant", "user")[i % 2], f"{marks} {i} " + "word " * 30) for i in range(1, 40)),
            (2, 0, None, None), (2, 0, "assistant", ""), (2, None, "a: b", marks), (None, 1, "assistant", "x"), (3, 0, "assistant", "y " * 500)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.chat_windows(table, budget=200)
    found = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conversation in (1, 2, 3, None):
        own = sorted(((t if t is not None else -1), r or "", x or "") for c, t, r, x in rows if c == conversation)
        loss = "".join(x for _, r, x in own if r == "assistant")
        turns = "".join(f"{r}\n{x}\n" for _, r, x in own)
        got = found[conversation]
        assert (got.n_turns, got.loss_chars) == (len(own), len(loss))
        assert got.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert got.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    first = windows.filter("conv_id = 1").orderBy("window").collect()
    assert len(first) > 5 and all(w.text.startswith("### system: Be brief.") for w in first)
    assert chat.read_back(chat.chat_windows(table.limit(0))).count() == 0


def test_url_rules_equal_sql_and_odd_urls_are_judged(spark, sf001):
    duck = duck_for(sf001)
    duck.execute(f"create view pages as select * from '{sf001}/pages.parquet'")
    found = url_filter.page_verdicts(spark, sf001).orderBy("page_id").collect()
    assert [tuple(r)[:4] for r in found] == duck.execute(url_filter.PAGE_RULES_SQL + " order by 1").fetchall()
    odd = [(1, None, "x"), (2, "no scheme", "x"), (3, "HTTP://WWW.Example.COM/en/1?a=://b", "x"), (4, "http://example.com?x=/en/", "x"),
           (5, "http://a.net/es/#é", "x"), (5, "http://a.net/es/#é", "x")]
    rows = url_filter.judged(spark.createDataFrame(odd, "page_id long, url string, host string")).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [
        ("", "", None, rows[0].verdict), ("", "", None, rows[1].verdict),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("example.com", "", None, rows[3].verdict),
        ("a.net", "/es/", "net/es/", "block"), ("a.net", "/es/", "net/es/", "block")]
    assert url_filter.judged(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_trees_learn_from_the_labelled_urls(spark):
    # Made-up addresses: one kind is long and full of digits.
    good = [(i, f"https://news{i % 9}.site.org/story/{'abcdefgh'[i % 8]}") for i in range(300)]
    bad = [(i + 300, f"https://x{i * 7919}-win.site.org/{i * 104729}/{i * 1299709}?id={i}&ref={i}") for i in range(300)]
    rules = [("allow", f"news{i}.site.org/") for i in range(7)] + [("block", f"x{i * 7919}-win.site.org/") for i in range(0, 300, 3)]
    found = url_filter.judged(spark.createDataFrame(good + bad, "page_id long, url string"), rules).filter("rule is null").collect()
    right = sum((r.verdict == "block") == (r.page_id >= 300) for r in found)
    assert right >= 0.9 * len(found) > 100


def test_word_probabilities_add_up_after_every_context(spark, tmp_path):
    texts = ["a b a b c", "a b b", "c a b d", "b a", "a c", "e " * 9]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    model = katz.trained(katz.word_pairs(table), str(tmp_path))
    seen = spark.read.parquet(f"{tmp_path}/words").select("word").union(spark.createDataFrame([(1,)], "word long"))
    contexts = spark.read.parquet(f"{tmp_path}/contexts").select("before").union(spark.createDataFrame([(2,)], "before long"))
    sums = katz.scored(contexts.crossJoin(seen), str(tmp_path), model).groupBy("before").agg(F.sum(F.expr("pow(10, log_p)")).alias("p"))
    assert all(abs(r.p - 1) < 1e-9 for r in sums.collect())


def test_model_beats_word_frequencies_on_held_out_texts(spark, sf001, docs, none):
    held = katz.text_scores(read_table(spark, sf001, "documents")).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
    found = katz.text_scores(docs).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter((r[0], len(words(r[1])) + 1) for r in DOCUMENTS)
    assert katz.text_scores(none).count() == 0


def test_scores_of_many_blocks_equal_the_stored_model(spark, docs, tmp_path):
    """Texts are scored in blocks of few words, so that most words and pairs are counted over several blocks."""
    table = docs.select(F.monotonically_increasing_id().alias("doc_id"), "text")
    found = {r.doc_id: r for r in katz.text_scores(table, block_size=100).collect()}
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = katz.trained(katz.word_pairs(table.filter(~held_out).select("text")), str(tmp_path))
    expected = (katz.scored(katz.word_pairs(table), str(tmp_path), model).groupBy("doc_id")
                .agg(F.count("*").alias("n_tokens"), F.count("n").alias("n_known"), F.sum("log_p").alias("score")).collect())
    assert len(found) == len(expected) == len(DOCUMENTS)
    for r in expected:
        own = found[r.doc_id]
        assert (own.n_tokens, own.n_known, own.train_tokens) == (r.n_tokens, r.n_known, model["n"])
        assert own.score == pytest.approx(r.score, rel=1e-9)
