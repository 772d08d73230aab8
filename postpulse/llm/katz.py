"""Katz back-off language model over words: counts, discounts and scores as joins of n-gram tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.quality import SPACE
from postpulse.llm.url_filter import CAPITALS, SMALL
from postpulse.llm.word_blocks import (ANSWERS, BLOCK, QUESTIONS, Block, answered, as_batch, corpus_counts, each_block, summed,
                                        with_answers, word_blocks)
from postpulse.sources.tables import read_table

#: Counts above this are trusted as they are; those up to it are discounted.
TRUSTED_OVER = 5
#: Words are 64-bit hashes. No word is empty or holds white space, so these stand for the ends of a text.
START, END = "", "\n"


def discounts(of_counts: dict[int, int]) -> dict[int, float]:
    """Good-Turing discount ratio of each count up to ``TRUSTED_OVER``, in Katz's form.

    ``of_counts``: how many n-grams occur r times. Where these are too few or too
    uneven for a ratio between 0 and 1, an absolute discount of one half is used.
    """
    n = {r: of_counts.get(r, 0) for r in range(1, TRUSTED_OVER + 2)}
    rest = (TRUSTED_OVER + 1) * n[TRUSTED_OVER + 1] / n[1] if n[1] else 1.0
    found = {}
    for r in range(1, TRUSTED_OVER + 1):
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        found[r] = ratio if 0 < ratio < 1 else 1 - 0.5 / r
    return found


def discounted(count: Column, ratios: dict[int, float]) -> Column:
    factor = F.lit(1.0)
    for r, ratio in ratios.items():
        factor = F.when(count == r, ratio).otherwise(factor)
    return factor * count


def _ratios(counts: DataFrame) -> dict[int, float]:
    few = counts.filter(F.col("n") <= TRUSTED_OVER + 1).groupBy("n").count()
    return discounts({r["n"]: r["count"] for r in few.collect()})


def word_pairs(texts: DataFrame) -> DataFrame:
    """Add before and word (hashes), one row for each token of the column text; the end of a text is a token."""
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), CAPITALS, SMALL), SPACE), "")
    hashes = F.transform(F.concat(F.array(F.lit(START)), words, F.array(F.lit(END))), lambda w: F.xxhash64(w))
    return (texts.withColumn("_hashes", hashes)
            .select(*[c for c in texts.columns if c != "text"], F.inline(F.arrays_zip(
                F.slice("_hashes", 1, F.size("_hashes") - 1).alias("before"),
                F.slice("_hashes", 2, F.size("_hashes") - 1).alias("word")))))


def trained(tokens: DataFrame, folder: str) -> dict[str, float]:
    """Store the model for ``tokens`` (before, word) below ``folder``; returns N and V.

    Tables: words (word, n, log_p) and pairs (before, word, n, log_p), log_p being the
    log10 probability of a seen n-gram; contexts (before, log_backoff), the weight
    with which the word's own probability counts after a context where it was not seen.
    Probabilities of all words after a context, the unknown one included, add
    up to 1. A context whose followers are all trusted gives up one part in n + 1.
    """
    spark = tokens.sparkSession
    tokens.groupBy("before", "word").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/pair_counts")
    pairs = spark.read.parquet(f"{folder}/pair_counts")
    pairs.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/word_counts")
    words = spark.read.parquet(f"{folder}/word_counts")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()

    p = discounted(F.col("n"), _ratios(words)) / (size["n"] + 1)
    words.select("word", "n", F.log10(p).alias("log_p")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    unknown = 1 - (words.agg(F.sum(F.pow(F.lit(10.0), "log_p"))).first()[0] or 0.0)

    mass = discounted(F.col("n"), _ratios(pairs))
    contexts = (pairs.join(words.select("word", F.pow(F.lit(10.0), "log_p").alias("p")), "word").groupBy("before")
                .agg(F.sum("n").alias("total"), F.sum(mass).alias("mass"), F.sum("p").alias("lower")))
    whole = F.when(F.col("mass") < F.col("total"), F.col("total")).otherwise(F.col("total") + 1)
    # What is left of the lower model is never less than its share for unknown words.
    left = F.greatest(1 - F.col("lower"), F.lit(unknown))
    contexts.select("before", whole.alias("whole"), F.log10((1 - F.col("mass") / whole) / left).alias("log_backoff")
                    ).write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    (pairs.join(contexts, "before").select("before", "word", F.log10(mass / F.col("whole")).alias("log_p"))
     .write.parquet(f"{folder}/pairs"))
    return {"n": size["n"], "v": size["v"], "unknown": unknown}


def scored(tokens: DataFrame, folder: str, model: dict[str, float]) -> DataFrame:
    """``tokens`` with n (the word's count, or null) and log_p under the model: the pair's own
    probability if it was seen, else the back-off weight of its context times the word's."""
    read = tokens.sparkSession.read
    words = read.parquet(f"{folder}/words").select("word", "n", F.col("log_p").alias("log_word"))
    contexts = read.parquet(f"{folder}/contexts").select("before", "log_backoff")
    log_word = F.coalesce("log_word", F.log10(F.lit(model["unknown"])))
    return (tokens.join(read.parquet(f"{folder}/pairs"), ["before", "word"], "left").join(words, "word", "left")
            .join(contexts, "before", "left")
            .withColumn("log_p", F.coalesce("log_p", F.coalesce("log_backoff", F.lit(0.0)) + log_word)))


def _factors(ratios: dict[int, float]) -> np.ndarray:
    """What is kept of each occurrence of an n-gram that occurs 0, 1, 2, ... times; the last number holds for all above."""
    return np.array([1.0, *(ratios[r] for r in range(1, TRUSTED_OVER + 1)), 1.0])


def text_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_size: int = BLOCK) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not held out.

    One row per document: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score (smoothed word frequencies) and score (the model). A text is held
    out when the CRC-32 of its id is divisible by 10; a null id counts as empty
    text there. Null texts have one token, the end.

    The model is that of ``trained``, but no table has a row for each token: blocks of texts
    ask for the counts of their words and pairs, then for the back-off weights of their contexts.
    """
    name = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    blocks = word_blocks(docs.select(F.col(id_column).alias("doc_id"), (F.crc32(name) % 10 == 0).alias("held_out"),
                                     F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")), block_size)
    parts = max(8, blocks.count())
    counts = corpus_counts(blocks, parts)
    tallies = {r["size"]: r["tally"] for r in counts.where("tally is not null").groupBy("size").agg(
        F.array(*[F.sum(F.col("tally")[i]) for i in range(TRUSTED_OVER + 3)]).alias("tally")).collect()}
    ratios = {size: discounts(dict(enumerate(tallies.get(size, [0] * 8)[:-2], 1))) for size in (1, 2)}
    of_words, of_pairs = _factors(ratios[1]), _factors(ratios[2])
    *few, v, n = tallies.get(1, [0] * 8)
    unknown = (1 + sum(r * few[r - 1] * (1 - ratio) for r, ratio in ratios[1].items())) / (n + 1)
    last = TRUSTED_OVER + 1

    def seen(block: Block, batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts of the block's words, their probabilities, and counts of its pairs."""
        (words,), (pairs,) = (block.answers(size, batch["counts"][row].values, np.int64) for size in (1, 2))
        return words, np.where(words > 0, words * of_words[np.minimum(words, last)] / (n + 1), unknown), pairs

    def followers(block: Block, batch: pa.RecordBatch, row: int) -> Iterator[tuple]:
        """For each context, the block's share of what its pairs lose and of the probability of their
        words, and whether the block has an unseen pair. A pair is shared among blocks by its occurrences."""
        words, p, pairs = seen(block, batch, row)
        lost = block.pair_counts * (1 - of_pairs[np.minimum(pairs, last)])
        lower = p[block.word] * block.pair_counts / np.maximum(pairs, 1)
        shares = [np.bincount(block.before, x, len(words)) for x in (lost, lower, pairs == 0)]
        return block.questions(1, parts, *shares)

    def left_over(group: pa.Table) -> pa.Table:
        """What a context's pairs lose, and the probability of their words. A block without unseen pairs only learns whether they lose anything."""
        ends, of, asked, sums = summed(group, np.float64, 3)
        lost, lower = sums[:, of]
        unseen = asked[2] > 0
        answers = np.stack([np.where(unseen, lost, lost > 0), np.where(unseen, lower, 0)])
        return pa.Table.from_batches([as_batch(answered(group, ends, answers), ANSWERS)])

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = Block(batch, row)
                words, p, pairs = seen(block, batch, row)
                lost, lower = block.answers(1, batch["contexts"][row].values, np.float64, 2)
                # A context whose pairs lose nothing gives up one part more than it has.
                whole = words + (lost == 0)
                backoff = np.where(lost == 0, 1, lost) / whole / np.maximum(1 - lower, unknown)
                log_p = np.log10(np.where(pairs > 0, pairs * of_pairs[np.minimum(pairs, last)] / whole[block.before],
                                          backoff[block.before] * p[block.word]))
                base = np.log10((words + 0.1) / (n + 0.1 * (v + 1)))
                starts = block.ends - block.lengths + 1
                sums = [np.add.reduceat(x, starts) for x in ((words > 0).astype(np.int64)[block.text], base[block.text], log_p[block.pair_of])]
                columns = [block.doc_ids, block.held_out, block.lengths, sums[0], np.full(len(starts), n, np.int64), *sums[1:]]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    kind = docs.schema[id_column].dataType.simpleString()
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    known = with_answers(blocks, counts, "counts")
    contexts = known.mapInArrow(each_block(followers, QUESTIONS), QUESTIONS).groupBy("size", "part").applyInArrow(left_over, ANSWERS)
    return with_answers(known, contexts, "contexts").mapInArrow(
        scores, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return text_scores(read_table(spark, data_dir, "documents"))
