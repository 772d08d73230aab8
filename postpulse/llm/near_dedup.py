"""Near-duplicate documents by SimHash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import simhash
from postpulse.operators.components import components
from postpulse.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS = 4, 4


def _classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """fingerprint, first: the least ``doc`` of all documents that the fingerprint reaches."""
    least = prints.groupBy("fingerprint").agg(F.min("doc").alias("least")).checkpoint()
    nodes = least.select(F.col("fingerprint").alias("node"), "fingerprint")
    roots = components(simhash.near_links(nodes, simhash.index_keys(F.col("fingerprint"), max_bits), max_bits))
    rooted = (least.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("least").alias("first"))
    return rooted.join(firsts, "root").select("fingerprint", "first")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; component_id is the smallest id reachable over links. Texts without
    words have fingerprint zero and are linked like any other. Null ids
    never name a component, unless it has no other.
    """
    prints = docs.select(F.col(id_column).alias("doc"),
                         simhash.fingerprint(F.col(text_column), shingle_words).alias("fingerprint")).checkpoint()
    return prints.join(_classes(prints, max_bits), "fingerprint").select(
        F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first").alias("component_id"))


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, columns unchanged, with one left of each component: that with the smallest id.

    A document is told by its id and a hash of its text, so rows that share an
    id but not the text are judged apart. Rows equal in both stay or go
    together; remove exact copies first.
    """
    doc = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
                   F.xxhash64(text_column).alias("text_hash"))
    prints = docs.select(doc.alias("doc"), simhash.fingerprint(F.col(text_column), shingle_words).alias("fingerprint")).checkpoint()
    copies = (prints.join(_classes(prints, max_bits), "fingerprint").filter("doc <> first")
              .select(F.col("doc.id").alias("copy_id"), F.col("doc.text_hash").alias("copy_hash")).distinct())
    same = docs[id_column].eqNullSafe(copies["copy_id"]) & (F.xxhash64(docs[text_column]) == copies["copy_hash"])
    return docs.join(copies, same, "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of near copies for every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
