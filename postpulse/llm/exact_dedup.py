"""Removal of exact copies, with very frequent texts handled apart.

A text is known by the SHA-256 digest of its normalised form. A few texts may
make up much of a corpus; shuffling their copies by digest would fill one
task. A Misra-Gries sketch names the digests that can be frequent, one exact
count over just those settles which row stays, and that small table is
broadcast: copies of frequent texts are recognised where they are read. All
other digests are rare by the sketch's guarantee and take an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.sources.tables import read_table

#: Digests that the sketch reports, and counters that it keeps. A digest with
#: more than about 1/1,000 of the rows is always among those reported.
FREQUENT, COUNTERS = 1024, 16384


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of a text with each run of ASCII white space made one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """digest, keep_id, group_size (exact) of at most ``FREQUENT`` frequent digests."""
    named = digests.select(F.explode(F.expr(f"approx_top_k(digest, {FREQUENT}, {COUNTERS})")).alias("top"))
    return (digests.join(F.broadcast(named.select(F.col("top.item").alias("digest"))), "digest", "left_semi")
            .groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id stays. Null ids lose to any
    other; a group with null ids only has a null keep_id and counts as kept.
    Rows that repeat the smallest id are all marked as kept;
    ``without_copies`` leaves one of them. No rows give no rows.
    """
    digests = docs.select(F.col(id_column).alias("doc_id"), text_digest(F.col(text_column)).alias("digest")).checkpoint()
    winners = frequent_winners(digests).checkpoint()
    frequent = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rare = (digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumn("keep_id", F.min("doc_id").over(group))
            .withColumn("group_size", F.count(F.lit(1)).over(group)))
    return frequent.unionByName(rare).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns unchanged, with one row left of each text: that with the smallest id.

    Copies of frequent texts are removed before the shuffle, so only their
    winners are shuffled. Of rows equal in text and smallest id one stays.
    """
    columns = docs.columns
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("doc_id"),
                       text_digest(F.col(text_column)).alias("digest"))
    winners = frequent_winners(rows.select("doc_id", "digest")).select("digest", "keep_id", F.lit(True).alias("frequent"))
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("doc_id").asc_nulls_last()))
    return (rows.join(F.broadcast(winners), "digest", "left")
            .filter(F.col("frequent").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .withColumn("first", first).filter("first = 1")
            .select(*[F.col("row").getField(c).alias(c) for c in columns]))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


#: The result of document_copies, without the digest.
DOCUMENT_COPIES_SQL = r"""
with texts as (
    select doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') as text from documents)
select doc_id, min(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = min(doc_id) over same as kept, sha256(text) as text_sha256
from texts window same as (partition by text)
"""
