"""Fill-in-the-middle training texts: documents cut at token bounds, with the parts put in another order.

A model that learns to write the last part from the two before it can later
fill a gap. Which documents are changed, and where they are cut, follows from
their ids alone, so a repeated run gives the same texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.tables import read_table

#: The marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = regex.compile("<[PSM]>")
#: Whole text as repeated units: a word with the white space before it, or white space that ends the text.
#: The group keeps every repetition, so one match gives the ends of all units.
UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
#: Texts that a task holds at once, besides those of the batch that Spark sends.
TEXTS = 256


class Infill(NamedTuple):
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def infilled_text(key: str, text: str, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> Infill:
    """One text cut in three and reordered.

    ``rate`` percent of the texts are changed, ``suffix_first`` percent of these
    put the suffix before the prefix (form spm, else psm). Empty texts and texts that hold
    a mark stay plain.
    """
    ends = UNITS.fullmatch(text).ends(1)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    one, other, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chance % 100 >= rate or MARK.search(text):
        return Infill(len(ends), "plain", None, None, text)
    first, second = (ends[n - 1] if n else 0 for n in sorted((one % (len(ends) + 1), other % (len(ends) + 1))))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    spm = order % 100 < suffix_first
    output = suffix + prefix + middle if spm else prefix + suffix + middle
    return Infill(len(ends), "spm" if spm else "psm", first, second - first, output)


def infilled(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars, output: one row per row of ``docs``.

    A null text counts as empty, a null id as the word None; rows with the same id
    and text give the same output. Other columns are not read.
    """
    schema = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(start, TEXTS)
                rows = [infilled_text(str(key), text or "", rate, suffix_first, seed)
                        for key, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *schema.names])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The document's text, put together again. Reordered texts hold each mark just once."""
    parts = F.split(output, MARK.pattern, -1)
    return (F.when(form == "plain", output)
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, given by digests of the output and of the text restored from it."""
    return infilled(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
