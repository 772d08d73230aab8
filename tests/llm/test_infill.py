import hashlib
import os
import re

import pytest
from rows import DOCUMENTS, SCHEMA

from postpulse.llm import infill
from postpulse.sources.tables import read_table

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    """The same cut, unit by unit."""
    text = text or ""
    units = UNIT.findall(text)
    h = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * i:8 * i + 8], 16) for i in range(4))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def checked(docs):
    rows = infill.infilled(docs)
    found = rows.select("*", infill.restored(rows.output, rows.form).alias("again")).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((repr((r.doc_id, *plainly(r.doc_id, t), t or "")) for (_, t), r in zip(texts, found, strict=True))) \
        == sorted(repr(tuple(r)) for r in found)
    return found


def test_odd_texts_equal_a_cut_unit_by_unit(spark):
    marked = [(100 + i, t, None, None) for i, t in enumerate(
        ["a <P> b", "x<S>", "<<M>", "  lead", "trail \n ", "one", "<P <S M>", ">a<", "\x1c\x85  b"] * 12)]
    found = checked(spark.createDataFrame([*DOCUMENTS, *marked], SCHEMA))
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert infill.infilled(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_documents_come_back(spark, scale):
    checked(read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "documents"))
