"""The corpus pipeline over small tables with odd rows, and over an empty one."""

from collections import defaultdict

import corpus_pipeline
from rows import DOCUMENTS, PROSE, SCHEMA

from postpulse.session import new_work_dir


def run(spark, rows):
    folder = new_work_dir(spark, "pipeline-input")
    # Stored documents have an integer id, and their own text is checked after all stages.
    spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id", "text", "'en' as lang", "digest as source", "length(text) as n_chars").write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder).collect()


def test_odd_rows_leave_one_copy_of_clean_texts(spark):
    pieces = defaultdict(list)
    for r in run(spark, DOCUMENTS):
        assert len(r.ids) == r.length <= 1024
        pieces[r.doc_id].append((r.start, r.length, r.sequence_id, r.offset))
    # Document 2 repeats 1, document 3 differs in spacing, and 9 loses its notice and equals 1.
    assert 1 in pieces and not {2, 3, 5, 6, 7, 8, 9, 10, 13, None} & set(pieces)
    for own in pieces.values():
        assert [start for start, *_ in sorted(own)] == [sum(n for _, n, *_ in sorted(own)[:i]) for i in range(len(own))]
    places = sorted((s, o, n) for own in pieces.values() for _, n, s, o in own)
    assert all(o == (before[1] + before[2] if before[0] == s else 0) for before, (s, o, _) in zip([(None, 0, 0), *places], places, strict=False))


def test_no_documents(spark):
    assert run(spark, []) == []
    assert {r.doc_id for r in run(spark, [(1, PROSE, "a", 1)])} == {1}
