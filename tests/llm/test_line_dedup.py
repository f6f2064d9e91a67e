"""Line de-duplication: decisions against plain SQL, bitmaps, frequent lines, odd rows."""

from __future__ import annotations

from tests.compare import diff, duck
from tidemark.llm.line_dedup import DOCUMENT_LINES_SQL, document_lines, kept_lines, without_repeated_lines

DOCS = "doc_id long, text string, line string, key int"
LONG = "A line of twenty or more signs"


def texts(docs):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in without_repeated_lines(docs).collect()}


def test_equals_reference_sql(spark, sf_small):
    assert diff(document_lines(spark, sf_small), duck(sf_small, "documents"), DOCUMENT_LINES_SQL) is None


def test_the_newest_document_keeps_all_its_copies(spark):
    rows = [(1, f"a\n{LONG}\nb"), (2, f" {LONG.upper()}\t"), (3, f"{LONG}\n\n{LONG}"), (4, "a\nb")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    assert texts(docs) == {1: ("a\nb", 3, 1), 2: ("", 1, 1), 3: (f"{LONG}\n\n{LONG}", 3, 0), 4: ("a\nb", 2, 0)}


def test_bitmaps_of_long_documents_leave_out_untouched_words(spark):
    own = [f"line {i} that only this one document has" for i in range(1000)]
    mixed = [*own[:300], LONG, *own[300:600], LONG, LONG, *own[600:]]
    docs = spark.createDataFrame([(1, "\n".join(mixed), "", 0), (2, LONG, "", 0), (3, LONG, "", 0)], DOCS)
    bitmap = {r.id: r.bitmap for r in kept_lines(docs).collect()}
    assert [w.word for w in bitmap[1]] == [300 // 64, 601 // 64] and set(bitmap) == {1, 2}
    assert texts(docs)[1] == ("\n".join(own), 1003, 3)


def test_a_line_in_very_many_documents(spark):
    """Every document has the line, and a few lines that two others share."""
    rows = [(i, f"{LONG}\nshared by three documents: {i // 3}\nonly here, in number {i}", "", 0) for i in range(6000)]
    found = texts(spark.createDataFrame(rows, DOCS).repartition(8))
    assert found[5999][2] == 0
    assert all(found[i][2] == (1 if i % 3 == 2 else 2) for i in range(5999))


def test_odd_rows(spark):
    rows = [(None, LONG), (1, LONG), (1, LONG), (1, f"x\n{LONG}"), (2, LONG), (3, None), (4, ""), (5, "\n")]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], DOCS)
    found = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in without_repeated_lines(docs).collect())
    gone = [(0, "", 1, 1), (1, "", 1, 1), (1, "", 1, 1), (1, "x", 2, 1)]
    assert found == [*gone, (2, LONG, 1, 0), (3, "", 1, 0), (4, "", 1, 0), (5, "\n", 2, 0)]
    assert without_repeated_lines(docs.limit(0)).count() == 0
