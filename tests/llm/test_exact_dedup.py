"""Exact de-duplication: decisions, the persistent index, odd rows."""

from __future__ import annotations

import hashlib

from tests.compare import diff, duck
from tidemark.llm.exact_dedup import EXACT_DUPLICATES_SQL, DigestIndex, exact_duplicates, unique_documents
from tidemark.session import run_folder

DOCS = "doc_id long, text string, row string, text_sha256 string"


def index(spark):
    return DigestIndex(spark, run_folder(spark, "digests"), buckets=4)


def test_equals_reference_sql(spark, sf_small):
    con = duck(sf_small, "documents")
    assert diff(exact_duplicates(spark, sf_small), con, EXACT_DUPLICATES_SQL) is None


def test_letters_differ_in_ascii_case_only(spark):
    docs = spark.createDataFrame(
        [(1, "Éa B", "x", "y"), (2, "Éa b", "x", "y"), (3, "éa b", None, None), (4, None, None, None), (5, "", None, None)], DOCS
    )
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in index(spark).add(docs).collect()}
    same = hashlib.sha256("Éa b".encode()).hexdigest()
    assert got[1] == (2, 2, False, same) and got[2] == (2, 2, True, same)
    assert got[3][:3] == (3, 1, True)
    assert got[4][:3] == (5, 2, False) and got[5][:3] == (5, 2, True)


def test_later_batches_meet_the_index_and_repeats_change_nothing(spark):
    first = spark.createDataFrame([(1, "a", "", ""), (2, "b", "", "")], DOCS)
    second = spark.createDataFrame([(3, "A", "", ""), (4, "c", "", "")], DOCS)
    seen = index(spark)
    assert unique_documents(first, seen).count() == 2
    for _ in range(2):
        assert [r.doc_id for r in unique_documents(second, seen).collect()] == [4]
    assert spark.table(seen.table).count() == 3


def test_a_session_with_other_settings_finds_the_index(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    folder = run_folder(spark, "digests")
    assert DigestIndex(spark, folder, buckets=8).add(docs).where("kept").count() == 500
    # The catalog of a new session knows nothing of the table.
    spark.sql(f"DROP TABLE {DigestIndex(spark, folder).table}")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        seen = DigestIndex(spark, folder)
        again = seen.add(docs.withColumn("doc_id", docs.doc_id + 1000))
        assert again.count() == 500 and again.where("kept OR keep_id >= 1000").count() == 0
        assert spark.table(seen.table).count() == 500
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "p", "q"), (1, "a", "p", "q"), (None, "z", "p", "q")], DOCS)
    kept = unique_documents(docs, index(spark))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "z"), (1, "a")]
    assert unique_documents(docs.limit(0), index(spark)).count() == 0
