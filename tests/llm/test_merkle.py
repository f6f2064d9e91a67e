"""Merkle manifest: digests and proofs against a plain recursive tree, altered copies, odd rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm.merkle import FIELDS, audit, manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, level int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS])


def tree(digests):
    """The last digest, and for each first one the siblings on its way there."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i : i + 16] for i in range(0, len(digests), 16)]
    root, above = tree([sha(*run) for run in runs])
    paths = [[(sha_of(run[:i]), sha_of(run[i + 1 :]))] + up for run, up in zip(runs, above) for i in range(len(run))]
    return root, paths


def sha_of(digests):
    return "".join(digests)


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id, leaf(r))):
        groups.setdefault(row.source, []).append(row)
    trees = [tree([leaf(r) for r in members]) for members in groups.values()]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted(
        (r.doc_id, leaf(r), subroot, root, tuple(path + top))
        for members, (subroot, paths), top in zip(groups.values(), trees, tops)
        for r, path in zip(members, paths)
    )


def found(docs):
    return sorted((r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.path)) for r in manifest(docs).collect())


@pytest.mark.parametrize("sizes", [[1], [17], [1, 1], [16, 1, 300, 2], [3] * 18, []])
def test_equals_a_plain_tree(spark, sizes):
    names = [None, "", *[f"s{i:02}é" for i in range(20)]]
    rows = [(i, names[s], "en", i, f"text {i}", "", 0) for s, n in enumerate(sizes) for i in range(1000 * s, 1000 * s + n)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    assert found(docs) == (expected(docs.collect()) if rows else [])


def test_nulls_and_repeated_rows(spark):
    rows = [(1, "a", None, None, None, "", 0), (1, "a", None, None, "", "", 0), (1, "a", None, None, "", "", 0), (2, None, "", 0, "é", "", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    assert found(docs) == expected(docs.collect())


def test_altered_rows_do_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", "en", 1, f"text {i}", "", 0) for i in range(60)], DOCS)
    changed = F.when(F.col("doc_id") % 7 == 0, F.lit("changed")).otherwise(F.col("text"))
    rows = audit(docs, {"text": changed}).collect()
    assert len(rows) == 60 and all(r.verified == (r.doc_id % 7 != 0) for r in rows)
