"""Top-k search against brute force."""

from __future__ import annotations

import math
import random

import numpy as np

from tidemark.llm import top_k as search
from tidemark.llm.top_k import SlicedBlock, nearest_vectors, top_k


def by_hand(rows, queries, k=10):
    """Every score of every query, sorted."""
    found = set()
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in rows if i != q and len(x) == len(y))
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


def test_blocks_of_ties_and_extremes():
    rng = np.random.default_rng(2)
    for high in (1, 3, 700, 2**20):
        values = rng.integers(-high, high + 1, (300, 5))
        values[100:220] = values[7]
        block = SlicedBlock(np.arange(300), values)
        for own in (7, 150, 299):
            ids, scores = block.top(values[own], own, 10)
            want = sorted((-int(values[i] @ values[own]), i) for i in range(300) if i != own)[:10]
            assert list(zip(-scores, ids)) == want


def test_whole_table(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()
    whole = [(r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in rows if r.embedding is not None]
    want = by_hand(whole, [w for w in whole if w[0] % 100 == 0])
    got = [tuple(r) for r in nearest_vectors(spark, sf_small).collect()]
    assert len(got) == len(want) and set(got) == want


def test_odd_rows_and_query_groups(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 7)
    rng = random.Random(4)
    schema = "vec_id long, embedding array<float>, value string, rank int"
    rows = [(i, [rng.choice((-0.5, 0.25, 1.0)) for _ in range(3 + i % 2)], "", 1) for i in range(40)]
    odd = [(50, None, "", 1), (51, [1.0, None, 1.0], "", 1), (52, [float("nan")] * 3, "", 1), (53, [float("inf")] * 3, "", 1), (None, [1.0] * 3, "", 1)]
    vectors = spark.createDataFrame(rows + odd, schema)
    whole = [(i, [int(1024 * x) for x in v]) for i, v, _, _ in rows]
    got = [tuple(r) for r in top_k(vectors, vectors, 4).collect()]
    assert len(got) == 160 and set(got) == by_hand(whole, whole, 4)
    assert top_k(vectors.limit(0), vectors).count() == 0
