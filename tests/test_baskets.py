"""Frequent itemsets equal a brute-force count over the same baskets."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import combinations

from tidemark.plans import jobs


def test_itemsets_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    baskets = [tuple(r["items"]) for r in jobs._completed_baskets(spark, root).collect()]
    n = len(baskets)
    need = math.ceil(0.01 * n)
    expected: dict[tuple, int] = {}
    size = 1
    frontier = Counter(i for b in baskets for i in b)
    while frontier:
        level = {s if isinstance(s, tuple) else (s,): c for s, c in frontier.items() if c >= need}
        expected.update(level)
        size += 1
        keep = {i for s in level for i in s}
        frontier = Counter(c for b in baskets for c in combinations(sorted(set(b) & keep), size))
        frontier = Counter({s: c for s, c in frontier.items() if all(sub in level for sub in combinations(s, size - 1))})
    got = {tuple(r["items"]): r["orders"] for r in jobs.frequent_itemsets(spark, root).collect()}
    assert got == expected
    for items, orders in got.items():
        for k in range(1, len(items)):
            for sub in combinations(items, k):
                assert got[sub] >= orders
