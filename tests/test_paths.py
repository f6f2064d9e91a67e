"""Frequent order paths against a search of all lists of steps."""

from __future__ import annotations

import itertools
import random

from tests import rows as R
from tidemark.operators.paths import frequent_paths, order_steps


def test_steps_of_a_dirty_log(spark):
    steps = {r.order_id: r.steps for r in order_steps(R.events(spark, R.LOG)).collect()}
    assert steps["O1"] == ["pending", "pending", "completed"]
    assert steps["O3"] == ["pending", "completed@moved"]
    # An update and a delete with the same number: the delete counts.
    assert steps["O6"] == ["pending", "deleted"] and steps["O4"] == ["pending", "deleted", "completed"]


def test_equals_brute_force(spark):
    draw = random.Random(5)
    orders = [[draw.choice("abc") for _ in range(draw.randint(1, 12))] for _ in range(60)]
    counts = {}
    for steps in orders:
        for path in {p for n in range(1, len(steps) + 1) for p in itertools.combinations(steps, n)}:
            counts[path] = counts.get(path, 0) + 1
    rows = frequent_paths(spark.createDataFrame([(str(i), s) for i, s in enumerate(orders)], "order_id string, steps array<string>"), 0.05)
    assert {tuple(r.path): (r.length, r.orders, r.support) for r in rows.collect()} == {
        p: (len(p), n, n / 60) for p, n in counts.items() if n >= 3
    }
    assert frequent_paths(spark.createDataFrame([], "order_id string, steps array<string>")).count() == 0
