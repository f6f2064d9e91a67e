"""Levels of daily revenue: the best cut by brute force, planted shifts and steady stores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from tidemark.operators.levels import level_starts, revenue_level_shifts


def cheapest_cut(days, shortest):
    """Every cut is tried; the first of the cheapest has the fewest levels and the earliest starts."""
    n = len(days)
    price = 3 * np.mean(np.diff(days) ** 2) / 2 * np.log(n) if n > 1 else 0
    found = []
    for k in range(n // shortest or 1):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if k and min(np.diff(edges)) < shortest:
                continue
            spread = sum(((days[a:b] - days[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
            found.append((round(spread + price * k, 6), k, [0, *cuts]))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(30))
def test_cut_is_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 15))
    days = rng.integers(0, 4, n) + np.where(np.arange(n) >= rng.integers(0, n + 1), 8, 0)
    assert level_starts(days.astype(float), shortest=3) == cheapest_cut(days.astype(float), 3)


def test_doubling_moves_no_day():
    days = np.random.default_rng(1).normal(100, 20, 400) + np.repeat([0, 90, 20, 60], 100)
    assert len(level_starts(days)) > 1 and level_starts(days) == level_starts(2 * days)


def test_shifts_of_stores(spark):
    """Made-up postings: a store that doubles, a steady one, one with two postings far apart, and one with a single day."""
    first = dt.date(2024, 1, 1)
    day = lambda i: first + dt.timedelta(days=i)
    rows = [("up", day(i), Decimal(100 if i < 60 else 200) + i % 3) for i in range(100)]
    rows += [("steady", day(i), Decimal(50)) for i in range(100)]
    rows += [("gap", day(0), Decimal(10)), ("gap", day(9), Decimal(10)), ("one", day(5), Decimal(-7)), ("one", day(5), Decimal(3))]
    postings = spark.createDataFrame(rows, "store_id string, posting_date date, amount decimal(38,2)")
    got = sorted(tuple(r) for r in revenue_level_shifts(postings).collect())
    assert [r[:3] for r in got] == [
        ("gap", day(0), day(9)),
        ("one", day(5), day(5)),
        ("steady", day(0), day(99)),
        ("up", day(0), day(59)),
        ("up", day(60), day(99)),
    ]
    assert [round(r[3], 3) for r in got] == [2, -4, 50, 101, 200.975]
    assert [r[4] and round(r[4], 3) for r in got] == [None, None, None, None, 99.975]
    assert revenue_level_shifts(postings.limit(0)).count() == 0
