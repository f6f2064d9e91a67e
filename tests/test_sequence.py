"""Neighbours and later minima along a sequence equal a brute-force walk, wherever it is cut."""

from __future__ import annotations

import os

import pytest

from tests.compare import diff, duck
from tidemark.operators import changelog, quality
from tidemark.plans import jobs, sequence
from tidemark.plans.sequence import min_after, next_and_previous

# Key "hot" holds most steps, with gaps and a NULL value; "one" has a single step.
STEPS = (
    [("hot", s, None if s == 7 else 100 - (s * 37) % 29) for s in (1, 2, 3, 5, 6, 7, 8, 11, 12, 13, 20, 21, 22, 40)]
    + [("cold", 1, 5), ("cold", 2, 3), ("cold", 4, 9)]
    + [("one", 9, 1)]
)


def brute(rows):
    out = {}
    for k, s, v in rows:
        mine = sorted((s2, v2) for k2, s2, v2 in rows if k2 == k)
        i = [s2 for s2, _ in mine].index(s)
        after = [v2 for _, v2 in mine[i + 1 :] if v2 is not None]
        out[(k, s)] = (
            mine[i + 1][1] if i + 1 < len(mine) else None,
            mine[i - 1][1] if i > 0 else None,
            min(after) if after else None,
        )
    return out


@pytest.mark.parametrize("width", [1, 2, 3, 5, 1_000_000])
def test_helpers_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(sequence, "WIDTH", width)
    steps = spark.createDataFrame(STEPS, "k string, s long, v int")
    near = {(r["k"], r["s"]): (r["next_v"], r["prev_v"]) for r in next_and_previous(steps, "k", "s", "v").collect()}
    later = {(r["k"], r["s"]): r["m"] for r in min_after(steps, "k", "s", "v", "m").collect()}
    expected = brute(STEPS)
    assert near == {key: (n, p) for key, (n, p, _) in expected.items()}
    assert later == {key: m for key, (_, _, m) in expected.items()}


CUT = {
    "order_status_history": (jobs.order_status_history, changelog.ORDER_STATUS_HISTORY_SQL),
    "status_transition_counts": (jobs.status_transition_counts, changelog.STATUS_TRANSITION_COUNTS_SQL),
    "out_of_order_arrivals": (jobs.out_of_order_arrivals, quality.OUT_OF_ORDER_ARRIVALS_SQL),
}


@pytest.mark.parametrize("width", [1, 2])
@pytest.mark.parametrize("name", sorted(CUT))
def test_cut_sequences_match_reference_sql(spark, data_dir, monkeypatch, name, width):
    """With tiny ranges every order is cut at each step or two, and results stay the same."""
    root = os.path.join(data_dir, "odd")
    job, sql = CUT[name]
    monkeypatch.setattr(sequence, "WIDTH", width)
    problem = diff(job(spark, root), duck(root), sql)
    assert problem is None, f"{name} with ranges of {width}: {problem}"
