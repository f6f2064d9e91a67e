"""Periodic runs: Lyndon arrays and runs against their definitions, odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.periodic_runs import lyndon_lengths, repeated_runs, run_report, runs_of_texts


def longest_lyndon(words):
    return max(n for n in range(1, len(words) + 1) if all(words[:n] < words[k:n] for k in range(1, n)))


def all_runs(words):
    """Stretches with period q that no neighbour extends, shorter periods first."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        same = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            length = i + q - start
            inside = any(s <= start and start + length <= s + m and q % p == 0 for s, m, p in found)
            if i > start and length >= max(6, 4 * q) and not inside:
                found.append((start, length, q))
            start = i + 1
    return sorted(found)


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=20))
def test_lyndon_lengths(words):
    ranks = np.unique(words, return_inverse=True)[1] + 1
    got = lyndon_lengths(np.array([0, *ranks, 0]))[1:-1].tolist()
    assert got == [longest_lyndon(words[i:]) for i in range(len(words))]


LOOPS = st.lists(st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=5), st.integers(1, 8)), max_size=5)


@settings(max_examples=300, deadline=None)
@given(st.lists(LOOPS, min_size=1, max_size=4))
def test_runs_of_several_texts(texts):
    texts = [[w for loop, times in loops for w in loop * times] for loops in texts]
    runs, rest = runs_of_texts(pa.array([" \n".join(words) for words in texts]))
    for words, got, text in zip(texts, runs.to_pylist(), rest.to_pylist()):
        expected = all_runs(words)
        assert [tuple(r.values()) for r in got] == expected
        assert text == collapsed(words, expected)


def test_odd_rows(spark):
    long = " ".join(["over", "and"] * 1_000_000)
    rows = [(1, None), (2, ""), (3, " \t"), (None, "a b"), (4, "x x x x x x"), (4, "x x x x x x"), (5, long)]
    docs = spark.createDataFrame([(*r, "y") for r in rows], "doc_id long, text string, runs string")
    found = sorted((r.doc_id or 0, r.text, [tuple(x) for x in r.runs]) for r in repeated_runs(docs).collect())
    one = (4, "x", [(0, 6, 1)])
    assert found == [(0, "a b", []), (1, "", []), (2, "", []), (3, "", []), one, one, (5, "over and", [(0, 2_000_000, 2)])]
    assert repeated_runs(docs.limit(0)).count() == 0


def test_the_longest_run_is_reported(spark):
    text = "a a a a a a - b c b c b c b c - d e d e d e d e"
    row = run_report(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 7, 8, 2, 4000) and row[1][1:6] == (0, None, None, None, None)
