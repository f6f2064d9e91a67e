"""Mixing sources: capped targets, seeded samples, odd rows."""

from __future__ import annotations

import pytest

from tidemark.llm.mixing import cyclic_weights, mixed_documents, plan_mix, repeats, source_mix, water_fill


def targets_by_hand(sizes: dict, weights: dict, cap: float) -> dict:
    """Water-filling one source at a time, in plain Python."""
    left, free, out = float(sum(sizes.values())), set(sizes), {}
    while free:
        total = sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / total > cap * sizes[s]}
        if not over:
            return out | {s: left * weights[s] / total for s in free}
        for s in over:
            out[s] = cap * sizes[s]
        left -= sum(out[s] for s in over)
        free -= over
    return out


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 5, "c": 1000}, {"a": 0, "b": 0, "c": 7}, {"a": 1, "b": 40, "c": 400}])
def test_water_filling(spark, sizes):
    weights = {"a": 5, "b": 2, "c": 1}
    rows = [(s, weights[s], n) for s, n in sizes.items()]
    got = water_fill(spark.createDataFrame(rows, "source string, weight int, source_size long"), 3.0)
    assert {r.source: r.target for r in got.collect()} == pytest.approx(targets_by_hand(sizes, weights, 3.0))


def test_taken_words_come_near_the_targets(spark, sf_small):
    mix = source_mix(spark, sf_small)
    rows = mix.toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), most=("size", "max"))
    assert ((by_source.taken - by_source.target).abs() <= by_source.most).all()
    again = source_mix(spark, sf_small).toPandas().set_index("doc_id").taken
    assert again.sort_index().equals(rows.set_index("doc_id").taken.sort_index())


def test_null_source_null_text_and_empty_table(spark):
    schema = "doc_id long, source string, text string, whole string, row int"
    docs = spark.createDataFrame([(1, None, "a b", "", 1), (2, "s", None, "", 2), (3, "s", "c " * 50, "", 3), (3, "s", "c " * 50, "", 3)], schema)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    # The second source, NULL, has 2 of 102 words and weight 2 of 7: it is clamped at three epochs.
    assert [r.doc_id for r in mixed.collect()].count(1) == 3
    assert mixed_documents(docs.limit(0)).count() == 0


def test_weights_repeat_along_the_sources(spark):
    rows = spark.createDataFrame([(s,) for s in ("b", "a", None, "B", "c")], "source string")
    assert {r.source: r.weight for r in cyclic_weights(rows).collect()} == {"B": 5, "a": 2, "b": 1, "c": 5, None: 2}


def test_a_hot_document_order_is_seeded(spark):
    sizes = spark.createDataFrame([(i, "s" if i % 3 else "t", 10) for i in range(300)], "doc_id long, source string, size long")
    plan = plan_mix(sizes, cyclic_weights(sizes), seed=1)
    first, other = (repeats(sizes, plan_mix(sizes, cyclic_weights(sizes), seed=s), s) for s in (1, 2))
    pick = lambda df: {r.doc_id for r in df.where("repeats > whole").collect()}
    assert pick(first) == pick(repeats(sizes, plan, 1)) != pick(other)
