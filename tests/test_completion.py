"""Completion metrics: AUC against all pairs, and examples that hold nothing from after the create."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests import rows as R
from tidemark.operators import changelog, lines
from tidemark.operators.completion import completion_examples, placed_orders, store_metrics
from tidemark.plans import jobs
from tidemark.schemas import ORDER_CHECKOUTS


def test_auc_counts_all_pairs(spark):
    draw = random.Random(7)
    rows = [(f"O{i}", draw.choice(["S1", "S2"]), draw.randint(0, 1), draw.choice([0.0, 0.1, 0.1001, 0.5, 0.9, 1.0])) for i in range(300)]
    rows += [("O900", "S3", 1, 0.4), ("O901", "S3", 1, 0.6)]
    scored = spark.createDataFrame([(*r, int(r[3] > 0.5)) for r in rows], "order_id string, store_id string, completed int, score double, predicted int")
    for r in store_metrics(scored).collect():
        ours = [x for x in rows if x[1] == r.store_id]
        pairs = [(a[3] > b[3]) + (a[3] == b[3]) / 2 for a in ours if a[2] for b in ours if not b[2]]
        assert r.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
        assert (r.orders, r.completed) == (len(ours), sum(x[2] for x in ours))
        assert r.accuracy == pytest.approx(sum((x[3] > 0.5) == x[2] for x in ours) / len(ours))


def test_later_events_change_only_the_outcome(spark):
    checkouts = spark.createDataFrame([("O1", "app", None, None)], ORDER_CHECKOUTS)
    clean = lines.clean_order_items(R.items(spark, R.LINES), R.products(spark, R.PRODUCT_ROWS))

    def examples(log):
        events = R.events(spark, log)
        found = completion_examples(changelog.current_orders(events), events, checkouts, clean, R.stores(spark, R.STORES_ROWS))
        return {r.order_id: r.asDict() for r in found.collect()}

    whole, creates = examples(R.LOG), examples([r for r in R.LOG if r[5] == "c"])
    assert set(whole) == set(creates) == {"O1", "O2", "O3", "O4", "O6"}
    assert {k for k, r in whole.items() if r.pop("completed")} == {"O1", "O3", "O4"}
    assert all(r.pop("completed") == 0 for r in creates.values()) and whole == creates
    # O3 moved on to another store after its create.
    assert whole["O3"]["store_id"] == "S3" and whole["O1"]["promise_unknown"] == 1


def test_of_equal_creates_the_lowest_store_counts(spark):
    twice = [("O1", s, None, 1, "2024-05-02 10:00:00", "c", "pending", "2024-05-02 10:05:00") for s in ("S2", "S1")]
    assert [r.store_id for r in placed_orders(R.events(spark, twice)).collect()] == ["S1"]


def test_unseen_orders_are_ranked_well(spark, sf_small):
    rows = jobs.order_completion_model_metrics(spark, sf_small).where("auc IS NOT NULL").collect()
    assert sum(r.auc * r.orders for r in rows) / sum(r.orders for r in rows) >= 0.7


def test_models_score_in_a_session_that_observed_rows(spark, sf_small):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    assert jobs.order_completion_model(spark, sf_small).where("p_completed BETWEEN 0 AND 1").count() > 0
    assert jobs.order_completion_model_metrics(spark, sf_small).count() > 0
