"""Physical plans: no Python in the hot path, no cartesian product, pruning and pushdown."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import rows as R
from tidemark.operators import changelog, comparison, history, lines, revenue
from tidemark.plans import jobs
from tidemark.sources import layers
from tidemark.sources.tables import order_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


BATCH_JOBS = [
    jobs.revenue_by_store,
    jobs.top_category_per_store,
    jobs.order_revenue_fact,
    jobs.revenue_by_store_month,
    jobs.product_revenue_ranking,
    jobs.duplicate_line_report,
    jobs.customer_cohort_retention,
    jobs.month_close_restatements,
]


def test_no_python_and_no_cartesian(spark, sf_small):
    for job in BATCH_JOBS:
        text = _formatted(job(spark, sf_small))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, f"{job.__name__}: {bad}"


def test_current_orders_scans_log_once_and_prunes_columns(spark, sf_small):
    text = _formatted(changelog.current_orders(order_events(spark, sf_small)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "ingest_ts" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_as_of_filter_reaches_the_scan(spark, sf_small):
    df = changelog.current_orders_as_of(order_events(spark, sf_small), dt.datetime(2024, 6, 1))
    assert "PushedFilters: [IsNotNull(ingest_ts), LessThanOrEqual(ingest_ts" in _formatted(df)


def test_scoped_report_shuffles_lines_once(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _formatted(jobs.revenue_by_store(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Lines move once, for the join with the month's orders; de-duplication comes after it and needs no exchange.
    exchanges = re.findall(r"^Arguments: hashpartitioning\((.*?), \d+\)", plan, re.M)
    by_order = [keys for keys in exchanges if keys.startswith("order_id")]
    assert len(by_order) == 2 and all("," not in keys for keys in by_order), exchanges


def _shuffled_columns(df) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]", _formatted(df), re.M)


def test_gold_moves_no_derived_columns(spark):
    orders = changelog.current_orders(R.events(spark, R.LOG))
    clean = lines.clean_order_items(R.items(spark, R.LINES), R.products(spark, R.PRODUCT_ROWS))
    moved = _shuffled_columns(layers.fact_from_silver(orders, clean, R.stores(spark, R.STORES_ROWS).hint("broadcast")))
    assert moved and not any(c in m for m in moved for c in ("net_revenue", "has_zero", "has_negative", "store_name"))


def test_gold_versions_are_compared_where_they_were_built(spark):
    orders = changelog.current_orders(R.events(spark, R.LOG)).localCheckpoint()
    side = R.products(spark, R.PRODUCT_ROWS), R.stores(spark, R.STORES_ROWS)
    changed = [("I3", "O2", "P1", 4, "5.00", None) if r[0] == "I3" else r for r in R.LINES]
    old, new = [revenue.order_revenue_fact(orders, R.items(spark, rows), *side) for rows in (R.LINES, changed)]
    found = comparison.unmatched(old, new)
    assert sorted((r["order_item_id"], r["quantity"], r["in_new"]) for r in found.collect()) == [("I3", 1, False), ("I3", 4, True)]
    above_both = _plan(found).split("Initial Plan")[0].split("Union")[0]
    assert "Aggregate" in above_both and "Exchange" not in above_both
    assert [(r["kind"], r["changed_columns"]) for r in comparison.gold_version_diff(old, new).collect()] == [
        ("changed", ["net_revenue", "quantity"])
    ]


def test_events_are_dealt_by_order_once_for_all_that_follows(spark):
    log = R.events(spark, R.LOG)
    ranked = changelog.first_arrivals(log).withColumn("n", F.row_number().over(Window.partitionBy("order_id").orderBy("moment")))
    # One exchange brings repeated deliveries together, one all moments of an order.
    assert _plan(ranked).count("Exchange hashpartitioning") == 2
    assert _plan(history.placings(log)).count("Exchange hashpartitioning") == 1


def test_placing_is_the_first_create_to_arrive(spark):
    # Made up for this test: creates of one order that tie in arrival, then in number.
    creates = [("C9", 1, "02"), ("C5", 2, "01"), (None, 1, "01"), ("C1", 1, "01"), ("C2", 1, "01")]
    log = R.events(spark, [("O1", "S1", c, seq, "n/a", "c", "pending", f"2024-05-{day} 10:00:00.000001") for c, seq, day in creates])
    assert [tuple(r) for r in history.placings(log).collect()] == [("O1", "C2", R.ts("2024-05-01 10:00:00.000001"))]
