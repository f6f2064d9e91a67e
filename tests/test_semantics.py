"""Rules of the models on small hand-built rows (see tests/rows.py)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests import rows as R
from tidemark.operators import changelog, lines, quality, revenue


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_current_orders_rules(spark):
    out = _by(changelog.current_orders(R.events(spark, R.LOG)), "order_id")
    # Sequence decides the latest event, whatever the arrival order; replays change nothing.
    assert out["O1"]["latest_event_seq"] == 3 and out["O1"]["current_status"] == "completed"
    # Month-first slash dates: 05/04/2024 is 4 May.
    assert out["O1"]["latest_event_ts"] == dt.datetime(2024, 5, 4, 9, 0)
    # A delete overrides the stale status it carries.
    assert out["O2"]["current_status"] == "deleted" and out["O2"]["latest_op"] == "d"
    # A create arriving late still sets the month; the latest event's store wins.
    assert out["O3"]["create_month"] == dt.date(2024, 5, 1) and out["O3"]["store_id"] == "S1"
    assert out["O3"]["customer_id"] is None
    # An update after a delete revives the order.
    assert out["O4"]["current_status"] == "completed" and out["O4"]["create_month"] == dt.date(2024, 4, 1)
    # An unparseable create keeps the order with no month.
    assert out["O5"]["create_ts"] is None and out["O5"]["create_month"] is None
    # On equal sequence numbers the delete wins.
    assert out["O6"]["current_status"] == "deleted"
    assert len(out) == 6


def test_current_orders_ignores_input_order(spark):
    ev = R.events(spark, R.LOG)
    a = sorted(changelog.current_orders(ev).collect())
    b = sorted(changelog.current_orders(ev.orderBy("ingest_ts", ascending=False).repartition(5)).collect())
    assert a == b


def test_clean_lines_rules(spark):
    out = _by(lines.clean_order_items(R.items(spark, R.LINES), R.products(spark, R.PRODUCT_ROWS)), "order_item_id")
    # '$' removed and NULL discount read as 0 make I1 and I10 one line; the lowest id in text order stays.
    assert "I1" in out and "I10" not in out
    assert out["I1"]["discount_was_null"] is True and out["I1"]["unit_price"] == Decimal("10.50")
    # A discount 1.25 higher is a real second line.
    assert out["I9"]["net_revenue"] == Decimal("19.75")
    # Junk price gives NULL price and revenue; a redelivered row counts once.
    assert out["I2"]["unit_price"] is None and out["I2"]["net_revenue"] is None
    assert out["I2"]["category"] == "Uncategorized" and out["I2"]["is_orphan_product"] is False
    # Unknown product: uncategorised orphan with unknown activity; negative revenue kept.
    assert out["I4"]["is_orphan_product"] is True and out["I4"]["is_active"] is None
    assert out["I4"]["net_revenue"] == Decimal("-7.00") and out["I4"]["has_negative_price"] is True
    # A repeated product key resolves to the lowest category.
    assert out["I5"]["category"] == "Art" and out["I5"]["is_active"] is False and out["I5"]["has_zero_qty"] is True
    # NULL quantity makes its flag and revenue NULL.
    assert out["I6"]["has_zero_qty"] is None and out["I6"]["net_revenue"] is None
    assert len(out) == 9


def test_revenue_scope(spark):
    ev, it, pr = R.events(spark, R.LOG), R.items(spark, R.LINES), R.products(spark, R.PRODUCT_ROWS)
    scoped = revenue.in_scope_lines(ev, it, pr)
    got = {r["store_id"]: r["net_revenue"] for r in revenue.revenue_by_store(scoped).collect()}
    # O1 (S1): 21.00 + 19.75 + NULL; O3 moved to S1: -7.00. O2 and O6 deleted, O4 is April, O5 no month.
    assert got == {"S1": Decimal("33.75")}
    ordered = [r["store_id"] for r in revenue.revenue_by_store(scoped).collect()]
    assert ordered == sorted(ordered)


def test_top_category_keeps_ties(spark):
    df = spark.createDataFrame(
        [("S1", "A", Decimal("5")), ("S1", "B", Decimal("5")), ("S1", "C", Decimal("1")), ("S2", "A", None)],
        "store_id string, category string, net_revenue decimal(38,2)",
    )
    top = sorted((r["store_id"], r["category"]) for r in revenue.top_category_per_store(df).collect())
    assert top == [("S1", "A"), ("S1", "B"), ("S2", "A")]


def test_sums_agree(spark):
    ev, it, pr = R.events(spark, R.LOG), R.items(spark, R.LINES), R.products(spark, R.PRODUCT_ROWS)
    scoped = revenue.in_scope_lines(ev, it, pr)
    by_store = sum(r["net_revenue"] for r in revenue.revenue_by_store(scoped).collect())
    by_cat = sum(r["category_revenue"] or 0 for r in revenue.revenue_by_store_category(scoped).collect())
    total = [r["net_revenue"] for r in revenue.revenue_with_total(scoped).collect() if r["is_total"]]
    assert by_store == by_cat == total[0]


def test_global_rank_matches_rank(spark):
    df = spark.createDataFrame(
        [(f"P{i}", Decimal(v) if v is not None else None) for i, v in enumerate([5, 3, 5, None, 1, 3, None, 9])],
        "product_id string, net_revenue decimal(38,2)",
    ).repartition(3)
    from tidemark.plans.ranking import global_rank

    got = {r["product_id"]: r["rank"] for r in global_rank(df, "net_revenue").collect()}
    assert got == {"P7": 1, "P0": 2, "P2": 2, "P1": 4, "P5": 4, "P4": 6, "P3": 7, "P6": 7}


def test_global_rank_over_many_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tidemark.plans.ranking import global_rank

    value = F.when(F.col("id") % 50 > 0, F.xxhash64("id") % 9000)
    df = spark.range(20_000).select("id", value.alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["id"]: r["rank"] for r in global_rank(df, "v").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranked = df.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("v"))))
    assert got == {r["id"]: r["rank"] for r in ranked.collect()}


def test_total_row_without_lines_in_scope(spark):
    nothing = spark.createDataFrame([], "store_id string, net_revenue decimal(38,2)")
    assert [tuple(r) for r in revenue.revenue_with_total(nothing).collect()] == [(None, True, None)]


def test_model_assertions_fail_on_broken_models(spark):
    ev = R.events(spark, R.LOG)
    it, pr = R.items(spark, R.LINES), R.products(spark, R.PRODUCT_ROWS)
    good = quality.model_assertions(changelog.current_orders(ev), lines.clean_order_items(it, pr), it)
    assert all(r["violations"] == 0 for r in good.collect())
    quality.raise_on_violations(good)
    orders = changelog.current_orders(ev)
    broken_orders = orders.unionByName(orders.limit(1)).withColumn("current_status", orders["latest_op"])
    from pyspark.sql import functions as F

    broken_lines = lines.clean_order_items(it, pr).withColumn("discount_was_null", F.lit(False))
    bad = {r["rule"]: r["violations"] for r in quality.model_assertions(broken_orders, broken_lines, it).collect()}
    assert bad["one_row_per_order"] == 1 and bad["delete_resolves_deleted"] >= 1 and bad["null_discount_flagged"] >= 1
    try:
        quality.raise_on_violations(quality.model_assertions(broken_orders, broken_lines, it))
    except quality.ModelAssertionError:
        pass
    else:
        raise AssertionError("broken models must fail the run")


def test_quarantine_keeps_rows_in_models(spark):
    ev = R.events(spark, R.LOG)
    bad = quality.quarantine_bad_events(ev).collect()
    assert [(r["order_id"], r["reason"]) for r in bad] == [("O5", "bad_time")]
    assert changelog.current_orders(ev).where("order_id = 'O5'").count() == 1


def test_cube_of_nothing_has_its_total(spark):
    scoped = revenue.in_scope_lines(R.events(spark, []), R.items(spark, []), R.products(spark, []))
    rows = revenue.revenue_cube_state_category(scoped, R.stores(spark, R.STORES_ROWS)).collect()
    assert [tuple(r) for r in rows] == [("all", None, None, None, 0)]
