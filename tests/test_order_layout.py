"""Tables stored by order key: placement, other sessions, and plans without an exchange."""

from __future__ import annotations

import re

import pytest

from tests import rows as R
from tidemark.operators import revenue
from tidemark.session import run_folder
from tidemark.sources import order_layout
from tidemark.sources.tables import order_events, order_items, products


@pytest.fixture(scope="module")
def stored(spark):
    folder = run_folder(spark, "test")
    return folder, *order_layout.write_order_layout(R.events(spark, R.LOG), R.items(spark, R.LINES), folder)


def test_every_row_is_stored_once(spark, stored):
    _, events, items = stored
    assert sorted(map(str, events.collect())) == sorted(map(str, R.events(spark, R.LOG).collect()))
    assert sorted(map(str, items.collect())) == sorted(map(str, R.items(spark, R.LINES).collect()))
    rows = {r.order_id: (r.event_rows, r.line_rows) for r in order_layout.order_placement(events, items).collect()}
    assert rows["O1"] == (4, 5) and rows["O99"] == (0, 1) and len(rows) == 7


def test_other_settings_leave_rows_in_their_buckets(spark, stored):
    folder, events, items = stored
    before = sorted(order_layout.order_placement(events, items).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = order_layout.write_order_layout(R.events(spark, R.LOG), R.items(spark, R.LINES), folder)
        assert sorted(order_layout.order_placement(*again).collect()) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_report_shuffles_neither_log_nor_lines(spark, sf_small):
    events, items = order_layout.write_order_layout(
        order_events(spark, sf_small), order_items(spark, sf_small), run_folder(spark, "test")
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placement = order_layout.order_placement(events, items)
        report = revenue.in_scope_lines(events, items, products(spark, sf_small))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (placement, report)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plans[0]
    # Only the month's distinct lines and the products move, to each other.
    moved = re.findall(r"Exchange hashpartitioning\((\w+)", plans[1])
    assert moved and set(moved) == {"product_id"}
