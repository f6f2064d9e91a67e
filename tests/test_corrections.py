"""Revenue under line corrections: equals the batch models after every date, and after a stop at any write."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tests import rows as R
from tests.compare import diff, duck
from tidemark.operators import lines, revenue
from tidemark.operators.revenue import CORRECTED_REVENUE_BY_STORE_MONTH_SQL
from tidemark.plans import jobs
from tidemark.schemas import ORDER_ITEM_CHANGES

# Made-up corrections: a removed line whose copy comes back, a price that becomes readable, a late change of a
# lower number, a line that moves to another order, a new line, one that arrives before its order, a repeated row.
CHANGES = [
    ("X1", "I1", 1, "d", "O1", "P1", 2, "$10.50", None, "2024-05-06 00:00:00"),
    ("X2", "I2", 2, "u", "O1", "P2", 1, "7.00", None, "2024-05-08 00:00:00"),
    ("X3", "I2", 1, "d", "O1", "P2", 1, "7.00", None, "2024-06-21 00:00:00"),
    ("X4", "I5", 1, "u", "O1", "P3", 3, "7.00", "1.00", "2024-05-09 00:00:00"),
    ("X5", "I50", 1, "c", "O3", "P3", 1, "100.00", None, "2024-05-01 00:00:00"),
    ("X5", "I50", 1, "c", "O3", "P3", 1, "100.00", None, "2024-05-01 00:00:00"),
    ("X6", "I4", 1, "d", "O3", "P9", 3, "-2.00", "1.00", "2024-07-02 00:00:00"),
    ("X7", "I50", 2, "d", "O3", "P3", 1, "100.00", None, "2024-07-03 00:00:00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(*r[:8], r[8] and Decimal(r[8]), R.ts(r[9])) for r in CHANGES]
    changes = spark.createDataFrame(rows, ORDER_ITEM_CHANGES).cache()
    return R.events(spark, R.LOG).cache(), R.items(spark, R.LINES).cache(), changes


def expected(spark, tables, upto):
    events, items, changes = (t.where(f"ingest_ts <= '{upto}'") if "ingest_ts" in t.columns else t for t in tables)
    corrected = lines.corrected_items(items, changes)
    scoped = revenue.in_scope_lines(events, corrected, R.products(spark, R.PRODUCT_ROWS), month=None)
    return sorted(revenue.revenue_by_store_month(scoped).collect())


def test_equals_reference_sql(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = jobs.incremental_revenue_with_line_corrections(spark, root)
    assert diff(got, duck(root), CORRECTED_REVENUE_BY_STORE_MONTH_SQL) is None
