"""Small hand-built tables for tests; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidemark.schemas import ORDER_EVENTS, ORDER_ITEMS, PRODUCTS, STORES


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def events(spark, rows):
    """rows: (order_id, store_id, customer_id, event_seq, event_ts, op, order_status, ingest_ts text)."""
    return spark.createDataFrame([(*r[:7], ts(r[7])) for r in rows], ORDER_EVENTS)


def items(spark, rows):
    """rows: (order_item_id, order_id, product_id, quantity, unit_price text, discount text or None)."""
    return spark.createDataFrame(
        [(*r[:5], Decimal(r[5]) if r[5] is not None else None) for r in rows], ORDER_ITEMS
    )


def products(spark, rows):
    """rows: (product_id, category, is_active)."""
    return spark.createDataFrame([(p, f"name {p}", c, Decimal("10.00"), a) for p, c, a in rows], PRODUCTS)


def stores(spark, rows):
    return spark.createDataFrame(rows, STORES)


# A small, deliberately dirty change log: out-of-sequence arrival, a replayed
# delivery, a late create, a delete carrying a stale status, an update after a
# delete, an equal-sequence update and delete, a store move, a guest order,
# an unparseable time and a month-first slash date.
LOG = [
    ("O1", "S1", "C1", 1, "2024-05-02 10:00:00", "c", "pending", "2024-05-02 10:05:00"),
    ("O1", "S1", "C1", 3, "05/04/2024 09:00", "u", " Completed", "2024-05-04 09:10:00"),
    ("O1", "S1", "C1", 2, "2024-05-03 08:00:00", "u", "pending", "2024-05-05 00:00:00"),
    ("O1", "S1", "C1", 3, "05/04/2024 09:00", "u", " Completed", "2024-06-20 12:00:00"),
    ("O2", "S2", "C2", 1, "2024-05-10 12:00:00", "c", "pending", "2024-05-10 12:00:01"),
    ("O2", "S2", "C2", 2, "2024-05-11 12:00:00", "u", "completed", "2024-05-11 12:00:01"),
    ("O2", "S2", "C2", 3, "2024-06-01 12:00:00", "d", "COMPLETED ", "2024-06-01 12:00:01"),
    ("O3", "S1", None, 2, "2024-05-20 12:00:00", "u", "completed", "2024-05-20 12:00:05"),
    ("O3", "S3", None, 1, "2024-05-19 12:00:00", "c", "pending", "2024-07-01 00:00:00"),
    ("O4", "S2", "C4", 1, "2024-04-30 23:00:00", "c", "pending", "2024-04-30 23:00:01"),
    ("O4", "S2", "C4", 2, "2024-05-01 01:00:00", "d", "pending", "2024-05-01 01:00:01"),
    ("O4", "S2", "C4", 3, "2024-05-02 01:00:00", "u", "completed", "2024-05-02 01:00:01"),
    ("O5", "S3", "C5", 1, "n/a", "c", "pending", "2024-05-03 00:00:00"),
    ("O5", "S3", "C5", 2, "2024-05-05 10:00:00", "u", "completed", "2024-05-05 10:00:00"),
    ("O6", "S1", "C6", 1, "2024-05-06 10:00:00", "c", "pending", "2024-05-06 10:00:00"),
    ("O6", "S1", "C6", 2, "2024-05-07 10:00:00", "u", "completed", "2024-05-07 10:00:00"),
    ("O6", "S1", "C6", 2, "2024-05-07 09:00:00", "d", "completed", "2024-05-07 10:30:00"),
]

LINES = [
    ("I1", "O1", "P1", 2, "$10.50", None),
    ("I10", "O1", "P1", 2, "10.50", "0.00"),
    ("I9", "O1", "P1", 2, "10.50", "1.25"),
    ("I2", "O1", "P2", 1, "N/A", None),
    ("I2", "O1", "P2", 1, "N/A", None),
    ("I3", "O2", "P1", 1, "5.00", None),
    ("I4", "O3", "P9", 3, "-2.00", "1.00"),
    ("I5", "O4", "P3", 0, "7.00", None),
    ("I6", "O5", "P2", None, "4.00", None),
    ("I7", "O6", "P1", 1, "1,204.50", None),
    ("I8", "O99", "P1", 1, "3.00", None),
]

PRODUCT_ROWS = [
    ("P1", "Toys", True),
    ("P2", None, False),
    ("P3", "Books", True),
    ("P3", "Art", False),
]

STORES_ROWS = [("S1", "One", "CA", "T1"), ("S2", "Two", "NY", "T1"), ("S3", "Three", "CA", "T2")]
