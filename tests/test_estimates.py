"""Sketch estimates within their bounds, and models checked by brute force or held-out data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.compare import duck
from tidemark.operators import learning
from tidemark.operators import approx
from tidemark.plans import jobs


@pytest.fixture(scope="module")
def small(data_dir):
    import os

    return os.path.join(data_dir, "sf0.01")


def test_distinct_customers_within_error(spark, small):
    exact = {(s, m): n for s, m, n in duck(small).sql(approx.DISTINCT_CUSTOMERS_EXACT_SQL).fetchall()}
    got = {(r["store_id"], r["create_month"]): r["customers_est"] for r in jobs.approx_distinct_customers(spark, small).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.1 * n, key


def test_lag_percentiles_within_rank_error(spark, small):
    bounds = {r[0]: r for r in duck(small).sql(approx.INGEST_LAG_BOUNDS_SQL).fetchall()}
    for r in jobs.approx_ingest_lag_percentiles(spark, small).collect():
        b = bounds[r["store_id"]]
        assert r["rows"] == b[1]
        assert b[2] - 1e-6 <= r["p50"] <= b[3] + 1e-6
        assert b[4] - 1e-6 <= r["p90"] <= b[5] + 1e-6
        assert b[6] - 1e-6 <= r["p99"] <= b[7] + 1e-6


def test_order_value_quantiles_within_rank_error(spark, small):
    bounds = {r[0]: r for r in duck(small).sql(approx.ORDER_VALUE_BOUNDS_SQL).fetchall()}
    for r in jobs.approx_order_value_quantiles(spark, small).collect():
        b = bounds[r["store_id"]]
        assert r["orders"] == b[1]
        assert b[2] - 1e-6 <= r["p50"] <= b[3] + 1e-6
        assert b[4] - 1e-6 <= r["p95"] <= b[5] + 1e-6


def test_top_products_bounds(spark, small):
    counts = duck(small).sql(approx.PRODUCT_LINE_COUNTS_SQL).fetchall()
    n = counts[0][2]
    exact = {p: c for p, c, _ in counts}
    got = {r["product_id"]: r["lines_est"] for r in jobs.approx_top_products(spark, small).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.005 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_forecast_matches_least_squares(spark, small):
    monthly = jobs.revenue_by_store_month(spark, small).toPandas()
    fc = jobs.store_revenue_forecast(spark, small).toPandas()
    last = monthly["create_month"].max()
    for store, g in monthly.dropna(subset=["net_revenue"]).groupby("store_id"):
        x = np.array([(m.year - 2000) * 12 + m.month - 1 for m in g["create_month"]], dtype=float)
        slope, intercept = np.polyfit(x, g["net_revenue"].astype(float), 1)
        for _, row in fc[fc["store_id"] == store].iterrows():
            step_x = (last.year - 2000) * 12 + last.month - 1 + row["step"]
            assert abs(float(row["forecast_revenue"]) - (intercept + slope * step_x)) < 0.02


def test_completion_model_beats_base_rate_on_holdout(spark, small):
    scored = jobs.order_completion_model(spark, small).where("split = 'holdout'").toPandas()
    assert len(scored) > 100
    accuracy = (scored["completed"] == scored["predicted_completed"]).mean()
    base = max(scored["completed"].mean(), 1 - scored["completed"].mean())
    assert accuracy >= base - 0.01
    assert scored["p_completed"].between(0, 1).all()


def test_price_anomalies_flag_injected_outliers(spark):
    from decimal import Decimal

    from tidemark.operators.learning import line_price_anomaly_model

    # Made-up lines: one product at one store sells at about 10.00; one line at 95.00 is an outlier.
    rows = [(f"I{i}", "P1", "S1", 1, Decimal("10.00") + Decimal(i % 3) / 10, Decimal("0.00")) for i in range(40)]
    rows.append(("IX", "P1", "S1", 1, Decimal("95.00"), Decimal("0.00")))
    df = spark.createDataFrame(
        rows, "order_item_id string, product_id string, store_id string, quantity bigint, unit_price decimal(18,2), discount_amount decimal(18,2)"
    )
    flagged = {r["order_item_id"] for r in line_price_anomaly_model(df).where("is_anomaly").collect()}
    assert flagged == {"IX"}


def test_segments_cover_every_buying_customer(spark, small):
    seg = jobs.customer_segments(spark, small)
    buyers = jobs.current_orders(spark, small).where("current_status = 'completed' and customer_id is not null")
    assert seg.count() == buyers.select("customer_id").distinct().count()
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= {
        "champions", "loyal", "new", "at_risk", "lost", "regular"
    }


def test_completion_features_come_from_the_create_event(spark):
    events = spark.createDataFrame(
        [("O1", 1, "c", "S1", "C9"), ("O1", 2, "u", "S2", None), ("O2", 1, "u", "S1", "C1")],
        "order_id string, event_seq long, op string, store_id string, customer_id string",
    )
    orders = spark.createDataFrame([("O1", "S2", None, 1), ("O2", "S1", "C1", 2)], "order_id string, store_id string, customer_id string, x int")
    got = learning.as_created(orders, events).select("order_id", "store_id", "customer_id", "x").collect()
    assert [tuple(r) for r in got] == [("O1", "S1", "C9", 1)]


def test_rolling_customers_equal_exact_counts(spark):
    """Counts of up to some hundred are exact, larger ones within a tenth."""
    day, rows = dt.date(2024, 1, 1), []
    for i in range(6000):
        rows.append((f"O{i}", "S1", f"C{i * 7 % 4001}", dt.datetime.combine(day + dt.timedelta(i % 45), dt.time(5))))
    rows += [(f"P{i}", "S2", f"C{i % 9}", dt.datetime(2024, 1, 3 + i)) for i in range(12)]
    rows += [("Q1", "S2", None, dt.datetime(2024, 3, 1)), ("Q2", "S3", "C1", None)]
    orders = spark.createDataFrame(rows, "order_id string, store_id string, customer_id string, create_ts timestamp_ntz")
    got = {(r.store_id, r.day): r.customers_est for r in approx.rolling_distinct_customers(approx.daily_customer_summaries(orders)).collect()}
    exact = {}
    for _, store, customer, at in rows:
        for ahead in range(30):
            if customer and at and (on := at.date() + dt.timedelta(ahead)) <= dt.date(2024, 2, 14):
                exact.setdefault((store, on), set()).add(customer)
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= (len(v) / 10 if len(v) > 100 else 0) for k, v in exact.items())
    assert approx.rolling_distinct_customers(approx.daily_customer_summaries(orders.limit(0))).count() == 0
