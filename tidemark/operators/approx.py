"""Sketch-based estimates for history-wide reports.

All estimates are mergeable partial aggregates, so Spark combines them
map-side and a hot key (the house account, the busiest store, the top
product) never gathers its rows into one task.

* Distinct counts use the HLL sketch (``hll_sketch_agg``, lgK 12): exact in
  its list mode for small groups, about 1.6% standard error beyond. The
  sketches are binary columns and can be stored and re-merged
  (``hll_union_agg``) to roll months into longer periods without rescanning.
* Quantiles use ``percentile_approx`` with accuracy 10,000 (rank error
  1/10,000, well within 1%).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import parse_event_time
from tidemark.operators.changelog import EVENT_TIME_SQL, current_orders_cte
from tidemark.operators.lines import clean_items_cte
from tidemark.operators.revenue import COMPLETED_LINES_SQL
from tidemark.plans.joins import with_one_row
from tidemark.session import computed_once

HLL_LG_K = 12
QUANTILE_ACCURACY = 10_000


def customer_sketches(orders: DataFrame) -> DataFrame:
    """HLL sketch of customers per (store, create month), any status."""
    return (
        orders.where(F.col("customer_id").isNotNull() & F.col("create_month").isNotNull())
        .groupBy("store_id", "create_month")
        .agg(F.hll_sketch_agg("customer_id", HLL_LG_K).alias("customers_sketch"))
    )


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per (store, create month)."""
    return customer_sketches(orders).select(
        "store_id", "create_month", F.hll_sketch_estimate("customers_sketch").cast("double").alias("customers_est")
    )


def approx_ingest_lag_percentiles(events: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival delay (seconds) per store, over parseable rows."""
    lag = F.timestamp_diff("MICROSECOND", parse_event_time("event_ts"), F.col("ingest_ts")) / F.lit(1_000_000)
    qs = F.percentile_approx(lag, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        events.where(parse_event_time("event_ts").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("rows"), qs.alias("q"))
        .select(
            "store_id",
            "rows",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def approx_order_value_quantiles(order_totals: DataFrame) -> DataFrame:
    """Approximate p50 and p95 of completed order totals per store (all months)."""
    qs = F.percentile_approx(F.col("order_total").cast("double"), [0.5, 0.95], QUANTILE_ACCURACY)
    return order_totals.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), qs.alias("q")).select(
        "store_id", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def approx_top_products(clean_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all clean lines, with their line counts.

    One aggregation pass with map-side combining. The counts, one row for each
    product, are stored; the total and the result come from them, so the lines
    are read once.
    """
    counts = computed_once(clean_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_est")))
    total = counts.agg(F.sum("lines_est").alias("_n"))
    return with_one_row(counts, total).where(F.col("lines_est") >= F.lit(share) * F.col("_n")).select(
        "product_id", "lines_est"
    )


# Reference SQL (DuckDB). These give exact values or the bounds an estimate
# must fall within; the tests compare the estimates against them.

#: Exact distinct customers per (store, create month).
DISTINCT_CUSTOMERS_EXACT_SQL = f"""
with {current_orders_cte()}
select store_id, create_month, count(distinct customer_id) as customers
from current_orders where customer_id is not null and create_month is not null group by all
"""

#: Per store: row count and the exact quantiles at q - 0.01 and q + 0.01 of the arrival lag.
INGEST_LAG_BOUNDS_SQL = f"""
with l as (select store_id, epoch(ingest_ts) - epoch({EVENT_TIME_SQL}) as lag from order_events)
select store_id, count(*) as rows,
  quantile_disc(lag, 0.49) as p50_lo, quantile_disc(lag, 0.51) as p50_hi,
  quantile_disc(lag, 0.89) as p90_lo, quantile_disc(lag, 0.91) as p90_hi,
  quantile_disc(lag, 0.98) as p99_lo, quantile_disc(lag, 1.0) as p99_hi
from l where lag is not null group by store_id
"""

#: Per store: completed order count and exact bounds for p50 and p95 of order totals.
ORDER_VALUE_BOUNDS_SQL = f"""{COMPLETED_LINES_SQL},
t as (select store_id, order_id, sum(net_revenue)::double as total from done group by all)
select store_id, count(*) as orders,
  quantile_disc(total, 0.49) as p50_lo, quantile_disc(total, 0.51) as p50_hi,
  quantile_disc(total, 0.94) as p95_lo, quantile_disc(total, 0.96) as p95_hi
from t where total is not null group by store_id
"""

#: Exact line count per product over clean lines, with the total.
PRODUCT_LINE_COUNTS_SQL = f"""
with {clean_items_cte()}
select product_id, count(*) as lines, sum(count(*)) over () as n from clean_items group by product_id
"""


# -- distinct customers over sliding windows ---------------------------------

#: Registers of a summary as a power of two: a standard error of 0.8 %; counts of some hundred are exact.
SUMMARY_BITS = 14


def daily_customer_summaries(orders: DataFrame) -> DataFrame:
    """``store_id, create_date, customers``: a sketch of the customers of each store and day with orders."""
    named = orders.where(F.col("customer_id").isNotNull() & F.col("create_ts").isNotNull())
    day = F.to_date("create_ts").alias("create_date")
    return named.groupBy("store_id", day).agg(F.hll_sketch_agg("customer_id", SUMMARY_BITS).alias("customers"))


def rolling_distinct_customers(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Customers of each store in the ``days`` up to every day, from the daily summaries alone.

    Sketches can be merged in any sequence, so a day's summary goes to each window that
    it is part of and is merged there; a customer in several summaries counts once.
    """
    last = summaries.agg(F.max("create_date")).first()[0]
    end = F.least(F.date_add("create_date", days - 1), F.lit(last).cast("date"))
    windows = summaries.select("store_id", F.explode(F.sequence("create_date", end)).alias("day"), "customers")
    merged = windows.groupBy("store_id", "day").agg(F.hll_union_agg("customers").alias("customers"))
    return merged.select("store_id", "day", F.hll_sketch_estimate("customers").cast("double").alias("customers_est"))
