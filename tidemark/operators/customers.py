"""Customer summaries, repeat buying and cohorts.

Customer ``C1`` is a house account on a large share of orders, so nothing
here partitions raw orders by customer: every step first reduces to distinct
(customer, store, month) or per-order rows, with map-side partial
aggregation, before anything keyed by customer is shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changelog import current_orders_cte
from tidemark.operators.revenue import COMPLETED, MODELS_SQL
from tidemark.schemas import MONEY_SUM


def buying_months(orders: DataFrame) -> DataFrame:
    """Distinct (customer, store, month) of completed orders with a customer and a month."""
    return (
        orders.where(
            (F.col("current_status") == COMPLETED) & F.col("customer_id").isNotNull() & F.col("create_month").isNotNull()
        )
        .select("customer_id", "store_id", "create_month")
        .distinct()
    )


def first_months(bought: DataFrame) -> DataFrame:
    """Each buying customer's earliest month, at any store."""
    return bought.groupBy("customer_id").agg(F.min("create_month").alias("first_month"))


def customer_order_summary(orders: DataFrame, order_revenue: DataFrame) -> DataFrame:
    """Per customer: orders, completed orders, completed revenue, first and last month.

    ``order_revenue`` holds ``(order_id, revenue)`` for completed orders
    (sum of their clean lines' net revenue).
    """
    per_order = orders.where(F.col("customer_id").isNotNull()).join(order_revenue, "order_id", "left")
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("current_status") == COMPLETED).alias("completed_orders"),
        F.sum(F.when(F.col("current_status") == COMPLETED, F.col("revenue"))).cast(MONEY_SUM).alias("completed_revenue"),
        F.min("create_month").alias("first_month"),
        F.max("create_month").alias("last_month"),
    )


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Per (store, month): buying customers, and those who had bought in an earlier month anywhere."""
    bought = buying_months(orders)
    marked = bought.join(first_months(bought), "customer_id").withColumn(
        "is_repeat", F.col("first_month") < F.col("create_month")
    )
    return marked.groupBy("store_id", "create_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("is_repeat").alias("repeat_customers"),
    ).withColumn("repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-purchase cohort buying again ``months_since`` months later."""
    active = buying_months(orders).select("customer_id", "create_month").distinct()
    with_cohort = active.join(first_months(active), "customer_id").select(
        F.col("first_month").alias("cohort_month"),
        F.months_between("create_month", "first_month").cast("int").alias("months_since"),
    )
    counts = with_cohort.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

CUSTOMER_ORDER_SUMMARY_SQL = f"""{MODELS_SQL},
r as (select order_id, sum(net_revenue) as revenue from clean_items group by order_id)
select o.customer_id, count(*) as orders, count(*) filter (where o.current_status = 'completed') as completed_orders,
  sum(case when o.current_status = 'completed' then r.revenue end)::decimal(38,2) as completed_revenue,
  min(o.create_month) as first_month, max(o.create_month) as last_month
from current_orders o left join r using (order_id) where o.customer_id is not null group by o.customer_id
"""

_BUYERS_SQL = f"""with {current_orders_cte()},
b as (select distinct customer_id, store_id, create_month from current_orders
      where current_status = 'completed' and customer_id is not null and create_month is not null),
f as (select customer_id, min(create_month) as first_month from b group by customer_id)"""

REPEAT_CUSTOMER_RATE_SQL = f"""{_BUYERS_SQL}
select store_id, create_month, count(*) as customers, count(*) filter (where f.first_month < b.create_month) as repeat_customers,
  (count(*) filter (where f.first_month < b.create_month))::double / count(*) as repeat_rate
from b join f using (customer_id) group by all
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""{_BUYERS_SQL},
a as (select distinct customer_id, create_month from b),
c as (select f.first_month as cohort_month,
             ((year(a.create_month) - year(f.first_month)) * 12 + month(a.create_month) - month(f.first_month))::int as months_since
      from a join f using (customer_id)),
g as (select cohort_month, months_since, count(*) as customers from c group by all)
select g.*, s.customers as cohort_size from g join g s on s.cohort_month = g.cohort_month and s.months_since = 0
"""
