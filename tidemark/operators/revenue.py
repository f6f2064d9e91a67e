"""Revenue: the gold fact and the reports built on in-scope lines.

A line is in scope when its order's *current* status is the reported one
(completed) and its create month is the reported month. Status filters apply
only after the latest event is chosen, so refunded, voided and deleted
orders stay out even when an older event said completed. Inactive and
unknown products and negative revenue count; lines without an order drop.

Scoping happens on the orders (one row per order) before the lines are
joined and de-duplicated, so a one-month report shuffles only that month's
lines. Sums are decimals, so they do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changelog import current_orders, current_orders_cte
from tidemark.operators.lines import CORRECTED_ITEMS_CTE, clean_items_cte, order_lines
from tidemark.plans.ranking import global_rank
from tidemark.schemas import MONEY_SUM

COMPLETED = "completed"
REPORT_MONTH = dt.date(2024, 5, 1)

#: Columns of the gold fact table, in order.
FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "store_id",
    "store_name",
    "state",
    "tenant_id",
    "customer_id",
    "current_status",
    "create_month",
    "product_id",
    "category",
    "is_active",
    "is_orphan_product",
    "quantity",
    "unit_price",
    "discount_amount",
    "discount_was_null",
    "has_zero_qty",
    "has_zero_price",
    "has_negative_price",
    "net_revenue",
)


def scope_orders(orders: DataFrame, status: str | None = COMPLETED, month: dt.date | None = REPORT_MONTH) -> DataFrame:
    """Keep orders by current status and create month; ``month=None`` keeps every known month."""
    cond = F.col("create_month") == F.lit(month) if month is not None else F.col("create_month").isNotNull()
    if status is not None:
        cond = cond & (F.col("current_status") == status)
    return orders.where(cond)


def in_scope_lines(
    events: DataFrame,
    items: DataFrame,
    products: DataFrame,
    month: dt.date | None = REPORT_MONTH,
    status: str | None = COMPLETED,
    order_columns: tuple[str, ...] = ("store_id", "create_month"),
) -> DataFrame:
    """Clean lines of the orders in scope, carrying ``order_columns`` of their current order."""
    orders = scope_orders(current_orders(events), status, month)
    return order_lines(items, products, orders, order_columns)


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(MONEY_SUM)


def revenue_by_store(lines: DataFrame) -> DataFrame:
    """Net revenue per store over in-scope lines, sorted by store."""
    return lines.groupBy("store_id").agg(_sum_money("net_revenue").alias("net_revenue")).orderBy("store_id")


def revenue_by_store_category(lines: DataFrame) -> DataFrame:
    """Net revenue per (store, category) over in-scope lines."""
    return lines.groupBy("store_id", "category").agg(_sum_money("net_revenue").alias("category_revenue"))


def top_by_group(totals: DataFrame, group: list[str], value: str, k: int = 1, rank_col: str | None = None) -> DataFrame:
    """Rows whose ``value`` ranks within the top ``k`` of their group, ties kept; NULLs rank last."""
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last(value))
    ranked = totals.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k)
    return ranked.withColumnRenamed("_rank", rank_col) if rank_col else ranked.drop("_rank")


def top_category_per_store(lines: DataFrame) -> DataFrame:
    """Per store, every category whose revenue equals the store's highest, sorted."""
    return top_by_group(revenue_by_store_category(lines), ["store_id"], "category_revenue").orderBy("store_id", "category")


def revenue_with_total(lines: DataFrame) -> DataFrame:
    """Store revenue plus one grand-total row (store NULL, ``is_total`` true), also when no line is in scope."""
    by_store = lines.groupBy("store_id").agg(_sum_money("net_revenue").alias("net_revenue"))
    total = by_store.agg(_sum_money("net_revenue").alias("net_revenue"))
    return by_store.select("store_id", F.lit(False).alias("is_total"), "net_revenue").unionByName(
        total.select(F.lit(None).cast("string").alias("store_id"), F.lit(True).alias("is_total"), "net_revenue")
    )


def inactive_product_revenue(lines: DataFrame) -> DataFrame:
    """In-scope lines and revenue by product activity: true, false, and NULL for unknown products."""
    return lines.groupBy("is_active").agg(
        F.count(F.lit(1)).alias("lines"), _sum_money("net_revenue").alias("net_revenue")
    )


def revenue_by_store_month(lines: DataFrame) -> DataFrame:
    """Completed revenue, orders and lines per (store, create month).

    Orders are counted from a per-order pre-aggregate instead of a DISTINCT,
    which keeps the work map-side combinable.
    """
    per_order = lines.groupBy("store_id", "create_month", "order_id").agg(
        F.sum("net_revenue").alias("net_revenue"), F.count(F.lit(1)).alias("lines")
    )
    return per_order.groupBy("store_id", "create_month").agg(
        _sum_money("net_revenue").alias("net_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("lines").alias("line_count"),
    )


def with_store_attributes(df: DataFrame, stores: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Left lookup of store attributes by ``store_id``; unknown stores get NULLs."""
    return df.join(stores.select("store_id", *columns), "store_id", "left")


def revenue_by_tenant_month(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Completed revenue, stores and orders per (tenant, create month); unknown stores form a NULL tenant."""
    per_store = lines.groupBy("store_id", "create_month", "order_id").agg(F.sum("net_revenue").alias("r")).groupBy(
        "store_id", "create_month"
    ).agg(F.sum("r").alias("r"), F.count(F.lit(1)).alias("orders"))
    return (
        with_store_attributes(per_store, stores, ("tenant_id",))
        .groupBy("tenant_id", "create_month")
        .agg(
            _sum_money("r").alias("net_revenue"),
            F.count(F.lit(1)).alias("stores"),
            F.sum("orders").alias("order_count"),
        )
    )


def revenue_cube_state_category(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue by state and category with both subtotals and a grand total.

    ``level`` tells a subtotal from a NULL state of an unknown store. The grand total
    is there also when no line is.
    """
    per_store = lines.groupBy("store_id", "category").agg(
        F.sum("net_revenue").alias("r"), F.count(F.lit(1)).alias("n")
    )
    rows = with_store_attributes(per_store, stores, ("state",)).select("state", "category", "r", "n")
    # A row that only the grand total counts.
    nothing = lines.sparkSession.range(1).select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in "state category r".split()], F.lit(0).cast("long").alias("n"))
    cube = (
        rows.unionByName(nothing)
        .cube("state", "category")
        .agg(_sum_money("r").alias("net_revenue"), F.sum("n").alias("lines"), F.grouping_id("state", "category").alias("_g"))
        .where("lines > 0 OR _g = 3")
    )
    level = (
        F.when(F.col("_g") == 0, "state_category")
        .when(F.col("_g") == 1, "state")
        .when(F.col("_g") == 2, "category")
        .otherwise("all")
    )
    return cube.select(level.alias("level"), "state", "category", "net_revenue", "lines")


def top_category_by_store_month(lines: DataFrame) -> DataFrame:
    """Per (store, create month) every category with the highest completed revenue."""
    totals = lines.groupBy("store_id", "create_month", "category").agg(_sum_money("net_revenue").alias("category_revenue"))
    return top_by_group(totals, ["store_id", "create_month"], "category_revenue")


def top_products_per_store(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products per store, ties at the boundary kept."""
    totals = lines.groupBy("store_id", "product_id").agg(_sum_money("net_revenue").alias("product_revenue"))
    return top_by_group(totals, ["store_id"], "product_revenue", k, "rank").select(
        "store_id", "product_id", "product_revenue", F.col("rank").cast("int")
    )


def running_daily_revenue(lines: DataFrame) -> DataFrame:
    """Daily revenue per store by create date, with a month-to-date running total."""
    daily = lines.groupBy("store_id", F.to_date("create_ts").alias("create_date")).agg(
        F.coalesce(_sum_money("net_revenue"), F.lit(0).cast(MONEY_SUM)).alias("daily_revenue")
    )
    to_date = Window.partitionBy("store_id", F.trunc("create_date", "month")).orderBy("create_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("month_to_date", F.sum("daily_revenue").over(to_date).cast(MONEY_SUM))


def revenue_growth_by_store(monthly: DataFrame) -> DataFrame:
    """Month-over-month change of each store's revenue; a missing month is not bridged."""
    w = Window.partitionBy("store_id").orderBy("create_month")
    prev_month = F.lag("create_month").over(w)
    prev = F.when(prev_month == F.add_months("create_month", -1), F.lag("net_revenue").over(w))
    out = monthly.select("store_id", "create_month", "net_revenue", prev.cast(MONEY_SUM).alias("prev_revenue"))
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("net_revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return out.withColumn("growth", growth)


def gross_to_net_by_store_month(lines: DataFrame) -> DataFrame:
    """Gross sales, discounts and net revenue per (store, create month); gross - discounts = net."""
    gross = (F.col("quantity") * F.col("unit_price")).cast(MONEY_SUM)
    counted_discount = F.when(F.col("net_revenue").isNotNull(), F.col("discount_amount"))
    return lines.groupBy("store_id", "create_month").agg(
        F.sum(gross).cast(MONEY_SUM).alias("gross"),
        F.sum(counted_discount).cast(MONEY_SUM).alias("discounts"),
        _sum_money("net_revenue").alias("net_revenue"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted_lines"),
    )


def store_category_share(lines: DataFrame) -> DataFrame:
    """Each category's share of its store's revenue (negative or above 1 when lines are negative)."""
    per_cat = revenue_by_store_category(lines)
    store_total = F.sum("category_revenue").over(Window.partitionBy("store_id"))
    # A store's total is NULL when every line is NULL, like revenue_by_store's sum.
    out = per_cat.withColumn("store_revenue", store_total.cast(MONEY_SUM))
    share = F.when(
        F.col("store_revenue") != 0, F.col("category_revenue").cast("double") / F.col("store_revenue").cast("double")
    )
    return out.withColumn("share", share)


def product_revenue_ranking(lines: DataFrame) -> DataFrame:
    """All products ranked by completed revenue over the whole history; unknown products included."""
    per_order = lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("u"), F.sum("net_revenue").alias("r")
    )
    totals = per_order.groupBy("product_id").agg(
        F.sum("u").alias("units"), F.count(F.lit(1)).alias("orders"), _sum_money("r").alias("net_revenue")
    )
    return global_rank(totals, "net_revenue").select("product_id", "units", "orders", "net_revenue", "rank")


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per current order with its clean line count, units and net total.

    ``lines`` are the clean lines of these orders (order columns attached);
    both sides are partitioned on ``order_id``, so the join adds no shuffle.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), _sum_money("net_revenue").alias("net_total")
    )
    return orders.select("order_id", "store_id", "current_status", "create_month").join(per_order, "order_id", "left").select(
        "order_id",
        "store_id",
        "current_status",
        "create_month",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.col("units").cast("bigint").alias("units"),
        "net_total",
    )


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Current orders per (store, create month, status); NULLs are groups of their own."""
    return orders.groupBy("store_id", "create_month", "current_status").agg(F.count(F.lit(1)).alias("orders"))


def refund_rate_by_store(orders: DataFrame) -> DataFrame:
    """Share of settled (completed or refunded) orders that ended refunded, per store and month."""
    agg = orders.where(F.col("create_month").isNotNull()).groupBy("store_id", "create_month").agg(
        F.count_if(F.col("current_status") == "completed").alias("completed"),
        F.count_if(F.col("current_status") == "refunded").alias("refunded"),
    )
    settled = F.col("completed") + F.col("refunded")
    return agg.withColumn("refund_rate", F.when(settled > 0, F.col("refunded") / settled).cast("double"))


def order_net_totals(lines: DataFrame) -> DataFrame:
    """Net total per order over its lines, orders with a NULL total left out."""
    return (
        lines.groupBy("store_id", "create_month", "order_id")
        .agg(_sum_money("net_revenue").alias("order_total"))
        .where(F.col("order_total").isNotNull())
    )


def average_order_value_by_store_month(lines: DataFrame) -> DataFrame:
    """Mean and largest completed order total per (store, create month)."""
    return order_net_totals(lines).groupBy("store_id", "create_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("order_total").cast("double")).alias("avg_order_value"),
        F.max("order_total").alias("max_order_value"),
    )


def order_revenue_fact(orders: DataFrame, items: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Gold fact: one row per clean line of a current order, all statuses and months."""
    order_cols = ("store_id", "customer_id", "current_status", "create_month")
    lines = order_lines(items, products, orders, order_cols)
    return with_store_attributes(lines, stores, ("store_name", "state", "tenant_id")).select(*FACT_COLUMNS)


def store_coverage(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Reconcile the store dimension with the stores current orders use."""
    used = orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("current_orders"), F.count_if(F.col("current_status") == "completed").alias("completed_orders")
    )
    dim = stores.select("store_id", F.lit(True).alias("in_dimension")).dropDuplicates(["store_id"])
    return dim.join(used, "store_id", "full").select(
        "store_id",
        F.coalesce("in_dimension", F.lit(False)).alias("in_dimension"),
        F.coalesce("current_orders", F.lit(0)).cast("bigint").alias("current_orders"),
        F.coalesce("completed_orders", F.lit(0)).cast("bigint").alias("completed_orders"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). ``MODELS`` defines current_orders and clean_items;
# ``SCOPED`` adds the May 2024 completed lines and ``COMPLETED_LINES`` every
# completed line with a known month.
# ---------------------------------------------------------------------------

MODELS_SQL = f"with {current_orders_cte()}, {clean_items_cte()}"

SCOPED_SQL = (
    MODELS_SQL
    + """,
scoped as (
  select i.*, o.store_id, o.create_month, o.create_ts, o.customer_id
  from clean_items i join current_orders o using (order_id)
  where o.current_status = 'completed' and o.create_month = date '2024-05-01')"""
)

DONE_CTE = """,
done as (
  select i.*, o.store_id, o.create_month, o.customer_id
  from clean_items i join current_orders o using (order_id)
  where o.current_status = 'completed' and o.create_month is not null)"""

COMPLETED_LINES_SQL = MODELS_SQL + DONE_CTE

REVENUE_BY_STORE_SQL = SCOPED_SQL + " select store_id, sum(net_revenue)::decimal(38,2) as net_revenue from scoped group by store_id order by store_id"

REVENUE_BY_STORE_CATEGORY_SQL = (
    SCOPED_SQL + " select store_id, category, sum(net_revenue)::decimal(38,2) as category_revenue from scoped group by all"
)

TOP_CATEGORY_PER_STORE_SQL = (
    SCOPED_SQL
    + """, t as (select store_id, category, sum(net_revenue)::decimal(38,2) as category_revenue from scoped group by all)
select store_id, category, category_revenue from (
  select *, rank() over (partition by store_id order by category_revenue desc nulls last) as rk from t) where rk = 1
order by store_id, category"""
)

REVENUE_WITH_TOTAL_SQL = (
    SCOPED_SQL
    + """ select store_id, false as is_total, sum(net_revenue)::decimal(38,2) as net_revenue from scoped group by store_id
union all select null, true, sum(net_revenue)::decimal(38,2) from scoped"""
)

INACTIVE_PRODUCT_REVENUE_SQL = (
    SCOPED_SQL + " select is_active, count(*) as lines, sum(net_revenue)::decimal(38,2) as net_revenue from scoped group by is_active"
)

BY_STORE_MONTH = """ select store_id, create_month, sum(net_revenue)::decimal(38,2) as net_revenue,
  count(distinct order_id) as order_count, count(*) as line_count from done group by all"""

REVENUE_BY_STORE_MONTH_SQL = COMPLETED_LINES_SQL + BY_STORE_MONTH

CORRECTED_REVENUE_BY_STORE_MONTH_SQL = f"with {current_orders_cte()}, {CORRECTED_ITEMS_CTE}" + DONE_CTE + BY_STORE_MONTH

REVENUE_BY_TENANT_MONTH_SQL = (
    COMPLETED_LINES_SQL
    + """ select s.tenant_id, d.create_month, sum(d.net_revenue)::decimal(38,2) as net_revenue,
  count(distinct d.store_id) as stores, count(distinct d.order_id) as order_count
from done d left join stores s using (store_id) group by all"""
)

REVENUE_CUBE_STATE_CATEGORY_SQL = (
    SCOPED_SQL
    + """, x as (select s.state, d.category, d.net_revenue from scoped d left join stores s using (store_id))
select case grouping(state, category) when 0 then 'state_category' when 1 then 'state' when 2 then 'category' else 'all' end as level,
  state, category, sum(net_revenue)::decimal(38,2) as net_revenue, count(*) as lines
from x group by cube (state, category)"""
)

TOP_CATEGORY_BY_STORE_MONTH_SQL = (
    COMPLETED_LINES_SQL
    + """, t as (select store_id, create_month, category, sum(net_revenue)::decimal(38,2) as category_revenue from done group by all)
select store_id, create_month, category, category_revenue from (
  select *, rank() over (partition by store_id, create_month order by category_revenue desc nulls last) as rk from t) where rk = 1"""
)

TOP_PRODUCTS_PER_STORE_SQL = (
    SCOPED_SQL
    + """, t as (select store_id, product_id, sum(net_revenue)::decimal(38,2) as product_revenue from scoped group by all)
select store_id, product_id, product_revenue, rk::int as rank from (
  select *, rank() over (partition by store_id order by product_revenue desc nulls last) as rk from t) where rk <= 10"""
)

RUNNING_DAILY_REVENUE_SQL = (
    SCOPED_SQL
    + """, d as (select store_id, cast(create_ts as date) as create_date,
                coalesce(sum(net_revenue), 0)::decimal(38,2) as daily_revenue from scoped group by all)
select store_id, create_date, daily_revenue,
  sum(daily_revenue) over (partition by store_id order by create_date rows between unbounded preceding and current row)::decimal(38,2) as month_to_date
from d"""
)

REVENUE_GROWTH_BY_STORE_SQL = (
    COMPLETED_LINES_SQL
    + """, m as (select store_id, create_month, sum(net_revenue)::decimal(38,2) as net_revenue from done group by all)
select a.store_id, a.create_month, a.net_revenue, b.net_revenue as prev_revenue,
  case when b.net_revenue <> 0 then (a.net_revenue - b.net_revenue)::double / b.net_revenue::double end as growth
from m a left join m b on a.store_id = b.store_id and b.create_month = a.create_month - interval 1 month"""
)

GROSS_TO_NET_BY_STORE_MONTH_SQL = (
    COMPLETED_LINES_SQL
    + """ select store_id, create_month, sum(quantity * unit_price)::decimal(38,2) as gross,
  sum(case when net_revenue is not null then discount_amount end)::decimal(38,2) as discounts,
  sum(net_revenue)::decimal(38,2) as net_revenue, count(*) filter (where discount_amount > 0) as discounted_lines
from done group by all"""
)

STORE_CATEGORY_SHARE_SQL = (
    SCOPED_SQL
    + """, c as (select store_id, category, sum(net_revenue)::decimal(38,2) as category_revenue from scoped group by all),
s as (select store_id, sum(net_revenue)::decimal(38,2) as store_revenue from scoped group by all)
select c.store_id, c.category, c.category_revenue, s.store_revenue,
  case when s.store_revenue <> 0 then c.category_revenue::double / s.store_revenue::double end as share
from c join s using (store_id)"""
)

PRODUCT_REVENUE_RANKING_SQL = (
    COMPLETED_LINES_SQL
    + """, p as (select product_id, sum(quantity) as units, count(distinct order_id) as orders,
                sum(net_revenue)::decimal(38,2) as net_revenue from done group by product_id)
select product_id, units::bigint as units, orders, net_revenue,
  (rank() over (order by net_revenue desc nulls last))::int as rank from p"""
)

ORDER_TOTALS_SQL = (
    MODELS_SQL
    + """ select o.order_id, o.store_id, o.current_status, o.create_month, count(i.order_item_id) as lines,
  sum(i.quantity)::bigint as units, sum(i.net_revenue)::decimal(38,2) as net_total
from current_orders o left join clean_items i using (order_id) group by all"""
)

ORDER_STATUS_MIX_SQL = (
    f"with {current_orders_cte()} select store_id, create_month, current_status, count(*) as orders "
    "from current_orders group by all"
)

REFUND_RATE_BY_STORE_SQL = f"""with {current_orders_cte()}, a as (
  select store_id, create_month, count(*) filter (where current_status = 'completed') as completed,
         count(*) filter (where current_status = 'refunded') as refunded
  from current_orders where create_month is not null group by all)
select *, case when completed + refunded > 0 then refunded / (completed + refunded) end::double as refund_rate from a"""

AVERAGE_ORDER_VALUE_BY_STORE_MONTH_SQL = (
    COMPLETED_LINES_SQL
    + """, t as (select store_id, create_month, order_id, sum(net_revenue)::decimal(38,2) as total from done group by all)
select store_id, create_month, count(*) as orders, avg(total::double) as avg_order_value, max(total) as max_order_value
from t where total is not null group by all"""
)

ORDER_REVENUE_FACT_SQL = (
    MODELS_SQL
    + """ select i.order_item_id, i.order_id, o.store_id, s.store_name, s.state, s.tenant_id, o.customer_id,
  o.current_status, o.create_month, i.product_id, i.category, i.is_active, i.is_orphan_product, i.quantity,
  i.unit_price, i.discount_amount, i.discount_was_null, i.has_zero_qty, i.has_zero_price, i.has_negative_price,
  i.net_revenue
from clean_items i join current_orders o using (order_id) left join stores s on s.store_id = o.store_id"""
)

STORE_COVERAGE_SQL = f"""with {current_orders_cte()},
u as (select store_id, count(*) as current_orders, count(*) filter (where current_status = 'completed') as completed_orders
      from current_orders group by store_id),
d as (select distinct store_id from stores)
select coalesce(d.store_id, u.store_id) as store_id, d.store_id is not null as in_dimension,
  coalesce(u.current_orders, 0) as current_orders, coalesce(u.completed_orders, 0) as completed_orders
from d full join u on d.store_id = u.store_id"""
