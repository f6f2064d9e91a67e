"""What was known about an order's customer when the order arrived.

A model that is trained on today's tables learns from refunds and completions that nobody
could know of when the order came in. Here every earlier order counts in the state that
its events had given it by then.

An order adds to its customer's account when it is placed, and again whenever its state
changes. The history of a new order is the sum of all that was added before it. A house
account may hold a large share of all orders, so sums run within one customer's day, and
over the totals of the days before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import resolved_status
from tidemark.operators.changelog import current_orders_cte, first_arrivals
from tidemark.operators.lines import clean_items_cte
from tidemark.operators.revenue import COMPLETED
from tidemark.schemas import MONEY_SUM

#: The day of entries whose time is unknown.
BEFORE_ALL = dt.date(1000, 1, 1)
COUNTS = ("orders", "completed", "refunded", "spent")


def placings(events: DataFrame) -> DataFrame:
    """``order_id, customer_id, placed_at`` of each order's first create to arrive, if it names a customer."""
    zero = F.lit("1970-01-01").cast("timestamp_ntz")
    time, number = F.col("ingest_ts"), F.col("event_seq")
    # The greatest of these is the earliest create, and among equals that of the greatest customer.
    key = F.struct(time.isNull(), (zero - time).alias("back"), number.isNull(), -number, "customer_id")
    first = events.where("op = 'c'").groupBy("order_id").agg(F.max(key).alias("p"))
    return first.select("order_id", "p.customer_id", (zero - F.col("p.back")).alias("placed_at")).where("customer_id IS NOT NULL")


def account_entries(events: DataFrame, placed: DataFrame, totals: DataFrame) -> DataFrame:
    """``customer_id, at`` and what an order adds then; what is known before its placing counts from the placing on."""
    so_far = Window.partitionBy("order_id").orderBy("moment")
    state = F.max("latest").over(so_far)
    states = first_arrivals(events).select("order_id", "moment", state.alias("s"))
    status = states.select("order_id", "moment", resolved_status("s.op", "s.order_status").alias("status"))
    moved = status.withColumn("before", F.lag("status").over(so_far)).where("NOT status <=> before")
    change = lambda word: F.coalesce(F.col("status") == word, F.lit(False)).cast("long") - F.coalesce(
        F.col("before") == word, F.lit(False)
    ).cast("long")
    changes = (
        moved.join(placed, "order_id")
        .join(totals, "order_id", "left")
        .select(
            "customer_id",
            F.greatest("moment", "placed_at").alias("at"),
            F.lit(0).cast("long").alias("orders"),
            change(COMPLETED).alias("completed"),
            change("refunded").alias("refunded"),
            (change(COMPLETED) * F.coalesce("total", F.lit(0))).cast(MONEY_SUM).alias("spent"),
        )
    )
    nothing = F.lit(0)
    new = placed.select(
        "customer_id",
        F.col("placed_at").alias("at"),
        F.lit(1).cast("long").alias("orders"),
        nothing.cast("long").alias("completed"),
        nothing.cast("long").alias("refunded"),
        nothing.cast(MONEY_SUM).alias("spent"),
    )
    return new.unionByName(changes)


def customer_history_at_order(events: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for each order placed by a known customer; ``lines`` are priced, distinct lines."""
    placed = placings(events)
    totals = lines.groupBy("order_id").agg(F.sum("net_revenue").alias("total"))
    # The day is never null and ``placed`` comes first: only then do both readers below ask for the same rows, which Spark shuffles once.
    day = F.coalesce(F.to_date("at"), F.lit(BEFORE_ALL)).alias("day")
    placed_then = F.max(F.when(F.col("orders") > 0, F.col("at"))).alias("placed")
    sums = [F.sum(c).cast(MONEY_SUM if c == "spent" else "long").alias(c) for c in COUNTS]
    entries = account_entries(events, placed, totals).groupBy("customer_id", "at").agg(placed_then, *sums).withColumn("day", day)

    def before(window, prefix):
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        counts = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{prefix}{c}") for c in COUNTS]
        return [*counts, F.max("placed").over(earlier).alias(f"{prefix}placed")]

    in_day = entries.select("customer_id", "day", "at", "placed", *before(Window.partitionBy("customer_id", "day").orderBy("at"), "day_"))
    days = entries.groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("placed").alias("placed"))
    past = days.select("customer_id", "day", *before(Window.partitionBy("customer_id").orderBy("day"), "past_"))
    known = in_day.where("placed IS NOT NULL").join(past, ["customer_id", "day"]).withColumnRenamed("at", "placed_at")
    total = lambda c, t: (F.col(f"day_{c}") + F.col(f"past_{c}")).cast(t)
    return placed.join(known, ["customer_id", "placed_at"]).select(
        "order_id",
        "customer_id",
        "placed_at",
        total("orders", "long").alias("previous_orders"),
        total("completed", "long").alias("completed_before"),
        total("refunded", "long").alias("refunded_before"),
        total("spent", MONEY_SUM).alias("spent_before"),
        F.coalesce("day_placed", "past_placed").alias("last_placed_at"),
    )


#: The same in DuckDB, by brute force: for each order, a snapshot of each of its customer's earlier ones.
CUSTOMER_HISTORY_AT_ORDER_SQL = f"""
with placed as (
  select order_id, customer_id, ingest_ts as placed_at from (
    select *, row_number() over (partition by order_id order by ingest_ts, event_seq, customer_id desc nulls last) as rn
    from order_events where op = 'c') where rn = 1 and customer_id is not null),
earlier as (
  select p.order_id, q.order_id as other, q.placed_at as other_placed, p.placed_at
  from placed p join placed q on q.customer_id = p.customer_id and q.placed_at < p.placed_at),
snapshots as (
  select p.order_id || ' ' || p.other as order_id, e.* exclude (order_id)
  from earlier p join order_events e on e.order_id = p.other and e.ingest_ts < p.placed_at),
{current_orders_cte('snapshots', 'states')}, {clean_items_cte()},
totals as (select order_id, sum(net_revenue) as total from clean_items group by order_id),
history as (
  select p.order_id, count(*) as previous_orders, count(*) filter (s.current_status = 'completed') as completed_before,
         count(*) filter (s.current_status = 'refunded') as refunded_before,
         sum(t.total) filter (s.current_status = 'completed') as spent, max(p.other_placed) as last_placed_at
  from earlier p join states s on s.order_id = p.order_id || ' ' || p.other left join totals t on t.order_id = p.other
  group by p.order_id)
select order_id, customer_id, placed_at, coalesce(previous_orders, 0) as previous_orders, coalesce(completed_before, 0) as completed_before,
       coalesce(refunded_before, 0) as refunded_before, coalesce(spent, 0)::decimal(38,2) as spent_before, last_placed_at
from placed left join history using (order_id)
"""
