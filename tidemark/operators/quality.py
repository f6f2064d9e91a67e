"""Data-quality profiles, checks and model assertions.

Each check returns counts or offending rows as a DataFrame; nothing is
collected except the three-row assertion result, which a run must inspect to
fail loudly. Checks over the log partition it on ``order_id`` once and let
every per-order and per-event aggregate reuse that partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    KNOWN_STATUSES,
    clean_price,
    event_time_format,
    normalize_status,
    parse_event_time,
)
from tidemark.operators.changelog import EVENT_COLUMNS, EVENT_TIME_SQL, LATEST_ORDER_SQL
from tidemark.operators.lines import BUSINESS_KEY, clean_items_cte, parse_lines
from tidemark.operators.revenue import COMPLETED, REPORT_MONTH, MODELS_SQL, SCOPED_SQL
from tidemark.plans.joins import join_back
from tidemark.plans.sequence import min_after
from tidemark.schemas import MONEY_SUM


class ModelAssertionError(RuntimeError):
    """Raised when a model invariant is violated."""


def status_variant_profile(events: DataFrame) -> DataFrame:
    """Rows per raw status spelling, with the normalised status it maps to."""
    return events.groupBy("order_status").agg(F.count(F.lit(1)).alias("events")).select(
        normalize_status("order_status").alias("status_norm"), "order_status", "events"
    )


def timestamp_format_profile(events: DataFrame, month: dt.date = REPORT_MONTH) -> DataFrame:
    """Rows per timestamp format, and the creates in ``month`` each format carries."""
    t = parse_event_time("event_ts")
    in_month = (F.col("op") == "c") & (F.trunc(t, "month") == F.lit(month))
    return events.groupBy(event_time_format("event_ts").alias("format")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(in_month).alias("creates_in_month")
    )


def line_value_profile(items: DataFrame) -> DataFrame:
    """Count and share of raw lines with each kind of suspect value; every measure is present."""
    price = clean_price("unit_price")
    measures = {
        "rows": F.lit(True),
        "dollar_price": F.col("unit_price").contains("$"),
        "null_price": F.col("unit_price").isNull(),
        "unparseable_price": F.col("unit_price").isNotNull() & price.isNull(),
        "zero_price": price == 0,
        "negative_price": price < 0,
        "null_quantity": F.col("quantity").isNull(),
        "zero_quantity": F.col("quantity") == 0,
        "null_discount": F.col("discount_amount").isNull(),
        "discount_above_value": F.col("discount_amount") > F.col("quantity") * price,
    }
    counts = items.agg(*[F.count_if(c).alias(m) for m, c in measures.items()])
    # The share is computed inside the one-row aggregate, before unpivoting.
    n = F.col("rows")
    shares = counts.select(
        *[F.struct(F.col(m).alias("lines"), F.when(n > 0, F.col(m) / n).cast("double").alias("share")).alias(m) for m in measures]
    )
    long = shares.unpivot([], list(measures), "measure", "v")
    return long.select("measure", F.col("v.lines").alias("lines"), F.col("v.share").alias("share"))


def duplicate_line_report(items: DataFrame) -> DataFrame:
    """Classify repeated lines: business-key duplicates (with survivor), redeliveries, product repeats.

    Three aggregates (per id and key, per business key, per order and
    product), each partial on the map side, are joined back many-to-one, so
    no group of copies is gathered into one task and a hot key can be split
    by adaptive execution.
    """
    per_id = parse_lines(items).groupBy("order_item_id", *BUSINESS_KEY).agg(F.count(F.lit(1)).alias("rows"))
    key = F.struct(*BUSINESS_KEY)
    per_key = per_id.groupBy(*BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("ids_on_key"), F.min("order_item_id").alias("survivor")
    )
    per_product = per_id.groupBy("order_id", "product_id").agg((F.min(key) != F.max(key)).alias("other_key"))
    marked = (
        join_back(per_id, per_key, BUSINESS_KEY)
        .transform(join_back, per_product, ("order_id", "product_id"))
        .select("order_item_id", "rows", "ids_on_key", "survivor", "other_key")
    )
    cls = (
        F.when(F.col("ids_on_key") > 1, "business_duplicate")
        .when(F.col("rows") > 1, "redelivered")
        .when(F.col("other_key"), "product_repeat")
    )
    return (
        marked.withColumn("class", cls)
        .where(F.col("class").isNotNull())
        .select(
            "order_item_id",
            "class",
            F.when(F.col("class") == "business_duplicate", F.col("survivor")).otherwise(F.col("order_item_id")).alias("survivor_id"),
            "rows",
        )
    )


def create_event_check(events: DataFrame) -> DataFrame:
    """Orders without exactly one create, or whose create is not sequence 1."""
    create_seq = F.when(F.col("op") == "c", F.col("event_seq"))
    per_order = events.groupBy("order_id").agg(
        F.count_distinct(create_seq).alias("creates"), F.min(create_seq).alias("first_create_seq")
    )
    problem = (
        F.when(F.col("creates") == 0, "no_create")
        .when(F.col("creates") > 1, "multiple_creates")
        .when(F.col("first_create_seq") != 1, "create_not_first")
    )
    return per_order.withColumn("problem", problem).where(F.col("problem").isNotNull())


def sequence_gap_check(events: DataFrame) -> DataFrame:
    """Orders whose sequence conflicts, does not start at 1, or has gaps (first match wins).

    Three aggregates (event variants, sequence numbers, orders), each partial
    on the map side, so repeated deliveries are combined before any shuffle.
    """
    variants = (
        events.select(*EVENT_COLUMNS)
        .distinct()
        .groupBy("order_id", "event_seq")
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    per_order = variants.groupBy("order_id").agg(
        F.min("event_seq").alias("min_seq"),
        F.max("event_seq").alias("max_seq"),
        F.count(F.lit(1)).alias("distinct_seqs"),
        F.max(F.col("variants") > 1).alias("conflict"),
    )
    problem = (
        F.when(F.col("conflict"), "conflict")
        .when(F.col("min_seq") != 1, "not_from_one")
        .when(F.col("max_seq") - F.col("min_seq") + 1 > F.col("distinct_seqs"), "gap")
    )
    return (
        per_order.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("order_id", "min_seq", "max_seq", "distinct_seqs", "problem")
    )


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Redelivered and replayed events per store.

    An event is the set of rows equal in all columns but ``ingest_ts``; a late
    replay arrives more than an hour after the event's first delivery.
    """
    first = events.groupBy(*EVENT_COLUMNS).agg(F.min("ingest_ts").alias("first_ingest"))
    late = F.col("ingest_ts") > F.col("first_ingest") + F.expr("INTERVAL 1 HOUR")
    # Every row meets its event's first delivery in a many-to-one join; the
    # per-event aggregates below are partial, so no event's rows are gathered.
    arrivals = join_back(events, first, EVENT_COLUMNS).select(
        *EVENT_COLUMNS, late.alias("late")
    )
    per_event = arrivals.groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late")
    )
    return per_event.groupBy("store_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_events"),
        (F.sum("rows") - F.count(F.lit(1))).alias("extra_deliveries"),
        F.sum("late").cast("bigint").alias("late_replays"),
    )


def out_of_order_arrivals(events: DataFrame) -> DataFrame:
    """Rows that arrived after a higher-sequence row of the same order, per store.

    Each (order, sequence) step keeps its first arrival (a partial
    aggregate); the earliest arrival among later steps comes from
    :func:`tidemark.plans.sequence.min_after`, and rows meet it in a
    many-to-one join, so no order is gathered into one task.
    """
    steps = (
        events.where(F.col("order_id").isNotNull() & F.col("event_seq").isNotNull())
        .groupBy("order_id", "event_seq")
        .agg(F.min("ingest_ts").alias("first_in"))
    )
    later = min_after(steps, "order_id", "event_seq", "first_in", "later_in").select("order_id", "event_seq", "later_in")
    flagged = join_back(events.select("store_id", "order_id", "event_seq", "ingest_ts"), later, ("order_id", "event_seq"), "left")
    late = F.coalesce(F.col("later_in") < F.col("ingest_ts"), F.lit(False))
    return flagged.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("out_of_order"),
        F.count_distinct(F.when(late, F.col("order_id"))).alias("orders_affected"),
    )


def event_problem() -> F.Column:
    """First reason a log row cannot be interpreted, or NULL."""
    status = normalize_status("order_status")
    odd_status = (F.col("op") != "d") & (status.isNull() | ~status.isin(*KNOWN_STATUSES))
    return (
        F.when(~F.col("op").isin("c", "u", "d"), "bad_op")
        .when(parse_event_time("event_ts").isNull(), "bad_time")
        .when(odd_status, "bad_status")
    )


def quarantine_bad_events(events: DataFrame) -> DataFrame:
    """Log rows that cannot be interpreted, with the first reason; the models still read them."""
    return events.withColumn("reason", event_problem()).where(F.col("reason").isNotNull())


def event_quality_flags(events: DataFrame) -> DataFrame:
    """Per log row, the quality problems counted by the daily ingestion report."""
    status = normalize_status("order_status")
    return events.select(
        F.to_date("ingest_ts").alias("ingest_date"),
        parse_event_time("event_ts").isNull().alias("bad_time"),
        ((F.col("op") != "d") & (status.isNull() | ~status.isin(*KNOWN_STATUSES))).alias("odd_status"),
        (F.col("order_status").isNotNull() & (F.col("order_status") != status)).alias("raw_variant"),
        F.col("customer_id").isNull().alias("null_customer"),
        (~F.col("op").isin("c", "u", "d")).alias("bad_op"),
    )


EVENT_QUALITY_MEASURES = ("bad_time", "odd_status", "raw_variant", "null_customer", "bad_op")


def event_quality_counts(flags: DataFrame) -> DataFrame:
    """Rows and problem counts per ingestion day, from :func:`event_quality_flags`."""
    return flags.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(m).alias(m) for m in EVENT_QUALITY_MEASURES]
    )


def model_assertions(orders: DataFrame, clean_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Violations of the models' invariants, one row per rule; every count is 0 for correct models.

    The discount rule checks each kept line against its raw row, joined on
    ``(order_id, order_item_id)`` so that the clean lines' partitioning on
    ``order_id`` is reused.
    """
    per_order = orders.agg(
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("one_row_per_order"),
        F.count_if((F.col("latest_op") == "d") & ~F.coalesce(F.col("current_status") == "deleted", F.lit(False))).alias(
            "delete_resolves_deleted"
        ),
    )
    raw = (
        items.select("order_id", "order_item_id", F.col("discount_amount").isNull().alias("raw_null"))
        .dropDuplicates(["order_id", "order_item_id"])
    )
    unflagged = F.col("raw_null") & (F.col("discount_amount").isNull() | ~F.coalesce(F.col("discount_was_null"), F.lit(False)))
    per_line = clean_lines.join(raw, ["order_id", "order_item_id"], "inner").agg(
        F.count_if(unflagged).alias("null_discount_flagged")
    )
    rules = ["one_row_per_order", "delete_resolves_deleted"]
    return (
        per_order.unpivot([], rules, "rule", "violations")
        .unionByName(per_line.unpivot([], ["null_discount_flagged"], "rule", "violations"))
        .select("rule", F.col("violations").cast("bigint").alias("violations"))
    )


def raise_on_violations(assertions: DataFrame) -> None:
    """Fail the run when any invariant count is above zero (the result has three rows)."""
    bad = [(r["rule"], r["violations"]) for r in assertions.collect() if r["violations"]]
    if bad:
        raise ModelAssertionError(f"model assertions violated: {bad}")


def delete_rule_impact(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per store, May 2024 completed revenue with and without the delete-overrides-status rule.

    ``lines`` are clean lines of the month's orders carrying ``store_id``,
    ``current_status`` and ``latest_status`` (the latest event's own status,
    normalised); ``orders`` are the month's current orders with the same
    columns and ``latest_op``.
    """
    with_rule = F.col("current_status") == COMPLETED
    without_rule = F.col("latest_status") == COMPLETED

    def total(cond):
        return F.when(F.count_if(cond) > 0, F.sum(F.when(cond, F.col("net_revenue")))).otherwise(F.lit(0)).cast(MONEY_SUM)

    per_store = lines.where(with_rule | without_rule).groupBy("store_id").agg(
        total(with_rule).alias("revenue_with_rule"), total(without_rule).alias("revenue_without_rule")
    )
    stale = orders.groupBy("store_id").agg(
        F.count_if((F.col("latest_op") == "d") & (F.col("latest_status") == COMPLETED)).alias("stale_deletes")
    )
    return per_store.join(stale, "store_id", "left").select(
        "store_id", "revenue_with_rule", "revenue_without_rule", F.coalesce("stale_deletes", F.lit(0)).cast("bigint").alias("stale_deletes")
    )


def orphan_product_lines(clean_lines: DataFrame) -> DataFrame:
    """Clean lines whose product is missing from the product dimension."""
    return clean_lines.where("is_orphan_product").select("order_item_id", "order_id", "product_id", "net_revenue")


def orphan_order_lines(clean_lines: DataFrame, events: DataFrame) -> DataFrame:
    """Clean lines whose order never appears in the change log; they never reach revenue."""
    logged = events.select("order_id")
    return clean_lines.join(logged, "order_id", "left_anti").select("order_item_id", "order_id", "product_id", "net_revenue")


def control_totals(orders: DataFrame, items: DataFrame, clean_lines: DataFrame, scoped_lines: DataFrame, month: dt.date = REPORT_MONTH) -> DataFrame:
    """The run's control counts, one row per metric."""
    o = orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("current_status") == "deleted").alias("deleted_orders"),
        F.count_if(F.col("create_month") == F.lit(month)).alias("orders_created_in_month"),
        F.count_if(F.col("create_month").isNull()).alias("orders_without_month"),
    ).unpivot([], ["orders", "deleted_orders", "orders_created_in_month", "orders_without_month"], "metric", "value")

    def count(df: DataFrame, metric: str) -> DataFrame:
        return df.agg(F.lit(metric).alias("metric"), F.count(F.lit(1)).alias("value"))

    # One row with both line counts, so that neither table is counted twice for the difference.
    both = count(items, "raw_lines").unionByName(count(clean_lines, "clean_lines"))
    raw, clean = (F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in ("raw_lines", "clean_lines"))
    line_counts = both.agg(raw, clean).withColumn("duplicate_lines_dropped", F.col("raw_lines") - F.col("clean_lines"))
    out = o.unionByName(line_counts.unpivot([], line_counts.columns, "metric", "value"))
    out = out.unionByName(count(scoped_lines, "in_scope_lines"))
    return out.select("metric", F.col("value").cast("bigint").alias("value"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

STATUS_VARIANT_PROFILE_SQL = (
    "select trim(lower(order_status)) as status_norm, order_status, count(*) as events from order_events group by order_status"
)

TIMESTAMP_FORMAT_PROFILE_SQL = """
with f as (
  select op,
    case when regexp_matches(trim(event_ts), '^\\d{4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$')
              and try_strptime(trim(event_ts), '%Y-%m-%d %H:%M:%S') is not null then 'year_first'
         when regexp_matches(trim(event_ts), '^\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{1,2}$')
              and try_strptime(trim(event_ts), '%m/%d/%Y %H:%M') is not null then 'month_first'
         when event_ts is null then 'null' else 'unparseable' end as format,
    coalesce(
      case when regexp_matches(trim(event_ts), '^\\d{4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$')
           then try_strptime(trim(event_ts), '%Y-%m-%d %H:%M:%S') end,
      case when regexp_matches(trim(event_ts), '^\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{1,2}$')
           then try_strptime(trim(event_ts), '%m/%d/%Y %H:%M') end) as t
  from order_events)
select format, count(*) as rows,
  count(*) filter (where op = 'c' and date_trunc('month', t) = date '2024-05-01') as creates_in_month
from f group by format
"""

LINE_VALUE_PROFILE_SQL = """
with p as (select *, try_cast(replace(unit_price, '$', '') as decimal(18,2)) as price from order_items),
c as (select
  count(*) as "rows",
  count(*) filter (where contains(unit_price, '$')) as dollar_price,
  count(*) filter (where unit_price is null) as null_price,
  count(*) filter (where unit_price is not null and price is null) as unparseable_price,
  count(*) filter (where price = 0) as zero_price,
  count(*) filter (where price < 0) as negative_price,
  count(*) filter (where quantity is null) as null_quantity,
  count(*) filter (where quantity = 0) as zero_quantity,
  count(*) filter (where discount_amount is null) as null_discount,
  count(*) filter (where discount_amount > quantity * price) as discount_above_value
  from p)
select measure, lines, case when n > 0 then lines / n end::double as share
from (unpivot (select *, "rows" as n from c) on "rows", dollar_price, null_price, unparseable_price, zero_price,
      negative_price, null_quantity, zero_quantity, null_discount, discount_above_value into name measure value lines)
"""

DUPLICATE_LINE_REPORT_SQL = """
with p as (
  select order_item_id, order_id, product_id, quantity,
         try_cast(replace(unit_price, '$', '') as decimal(18,2)) as unit_price,
         coalesce(discount_amount, 0)::decimal(18,2) as discount_amount
  from order_items),
ids as (select order_item_id, order_id, product_id, quantity, unit_price, discount_amount, count(*) as rows
        from p group by all),
k as (select order_id, product_id, quantity, unit_price, discount_amount,
             count(*) as ids_on_key, min(order_item_id collate "binary") as survivor
      from ids group by all),
op as (select order_id, product_id, count(distinct (quantity, unit_price, discount_amount)) as keys
       from (select distinct order_id, product_id, quantity, unit_price, discount_amount from ids) group by all),
m as (
  select i.order_item_id, i.rows, k.survivor,
    case when k.ids_on_key > 1 then 'business_duplicate' when i.rows > 1 then 'redelivered'
         when op.keys > 1 then 'product_repeat' end as class
  from ids i
  join k on i.order_id = k.order_id and i.product_id = k.product_id
        and i.quantity is not distinct from k.quantity and i.unit_price is not distinct from k.unit_price
        and i.discount_amount = k.discount_amount
  join op on i.order_id = op.order_id and i.product_id = op.product_id)
select order_item_id, class, case when class = 'business_duplicate' then survivor else order_item_id end as survivor_id, rows
from m where class is not null
"""

CREATE_EVENT_CHECK_SQL = """
with o as (select order_id, count(distinct case when op = 'c' then event_seq end) as creates,
                  min(case when op = 'c' then event_seq end) as first_create_seq
           from order_events group by order_id)
select *, case when creates = 0 then 'no_create' when creates > 1 then 'multiple_creates'
               when first_create_seq <> 1 then 'create_not_first' end as problem
from o where creates <> 1 or first_create_seq <> 1
"""

SEQUENCE_GAP_CHECK_SQL = """
with v as (select order_id, event_seq, count(*) as variants from (
    select distinct order_id, store_id, customer_id, event_seq, event_ts, op, order_status from order_events)
  group by all),
o as (select order_id, min(event_seq) as min_seq, max(event_seq) as max_seq, count(*) as distinct_seqs,
             bool_or(variants > 1) as conflict from v group by order_id),
p as (select *, case when conflict then 'conflict' when min_seq <> 1 then 'not_from_one'
                      when max_seq - min_seq + 1 > distinct_seqs then 'gap' end as problem from o)
select order_id, min_seq, max_seq, distinct_seqs, problem from p where problem is not null
"""

DUPLICATE_EVENT_REPORT_SQL = """
with e as (select *, min(ingest_ts) over (partition by order_id, store_id, customer_id, event_seq, event_ts, op, order_status) as first_ingest
           from order_events)
select store_id, count(*) as rows,
  count(distinct (order_id, store_id, customer_id, event_seq, event_ts, op, order_status)) as distinct_events,
  count(*) - count(distinct (order_id, store_id, customer_id, event_seq, event_ts, op, order_status)) as extra_deliveries,
  count(*) filter (where ingest_ts > first_ingest + interval 1 hour) as late_replays
from e group by store_id
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
with f as (select store_id, order_id, exists (select 1 from order_events h where h.order_id = e.order_id
             and h.event_seq > e.event_seq and h.ingest_ts < e.ingest_ts) as late from order_events e)
select store_id, count(*) as rows, count(*) filter (where late) as out_of_order,
  count(distinct case when late then order_id end) as orders_affected
from f group by store_id
"""

QUARANTINE_BAD_EVENTS_SQL = f"""
with e as (select *, {EVENT_TIME_SQL} as t from order_events)
select order_id, store_id, customer_id, event_seq, event_ts, op, order_status, ingest_ts,
  case when op not in ('c', 'u', 'd') then 'bad_op' when t is null then 'bad_time'
       when op <> 'd' and (trim(lower(order_status)) is null
            or trim(lower(order_status)) not in ('pending', 'completed', 'refunded', 'voided')) then 'bad_status'
  end as reason
from e where reason is not null
"""

MODEL_ASSERTIONS_SQL = f"""{MODELS_SQL}
select 'one_row_per_order' as rule, (select count(*) - count(distinct order_id) from current_orders) as violations
union all select 'delete_resolves_deleted', (select count(*) from current_orders
  where latest_op = 'd' and current_status is distinct from 'deleted')
union all select 'null_discount_flagged', (select count(*) from clean_items i join order_items r using (order_item_id)
  where r.discount_amount is null and (i.discount_amount is null or not i.discount_was_null))
"""

DELETE_RULE_IMPACT_SQL = f"""{MODELS_SQL},
latest as (select order_id, trim(lower(order_status)) as latest_status from (
  select *, row_number() over (partition by order_id order by {LATEST_ORDER_SQL}) as rn
  from current_orders__ev) where rn = 1),
o as (select c.*, l.latest_status from current_orders c join latest l using (order_id)
      where c.create_month = date '2024-05-01'),
x as (select i.net_revenue, o.store_id, o.current_status = 'completed' as w, o.latest_status = 'completed' as wo
      from clean_items i join o using (order_id)),
s as (select store_id,
        case when count(*) filter (where w) > 0 then sum(net_revenue) filter (where w) else 0 end::decimal(38,2) as revenue_with_rule,
        case when count(*) filter (where wo) > 0 then sum(net_revenue) filter (where wo) else 0 end::decimal(38,2) as revenue_without_rule
      from x where w or wo group by store_id),
d as (select store_id, count(*) filter (where latest_op = 'd' and latest_status = 'completed') as stale_deletes
      from o group by store_id)
select s.store_id, s.revenue_with_rule, s.revenue_without_rule, coalesce(d.stale_deletes, 0) as stale_deletes
from s left join d using (store_id)
"""

ORPHAN_PRODUCT_LINES_SQL = (
    f"with {clean_items_cte()} select order_item_id, order_id, product_id, net_revenue from clean_items where is_orphan_product"
)

ORPHAN_ORDER_LINES_SQL = f"""with {clean_items_cte()}
select order_item_id, order_id, product_id, net_revenue from clean_items
where order_id not in (select order_id from order_events)
"""

CONTROL_TOTALS_SQL = f"""{SCOPED_SQL}
select 'orders' as metric, (select count(*) from current_orders) as value
union all select 'deleted_orders', (select count(*) from current_orders where current_status = 'deleted')
union all select 'orders_created_in_month', (select count(*) from current_orders where create_month = date '2024-05-01')
union all select 'orders_without_month', (select count(*) from current_orders where create_month is null)
union all select 'raw_lines', (select count(*) from order_items)
union all select 'clean_lines', (select count(*) from clean_items)
union all select 'duplicate_lines_dropped', (select count(*) from order_items) - (select count(*) from clean_items)
union all select 'in_scope_lines', (select count(*) from scoped)
"""

_EVENT_FLAGS_SQL = f"""
with f as (select cast(ingest_ts as date) as ingest_date, {EVENT_TIME_SQL} as t, op, order_status, customer_id,
                  trim(lower(order_status)) as s, store_id, ingest_ts, order_id
           from order_events)"""

STREAM_EVENT_QUALITY_COUNTS_SQL = _EVENT_FLAGS_SQL + """
select ingest_date, count(*) as rows, count(*) filter (where t is null) as bad_time,
  count(*) filter (where op <> 'd' and (s is null or s not in ('pending', 'completed', 'refunded', 'voided'))) as odd_status,
  count(*) filter (where order_status is not null and order_status <> s) as raw_variant,
  count(*) filter (where customer_id is null) as null_customer,
  count(*) filter (where op not in ('c', 'u', 'd')) as bad_op
from f group by ingest_date
"""

STREAM_LATE_ARRIVALS_SQL = _EVENT_FLAGS_SQL + """
select store_id, ingest_date, count(*) as events,
  count(*) filter (where epoch(ingest_ts) - epoch(t) > 86400) as late,
  count(*) filter (where t is null) as unknown_time,
  max(floor((epoch(ingest_ts) - epoch(t)) / 3600))::bigint as max_lag_hours
from f group by all
"""

STREAM_DISTINCT_EVENTS_SQL = """
select order_id, store_id, customer_id, event_seq, event_ts, op, order_status,
  min(ingest_ts) as first_ingest_ts, count(*) as deliveries
from order_events group by all
"""

HOURLY_INGEST_COUNTS_SQL = """
select date_trunc('hour', ingest_ts) as window_start, store_id, count(*) as events,
  count(distinct order_id) as orders, count(*) filter (where op = 'd') as deletes
from order_events group by all
"""
