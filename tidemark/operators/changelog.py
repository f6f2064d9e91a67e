"""Current state of orders from their change log.

The log holds one row per delivered event; each row is a full image of the
order. The latest event is the one with the highest ``event_seq``. Equal
sequence numbers are broken, in order, by: a delete wins, then the later
parsed event time, then the greater raw status, store and customer, then the
op and raw event text, each descending with NULLs last. Timestamps and
arrival order never outrank the sequence number.

An order's state is two structs whose fields follow the tie rule: the
latest event (the greatest struct) and the first create (the least create
struct). Spark orders structs field by field with NULL below any value,
which is exactly "descending with NULLs last". The batch model, incremental
batches and streams all take them with ``max``/``min`` aggregates, which are
partial on the map side (a hot order is reduced before the shuffle),
order-independent and idempotent (see :mod:`tidemark.plans.runs`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import normalize_status, parse_event_time, resolved_status
from tidemark.plans.joins import join_back
from tidemark.plans.sequence import next_and_previous

#: The nine columns of the current-orders model, in order.
CURRENT_ORDER_COLUMNS = (
    "order_id",
    "store_id",
    "customer_id",
    "latest_event_seq",
    "latest_op",
    "current_status",
    "latest_event_ts",
    "create_ts",
    "create_month",
)

#: Columns that identify one event; re-deliveries repeat them and differ only in ingest_ts.
EVENT_COLUMNS = ("order_id", "store_id", "customer_id", "event_seq", "event_ts", "op", "order_status")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, the parsed event timestamp (NULL when unparseable)."""
    return events.withColumn("event_time", parse_event_time("event_ts"))


def latest_key() -> Column:
    """Struct whose ``max`` over an order's events is its latest event (tie rule above)."""
    return F.struct(
        F.col("event_seq").alias("event_seq"),
        (F.col("op") == "d").alias("is_delete"),
        F.col("event_time").alias("event_time"),
        F.col("order_status").alias("order_status"),
        F.col("store_id").alias("store_id"),
        F.col("customer_id").alias("customer_id"),
        F.col("op").alias("op"),
        F.col("event_ts").alias("event_ts"),
    )


def create_key() -> Column:
    """Struct whose ``min`` over creates is the first create: lowest sequence, then earliest time."""
    return F.struct(
        F.col("event_seq").alias("event_seq"),
        F.col("event_time").isNull().alias("no_time"),
        F.col("event_time").alias("event_time"),
    )


def order_state_aggs(keep: Column | None = None, prefix: str = "") -> list[Column]:
    """Aggregates giving an order's latest-event and first-create structs.

    ``keep`` restricts the events that count (for example those that had
    arrived by a moment), so several snapshots fit in one aggregate.
    """
    latest = latest_key() if keep is None else F.when(keep, latest_key())
    is_create = F.col("op") == "c"
    if keep is not None:
        is_create = is_create & keep
    return [
        F.max(latest).alias(f"{prefix}latest"),
        F.min(F.when(is_create, create_key())).alias(f"{prefix}create"),
    ]


def order_state_columns(prefix: str = "") -> list[Column]:
    """Turn the structs of :func:`order_state_aggs` into the current-orders columns."""
    latest, create = F.col(f"{prefix}latest"), F.col(f"{prefix}create")
    return [
        F.col("order_id"),
        latest["store_id"].alias("store_id"),
        latest["customer_id"].alias("customer_id"),
        latest["event_seq"].alias("latest_event_seq"),
        latest["op"].alias("latest_op"),
        resolved_status(latest["op"], latest["order_status"]).alias("current_status"),
        latest["event_time"].alias("latest_event_ts"),
        create["event_time"].alias("create_ts"),
        F.trunc(create["event_time"], "month").alias("create_month"),
    ]


def latest_and_create(events: DataFrame) -> DataFrame:
    """Per order, the latest-event struct ``latest`` and the first-create struct ``create``.

    One ``groupBy("order_id")`` with ``max``/``min`` of the tie-break
    structs. The aggregate is partial on the map side, so an order with a
    huge share of the log (a hot key) is reduced to one row per map task
    before the shuffle instead of landing whole in one task.
    """
    return with_event_time(events).groupBy("order_id").agg(*order_state_aggs())


def first_arrivals(events: DataFrame) -> DataFrame:
    """``order_id, moment, latest``: the greatest event that first arrived at each moment of an order.

    Repeated deliveries are reduced before the shuffle, so an order that is replayed over
    and over reaches later windows with its distinct events only. Those are dealt by order
    once, which serves all that follows by order as well.
    """
    distinct = events.groupBy(*EVENT_COLUMNS).agg(F.min("ingest_ts").alias("moment")).repartition("order_id")
    return with_event_time(distinct).groupBy("order_id", "moment").agg(F.max(latest_key()).alias("latest"))


def order_state(events: DataFrame) -> DataFrame:
    """Current orders plus ``latest_status``: the latest event's own status, normalised.

    ``latest_status`` differs from ``current_status`` only for deletes,
    which carry a stale status that the delete rule overrides.
    """
    return latest_and_create(events).select(
        *order_state_columns(), normalize_status(F.col("latest.order_status")).alias("latest_status")
    )


def current_orders(events: DataFrame) -> DataFrame:
    """Collapse the change log into one current row per order, deleted orders included.

    The month comes from the first create and the status from the latest
    event, so a late refund restates an old month. Orders without a parseable
    create keep a NULL month and fall out of monthly reports. Repeated
    deliveries change nothing.
    """
    return latest_and_create(events).select(*order_state_columns())


def current_orders_as_of(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current orders as known at ``as_of``: only events with ``ingest_ts <= as_of`` count.

    The filter is on a raw column, so it reaches the Parquet scan (and prunes
    ``ingest_date`` partitions of a partitioned log).
    """
    return current_orders(events.where(F.col("ingest_ts") <= F.lit(as_of)))


def status_changes_between(events: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Orders that appeared, or changed status or store, between two as-of snapshots.

    Both snapshots come out of one aggregate over the log (conditional
    ``max``/``min``), so the log is scanned and shuffled once.
    """
    ev = with_event_time(events.where(F.col("ingest_ts") <= F.lit(after)))
    arrived_before = F.col("ingest_ts") <= F.lit(before)
    state = ev.groupBy("order_id").agg(*order_state_aggs(arrived_before, "b_"), *order_state_aggs(None, "a_"))
    b_latest, a_latest = F.col("b_latest"), F.col("a_latest")
    status_before = resolved_status(b_latest["op"], b_latest["order_status"])
    status_after = resolved_status(a_latest["op"], a_latest["order_status"])
    absent = b_latest.isNull()
    return state.where(
        absent
        | ~status_before.eqNullSafe(status_after)
        | ~b_latest["store_id"].eqNullSafe(a_latest["store_id"])
    ).select(
        "order_id",
        absent.alias("absent_before"),
        status_before.alias("status_before"),
        status_after.alias("status_after"),
        b_latest["store_id"].alias("store_before"),
        a_latest["store_id"].alias("store_after"),
    )


def order_status_history(events: DataFrame) -> DataFrame:
    """Type-2 history: every distinct event with its resolved status and the range it was current.

    Re-deliveries are removed first (a partial aggregate). ``next_seq`` is
    the smallest greater sequence of the same order, taken along the
    order's distinct sequence numbers by
    :func:`tidemark.plans.sequence.next_and_previous`; ``is_current`` marks
    the event that :func:`current_orders` picks (the order's greatest
    tie-break struct, joined back). No order is gathered into one task.
    """
    distinct = with_event_time(events.select(*EVENT_COLUMNS).dropDuplicates(list(EVENT_COLUMNS)))
    seqs = distinct.where(F.col("order_id").isNotNull() & F.col("event_seq").isNotNull()).select("order_id", "event_seq").distinct()
    nexts = next_and_previous(seqs, "order_id", "event_seq", "event_seq").select("order_id", "event_seq", "next_event_seq")
    latest = distinct.groupBy("order_id").agg(F.max(latest_key()).alias("_latest"))
    return (
        join_back(distinct, nexts, ("order_id", "event_seq"), "left")
        .transform(join_back, latest, ("order_id",))
        .select(
            "order_id",
            "event_seq",
            "op",
            resolved_status("op", "order_status").alias("status"),
            "store_id",
            "customer_id",
            "event_time",
            F.col("next_event_seq").alias("next_seq"),
            (latest_key() == F.col("_latest")).alias("is_current"),
        )
    )


def status_transition_counts(events: DataFrame) -> DataFrame:
    """Count moves between resolved statuses from one event sequence to the next.

    Per order and sequence number one event is chosen by the latest-event tie
    rule (a partial struct aggregate); the previous step's status comes from
    :func:`tidemark.plans.sequence.next_and_previous`. Orders with a
    transition are counted in a second, pre-aggregated step instead of a
    DISTINCT, so no order list is gathered per pair.
    """
    per_seq = (
        with_event_time(events.where(F.col("order_id").isNotNull() & F.col("event_seq").isNotNull()))
        .groupBy("order_id", "event_seq")
        .agg(F.max(latest_key()).alias("e"))
        .select(
            "order_id",
            "event_seq",
            F.struct(resolved_status(F.col("e.op"), F.col("e.order_status")).alias("status")).alias("step"),
        )
    )
    # ``prev_step`` is a NULL struct only for an order's first step.
    moves = next_and_previous(per_seq, "order_id", "event_seq", "step").where(F.col("prev_step").isNotNull())
    return (
        moves.groupBy(F.col("prev_step.status").alias("from_status"), F.col("step.status").alias("to_status"), "order_id")
        .count()
        .groupBy("from_status", "to_status")
        .agg(F.sum("count").alias("transitions"), F.count(F.lit(1)).alias("orders"))
    )


def store_moves(events: DataFrame) -> DataFrame:
    """Orders whose events name more than one store: where they started and where they ended.

    The first event is the lowest sequence; ties follow the latest-event rule,
    so it is the ``max`` of the tie-break struct with the sequence negated.
    """
    first_key = latest_key().withField("event_seq", -F.col("event_seq"))
    return (
        with_event_time(events)
        .groupBy("order_id")
        .agg(
            F.max(first_key).alias("first"),
            F.max(latest_key()).alias("latest"),
            F.count_distinct("store_id").alias("stores"),
        )
        .where(F.col("stores") > 1)
        .select(
            "order_id",
            F.col("first.store_id").alias("first_store"),
            F.col("latest.store_id").alias("current_store"),
            "stores",
        )
    )


def lost_customer_attribution(events: DataFrame) -> DataFrame:
    """Orders whose current row has no customer although an earlier event named one."""
    known = F.when(F.col("customer_id").isNotNull(), latest_key())
    return (
        with_event_time(events)
        .groupBy("order_id")
        .agg(F.max(latest_key()).alias("latest"), F.max(known).alias("known"))
        .where(F.col("latest.customer_id").isNull() & F.col("known").isNotNull())
        .select(
            "order_id",
            F.col("known.customer_id").alias("last_known_customer"),
            resolved_status(F.col("latest.op"), F.col("latest.order_status")).alias("current_status"),
        )
    )


def time_to_complete_by_store(events: DataFrame) -> DataFrame:
    """Minutes from create to first completion, per current store, over completed orders.

    The first completion is the lowest-sequence update whose status
    normalises to 'completed' (earliest time on a tie). Minutes are whole and
    truncated toward zero; skewed clocks can make them negative, and they are
    kept. The state and the completion come out of the same aggregate.
    """
    is_completion = (F.col("op") == "u") & (normalize_status("order_status") == "completed")
    completion = F.min(F.when(is_completion, create_key())).alias("done")
    per_order = (
        with_event_time(events)
        .groupBy("order_id")
        .agg(*order_state_aggs(), completion)
        .select(*order_state_columns(), F.col("done.event_time").alias("completed_ts"))
        .where((F.col("current_status") == "completed") & F.col("create_ts").isNotNull() & F.col("completed_ts").isNotNull())
        .select("store_id", (F.timestamp_diff("SECOND", F.col("create_ts"), F.col("completed_ts")) / 60).cast("bigint").alias("minutes"))
    )
    return per_order.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("minutes").cast("double").alias("avg_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the results above, over the raw tables as views.
# ---------------------------------------------------------------------------

#: Event time parsed by the same two formats, in DuckDB.
EVENT_TIME_SQL = (
    "coalesce("
    "case when regexp_matches(trim(event_ts), '^\\d{4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2}$') "
    "then try_strptime(trim(event_ts), '%Y-%m-%d %H:%M:%S') end, "
    "case when regexp_matches(trim(event_ts), '^\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{1,2}$') "
    "then try_strptime(trim(event_ts), '%m/%d/%Y %H:%M') end)"
)

#: Ordering of one order's events, latest first.
LATEST_ORDER_SQL = (
    "event_seq desc, (op = 'd') desc, event_time desc nulls last, order_status desc nulls last, "
    "store_id desc nulls last, customer_id desc nulls last, op desc, event_ts desc nulls last"
)


def current_orders_cte(source: str = "order_events", name: str = "current_orders") -> str:
    """CTEs (without WITH) defining current orders from the log relation ``source``."""
    return f"""
{name}__ev as (select *, {EVENT_TIME_SQL} as event_time from {source}),
{name}__latest as (
  select * from (select *, row_number() over (partition by order_id order by {LATEST_ORDER_SQL}) as rn
                 from {name}__ev) where rn = 1),
{name}__create as (
  select order_id, event_time as create_ts from (
    select order_id, event_time, row_number() over (partition by order_id order by event_seq, event_time nulls last) as rn
    from {name}__ev where op = 'c') where rn = 1),
{name} as (
  select l.order_id, l.store_id, l.customer_id, l.event_seq as latest_event_seq, l.op as latest_op,
         case when l.op = 'd' then 'deleted' else trim(lower(l.order_status)) end as current_status,
         l.event_time as latest_event_ts, c.create_ts, cast(date_trunc('month', c.create_ts) as date) as create_month
  from {name}__latest l left join {name}__create c using (order_id))"""


CURRENT_ORDERS_SQL = f"with {current_orders_cte()} select * from current_orders"

CURRENT_ORDERS_AS_OF_SQL = (
    "with logged as (select * from order_events where ingest_ts <= timestamp '2024-06-01 00:00:00'), "
    f"{current_orders_cte('logged')} select * from current_orders"
)

STATUS_CHANGES_BETWEEN_SQL = f"""
with before_log as (select * from order_events where ingest_ts <= timestamp '2024-05-01 00:00:00'),
after_log as (select * from order_events where ingest_ts <= timestamp '2024-06-01 00:00:00'),
{current_orders_cte('before_log', 'b')},
{current_orders_cte('after_log', 'a')}
select a.order_id, b.order_id is null as absent_before, b.current_status as status_before,
       a.current_status as status_after, b.store_id as store_before, a.store_id as store_after
from a left join b using (order_id)
where b.order_id is null or b.current_status is distinct from a.current_status
   or b.store_id is distinct from a.store_id
"""

ORDER_STATUS_HISTORY_SQL = f"""
with ev as (select distinct order_id, store_id, customer_id, event_seq, event_ts, op, order_status from order_events),
ev2 as (select *, {EVENT_TIME_SQL} as event_time from ev),
ranked as (select *, row_number() over (partition by order_id order by {LATEST_ORDER_SQL}) as rn from ev2)
select order_id, event_seq, op,
       case when op = 'd' then 'deleted' else trim(lower(order_status)) end as status,
       store_id, customer_id, event_time,
       (select min(x.event_seq) from ev x where x.order_id = r.order_id and x.event_seq > r.event_seq) as next_seq,
       rn = 1 as is_current
from ranked r
"""

STATUS_TRANSITION_COUNTS_SQL = f"""
with ev as (select *, {EVENT_TIME_SQL} as event_time from order_events),
per_seq as (
  select order_id, event_seq, case when op = 'd' then 'deleted' else trim(lower(order_status)) end as status
  from (select *, row_number() over (partition by order_id, event_seq order by {LATEST_ORDER_SQL}) as rn from ev)
  where rn = 1),
moves as (
  select order_id, lag(status) over (partition by order_id order by event_seq) as from_status, status as to_status,
         row_number() over (partition by order_id order by event_seq) as n
  from per_seq)
select from_status, to_status, count(*) as transitions, count(distinct order_id) as orders
from moves where n > 1 group by all
"""

STORE_MOVES_SQL = f"""
with {current_orders_cte()},
first_ev as (
  select order_id, store_id as first_store from (
    select *, row_number() over (partition by order_id order by event_seq asc, (op = 'd') desc,
      event_time desc nulls last, order_status desc nulls last, store_id desc nulls last,
      customer_id desc nulls last, op desc, event_ts desc nulls last) as rn
    from current_orders__ev) where rn = 1),
counts as (select order_id, count(distinct store_id) as stores from order_events group by order_id)
select f.order_id, f.first_store, c.store_id as current_store, n.stores
from first_ev f join counts n using (order_id) join current_orders c using (order_id)
where n.stores > 1
"""

LOST_CUSTOMER_ATTRIBUTION_SQL = f"""
with {current_orders_cte()},
known as (
  select order_id, customer_id as last_known_customer from (
    select *, row_number() over (partition by order_id order by {LATEST_ORDER_SQL}) as rn
    from current_orders__ev where customer_id is not null) where rn = 1)
select c.order_id, k.last_known_customer, c.current_status
from current_orders c join known k using (order_id)
where c.customer_id is null
"""

TIME_TO_COMPLETE_BY_STORE_SQL = f"""
with {current_orders_cte()},
done as (
  select order_id, event_time as completed_ts from (
    select *, row_number() over (partition by order_id order by event_seq, event_time nulls last) as rn
    from current_orders__ev where op = 'u' and trim(lower(order_status)) = 'completed') where rn = 1),
per_order as (
  select c.store_id, trunc(epoch(d.completed_ts - c.create_ts) / 60)::bigint as minutes
  from current_orders c join done d using (order_id)
  where c.current_status = 'completed' and c.create_ts is not null and d.completed_ts is not null)
select store_id, count(*) as orders, avg(minutes)::double as avg_minutes, max(minutes) as max_minutes
from per_order group by store_id
"""
