"""Orders that nobody moves on: each is reported once, after it stayed pending for seven days.

The change log is read as a stream in arrival order. What a micro-batch changes is stored
as *moments*: an arrival at which an order got a new latest event. Every moment names the
wait it belongs to by the arrival at which that wait began, so a wait is judged from its
own rows alone. Its time is up in exactly one micro-batch, the first to reach that time,
and only the waits of that batch are read then; no order needs a timer or is looked at
again and again.

Replays, late events of lower sequence and updates that leave an order pending belong to
the wait that is under way and do not begin it anew. The moments and reports of a
micro-batch count from one row in the progress log onwards (see
:mod:`tidemark.plans.runs`), so a stop at any point loses no order and reports none twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import resolved_status
from tidemark.operators.changelog import current_orders_cte, first_arrivals
from tidemark.plans.runs import RunStore
from tidemark.schemas import ORDER_EVENTS
from tidemark.streaming.log_streams import DEFAULT_FILES_PER_BATCH, read_log_stream, run_to_end

PATIENCE = dt.timedelta(days=7)
REPORT = "order_id string, store_id string, customer_id string, pending_since timestamp_ntz, reported_at timestamp_ntz"


def _is_pending(event):
    return F.coalesce(resolved_status(event["op"], event["order_status"]) == "pending", F.lit(False))


def moments(arrived: DataFrame, known: DataFrame) -> DataFrame:
    """``order_id, moment, latest, since, pending`` of every arrival that gave an order a new latest event.

    ``since`` is when the wait began that the order is in at that moment, or that ended at
    it. ``known`` holds the last moment of the orders that were seen before; it comes first,
    so events that are delivered to this function again change nothing.
    """
    nothing = F.lit(None)
    rows = known.select("order_id", "moment", "latest", "since", "pending", F.lit(True).alias("old")).unionByName(
        arrived.select(
            "order_id",
            "moment",
            "latest",
            nothing.cast("timestamp_ntz").alias("since"),
            _is_pending(F.col("latest")).alias("pending"),
            F.lit(False).alias("old"),
        )
    )
    in_order = Window.partitionBy("order_id").orderBy(F.desc("old"), "moment")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    highest = F.max("latest").over(before)
    risen = rows.withColumn("_highest", highest).where("_highest IS NULL OR latest > _highest")
    waited = F.coalesce(F.lag("pending").over(in_order), F.lit(False))
    begins = F.when(F.col("old"), F.when(F.col("pending"), F.col("since"))).when(F.col("pending") & ~F.col("_waited"), F.col("moment"))
    begun = risen.withColumn("_waited", waited).withColumn("_begins", begins)
    wait = F.last("_begins", ignorenulls=True).over(in_order)
    dated = begun.withColumn("since", F.when(F.col("pending") | F.col("_waited"), wait))
    return dated.where(~F.col("old")).select("order_id", "moment", "latest", "since", "pending")


def stalls(of_waits: DataFrame, patience: dt.timedelta = PATIENCE) -> DataFrame:
    """The report's columns for every wait that outlasts ``patience``; ``of_waits`` has all moments of these waits."""
    up = F.col("since") + F.lit(patience)
    waits = of_waits.groupBy("order_id", "since").agg(
        F.min(F.when(~F.col("pending"), F.col("moment"))).alias("ended"),
        F.max(F.when(F.col("pending") & (F.col("moment") <= up), F.col("latest"))).alias("state"),
    )
    return waits.where(F.col("ended").isNull() | (F.col("ended") > up)).select(
        "order_id", "state.store_id", "state.customer_id", F.col("since").alias("pending_since"), up.alias("reported_at")
    )


class StallWatch:
    """The moments of all orders and the reports made so far, kept under one folder."""

    def __init__(self, spark: SparkSession, root: str, patience: dt.timedelta = PATIENCE):
        self.patience = patience
        self.runs = RunStore(spark, root)
        nothing = first_arrivals(spark.createDataFrame([], ORDER_EVENTS))
        schema = nothing.selectExpr("order_id", "moment", "latest", "moment AS since", "true AS pending").schema
        self.runs.add_table("moments", schema, self._needed)
        self.runs.add_table("reports", spark.createDataFrame([], REPORT).schema, lambda rows: rows)

    @staticmethod
    def _last(rows: DataFrame) -> DataFrame:
        fields = F.struct("moment", "latest", "since", "pending")
        return rows.groupBy("order_id").agg(F.max_by(fields, "moment").alias("m")).select("order_id", "m.*")

    def _needed(self, rows: DataFrame) -> DataFrame:
        """The last moment of each order, and all moments of waits whose time is not up yet."""
        running = F.coalesce(F.col("since") > F.lit(self.runs.upto - self.patience), F.lit(False))
        return rows.where(running).unionByName(self._last(rows).where(~running))

    def apply(self, events: DataFrame) -> None:
        """Take in the next events to arrive, and report the orders whose time is up by the last of them."""
        events = events.persist()
        upto = events.agg(F.max("ingest_ts")).first()[0]
        if upto is not None:
            self._apply(events, upto)
        events.unpersist()

    def _apply(self, events: DataFrame, upto: dt.datetime) -> None:
        arrived = first_arrivals(events)
        touched = self.runs.known_before("moments").join(events.select("order_id").distinct(), "order_id", "left_semi")
        self.runs.write("moments", moments(arrived, self._last(touched)))
        due = self.runs.rows("moments").where(F.col("since") <= F.lit(upto - self.patience))
        if self.runs.upto is not None:
            due = due.where(F.col("since") > F.lit(self.runs.upto - self.patience))
        first = stalls(due, self.patience).groupBy("order_id").agg(
            F.min_by(F.struct("store_id", "customer_id", "pending_since", "reported_at"), "pending_since").alias("r")
        )
        new = first.select("order_id", "r.*").join(self.runs.known_before("reports"), "order_id", "left_anti")
        self.runs.write("reports", new)
        self.runs.commit(max(upto, self.runs.upto or upto))

    def reports(self) -> DataFrame:
        return self.runs.rows("reports")


def stream_stalled_orders(
    spark: SparkSession, landing: str, root: str, stop_after: int | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Watch the streamed log for stalled orders; returns the table of reports."""
    watch = StallWatch(spark, f"{root}/stalled")
    run_to_end(read_log_stream(spark, landing, files_per_batch), f"{root}/_checkpoint", lambda b, _: watch.apply(b), stop_after)
    return watch.reports()


#: The same in DuckDB, by brute force: one snapshot of an order for each moment at which it had events.
STALLED_ORDERS_SQL = f"""
with arrivals as (select distinct order_id, ingest_ts from order_events),
snapshots as (
  select a.order_id || ' ' || epoch_us(a.ingest_ts) as order_id, e.* exclude (order_id)
  from arrivals a join order_events e on e.order_id = a.order_id and e.ingest_ts <= a.ingest_ts),
{current_orders_cte('snapshots', 'states')},
known as (
  select regexp_extract(order_id, '^(.*) ', 1) as order_id, make_timestamp(regexp_extract(order_id, ' ([0-9]+)$', 1)::bigint) as moment,
         store_id, customer_id, coalesce(current_status = 'pending', false) as pending
  from states),
steps as (
  select order_id, moment, pending, coalesce(lag(pending) over w, false) as waited,
         min(case when not pending then moment end) over (w rows between 1 following and unbounded following) as ended
  from known window w as (partition by order_id order by moment)),
first_stalls as (
  select order_id, min(moment) as pending_since, min(moment) + interval 168 hour as reported_at
  from steps
  where pending and not waited and (ended is null or ended > moment + interval 168 hour)
    and moment + interval 168 hour <= (select max(ingest_ts) from order_events)
  group by order_id)
select f.order_id, arg_max(struct_pack(s := k.store_id), k.moment).s as store_id,
       arg_max(struct_pack(c := k.customer_id), k.moment).c as customer_id, f.pending_since, f.reported_at
from first_stalls f join known k on k.order_id = f.order_id and k.moment <= f.reported_at
group by f.order_id, f.pending_since, f.reported_at
"""
