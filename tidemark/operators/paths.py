"""The steps that many orders go through one after another.

An order's steps are its events by sequence number, one for each number, as status words.
Sequential pattern mining then finds every list of steps that enough orders contain in
that order, whatever lies in between. Orders are grouped by what their patterns start
with and each group is mined apart, so no task needs all orders.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import resolved_status
from tidemark.operators.changelog import latest_key, with_event_time
from tidemark.session import computed_once

MOVED = "@moved"


def order_steps(events: DataFrame) -> DataFrame:
    """``order_id, steps``: the status of each step, marked where the order moved to another store.

    Of events with the same number the one that would be current counts.
    """
    chosen = with_event_time(events).groupBy("order_id", "event_seq").agg(F.max(latest_key()).alias("e"))
    status = F.coalesce(resolved_status(F.col("e.op"), F.col("e.order_status")), F.lit(""))
    step = F.struct("event_seq", status.alias("status"), F.col("e.store_id").alias("store_id"))
    listed = chosen.groupBy("order_id").agg(F.sort_array(F.collect_list(step)).alias("all"))

    def text(step, at):
        before = F.get(F.col("all"), at - 1)
        moved = (at > 0) & ~before["store_id"].eqNullSafe(step["store_id"])
        return F.concat(step["status"], F.when(moved, MOVED).otherwise(""))

    return listed.select("order_id", F.transform("all", text).alias("steps"))


def frequent_paths(steps: DataFrame, min_support: float = 0.001) -> DataFrame:
    """``path, length, orders, support`` of every path that at least ``min_support`` of the orders contain."""
    steps = computed_once(steps)
    n, longest = steps.agg(F.count(F.lit(1)), F.max(F.size("steps"))).first()
    if not n:
        return steps.selectExpr("steps AS path", "0 AS length", "0L AS orders", "0D AS support")
    sequences = steps.select(F.transform("steps", lambda s: F.array(s)).alias("sequence"))
    # A little below the limit, so that rounding loses no path that just meets it.
    miner = PrefixSpan(minSupport=min_support * (1 - 1e-9), maxPatternLength=longest, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences).select(F.flatten("sequence").alias("path"), F.col("freq").alias("orders"))
    return found.select("path", F.size("path").alias("length"), "orders", (F.col("orders") / F.lit(n)).alias("support"))
