"""Neighbours and later minima along each key's sequence, without one task per key.

A window over ``order_id`` would buffer an order's whole group in one task. The
functions here take one row per (key, step) and cut every key's steps into ranges
of ``WIDTH`` step numbers. The window runs per (key, range), so no task holds more
than ``WIDTH`` rows of a key, and values that cross an edge come from one summary
row for each range. Step numbers must not be NULL; callers drop such rows first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Step numbers in one range.
WIDTH = 1_000_000
RANGE = "_range"


def in_ranges(steps: DataFrame, seq: str) -> DataFrame:
    return steps.withColumn(RANGE, F.floor(F.col(seq) / WIDTH))


def _with_carries(local: DataFrame, parts: DataFrame, key: str, aggs: list[Column], carries: list[Column]) -> DataFrame:
    """Join ``carries``, computed along the ranges of each key from ``aggs`` of each range."""
    edges = parts.groupBy(key, RANGE).agg(*aggs)
    return local.join(edges.select(key, RANGE, *carries), [key, RANGE])


def next_and_previous(steps: DataFrame, key: str, seq: str, value: str) -> DataFrame:
    """Add ``next_<value>`` and ``prev_<value>``: ``value`` at the following and preceding step of the key."""
    parts = in_ranges(steps, seq)
    w = Window.partitionBy(key, RANGE).orderBy(seq)
    # Wrapped in a struct, a missing neighbour (NULL struct) differs from a NULL value.
    local = parts.select(
        "*",
        F.lead(F.struct(F.col(value).alias("v")), 1).over(w).alias("_next"),
        F.lag(F.struct(F.col(value).alias("v")), 1).over(w).alias("_prev"),
    )
    over_ranges = Window.partitionBy(key).orderBy(RANGE)
    joined = _with_carries(
        local,
        parts,
        key,
        [F.min_by(F.col(value), F.col(seq)).alias("_first"), F.max_by(F.col(value), F.col(seq)).alias("_last")],
        [F.lead("_first").over(over_ranges).alias("_carry_next"), F.lag("_last").over(over_ranges).alias("_carry_prev")],
    )
    return joined.select(
        *steps.columns,
        F.when(F.col("_next").isNotNull(), F.col("_next.v")).otherwise(F.col("_carry_next")).alias(f"next_{value}"),
        F.when(F.col("_prev").isNotNull(), F.col("_prev.v")).otherwise(F.col("_carry_prev")).alias(f"prev_{value}"),
    )


def min_after(steps: DataFrame, key: str, seq: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the least ``value`` over the key's steps with a greater ``seq`` (NULL if none)."""
    parts = in_ranges(steps, seq)
    later = Window.partitionBy(key, RANGE).orderBy(seq).rowsBetween(1, Window.unboundedFollowing)
    local = parts.select("*", F.min(value).over(later).alias("_local"))
    later_ranges = Window.partitionBy(key).orderBy(RANGE).rowsBetween(1, Window.unboundedFollowing)
    joined = _with_carries(
        local,
        parts,
        key,
        [F.min(value).alias("_range_min")],
        [F.min("_range_min").over(later_ranges).alias("_carry")],
    )
    return joined.select(*steps.columns, F.least("_local", "_carry").alias(out))
