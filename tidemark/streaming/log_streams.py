"""Streaming jobs that read the change log as it lands.

The source is the log landed by ingestion date (Parquet files), read with
``readStream`` in arrival order, a bounded number of files per micro-batch.
Every job keeps a checkpoint; stopping after any micro-batch and starting
again from the checkpoint resumes where it left off, with no event lost or
counted twice.

Late events of any age must be applied, so no job here sets a watermark on the
time that events state; one on their arrival drops nothing. Two patterns are used:

* Keyed state that must live as long as the data (current orders, revenue,
  de-duplicated events) is kept in persisted tables, updated from
  ``foreachBatch`` with idempotent merges; a re-executed micro-batch gives
  the same rows.
* Small aggregates (per day, per store-day, per store-hour) are Structured
  Streaming aggregations in update mode; each micro-batch adds the groups it
  changed, and the newest row of a group counts, which is also idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.columns import parse_event_time
from tidemark.operators.changelog import EVENT_COLUMNS
from tidemark.operators.quality import EVENT_QUALITY_MEASURES, event_quality_flags
from tidemark.plans.refresh import OrderStateStore, RevenueRefresh
from tidemark.plans.runs import RunStore
from tidemark.sources.eventlog import PARTITIONED_LOG_SCHEMA

#: Files read per micro-batch; the landed log has about one file per day.
DEFAULT_FILES_PER_BATCH = 120


def read_log_stream(spark: SparkSession, landing: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """The landed log as a stream, in arrival order (see ``stamp_arrival_times`` for a backlog)."""
    return (
        spark.readStream.schema(PARTITIONED_LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")
        .parquet(landing)
    )


def run_to_end(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    stop_after: int | None = None,
    mode: str = "append",
) -> None:
    """Consume everything available through ``sink``; with ``stop_after``, stop after that many batches.

    ``availableNow`` processes the backlog in micro-batches and then stops,
    the batch-scheduled form of an endless stream. Stopping early leaves the
    checkpoint at the last committed batch, for tests of restart.
    """
    done = {"n": 0}

    def guarded(batch: DataFrame, batch_id: int) -> None:
        if stop_after is not None and done["n"] >= stop_after:
            raise _StopStream()
        sink(batch, batch_id)
        done["n"] += 1

    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(guarded)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as err:
        if stop_after is None or "_StopStream" not in str(err):
            raise


class _StopStream(Exception):
    """Raised inside a micro-batch to stop a stream for a restart test."""


# -- current orders and revenue -------------------------------------------


def stream_current_orders(
    spark: SparkSession, landing: str, root: str, stop_after: int | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Maintain the current-orders table from the streamed log; returns the table."""
    store = OrderStateStore(spark, f"{root}/orders")

    def apply(batch: DataFrame, _batch_id: int) -> None:
        store.apply(batch)
        store.commit(None)

    run_to_end(read_log_stream(spark, landing, files_per_batch), f"{root}/_checkpoint", apply, stop_after)
    return store.current_orders()


def stream_revenue_by_store_month(
    spark: SparkSession,
    landing: str,
    root: str,
    lines: DataFrame,
    stop_after: int | None = None,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Maintain completed revenue per store and month from the streamed log and static lines."""
    refresh = RevenueRefresh(spark, f"{root}/revenue", lines)
    run_to_end(read_log_stream(spark, landing, files_per_batch), f"{root}/_checkpoint", lambda b, _: refresh.apply(b), stop_after)
    return refresh.revenue()


# -- keyed aggregates -------------------------------------------------------


def _stream_aggregate(
    spark: SparkSession, aggregated: DataFrame, root: str, keys: list[str], stop_after: int | None
) -> DataFrame:
    """Run an update-mode streaming aggregate and return its latest rows.

    Each micro-batch adds the groups it changed; of a group's rows the newest counts.
    """
    values = [c for c in aggregated.columns if c not in keys]

    def newest(rows: DataFrame) -> DataFrame:
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct("version", *values), "version").alias("row"))
        return latest.select(*keys, "row.*")

    runs = RunStore(spark, root)
    runs.add_table("groups", StructType([*aggregated.schema.fields]).add("version", "long"), newest)

    def add(batch: DataFrame, _batch_id: int) -> None:
        runs.write("groups", batch.withColumn("version", F.lit(runs.number)))
        runs.commit(None)

    run_to_end(aggregated, f"{root}/_checkpoint", add, stop_after, mode="update")
    return newest(runs.rows("groups")).drop("version")


def stream_event_quality_counts(
    spark: SparkSession, landing: str, root: str, stop_after: int | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Rows and quality problems per ingestion day, as the log streams in."""
    flags = event_quality_flags(read_log_stream(spark, landing, files_per_batch))
    agg = flags.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(m).alias(m) for m in EVENT_QUALITY_MEASURES]
    )
    return _stream_aggregate(spark, agg, root, ["ingest_date"], stop_after).select("ingest_date", "rows", *EVENT_QUALITY_MEASURES)


def stream_late_arrivals(
    spark: SparkSession, landing: str, root: str, stop_after: int | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Per store and ingestion day: events, those over a day late, unknown times and the largest lag."""
    ev = read_log_stream(spark, landing, files_per_batch).select(
        "store_id", "ingest_ts", F.to_date("ingest_ts").alias("ingest_date"), parse_event_time("event_ts").alias("t")
    )
    lag_us = F.timestamp_diff("MICROSECOND", F.col("t"), F.col("ingest_ts"))
    hour_us = 3600 * 1_000_000
    agg = ev.groupBy("store_id", "ingest_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(lag_us > 24 * hour_us).alias("late"),
        F.count_if(F.col("t").isNull()).alias("unknown_time"),
        F.max(F.floor(lag_us / hour_us)).cast("bigint").alias("max_lag_hours"),
    )
    return _stream_aggregate(spark, agg, root, ["store_id", "ingest_date"], stop_after).select(
        "store_id", "ingest_date", "events", "late", "unknown_time", "max_lag_hours"
    )


def stream_distinct_events(
    spark: SparkSession, landing: str, root: str, stop_after: int | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """One row per distinct event (all columns but ``ingest_ts``), first arrival and delivery count.

    The streaming state keeps every event key, because a replay of any age
    must join its event; use the RocksDB state store provider at scale.
    """
    agg = read_log_stream(spark, landing, files_per_batch).groupBy(*EVENT_COLUMNS).agg(
        F.min("ingest_ts").alias("first_ingest_ts"), F.count(F.lit(1)).alias("deliveries")
    )
    return _stream_aggregate(spark, agg, root, list(EVENT_COLUMNS), stop_after).select(
        *EVENT_COLUMNS, "first_ingest_ts", "deliveries"
    )


def stream_hourly_ingest_counts(
    spark: SparkSession, landing: str, root: str, stop_after: int | None = None, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """Events, distinct orders and deletes per store in one-hour windows of ingestion time.

    The stream keeps per (hour, store, order) counts, so distinct orders are
    exact; the report sums them per (hour, store). The log arrives in ``ingest_ts`` order,
    so the watermark drops no row, and the state of hours that are over is given up.
    """
    log = read_log_stream(spark, landing, files_per_batch).withColumn("arrival", F.col("ingest_ts").cast("timestamp"))
    hour = F.window("arrival", "1 hour").alias("hour")
    agg = log.withWatermark("arrival", "1 hour").groupBy(hour, "store_id", "order_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("op") == "d").alias("deletes")
    )
    agg = agg.select(F.col("hour.start").cast("timestamp_ntz").alias("window_start"), "store_id", "order_id", "events", "deletes")
    detail = _stream_aggregate(spark, agg, root, ["window_start", "store_id", "order_id"], stop_after)
    return detail.groupBy("window_start", "store_id").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("orders"), F.sum("deletes").alias("deletes")
    )
