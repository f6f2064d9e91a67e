"""The change log and the order lines stored by order key.

Most jobs group events by order and join lines to orders. With both tables in buckets of
``order_id``, as many in one as in the other, an order's events and lines lie in
buckets of the same number. Spark then reads matching buckets in one task, and neither
table is shuffled again. The layout by ingestion date (:mod:`tidemark.sources.eventlog`)
serves reads of what has just arrived; this one serves reports over the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.layout import buckets_for, write_keyed


def write_order_layout(events: DataFrame, items: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Store both tables by ``order_id`` under ``root``, replacing what is there; return them as stored."""
    buckets = buckets_for(max(events.count(), items.count()))
    return tuple(
        write_keyed(table, f"{root}/by_order/{name}", "order_id", buckets)
        for name, table in {"order_events": events, "order_items": items}.items()
    )


def order_placement(events: DataFrame, items: DataFrame) -> DataFrame:
    """For every order in the stored tables: its bucket, and its rows in each of them."""
    # Spark writes the bucket's number at the end of a file's name.
    bucket = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")

    def counted(table: DataFrame, rows: str) -> DataFrame:
        placed = table.select("order_id", bucket.alias("bucket"))
        return placed.groupBy("order_id").agg(F.max("bucket").alias(f"{rows}_bucket"), F.count(F.lit(1)).alias(rows))

    both = counted(events, "event_rows").join(counted(items, "line_rows"), "order_id", "full")
    return both.select(
        "order_id",
        F.coalesce("event_rows_bucket", "line_rows_bucket").alias("bucket"),
        F.coalesce("event_rows", F.lit(0)).alias("event_rows"),
        F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
    )
