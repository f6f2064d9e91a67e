"""Global rank without gathering a table into one task.

``rank() OVER (ORDER BY v)`` with no partition moves every row to a single
task. Here the rank of a value is 1 plus the number of rows strictly ahead of
it in the ordering: distinct values are counted, range-partitioned in rank
order, and each partition adds the counts of the partitions before it (one
small row per partition) to a running count of its own. The partitioned counts
are checkpointed: range bounds come from a sample, so computing them again could
deal the values out differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import computed_once


def global_rank(df: DataFrame, value: str, rank_col: str = "rank", descending: bool = True) -> DataFrame:
    """Add ``rank_col``: 1 + rows with a strictly better ``value``; NULLs rank last."""
    order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    # The input is read for the counts and for the final join; a reliable
    # checkpoint in the shared folder computes it once.
    df = computed_once(df)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    parts = counts.repartitionByRange(order).withColumn("_part", F.spark_partition_id())
    in_part = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = computed_once(parts.withColumn("_ahead", F.coalesce(F.sum("_n").over(in_part), F.lit(0))))
    # One row per range partition: a small, bounded table of partition sizes,
    # turned into each partition's offset (rows in all earlier partitions).
    sizes = sorted((r["_part"], r["_rows"]) for r in local.groupBy("_part").agg(F.sum("_n").alias("_rows")).collect())
    offsets, seen = [], 0
    for part, rows in sizes:
        offsets.append((part, seen))
        seen += rows
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    ranked = local.join(F.broadcast(offset_df), "_part").select(
        value, (F.lit(1) + F.col("_offset") + F.col("_ahead")).cast("int").alias(rank_col)
    )
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "inner").drop(ranked[value])
