"""Partitioned writes: a hot partition value is split over tasks, quiet ones are merged."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.session import run_folder
from tidemark.sources.layout import spread_by


def _files(folder: str) -> dict[str, int]:
    local = folder.removeprefix("file:")
    return {
        d: sum(f.endswith(".parquet") for f in os.listdir(os.path.join(local, d)))
        for d in os.listdir(local)
        if d.startswith("day=")
    }


def test_hot_value_split_and_rows_kept(spark):
    # One day holds 90% of the rows; five quiet days share the rest.
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 10 < 9, F.lit(0)).otherwise(F.col("id") % 5 + 1).alias("day"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    folder = run_folder(spark, "layout")
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        spread_by(rows, "day").write.partitionBy("day").parquet(folder)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    files = _files(folder)
    assert files["day=0"] > 1
    assert max(n for d, n in files.items() if d != "day=0") <= files["day=0"]
    back = spark.read.parquet(folder)
    assert back.count() == 200_000
    assert back.select("payload").distinct().count() == 200_000
