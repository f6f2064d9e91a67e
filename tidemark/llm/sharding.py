"""Sharding a corpus so that bytes, tokens and rows are balanced together.

This is vector bin packing: every group of equal texts has three sizes, and each
shard has room for its share of all three. Groups are placed from the largest
down, each where the dot product of its sizes with the room that is left is
highest, so that a shard short of tokens gets texts rich in tokens.

Equal texts stay together, unless a group is larger than a whole shard: then it is cut
into small pieces. Groups that are small parts of a shard are first joined, by a hash of
their text, into parcels. So the number of things to place depends on the number of
shards, whatever the corpus holds, and only their sizes are read to the driver.

NULL texts count as empty. Repeated rows are rows like any other. An empty table
gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus, stored, word_count

SIZES = ("size", "tokens", "one")
#: Parcels of small groups for each shard.
PARCELS = 256
#: Parts of a shard: a group of more than one is placed by itself, and one that no shard can hold is cut into such parts.
PARTS = 16
#: Parts of a shard that its rows are numbered in.
SLICES = 256


def place_items(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item. ``sizes`` has a row for each item and a column for each kind of size."""
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    room = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-share.max(axis=1), kind="stable"):
        placed[item] = (room @ share[item]).argmax()
        room[placed[item]] -= share[item]
    return placed


def shard(docs: DataFrame, shards: int = 40, row_bytes: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of each document; slots of a shard count from 0.

    A document's size is its text in UTF-8 and ``row_bytes`` more.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.xxhash64(text).alias("same"),
        (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        word_count(F.col("text")).alias("tokens"),
        F.lit(1).cast("long").alias("one"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = stored(rows, "sharding")
    sums = [F.sum(c).alias(c) for c in SIZES]
    groups = rows.groupBy("same").agg(*sums)
    total = groups.agg(*sums).first()
    # How many shards a group would fill by its largest size. Only so many groups can be above the limit.
    fills = F.greatest(*[F.col(c) * shards / F.lit(max(total[c] or 0, 1)) for c in SIZES])
    pieces = F.when(fills > 1, F.ceil(fills * PARTS)).otherwise(1)
    large = groups.where(fills * PARTS > 1).select("same", pieces.alias("pieces"))
    parcel = F.pmod("same", F.lit(shards * PARCELS))
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces"))
    rows = rows.join(F.broadcast(stored(large, "sharding")), "same", "left").select(
        *rows.columns,
        F.when(F.col("pieces").isNull(), parcel).otherwise(F.col("same")).alias("item"),
        F.coalesce(piece, F.lit(-1)).alias("piece"),
    )
    items = rows.groupBy("item", "piece").agg(*sums).orderBy("item", "piece").collect()
    sizes = np.array([[r[c] for c in SIZES] for r in items], float).reshape(-1, len(SIZES))
    places = [(r["item"], r["piece"], int(s)) for r, s in zip(items, place_items(sizes, shards))]
    places = docs.sparkSession.createDataFrame(places, "item long, piece long, shard int")
    return _numbered(rows.join(F.broadcast(places), ["item", "piece"]))


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard, slice by slice, so that no task holds a whole shard."""
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id", "same"), F.lit(SLICES)))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = rows.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("rows"))
    ahead = ahead.select("shard", "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "same")) - 1
    # One row for each shard and slice.
    numbered = rows.withColumn("within", within).join(F.broadcast(ahead), ["shard", "slice"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("within") + F.col("ahead")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = shard(read_corpus(spark, root, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
