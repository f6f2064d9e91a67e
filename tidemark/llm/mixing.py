"""Mixing sources to target weights by capped water-filling.

Every source is to fill a share of the mix in proportion to its weight, but a
source may be repeated ``max_epochs`` times at most. Sources whose share is more
than that are clamped, and what they leave is reshared among the others by
weight, until no source is above its limit.

A source that is to be read 2.3 times gives every document twice and, once more,
a seeded sample of documents holding three tenths of its words. Documents are
ordered by a seeded hash of their id and taken up to the document that brings
the sample nearest to its size, so each source is off its target by half a
document at most, and reruns agree.

NULL is a source of its own. NULL texts have no words. Rows with equal ids are
taken or left together. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus, stored, word_count

#: Parts, by hash, that a source's documents are summed in before the end of its sample is looked for in one.
SLICES = 4096


def water_fill(sources: DataFrame, max_epochs: float, share: float = 1.0) -> DataFrame:
    """Add ``target`` to a table of ``source, weight, source_size``.

    Targets add up to ``share`` of all sizes, or less where every source is at
    its limit. Each pass reads four sums to the driver and clamps at least one
    more source.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(level) if clamped >= 0 else F.lit(False)
        now = sources.agg(
            F.count_if(full).alias("clamped"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("used"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if now["clamped"] == clamped or not now["weight"]:
            break
        clamped, level = now["clamped"], (share * total - now["used"]) / now["weight"]
    # With every source clamped the level no longer matters: the limit decides.
    open_level = float("inf") if clamped >= 0 and not now["weight"] else level
    return sources.withColumn("target", F.least(limit, F.col("weight").cast("double") * F.lit(open_level)))


def _order(seed: int) -> Column:
    """Where a document stands in its source's sample."""
    return F.struct(F.xxhash64(F.lit(seed), F.col("doc_id")).alias("at"), F.col("doc_id").alias("id"))


def plan_mix(sizes: DataFrame, weights: DataFrame, max_epochs: float = 3.0, share: float = 1.0, seed: int = 42) -> DataFrame:
    """How each source enters the mix: one row with its size, target, whole repetitions and the end of its sample.

    ``sizes`` holds ``doc_id, source, size``; ``weights`` holds ``source, weight``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(weights.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    targets = water_fill(stored(weighted, "mix"), max_epochs, share)
    epochs = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    plan = stored(
        targets.withColumn("whole", F.floor(epochs)).withColumn(
            "rest", F.col("target") - F.col("whole") * F.col("source_size")
        ),
        "mix",
    )
    # Sums of each slice find the one in which a source's sample ends; only its documents are then put in order.
    placed = sizes.select("source", "size", _order(seed).alias("place"))
    placed = placed.withColumn("slice", F.shiftright(F.col("place.at"), 64 - (SLICES.bit_length() - 1)))
    by_slice = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        placed.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(by_slice), F.lit(0)))
    )
    rest = plan.select(F.col("source").alias("s"), "rest")
    last = (
        slices.join(rest, F.col("source").eqNullSafe(F.col("s")))
        .where("before < rest AND rest <= before + words")
        .select("s", F.col("slice").alias("last"), "before", "rest")
    )
    in_slice = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        placed.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("last")))
        .withColumn("ahead", F.col("before") + F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
        .groupBy(F.col("source").alias("s"))
        .agg(
            F.max(F.when(F.col("ahead") + F.col("size") / 2 <= F.col("rest"), F.col("place"))).alias("end"),
            F.first("last").alias("last"),
        )
    )
    return stored(plan.join(ends, F.col("source").eqNullSafe(F.col("s")), "left").drop("s"), "mix")


def repeats(docs: DataFrame, plan: DataFrame, seed: int = 42) -> DataFrame:
    """Add the plan's columns and ``repeats``, the times each document is in the mix, to ``docs``."""
    at = _order(seed)
    slice_of = F.shiftright(at["at"], 64 - (SLICES.bit_length() - 1))
    sampled = (slice_of < F.col("last")) | F.coalesce(at <= F.col("end"), F.lit(False))
    ours = plan.withColumnRenamed("source", "s")
    return (
        docs.join(ours, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("repeats", F.col("whole") + F.coalesce(sampled, F.lit(False)).cast("long"))
        .drop("s")
    )


def cyclic_weights(sizes: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights that repeat along the sources in code-point order, NULL last.

    The window holds one row for each source.
    """
    sources = sizes.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    values = F.array(*[F.lit(w) for w in cycle])
    return sources.select("source", F.get(values, place % len(cycle)).alias("weight"))


def document_sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix")


def mixed_documents(docs: DataFrame, max_epochs: float = 3.0, seed: int = 42) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns."""
    sizes = document_sizes(docs)
    plan = plan_mix(sizes, cyclic_weights(sizes), max_epochs, seed=seed)
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    taken = repeats(rows, plan, seed).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """For every document: the words a mix of all sources by weights 5, 2, 1 takes of it."""
    sizes = document_sizes(read_corpus(spark, root, "documents"))
    mix = repeats(sizes, plan_mix(sizes, cyclic_weights(sizes)))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )
