"""Near-duplicates by SimHash fingerprints, found by multi-index hashing.

A text, with A-Z lower-cased, becomes one 64-bit fingerprint: a bit is set when
it is set in over half of the hashes of the text's shingles, repeats included.
Two texts are linked when their fingerprints differ in ``max_distance`` bits at
most; documents that links connect form one component.

Fingerprints are cut into so many segments that two linked ones differ in one
bit at most in some segment. Every fingerprint looks up the values within one
bit of each of its segments in a table of all segments, and the pairs this finds
are checked on all 64 bits. Only distinct fingerprints take part, so a group of
copies counts once, and nothing is capped.

NULL texts count as empty; texts without words have fingerprint zero and are
linked like any other. Texts shorter than a shingle are one shingle. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.corpus import id_key, keep_rows, read_corpus, stored

BITS = 64
#: Shingle hashes whose bits are counted at a time; bounds the memory a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The fingerprint of one text as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = iter([b" ".join(words)])
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, seed) for g in grams), np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """``fingerprint`` of a column, as signed longs with the same bits."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.fromiter((fingerprint(x, shingle, seed) for x in batch), np.uint64, len(batch))
            yield pd.Series(found.view(np.int64))

    return of(text)


def linked_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``a, b`` of the distinct fingerprints ``print`` that differ in 1 to ``max_distance`` bits."""
    segments = max_distance // 2 + 1
    width = -(-BITS // segments)
    mask = (1 << width) - 1 if width < BITS else -1
    parts = prints.select(
        "print",
        F.posexplode(F.array(*[F.shiftrightunsigned("print", i * width).bitwiseAND(F.lit(mask)) for i in range(segments)])),
    ).toDF("print", "segment", "value")
    # Of two values one bit apart, the one whose bit is clear looks up the other.
    near = f"transform(filter(sequence(0, {width - 1}), i -> getbit(value, i) = 0), i -> value | shiftleft(1L, i))"
    lookups = parts.select(
        F.col("print").alias("a"), "segment", F.explode(F.concat(F.array("value"), F.expr(near))).alias("value")
    )
    table = parts.withColumnRenamed("print", "b")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = lookups.join(table, ["segment", "value"]).where((F.col("a") != F.col("b")) & (apart <= max_distance))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, seed: int = 42) -> DataFrame:
    """The component of every document.

    Columns: ``doc_id``, ``print``, ``text_hash`` (tells apart rows that share an
    id), ``root`` (one fingerprint for each component) and ``component_id``, the
    smallest ``doc_id`` in it.
    """
    rows = docs.select(
        "doc_id", fingerprints(F.col("text"), shingle, seed).alias("print"), F.xxhash64("text").alias("text_hash")
    )
    rows = stored(rows, "simhash")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "simhash")
    stars = components(linked_fingerprints(prints.select("print"), max_distance))
    linked = stars.union(stars.select("root", "root").distinct()).toDF("print", "root")
    linked = linked.join(prints, "print")
    first = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = linked.select("print", "root").join(first, "root")
    groups = prints.join(linked, "print", "left").select(
        "print",
        F.coalesce("root", "print").alias("root"),
        F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    # Stored, so that the copies of one text can be split over tasks in the join.
    return rows.join(stored(groups, "simhash"), "print")


def distinct_documents(docs: DataFrame, shingle: int = 3, max_distance: int = 2, seed: int = 42) -> DataFrame:
    """One document of each component, that with the smallest ``doc_id``, with all its columns."""
    found = near_duplicates(docs, shingle, max_distance, seed)
    key = F.struct(id_key(F.col("doc_id")).alias("id"), "text_hash")
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("root").agg(F.min(key).alias("key")).select("key.*")
    return keep_rows(docs, {"id": id_key(F.col("doc_id")), "text_hash": F.xxhash64("text")}, kept)


def simhash_components(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its fingerprint and the smallest document that near-duplicate links reach."""
    found = near_duplicates(read_corpus(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
