"""Exact search for the vectors with the highest inner product, on a bit-sliced index.

Components are turned into whole numbers. A block of vectors is indexed by bit
slices: for each component and binary digit, a bitmap of the vectors that have
that digit set. An inner product with a query is then a sum of slices, each
counted for the digits of the query's weights, and is added up for all vectors of
a block at once with bitmap arithmetic. The lowest slices are left out, which
makes the sums too small by a known amount at most.

Walking the summed slices from the most significant one down gives the k-th
highest sum. Vectors whose sum is too low to reach the top even with that error
are out; the few others, on both sides of the boundary, get their exact scores.
So results are exact, however many vectors are equal.

Vectors that are NULL or hold NULL or a component that is not finite take no
part, nor do rows without an id. Vectors of different lengths are not compared.
Ties go to the smaller id. A query that repeats an id is searched once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus, stored

FOUND = "query_id long, vec_id long, score long"
#: Vectors in a block, which is one row in every bitmap.
BLOCK = 1 << 15
#: Queries that travel to every task at once.
QUERIES = 20_000
#: Lowest binary digits that are not indexed.
DROPPED = 4


def whole_components(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component; NULL for a vector that takes no part."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def add_slices(columns: dict[int, list[np.ndarray]], rows: np.ndarray) -> list[np.ndarray]:
    """Sum of bitmaps, each worth 2 to the power of its key: the slices of the sum, lowest first."""
    total = []
    while len(total) <= max(columns):
        place = len(total)
        column = columns[place]
        while len(column) > 2:
            a, b, c = column.pop(), column.pop(), column.pop()
            odd = a ^ b
            column.append(odd ^ c)
            columns[place + 1].append(a & b | odd & c)
        if len(column) == 2:
            a, b = column
            column[:] = [a ^ b]
            columns[place + 1].append(a & b)
        total.append(column[0] if column else np.zeros_like(rows))
    return total


def kth_highest(slices: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th highest number among ``rows``, from the most significant slice downward."""
    value = 0
    for digit in range(len(slices) - 1, -1, -1):
        ones = rows & slices[digit]
        count = int(np.bitwise_count(ones).sum())
        if count >= k:
            rows, value = ones, value | 1 << digit
        else:
            rows, k = rows & ~slices[digit], k - count
    return value


def at_least(slices: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """The rows whose number is ``value`` or more."""
    above, equal = np.zeros_like(rows), rows
    for digit in range(len(slices) - 1, -1, -1):
        if value >> digit & 1:
            equal = equal & slices[digit]
        else:
            above = above | equal & slices[digit]
            equal = equal & ~slices[digit]
    return above | equal


class SlicedBlock:
    """Vectors of one length, indexed by bit slices."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        lifted = values - values.min(axis=0)
        self.digits = max(int(lifted.max(initial=0)).bit_length(), DROPPED + 1)
        self.ones = [self._bitmaps(lifted.T >> digit & 1) for digit in range(DROPPED, self.digits)]
        self.all = self._bitmaps(np.ones((1, len(ids)), bool))[0]

    @staticmethod
    def _bitmaps(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits.astype(bool), axis=1, bitorder="little")
        return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, best first."""
        rows = np.flatnonzero(self._candidates(query, k + int((self.ids == own).sum())))
        rows = rows[self.ids[rows] != own]
        scores = self.values[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[order]], scores[order]

    def _candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """For each vector, whether it can be among the ``k`` best."""
        if k >= len(self.ids) or not query.any():
            return np.ones(len(self.ids), bool)
        columns: dict[int, list[np.ndarray]] = defaultdict(list)
        for component in np.flatnonzero(query):
            weight = int(query[component])
            # A negative weight counts the digits that are clear: that is the same sum but for a constant.
            slices = [ones[component] if weight > 0 else ~ones[component] for ones in self.ones]
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    for digit, bitmap in enumerate(slices):
                        columns[digit + shift].append(bitmap)
        total = add_slices(columns, self.all)
        # What the dropped digits can add, in units of the lowest slice; each of them is worth less than one.
        missing = int(np.abs(query).sum())
        boundary = max(0, kth_highest(total, self.all, k) - missing)
        found = at_least(total, self.all, boundary)
        return np.unpackbits(found.view(np.uint8), bitorder="little")[: len(self.ids)].astype(bool)


def _search_blocks(vectors: DataFrame, queries: list[tuple[int, list[int]]], k: int) -> DataFrame:
    """The ``k`` best of each block of vectors for every query."""
    by_length: dict[int, list] = defaultdict(list)
    for own, values in queries:
        by_length[len(values)].append((own, np.array(values, np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors_of_length in _blocks(batches):
            block = SlicedBlock(ids, vectors_of_length)
            for own, query in by_length[vectors_of_length.shape[1]]:
                found, scores = block.top(query, own, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), own)), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"]
                )

    return vectors.mapInArrow(search, FOUND)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Up to BLOCK vectors of one length at a time."""
    waiting: dict[int, list] = defaultdict(list)
    for batch in batches:
        ids, lists = batch.column("vec_id").to_numpy(), batch.column("value")
        lengths, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        ends = np.cumsum(lengths)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            values = flat[(ends[rows] - length)[:, None] + np.arange(length)]
            waiting[length].append((ids[rows], values))
            if sum(len(i) for i, _ in waiting[length]) >= BLOCK:
                yield tuple(map(np.concatenate, zip(*waiting.pop(length))))
    for parts in waiting.values():
        yield tuple(map(np.concatenate, zip(*parts)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best ``vectors`` for each of ``queries``, both with ``vec_id`` and ``embedding``.

    Queries are sent to the blocks a bounded number at a time, and what is found for
    them is stored before the next are read. Empty tables give no rows.
    """
    whole = [df.select("vec_id", whole_components(F.col("embedding")).alias("value")) for df in (vectors, queries)]
    rows, asked = (df.where("vec_id IS NOT NULL AND value IS NOT NULL") for df in whole)
    rows = stored(rows.repartition(max(1, -(-rows.count() // BLOCK))), "top-k")
    asked = stored(asked.groupBy("vec_id").agg(F.min("value").alias("value")), "top-k")
    groups = max(1, -(-asked.count() // QUERIES))
    found = None
    for group in range(groups):
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).collect()
        part = stored(_search_blocks(rows, [(r.vec_id, r.value) for r in some], k), "top-k")
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = read_corpus(spark, root, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
