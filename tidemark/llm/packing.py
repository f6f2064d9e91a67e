"""Packing documents into training sequences, with few sequences and no waste that can be avoided.

Documents are tokenised, end with a separator, and are cut only if they are
longer than a sequence: into whole sequences, the first piece taking what
remains. Pieces are then packed by length. How many pieces have each length is a
table of as many rows as a sequence has tokens, whatever the corpus holds, so the
plan is made from that table alone and then carried out by Spark:

1. Dominance reduction after Martello and Toth. A set of pieces that fills a
   sequence at least as well as any other set with its largest piece is fixed for
   good: a pair that fills a sequence exactly, a piece beside which nothing fits,
   the largest partner where only one fits, the largest two where only two fit.
   This is repeated until no set is provably best.
2. Best fit for the rest, longest first: each piece goes where it leaves the
   least room.

Every piece has a rank among those of its length. The plan says which ranks go to
which sequences, and so each row finds its own place.

NULL texts are empty documents of one separator. Repeated rows are packed as
often as they occur. An empty table gives no sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.corpus import read_corpus, stored

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SEPARATOR = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, at long"


def _byte_of_character() -> dict[str, int]:
    """The characters that byte-level BPE files write for the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a ``tokenizer.json`` file; ids equal that file's."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def _patient_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """Ids of a text. The fast tokenizer gives up on very long runs of blanks; those texts take the slower one."""
    try:
        return byte_bpe(path).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        return np.array(_patient_tokenizer(path).encode(text, add_special_tokens=False).ids, "<u4")


def tokenized_pieces(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """One row for each piece, with ``at``, its place among pieces of its length in the same partition ``part``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(token_ids(text.as_py() or "", tokenizer), np.uint32(SEPARATOR)).astype("<u4")
                ends = range((len(ids) - 1) % limit + 1, len(ids) + 1, limit)
                for piece, end in enumerate(ends):
                    start = max(0, end - limit) if piece else 0
                    length = end - start
                    rows.append((row, piece, start, length, zlib.crc32(ids[start:end].tobytes()), part, seen[length]))
                    seen[length] += 1
            row, piece, start, length, crc, parts, at = np.array(rows, np.int64).reshape(-1, 7).T
            columns = [batch.column("doc_id").take(pa.array(row)), piece.astype(np.int32), start, length, crc, parts.astype(np.int32), at]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "at"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def reduce_by_dominance(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Fix sets of lengths that dominate all others with the same largest piece; take them out of ``counts``.

    ``counts[n]`` is the number of pieces of length n; its last index is the
    length of a sequence. Returns the sets and how often each is used.
    """
    limit, fixed, changed = len(counts) - 1, [], True

    def take(lengths: list[int]) -> None:
        need = np.bincount(lengths, minlength=limit + 1)
        times = int((counts[need > 0] // need[need > 0]).min())
        counts[:] -= times * need
        fixed.append((lengths, times))

    while changed:
        changed = False
        for largest in range(limit, 0, -1):
            while counts[largest]:
                found = _dominating(counts, largest)
                if found is None:
                    break
                take(found)
                changed = True
    return fixed


def _dominating(counts: np.ndarray, largest: int) -> list[int] | None:
    """A set with a piece of length ``largest`` that is at least as good as any other, if that can be proved."""
    room = len(counts) - 1 - largest
    counts[largest] -= 1
    fitting = np.flatnonzero(counts[: room + 1])
    smallest = np.repeat(fitting[:3], np.minimum(counts[fitting[:3]], 3))[:3]
    counts[largest] += 1
    if not len(fitting):
        return [largest]
    best = int(fitting[-1])
    if best == room or smallest[:2].sum() > room or len(smallest) == 1:
        return [largest, best]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # Two partners at most. The largest one and the largest beside it dominate when no pair has a larger second piece.
    left = counts - np.bincount([largest, best], minlength=len(counts))
    beside = np.flatnonzero(left[: room - best + 1])
    second = int(beside[-1]) if len(beside) else 0
    for low in fitting[(fitting > second) & (2 * fitting <= room)]:
        others = fitting[(fitting >= low) & (fitting <= room - low)]
        if len(others) > 1 or counts[low] - (low == largest) > 1:
            return None
    return [largest, best, second] if second else [largest, best]


def best_fit(counts: np.ndarray) -> list[tuple[list[tuple[int, int]], int]]:
    """Best-fit decreasing for all pieces in ``counts``: contents as (length, number) pairs, and how many sequences have them."""
    limit = len(counts) - 1
    open_by_room: dict[int, list] = defaultdict(list)
    for length in range(limit, 0, -1):
        left = int(counts[length])
        rooms = sorted(r for r, found in open_by_room.items() if found and r >= length)
        for room in [*rooms, limit]:
            groups = open_by_room.pop(room, []) if room < limit else []
            while left and (groups or room == limit):
                content, free = groups.pop() if groups else ([], left)
                each = min(room // length, left)
                used = min(free, left // each)
                left -= used * each
                open_by_room[room - each * length].append(([*content, (length, each)], used))
                if free > used and content:
                    groups.append((content, free - used))
            open_by_room[room] += groups
    return [group for found in open_by_room.values() for group in found]


@dataclass(frozen=True)
class PackingPlan:
    """Which ranks of each length go to which sequences: one entry for each run of ranks, sorted by length and rank."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset there of each piece."""
        shift = np.int64(1) << 50
        run = np.searchsorted(self.length * shift + self.first, length * shift + rank, "right") - 1
        within = rank - self.first[run]
        return self.sequence[run] + within // self.each[run], self.offset[run] + within % self.each[run] * length


def plan_packing(counts: np.ndarray) -> PackingPlan:
    """Pack ``counts[n]`` pieces of each length n into sequences as long as the last index."""
    left = counts.astype(np.int64)
    fixed = [([(n, 1) for n in lengths], times) for lengths, times in reduce_by_dominance(left)]
    runs, used, sequence = [], np.zeros(len(counts), np.int64), 0
    for content, times in fixed + best_fit(left):
        offset = 0
        for length, each in content:
            runs.append((length, used[length], each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    return PackingPlan(*np.array(sorted(runs), np.int64).reshape(-1, 5).T, sequence)


def pack(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Each piece of the documents with its ``sequence_id`` and ``offset``."""
    pieces = stored(tokenized_pieces(docs, tokenizer, limit), "packing")
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    counts = np.zeros(limit + 1, np.int64)
    for length, number in by_part.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = number
    plan = plan_packing(counts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = by_part.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("ahead"))
    ranked = pieces.join(stored(ahead, "packing"), ["length", "part"])
    placed = ranked.withColumn("place", place("length", F.col("at") + F.col("ahead")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens. ``tokenizers`` is a folder, by default that in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack(read_corpus(spark, root, "documents"), f"{folder}/byte_bpe_50k.json")
