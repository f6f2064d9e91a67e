"""Periodic runs of words: stretches such as menus, tables or generation loops that say the same over and over.

A run is a stretch of at least 6 words with smallest period q that holds at least 4
periods and cannot be extended. Every run starts with repeats of a Lyndon word, in the
order of the words or in its reverse. So the Lyndon arrays under both orders name all
candidates, and comparing the text with itself one period on shows how far each extends.

The arrays come from the first phase of Baier's suffix sorter. It takes groups of suffixes
from the highest down; a group's members extend the nearest lower suffix to their left,
which moves up to a new group. The length a suffix has reached when its own turn comes is
that of its longest Lyndon prefix.

Before that, words outside any possible run are left out: each three words of a run stand
in the text three times at least. What remains of many texts is handled at once, with
separators that sort below every word.

NULL and texts without words have no runs. Rows that repeat are handled one by one. Texts
of any length are read whole, each by one task. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 4_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place, by Baier's grouping.

    ``symbols`` are 1 and up, without gaps; 0 separates texts and stands at both ends.
    """
    n, top = len(symbols), int(symbols.max())
    places = np.argsort(symbols, kind="stable")
    members = [part.tolist() for part in np.split(places, np.cumsum(np.bincount(symbols))[:-1])]
    group, length = symbols.tolist(), [1] * n
    # Neighbours among the places whose turn has not come yet, and among the groups.
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    below, above = list(range(-1, top)), list(range(1, top + 2))
    now = top
    while now > 0:
        moves: dict[tuple[int, int], list[int]] = {}
        last, count, size = -1, 0, 0
        for place in members[now]:
            if group[place] != now:
                continue
            size = length[place]
            before, after = left[place], right[place]
            right[before], left[after] = after, before
            if before == last:
                count += 1
                continue
            if count and group[last]:
                moves.setdefault((group[last], count), []).append(last)
            last, count = before, 1
        if count and group[last]:
            moves.setdefault((group[last], count), []).append(last)
        members[now] = []
        owner = spot = -1
        for (old, times), moved in sorted(moves.items()):
            # Directly above the group they were in, more repeats above fewer.
            if old != owner:
                owner = spot = old
            new, higher = len(members), above[spot]
            members.append(moved)
            below.append(spot)
            above.append(higher)
            below[higher] = above[spot] = spot = new
            for place in moved:
                group[place] = new
                length[place] += times * size
        now = below[now]
    return np.array(length)


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common prefix."""
    done, step, most = 0, 16, min(len(a), len(b))
    while done < most:
        differ = a[done : min(done + step, most)] != b[done : min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return most


def find_runs(words: np.ndarray) -> set[tuple[int, int, int]]:
    """``start, length, period`` of all runs in texts whose words are 1 and up, with 0 around each text."""
    found = set()
    # Separators differ from each other, so that no run crosses them.
    text = np.where(words > 0, words, -np.arange(len(words)))
    for symbols in (words, np.where(words > 0, words.max() + 1 - words, 0)):
        root = lyndon_lengths(symbols)
        at = np.flatnonzero(words)
        at = at[at + 2 * root[at] < len(words)]
        # In a run of four periods its root stands three times in a row.
        at = at[(root[at + root[at]] == root[at]) & (root[at + 2 * root[at]] == root[at])]
        ends: dict[int, int] = {}
        for place, period in zip(at.tolist(), root[at].tolist()):
            if place + period <= ends.get(period, 0):
                continue
            end = place + period + _agreement(text[place:], text[place + period :])
            start = place - _agreement(text[:place][::-1], text[: place + period][::-1])
            ends[period] = end
            if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
                found.add((start, end - start, period))
    return found


def _candidates(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches that can hold runs, with separators, and where each of their words comes from.

    ``offsets`` says where each text starts and ends in ``words``.
    """
    nothing = np.zeros(0, np.int64)
    if len(words) < MIN_WORDS:
        return nothing, nothing
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)).astype(np.uint64)
    ids = words.astype(np.uint64)
    mixed = ids[:-2] * np.uint64(0x9E3779B97F4A7C15) + ids[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed + ids[2:] * np.uint64(0x165667B19E3779F9)) ^ (text[:-2] * np.uint64(0xD6E8FEB86659FD93))
    # Threes that share a counter only add candidates.
    bits = (4 * len(words)).bit_length()
    counter = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)
    often = (np.bincount(counter)[counter] >= MIN_PERIODS - 1) & (text[:-2] == text[2:])
    edges = np.flatnonzero(np.diff(np.concatenate(([False], often, [False]))))
    starts, stops = edges[::2], edges[1::2] + 2
    long_enough = stops - starts >= MIN_WORDS
    starts, sizes = starts[long_enough], (stops - starts)[long_enough]
    if not len(starts):
        return nothing, nothing
    # One separator before each stretch and one at the end.
    slots = np.concatenate(([0], np.cumsum(sizes + 1)))
    source = np.arange(slots[-1] + 1) - np.repeat(slots, np.append(sizes + 1, 1)) - 1
    source += np.repeat(np.append(starts, 0), np.append(sizes + 1, 1))
    source[slots] = -1
    symbols = np.zeros(len(source), np.int64)
    inside = source >= 0
    symbols[inside] = np.unique(words[source[inside]], return_inverse=True)[1] + 1
    return symbols, source


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, one after another, and where each text starts and ends among them."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.string()))
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate(([0], np.cumsum(filled)))
    return words.filter(pa.array(filled)), ends[np.concatenate(([0], np.cumsum(pc.list_value_length(split).to_numpy())))]


def runs_of_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """For each text, its runs by start and period, and the text without repeated periods."""
    words, offsets = _words(texts)
    symbols, source = _candidates(words.dictionary_encode().indices.to_numpy(), offsets)
    found = find_runs(symbols) if len(symbols) else ()
    runs = np.array(sorted((int(source[s]), n, q) for s, n, q in found), np.int64).reshape(-1, 3)
    # Words after the first period of any run are dropped.
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.concatenate(([0], np.cumsum(kept)))[offsets]
    rest = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept)))
    text = np.searchsorted(offsets, runs[:, 0], side="right") - 1
    columns = (runs[:, 0] - offsets[text], runs[:, 1], runs[:, 2])
    rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUN))
    bounds = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), rows), pc.binary_join(rest, " ")


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = [0, *(np.flatnonzero(np.diff(size // CHUNK_BYTES)) + 1).tolist(), len(size)]
    for start, stop in zip(starts, starts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _chunks(batch):
            runs, text = runs_of_texts(part["text"])
            yield pa.RecordBatch.from_arrays([part["doc_id"], runs, text], names=["doc_id", "runs", "text"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text``: the runs of each document, and its words without repeated periods, joined by a space."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_id}, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
    return docs.select("doc_id", "text").mapInArrow(_find, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each document: its longest run, and digests of all runs and of the text without repeats."""
    found = repeated_runs(docs)
    # The longest, then the first, then the shortest period: the least of these.
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    best = F.array_min(ranked)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        (-best["less"]).alias("length"),
        best["period"].alias("period"),
        F.floor(-best["less"] * 1000 / best["period"]).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
