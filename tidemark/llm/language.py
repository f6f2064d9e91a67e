"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams, weighted by TF-IDF and of
length 1. Runs of anything but letters count as one space, so digits and marks
do not matter. The texts of each language are clustered, as a language holds
prose, headlines and lists that look different, and a text gets the language of
the centroid with the highest cosine.

A text that is further from its nearest centroid than texts of that language are is
rejected: it is in none of the learned languages. Cosines grow with the number of
different n-grams in a text, so there is a limit for each size. It is learned from
sampled texts and their beginnings, measured against centroids of other texts, and is
never below ``min_cosine``.

Document frequencies cover every labelled text. The clusters are fitted on at
most ``sample`` texts of each language, those with the smallest hashed ids.
NULL texts and texts without a letter have no language (``und``), score 0 and
are rejected. If no text has a label, all are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus

#: Slices, as a power of two, that ids are counted in.
SLICE_BITS = 12
UNKNOWN = "und"
#: Hashed n-grams, a power of two.
FEATURES = 1 << 14
#: Letters in the beginnings of texts that show how near short texts are.
BEGINNINGS = (10, 20, 40, 80, 160, 320, 640, 1280, None)
#: The share of texts of a language that may be unlike it, such as those with a wrong label, and how much nearer than the others' limit a text may be.
STRAYS, MARGIN = 0.005, 0.8
#: Letters of a text that are hashed at a time; bounds the memory a very long text takes.
BLOCK = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point: whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram of one to three letters or spaces occurs; None if the text has no letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    is_letter = _letters()[points]
    if not is_letter.any():
        return None
    plain = np.where(is_letter, points, 32)
    plain = plain[np.r_[True, is_letter[1:] | is_letter[:-1]]].astype(np.uint32)
    plain = np.r_[np.uint32(32), plain, np.uint32(32)]
    counts = np.zeros(FEATURES)
    for at in range(0, len(plain), BLOCK):
        one = plain[at : at + BLOCK + 2]
        two = one[:-1] * np.uint32(0x9E3779B1) + one[1:]
        three = two[:-1] * np.uint32(0x85EBCA77) + one[2:]
        for grams in (one[:BLOCK], two[:BLOCK], three[:BLOCK]):
            mixed = grams * np.uint32(0xC2B2AE3D)
            counts += np.bincount((mixed ^ mixed >> np.uint32(15)) >> np.uint32(8) & np.uint32(FEATURES - 1), minlength=FEATURES)
    return counts


def vectors(texts, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1, one row for each text; zero for a text without letters."""
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(rows, texts):
        counts = gram_counts(text)
        if counts is not None:
            row[:] = np.log1p(counts) * idf
            row /= np.linalg.norm(row) or 1.0
    return rows


#: Classes of texts by the number of different n-grams: each begins at twice the number of the one before.
SIZES = range(FEATURES.bit_length())


def size_classes(points: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum((points > 0).sum(axis=1), 1)).astype(int)


@dataclass(frozen=True)
class Centroids:
    """A fitted model: one row of ``points`` and of ``limits`` for each entry of ``languages``."""

    languages: tuple[str, ...]
    points: np.ndarray
    limits: np.ndarray
    idf: np.ndarray
    min_cosine: float

    def predict(self, text: Column) -> Column:
        """A struct of ``lang``, ``score`` (the cosine) and ``rejected``."""

        @F.pandas_udf("lang string, score double, rejected boolean")
        def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield pd.concat([self.nearest(texts[at : at + 256]) for at in range(0, len(texts), 256)] or [self.nearest(texts)])

        return of(text)

    def nearest(self, texts: pd.Series) -> pd.DataFrame:
        found = vectors(texts, self.idf)
        known = found.any(axis=1) & bool(self.languages)
        cosines = found @ self.points.T if self.languages else np.zeros((len(texts), 1))
        names = np.array([*self.languages, UNKNOWN], object)
        score = np.where(known, cosines.max(axis=1).clip(0, 1), 0).astype(float)
        best = np.where(known, cosines.argmax(axis=1), len(self.languages))
        limits = np.vstack([self.limits, np.zeros(len(SIZES))])[best, size_classes(found)]
        return pd.DataFrame({"lang": names[best], "score": score, "rejected": ~known | (score < np.maximum(limits, self.min_cosine))})


def cluster(points: np.ndarray, count: int, passes: int = 12) -> np.ndarray:
    """Centroids of length 1 of ``points``, which also have length 1, by spherical k-means."""
    start = np.random.default_rng(0).choice(len(points), min(count, len(points)), replace=False)
    centroids = points[start]
    for _ in range(passes):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = [points[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centroids)]
        centroids = np.stack(sums)
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids


def size_limits(texts: list[str], idf: np.ndarray, clusters: int) -> np.ndarray:
    """For each class of size the lowest cosine that texts of one language have with centroids of others of its texts."""
    sizes, cosines = [], []
    for half in (0, 1):
        near = cluster(vectors(texts[half::2], idf), clusters) if len(texts) > 1 else np.zeros((1, FEATURES))
        for letters in BEGINNINGS:
            points = vectors([t[:letters] for t in texts[1 - half :: 2] if letters is None or len(t) > letters], idf)
            points = points[points.any(axis=1)]
            sizes.append(size_classes(points))
            cosines.append((points @ near.T).max(axis=1))
    size, cosine = np.concatenate(sizes), np.concatenate(cosines)
    limits = np.zeros(len(SIZES))
    for i in SIZES:
        # A size that no text has takes the limit of the next smaller one.
        limits[i] = MARGIN * np.quantile(cosine[size == i], STRAYS) if (size == i).any() else limits[i - 1]
    return limits


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    """In how many texts each n-gram occurs; the last entry counts the texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for counts in map(gram_counts, batch["text"]):
                if counts is not None:
                    total += np.r_[counts > 0, True]
        yield pd.DataFrame({"feature": np.arange(FEATURES + 1), "texts": total})

    rows = labelled.select("text").mapInPandas(count, "feature int, texts long").groupBy("feature").agg(F.sum("texts"))
    total = np.zeros(FEATURES + 1)
    for feature, texts in rows.collect():
        total[feature] = texts
    return total


def _sample_ends(labelled: DataFrame, sample: int) -> DataFrame:
    """``lang, last``: the hash of the id with which the sample of each language ends.

    The ids decide the sample, so texts outside it are not moved. Counts by slice of the
    hash find the slice in which a language's sample ends; only that one is put in order.
    """
    keys = labelled.select("lang", F.xxhash64("doc_id").alias("place"))
    keys = keys.withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    ahead = Window.partitionBy("lang").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = keys.groupBy("lang", "slice").agg(F.count(F.lit(1)).alias("rows"))
    reached = slices.withColumn("before", F.coalesce(F.sum("rows").over(ahead), F.lit(0))).where(F.col("before") < sample)
    # One row for each language.
    end = F.broadcast(reached.groupBy("lang").agg(F.max("slice").alias("slice"), F.max("before").alias("before")))
    within = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    inside = keys.join(end, ["lang", "slice"]).withColumn("n", F.col("before") + within).where(F.col("n") <= sample)
    return inside.groupBy("lang").agg(F.max("place").alias("last"))


def fit(labelled: DataFrame, clusters: int = 6, sample: int = 1000, min_cosine: float = 0.12) -> Centroids:
    """Learn from ``doc_id, text, lang``; rows without a ``lang`` are left out."""
    labelled = labelled.where("lang IS NOT NULL").select("doc_id", "text", "lang")
    frequencies = _document_frequencies(labelled)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1

    last = _sample_ends(labelled, sample)
    # One row for each language, as the model itself has.
    place = F.xxhash64("doc_id")
    chosen = labelled.join(F.broadcast(last), "lang").where(place <= F.col("last")).select("lang", "text", place.alias("place"))

    def centroids(texts: pd.DataFrame) -> pd.DataFrame:
        ordered = texts.sort_values(["place", "text"])["text"]
        points = vectors(ordered, idf)
        readable = points.any(axis=1)
        points = points[readable]
        found = cluster(points, clusters) if len(points) else points
        limits = size_limits(list(ordered[readable]), idf, clusters)
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "point": list(found), "limits": [limits] * len(found)})

    found = chosen.groupBy("lang").applyInPandas(centroids, "lang string, point array<float>, limits array<double>").toPandas()
    found = found.sort_values("lang", kind="stable")
    points = np.array(found["point"].tolist(), np.float32).reshape(-1, FEATURES)
    limits = np.array(found["limits"].tolist(), float).reshape(-1, len(SIZES))
    return Centroids(tuple(found["lang"]), points, limits, idf, min_cosine)


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose text is near a language that the labelled ones are written in."""
    return docs.where(~fit(docs).predict(F.col("text"))["rejected"])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_corpus(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
