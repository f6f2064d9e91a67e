"""De-duplication of lines across documents.

Boilerplate such as licence notes and menus repeats line by line in documents that
are otherwise distinct. A line whose key is long enough and stands in enough
documents is dropped everywhere but in the document with the largest ``doc_id``.

Only hashes of lines move. They are partitioned by range and sorted by document and
position, so each task streams over the occurrences of a line, newest document first,
and marks all but those of the first. What comes back for a document is a bitmap of the
lines to keep: words of 64 lines each, without the words in which every line stays. A
line that very many documents share is cut, by document, into slices that are streamed
apart; one small row for each slice then tells which document is the first of all.

NULL and empty texts have one empty line. A NULL ``doc_id`` counts as the smallest.
Rows that repeat a ``doc_id`` are one document, and each keeps its own lines. An empty
table gives no rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import id_key, read_corpus, stored

#: What is stripped at both ends of a line before lines are compared.
BLANKS = " \t\n\x0b\x0c\r"
#: Lines in one word of a bitmap.
WORD_LINES = 64
#: A line is streamed in slices if it has more than one in so many of all lines.
HOT_SHARE = 1000
#: Slices of such a line.
SLICES = 1024


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without outer blanks, with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _document(docs: DataFrame) -> DataFrame:
    """``id, same``: what tells documents, and the texts of a repeated id, apart."""
    return docs.select(id_key(F.col("doc_id")).alias("id"), F.xxhash64("text").alias("same"), "doc_id", "text")


def _hot_lines(lines: DataFrame) -> list[int]:
    """Hashes of the lines that are too frequent for one task; there are at most ``HOT_SHARE``.

    A sketch finds them. A line it misses costs balance, not correctness.
    """
    found = lines.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(xxhash64(key), {HOT_SHARE})").alias("top")).first()
    return [item["item"] for item in found["top"] or [] if item["count"] * HOT_SHARE > found["n"]]


def kept_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``id, same, n_dropped, bitmap`` of the documents that lose lines.

    ``bitmap`` holds ``word, keep``: of lines ``64 * word`` to ``64 * word + 63``, those
    whose bit in ``keep`` is set stay. Lines of words that are not there all stay.
    """
    rows = _document(docs).select("id", "same", F.posexplode(text_lines(F.col("text"))).alias("line", "key"))
    keyed = rows.withColumn("key", line_key(F.col("key"))).where(F.char_length("key") >= min_chars)
    lines = stored(keyed.withColumn("key", F.unhex(F.md5(F.col("key").cast("binary")))), "line-dedup")
    hot = F.xxhash64("key").isin(_hot_lines(lines))
    sliced = lines.withColumn("slice", F.when(hot, F.pmod(F.xxhash64("id"), F.lit(SLICES)) + 1).otherwise(0))
    group = Window.partitionBy("key", "slice")
    # The range partitioning serves both windows; nothing moves again for them.
    streamed = (
        sliced.repartitionByRange("key", "slice")
        .withColumn("place", F.dense_rank().over(group.orderBy(F.desc("id"))))
        .withColumn("docs", F.max("place").over(group))
        .where((F.col("docs") >= min_docs) | (F.col("slice") > 0))
    )
    streamed = stored(streamed, "line-dedup")
    whole = streamed.where("slice = 0 AND place > 1")
    heads = streamed.where("slice > 0 AND place = 1").select("key", "slice", "id", "docs").distinct()
    # One row for each of the few hot lines.
    first = F.broadcast(heads.groupBy("key").agg(F.max("id").alias("first"), F.sum("docs").alias("all_docs")))
    parts = streamed.where("slice > 0").join(first, "key").where((F.col("all_docs") >= min_docs) & (F.col("id") < F.col("first")))
    dropped = whole.select("id", "same", "line").unionByName(parts.select("id", "same", "line"))
    word = F.floor(F.col("line") / WORD_LINES).cast("int").alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("line", F.lit(WORD_LINES)).cast("int"))
    words = dropped.groupBy("id", "same", word).agg(F.bit_or(bit).alias("gone"))
    return words.groupBy("id", "same").agg(
        F.sum(F.bit_count("gone")).cast("long").alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("keep")))).alias("bitmap"),
    )


def apply_bitmap(lines: Column, bitmap: Column) -> Column:
    """The lines that a bitmap keeps; all of them if it is NULL."""

    def end(word: Column) -> Column:
        return F.coalesce((word["word"] + 1) * WORD_LINES, F.lit(0))

    def piece(word: Column, at: Column) -> Column:
        start, before = word["word"] * WORD_LINES, end(F.get(bitmap, at - 1))
        mixed = F.filter(F.slice(lines, start + 1, F.lit(WORD_LINES)), lambda _, i: F.getbit(word["keep"], i) == 1)
        return F.concat(F.slice(lines, before + 1, start - before), mixed)

    rest = F.slice(lines, end(F.get(bitmap, F.size(bitmap) - 1)) + 1, F.size(lines))
    return F.when(bitmap.isNull(), lines).otherwise(F.concat(F.flatten(F.transform(bitmap, piece)), rest))


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: every document without the lines it shares with newer ones."""
    rows = _document(docs).select("id", "same", "doc_id", text_lines(F.col("text")).alias("lines"))
    joined = rows.join(kept_lines(docs, min_chars, min_docs), ["id", "same"], "left")
    return joined.select(
        "doc_id",
        F.array_join(apply_bitmap(F.col("lines"), F.col("bitmap")), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how many lines it loses, and the digest of the text that stays."""
    kept = without_repeated_lines(read_corpus(spark, root, "documents"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_lines", "n_dropped", digest)


#: The same, as plain SQL over ``documents``.
DOCUMENT_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), repeated AS (
  SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), decided AS (
  SELECT k.*, keeper IS NOT NULL AND doc_id <> keeper AS gone FROM keyed k LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM decided GROUP BY doc_id
"""
