"""Exact de-duplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. A batch
of documents is reduced to one row for each digest, sort-merge anti-joined with
the index, and what is new is appended. The index therefore grows with the
distinct texts ever seen, and each batch is compared with it without moving it.

Texts are equal when they are identical after lower-casing A-Z; NULL counts as
the empty text. Of equal texts in a batch the one with the largest ``doc_id``
stays, unless the index already holds the text from an earlier batch: then that
earlier document stays. Rows that repeat a ``doc_id`` with an equal text are one
document and share its decision. Adding a batch again changes nothing, so a
batch that was interrupted can simply be run again. An empty table gives no rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.corpus import id_key, keep_rows, read_corpus, stored
from tidemark.session import run_folder
from tidemark.sources.layout import keyed_table

DIGESTS = StructType().add("text_sha256", "string").add("keep_id", "long")


def text_digest(text: Column) -> Column:
    """SHA-256, in lower-case hex, of a text with A-Z lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(plain.cast("binary"), 256)


class DigestIndex:
    """The digests of all texts seen so far, kept as a bucketed table under ``path``.

    ``buckets`` counts when the index is first created, and later sessions keep to it;
    it defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = keyed_table(spark, path, DIGESTS, "text_sha256", buckets)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add a batch; return ``doc_id, keep_id, group_size, kept, text_sha256`` of each row.

        ``group_size`` counts the rows of this batch with the text.
        """
        rows = stored(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "exact-dedup")
        texts = rows.groupBy("text_sha256").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
        self._append(texts.select("text_sha256", "keep_id"))
        seen = self.spark.table(self.table)
        # Stored, so that both sides of the join below are plain shuffles and
        # adaptive execution can split a text that a large share of the rows has.
        groups = stored(texts.drop("keep_id").join(seen, "text_sha256"), "exact-dedup")
        return rows.join(groups, "text_sha256").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )

    def _append(self, texts: DataFrame) -> None:
        new = texts.join(self.spark.table(self.table).hint("merge"), "text_sha256", "left_anti")
        new.write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def unique_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The documents of a batch that stay, with all their columns."""
    kept = index.add(docs).where("kept").select(id_key(F.col("doc_id")).alias("id"), "text_sha256")
    return keep_rows(docs, {"id": id_key(F.col("doc_id")), "text_sha256": text_digest(F.col("text"))}, kept)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document: which document of its text stays, and whether that is itself."""
    index = DigestIndex(spark, run_folder(spark, "digest-index"))
    return index.add(read_corpus(spark, root, "documents"))


#: The same decisions for a first batch, as plain SQL over ``documents``.
EXACT_DUPLICATES_SQL = """
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
