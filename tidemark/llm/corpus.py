"""What the corpus operators share: reading tables, storing intermediate results, keeping rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder

#: A word: a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then start from files that outlive any executor, and a result
    read several times is computed once.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def keep_rows(docs: DataFrame, keys: dict[str, Column], kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``keys`` appear in ``kept``, one row for each key.

    ``keys`` names the columns of ``kept`` and says how ``docs`` yields them; they
    must not be NULL. The row travels as one struct, so its own column names may
    be anything.
    """
    rows = docs.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in keys.items()])
    return rows.join(kept, list(keys), "left_semi").dropDuplicates(list(keys)).select("row.*")


def id_key(column: Column) -> Column:
    """An id that can be joined on: NULL becomes the smallest long."""
    return F.coalesce(column.cast("long"), F.lit(-(2**63)).cast("long"))
