"""How tables are laid out: files of a partitioned write, and buckets by key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def replacing(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces a stored table. Layers are written once and kept, so they are packed tighter than by default."""
    return df.write.mode("overwrite").option("compression", "zstd")


def spread_by(df: DataFrame, part_col: str) -> DataFrame:
    """Lay rows out for a write partitioned by ``part_col``, sized by adaptive execution.

    A ``rebalance`` on the partition column groups each value's rows
    together; adaptive execution then merges small values into one task and
    splits a value holding a large share of the rows (a busy month, a replay
    day) into tasks of the advisory partition size. Files per value follow
    the data: one for a quiet day, many for a hot one. Needs
    ``spark.sql.adaptive.enabled`` (the default); without it a value is
    written by one task.
    """
    return df.hint("rebalance", part_col)


# -- tables laid out by key ---------------------------------------------------

#: Rows that one bucket should hold, and the fewest buckets of a table.
ROWS_PER_BUCKET = 4_000_000
FEWEST_BUCKETS = 16


def buckets_for(rows: int) -> int:
    """Number of buckets for so many rows: a power of two."""
    return max(FEWEST_BUCKETS, 1 << (rows // ROWS_PER_BUCKET).bit_length())


def stored_buckets(spark: SparkSession, path: str) -> int | None:
    """The number of buckets that the table at ``path`` was created with; None if it holds no rows."""
    try:
        row = spark.read.parquet(path).select("buckets").first()
    except AnalysisException:
        return None
    return row and row["buckets"]


def keyed_table(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> str:
    """Name of the table at ``path``, whose rows are bucketed and sorted by ``key``.

    A row's bucket depends on its key and the number of buckets alone. That number is
    part of the folder's name, so every session finds the one that the table was created
    with; ``buckets`` counts only for a new table. Joins and aggregates on the key
    read such tables without an exchange.
    """
    path = path.rstrip("/")
    buckets = stored_buckets(spark, path) or buckets
    name = f"keyed_{uuid.uuid5(uuid.NAMESPACE_URL, f'{path} {buckets}').hex}"
    _create_keyed(spark, name, f"{path}/buckets={buckets}", schema, key, buckets)
    return name


def _create_keyed(spark: SparkSession, name: str, location: str, schema: StructType, key: str, buckets: int) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet OPTIONS (compression 'zstd') "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )


def write_keyed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Replace the table at ``path`` by ``df``, one file for each bucket; return it as stored."""
    spark = df.sparkSession
    name = keyed_table(spark, path, df.schema, key, buckets)
    buckets = stored_buckets(spark, path) or buckets
    df.repartition(buckets, key).write.insertInto(name, overwrite=True)
    return spark.table(name)


def replacing_by_key(df: DataFrame, path: str, key: str) -> DataFrame:
    """Replace the plain table at ``path`` by ``df``, stored by ``key`` for the steps that follow.

    Joins on the key need no exchange if they read the returned rows, which are good until
    the table is replaced again. Whoever reads the path finds ordinary files.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"stored_{uuid.uuid4().hex}"
    _create_keyed(spark, name, path, df.schema, key, buckets)
    df.repartition(buckets, key).write.insertInto(name, overwrite=True)
    return spark.table(name)


@contextmanager
def joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, joins on a table's key and further columns, too, read keyed tables without an exchange."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


# -- keyed tables that grow part by part ------------------------------------------

PART = "part"


def growing_table(spark: SparkSession, path: str, schema: StructType, key: str) -> tuple[str, int]:
    """Name and number of buckets of the table at ``path``, whose rows come in named parts, each stored by ``key``.

    All parts have the same buckets, as many as the session that created the table has shuffle
    partitions. Spark reads a bucket of any choice of parts in one task, so joins and
    aggregates on the key need no exchange however many parts there are.
    """
    stored = stored_buckets(spark, path)
    buckets = stored or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"growing_{uuid.uuid5(uuid.NAMESPACE_URL, f'{path} {buckets}').hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, {PART} string) USING parquet OPTIONS (compression 'zstd') "
        f"PARTITIONED BY ({PART}) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}/buckets={buckets}'"
    )
    if stored:
        # Another session may have added parts.
        spark.catalog.recoverPartitions(name)
    return name, buckets


def write_part(df: DataFrame, table: str, part: str) -> None:
    """Store ``df``, dealt by the table's key, as one part of a growing table, replacing that part only."""
    df.sparkSession.sql(f"INSERT OVERWRITE {table} PARTITION ({PART} = '{part}') SELECT * FROM {{rows}}", rows=df)


def read_parts(spark: SparkSession, table: str, parts: Sequence[str]) -> DataFrame:
    return spark.table(table).where(F.col(PART).isin(*parts)).drop(PART)
