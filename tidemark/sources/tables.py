"""Read the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schemas import CHANGE_TABLES, RAW_TABLES, SIDE_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under its declared schema."""
    return spark.read.schema((RAW_TABLES | CHANGE_TABLES | SIDE_TABLES)[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def order_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_events")


def order_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_items")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def stores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stores")


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path`` under a declared schema; no rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
