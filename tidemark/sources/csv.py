"""Raw order lines delivered as headed comma-separated files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schemas import ORDER_ITEMS


def read_raw_csv(spark: SparkSession, path: str, schema: StructType = ORDER_ITEMS) -> DataFrame:
    """Read headed CSV under a declared schema, dirty values intact.

    The header must name the schema's columns (``enforceSchema`` off), and a
    malformed row fails the job (``FAILFAST``) instead of yielding shifted
    or NULL columns. An empty field reads as NULL; nothing is trimmed,
    unquoted or re-cased, so ``unit_price`` keeps its '$' and junk text.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
