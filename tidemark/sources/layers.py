"""Bronze, silver and gold layers of the order data.

bronze
    the four raw tables exactly as received, dirty values and repeats included.
silver
    ``current_orders`` and ``clean_order_items``, computed from bronze.
gold
    the order revenue fact, partitioned by ``create_month`` (with a partition
    for orders whose month is unknown), computed from silver.

Each layer is computed from the one below as written, which cuts lineage
between layers and makes bronze the single source to rebuild from. Every
write replaces its target, so re-running the job leaves the same rows with no
partition duplicated or left stale. Reports then read gold only.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import clean_price, parse_event_time
from tidemark.operators.changelog import current_orders
from tidemark.operators.lines import DERIVED_COLUMNS, clean_order_items, flag_and_price, unparseable_prices
from tidemark.operators.revenue import FACT_COLUMNS, COMPLETED, REPORT_MONTH, with_store_attributes
from tidemark.schemas import MONEY_SUM, RAW_TABLES
from tidemark.sources.layout import replacing, replacing_by_key, spread_by
from tidemark.sources.tables import read_or_empty, read_table


def layer_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    paths = {f"bronze/{t}": f"{root}/bronze/{t}" for t in RAW_TABLES}
    paths.update(
        {
            "silver/current_orders": f"{root}/silver/current_orders",
            "silver/clean_order_items": f"{root}/silver/clean_order_items",
            "silver/_metrics/unparseable_prices": f"{root}/silver/_metrics/unparseable_prices",
            "gold/order_revenue_fact": f"{root}/gold/order_revenue_fact",
        }
    )
    return paths


#: Sees every table on its way to storage, under its name in ``layer_paths``.
Watch = Callable[[str, DataFrame], DataFrame]


def _unwatched(_name: str, table: DataFrame) -> DataFrame:
    return table


def publish_bronze(spark: SparkSession, raw_root: str, root: str, watch: Watch = _unwatched) -> None:
    """Copy the raw tables unchanged under their declared schemas."""
    paths = layer_paths(root)
    for t in RAW_TABLES:
        replacing(watch(f"bronze/{t}", read_table(spark, raw_root, t))).parquet(paths[f"bronze/{t}"])


def bronze(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(RAW_TABLES[table]).parquet(layer_paths(root)[f"bronze/{table}"])


def publish_silver(
    spark: SparkSession, root: str, watch: Watch = _unwatched, with_lines: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Silver orders and lines from bronze, plus the count of raw prices that did not parse; return both as stored.

    Raw lines are dealt by order once, which serves their cleaning and the join to orders.
    Lines do not depend on the log; without ``with_lines`` they stay as published before.
    """
    paths = layer_paths(root)
    orders = current_orders(bronze(spark, root, "order_events"))
    stored = replacing_by_key(watch("silver/current_orders", orders), paths["silver/current_orders"], "order_id")
    if not with_lines:
        return stored, spark.read.parquet(paths["silver/clean_order_items"])
    raw_lines = bronze(spark, root, "order_items")
    by_order = raw_lines.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "order_id")
    lines = clean_order_items(by_order, bronze(spark, root, "products"))
    stored_lines = replacing_by_key(watch("silver/clean_order_items", lines), paths["silver/clean_order_items"], "order_id")
    unparseable_prices(raw_lines).write.mode("overwrite").parquet(paths["silver/_metrics/unparseable_prices"])
    return stored, stored_lines


def fact_from_silver(orders: DataFrame, lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Gold fact rows from silver orders and clean lines (lines without an order drop), laid out by create month.

    Lines are shuffled to their orders and again to their months. What can be derived from
    the other columns or looked up by store is added after that, so that it does not travel.
    """
    order_cols = orders.select("order_id", "store_id", "customer_id", "current_status", "create_month")
    joined = lines.drop(*DERIVED_COLUMNS).join(order_cols, "order_id", "inner")
    priced = spread_by(joined, "create_month").transform(flag_and_price)
    return with_store_attributes(priced, stores, ("store_name", "state", "tenant_id")).select(*FACT_COLUMNS)


def publish_gold(spark: SparkSession, root: str, silver: tuple[DataFrame, DataFrame], watch: Watch = _unwatched) -> None:
    """Gold from silver orders and lines as :func:`publish_silver` returns them."""
    paths = layer_paths(root)
    fact = fact_from_silver(*silver, bronze(spark, root, "stores"))
    replacing(watch("gold/order_revenue_fact", fact)).partitionBy("create_month").parquet(paths["gold/order_revenue_fact"])


ERASURES = "folder string, at timestamp_ntz, done boolean"


def erase_customers(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Take the customers in ``requests`` out of every layer; return the bronze log as it then is.

    Orders and their revenue stay. The log without the names is stored aside, and noted,
    before it replaces bronze. If a run stopped in between, the next one starts from that
    copy, as bronze may be incomplete. Silver orders and gold are rebuilt; lines name nobody.
    """
    aside = f"{root.rstrip('/')}/bronze/_erasures"
    past = sorted(read_or_empty(spark, f"{aside}/journal", ERASURES).collect(), key=lambda r: (r["at"], r["done"]))
    log = bronze(spark, root, "order_events")
    if past and not past[-1]["done"]:
        log = spark.read.schema(log.schema).parquet(past[-1]["folder"])
    asked = requests.select(F.col("customer_id").alias("erased")).where("erased IS NOT NULL").distinct()
    named = log.join(asked, F.col("customer_id") == F.col("erased"), "left")
    kept = named.withColumn("customer_id", F.when(F.col("erased").isNull(), F.col("customer_id"))).select(*log.columns)
    folder = f"{aside}/{uuid.uuid4().hex}"
    replacing(kept).parquet(folder)
    _note_erasure(spark, aside, folder, done=False)
    replacing(spark.read.schema(log.schema).parquet(folder)).parquet(layer_paths(root)["bronze/order_events"])
    publish_gold(spark, root, publish_silver(spark, root, _unwatched, False))
    _note_erasure(spark, aside, folder, done=True)
    return bronze(spark, root, "order_events")


def _note_erasure(spark: SparkSession, aside: str, folder: str, done: bool) -> None:
    row = spark.createDataFrame([(folder, dt.datetime.now(), done)], ERASURES)
    row.coalesce(1).write.mode("append").parquet(f"{aside}/journal")


#: The log after erasure, in DuckDB.
ERASED_LOG_SQL = """
select * replace (case when customer_id in (select customer_id from erasure_requests) then null else customer_id end as customer_id)
from order_events
"""


def read_gold(spark: SparkSession, root: str) -> DataFrame:
    """The gold fact, columns in model order."""
    return spark.read.parquet(layer_paths(root)["gold/order_revenue_fact"]).select(*FACT_COLUMNS)


def publish_order_layers(spark: SparkSession, raw_root: str, root: str) -> DataFrame:
    """Publish bronze, silver and gold under ``root``; return gold as read back."""
    publish_bronze(spark, raw_root, root)
    publish_gold(spark, root, publish_silver(spark, root))
    return read_gold(spark, root)


def _figures(name: str) -> list[Column]:
    """What is counted in a table on its way to storage, besides its rows."""

    def unreadable(column: str, read: Callable[[str], Column]) -> list[Column]:
        return [F.count_if(F.col(column).isNotNull() & read(column).isNull()).alias("unreadable")]

    revenue = [F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue")]
    return {
        "bronze/order_events": unreadable("event_ts", parse_event_time),
        "bronze/order_items": unreadable("unit_price", clean_price),
        "silver/clean_order_items": revenue,
        "gold/order_revenue_fact": revenue,
    }.get(name, [])


#: The table that each silver and gold table is made from.
MADE_FROM = {
    "silver/current_orders": "bronze/order_events",
    "silver/clean_order_items": "bronze/order_items",
    "gold/order_revenue_fact": "silver/clean_order_items",
}
METRICS = "layer string, table_name string, rows_in long, rows_stored long, unreadable long, net_revenue decimal(38,2)"


def publish_with_metrics(spark: SparkSession, raw_root: str, root: str) -> DataFrame:
    """Publish all layers and return the run's audit, one row for each stored table.

    The figures are taken from the rows as they are written, in the task that writes them,
    where Spark counts a repeated task once. No table is read again for them.
    """
    seen: dict[str, Observation] = {}

    def watch(name: str, table: DataFrame) -> DataFrame:
        seen[name] = Observation(name)
        return table.observe(seen[name], F.count(F.lit(1)).alias("rows"), *_figures(name))

    publish_bronze(spark, raw_root, root, watch)
    publish_gold(spark, root, publish_silver(spark, root, watch), watch)
    found = {name: observation.get for name, observation in seen.items()}
    rows = [
        (*name.split("/"), found[MADE_FROM.get(name, name)]["rows"], f["rows"], f.get("unreadable"), f.get("net_revenue"))
        for name, f in found.items()
    ]
    path = f"{root.rstrip('/')}/reports/publish_metrics"
    spark.createDataFrame(rows, METRICS).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(METRICS).parquet(path)


def revenue_by_store_from_gold(gold: DataFrame, month=REPORT_MONTH, status: str = COMPLETED) -> DataFrame:
    """The flagship report from gold alone; the month filter prunes gold's partitions."""
    return (
        gold.where((F.col("create_month") == F.lit(month)) & (F.col("current_status") == status))
        .groupBy("store_id")
        .agg(F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"))
        .orderBy("store_id")
    )
