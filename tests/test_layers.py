"""Publishing layers is re-runnable, and reports from gold equal reports from raw tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators.changelog import with_event_time
from tidemark.plans import jobs
from tidemark.session import run_folder
from tidemark.sources import layers


def test_publish_twice_same_rows_and_gold_report(spark, data_dir):
    raw = os.path.join(data_dir, "sf0.001")
    root = run_folder(spark, "test_layers")
    first = sorted(layers.publish_order_layers(spark, raw, root).collect())
    second = sorted(layers.publish_order_layers(spark, raw, root).collect())
    assert first == second
    paths = layers.layer_paths(root)
    for table in ("order_events", "order_items", "products", "stores"):
        assert spark.read.parquet(paths[f"bronze/{table}"]).count() == spark.read.parquet(f"{raw}/{table}.parquet").count()
    gold_dir = paths["gold/order_revenue_fact"]
    months = [d for d in os.listdir(gold_dir) if d.startswith("create_month=")]
    assert len(months) == len(set(months)) and "create_month=__HIVE_DEFAULT_PARTITION__" in months
    from_gold = layers.revenue_by_store_from_gold(layers.read_gold(spark, root)).collect()
    from_raw = jobs.revenue_by_store(spark, raw).collect()
    assert from_gold == from_raw
    bad = spark.read.parquet(paths["silver/_metrics/unparseable_prices"]).first()["unparseable_prices"]
    assert bad > 0


def test_metrics_equal_the_stored_tables(spark, data_dir):
    raw, root = os.path.join(data_dir, "odd"), run_folder(spark, "test_metrics")
    first = sorted(layers.publish_with_metrics(spark, raw, root).collect(), key=str)
    assert sorted(layers.publish_with_metrics(spark, raw, root).collect(), key=str) == first
    paths = layers.layer_paths(root)
    found = {f"{r.layer}/{r.table_name}": r for r in first}
    assert len(found) == 7
    for name, r in found.items():
        table = spark.read.parquet(paths[name])
        assert r.rows_stored == table.count()
        made_from = layers.MADE_FROM.get(name, name)
        assert r.rows_in == found[made_from].rows_stored
        money = table.agg(F.sum("net_revenue")).first()[0] if "net_revenue" in table.columns else None
        assert r.net_revenue == money
    assert found["bronze/order_items"].unreadable == spark.read.parquet(paths["silver/_metrics/unparseable_prices"]).first()[0]
    events = with_event_time(layers.bronze(spark, root, "order_events"))
    assert found["bronze/order_events"].unreadable == events.where("event_ts IS NOT NULL AND event_time IS NULL").count() > 0


def test_erasure_is_repeated_after_a_stop(spark, data_dir, monkeypatch):
    """The stop comes when bronze is replaced: what is left of it then is an empty folder."""
    raw, root = os.path.join(data_dir, "sf0.001"), run_folder(spark, "test_erasure")
    layers.publish_order_layers(spark, raw, root)
    log = layers.bronze(spark, root, "order_events")
    rows, names = log.count(), [r[0] for r in log.where("customer_id IS NOT NULL").select("customer_id").distinct().limit(2).collect()]
    one, other = (spark.createDataFrame([(n,)], "customer_id string") for n in names)

    def stopped(*_args):
        log.limit(0).write.mode("overwrite").parquet(layers.layer_paths(root)["bronze/order_events"])
        raise RuntimeError("simulated stop")

    monkeypatch.setattr(layers, "publish_silver", stopped)
    with pytest.raises(RuntimeError):
        layers.erase_customers(spark, root, one)
    monkeypatch.undo()
    kept = layers.erase_customers(spark, root, other)
    assert kept.count() == rows and kept.where(F.col("customer_id").isin(names)).count() == 0


def test_erasure_leaves_silver_lines_as_they_are(spark, data_dir):
    raw, root = os.path.join(data_dir, "sf0.001"), run_folder(spark, "test_erasure_lines")
    layers.publish_order_layers(spark, raw, root)
    folder = layers.layer_paths(root)["silver/clean_order_items"]
    before = sorted(os.listdir(folder))
    layers.erase_customers(spark, root, spark.createDataFrame([("C1",)], "customer_id string"))
    assert sorted(os.listdir(folder)) == before
    gold = layers.read_gold(spark, root)
    assert gold.count() > 0 and gold.where("customer_id = 'C1'").count() == 0


def test_silver_lines_meet_their_orders_without_a_shuffle(spark, data_dir):
    raw, root = os.path.join(data_dir, "sf0.001"), run_folder(spark, "test_silver")
    layers.publish_bronze(spark, raw, root)
    orders, lines = layers.publish_silver(spark, root)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in lines.join(orders, "order_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
