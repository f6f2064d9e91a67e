"""Runnable jobs: each reads the raw tables under a folder and returns its result.

Every job takes ``(spark, root)``, where ``root`` holds the raw tables as
``<root>/<name>.parquet``, and returns a DataFrame without collecting it.
Jobs that write (layers, incremental state, streams) put their output in a
fresh folder under the session's shared checkpoint folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import approx, baskets, changelog, comparison, completion, customers, drivers, history, journal
from tidemark.operators import learning, levels, lines, paths, quality, recommendations, revenue
from tidemark.plans import corrections, refresh
from tidemark.session import computed_once, run_folder
from tidemark.sources import eventlog, layers, order_layout
from tidemark.sources.eventlog import read_partitioned_log, write_partitioned_log
from tidemark.sources.layout import replacing
from tidemark.streaming import log_streams, stalled
from tidemark.sources.tables import order_events, order_items, products, read_table, stores

AS_OF = dt.datetime(2024, 6, 1)
SNAPSHOT_BEFORE = dt.datetime(2024, 5, 1)
PULL_AFTER = dt.datetime(2024, 5, 1)
PULL_UPTO = dt.datetime(2024, 6, 1)


def _scoped(spark: SparkSession, root: str, month=revenue.REPORT_MONTH, order_columns=("store_id", "create_month")) -> DataFrame:
    """Clean lines of completed orders.

    The orders of a single month are stored first. Their size is then known when the
    lines are joined, and only if they are too many to broadcast are lines shuffled.
    """
    orders = revenue.scope_orders(_orders(spark, root), month=month).select("order_id", *order_columns)
    if month is not None:
        orders = _written(orders, run_folder(spark, "scoped_orders"))
    return lines.order_lines(order_items(spark, root), products(spark, root), orders, order_columns)


def _completed(spark: SparkSession, root: str, order_columns=("store_id", "create_month")) -> DataFrame:
    return _scoped(spark, root, month=None, order_columns=order_columns)


# -- models ----------------------------------------------------------------


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return changelog.current_orders(order_events(spark, root))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return lines.clean_order_items(order_items(spark, root), products(spark, root))


def _written(df: DataFrame, path: str) -> DataFrame:
    replacing(df).parquet(path)
    return df.sparkSession.read.parquet(path)


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver current-orders table and return it."""
    return _written(_orders(spark, root), f"{run_folder(spark, 'current_orders')}/silver/current_orders")


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver clean-lines table, and beside it the count of unparseable prices; return the lines."""
    silver = f"{run_folder(spark, 'clean_order_items')}/silver"
    _written(lines.unparseable_prices(order_items(spark, root)), f"{silver}/_metrics/unparseable_prices")
    return _written(_lines(spark, root), f"{silver}/clean_order_items")


def corrected_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines after all corrections to the first load."""
    items = lines.corrected_items(order_items(spark, root), read_table(spark, root, "order_item_changes"))
    return lines.clean_order_items(items, products(spark, root))


def order_revenue_fact(spark: SparkSession, root: str) -> DataFrame:
    orders = changelog.current_orders(order_events(spark, root))
    return revenue.order_revenue_fact(orders, order_items(spark, root), products(spark, root), stores(spark, root))


def gold_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """What all corrections to the order lines change in the gold table."""
    orders, items = computed_once(_orders(spark, root)), order_items(spark, root)
    corrected = lines.corrected_items(items, read_table(spark, root, "order_item_changes"))
    versions = [revenue.order_revenue_fact(orders, i, products(spark, root), stores(spark, root)) for i in (items, corrected)]
    return comparison.gold_version_diff(*versions)


def current_orders_as_of(spark: SparkSession, root: str) -> DataFrame:
    return changelog.current_orders_as_of(order_events(spark, root), AS_OF)


def status_changes_between(spark: SparkSession, root: str) -> DataFrame:
    return changelog.status_changes_between(order_events(spark, root), SNAPSHOT_BEFORE, AS_OF)


# -- change-log reports ----------------------------------------------------


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    return changelog.order_status_history(order_events(spark, root))


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return changelog.status_transition_counts(order_events(spark, root))


def store_moves(spark: SparkSession, root: str) -> DataFrame:
    return changelog.store_moves(order_events(spark, root))


def lost_customer_attribution(spark: SparkSession, root: str) -> DataFrame:
    return changelog.lost_customer_attribution(order_events(spark, root))


def time_to_complete_by_store(spark: SparkSession, root: str) -> DataFrame:
    return changelog.time_to_complete_by_store(order_events(spark, root))


def product_dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return lines.product_dimension_conflicts(products(spark, root))


# -- revenue reports -------------------------------------------------------


def revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: May 2024 completed net revenue per store, from the raw tables."""
    return revenue.revenue_by_store(_scoped(spark, root))


def revenue_by_store_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_store_category(_scoped(spark, root))


def top_category_per_store(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_category_per_store(_scoped(spark, root))


def revenue_with_total(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_with_total(_scoped(spark, root))


def inactive_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.inactive_product_revenue(_scoped(spark, root))


def revenue_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_store_month(_completed(spark, root))


def revenue_by_tenant_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_by_tenant_month(_completed(spark, root), stores(spark, root))


def revenue_cube_state_category(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_cube_state_category(_scoped(spark, root), stores(spark, root))


def top_category_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_category_by_store_month(_completed(spark, root))


def top_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    return revenue.top_products_per_store(_scoped(spark, root))


def running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return revenue.running_daily_revenue(_scoped(spark, root, order_columns=("store_id", "create_month", "create_ts")))


def revenue_growth_by_store(spark: SparkSession, root: str) -> DataFrame:
    return revenue.revenue_growth_by_store(revenue_by_store_month(spark, root))


def gross_to_net_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.gross_to_net_by_store_month(_completed(spark, root))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    return drivers.revenue_change_drivers(_completed(spark, root))


def store_category_share(spark: SparkSession, root: str) -> DataFrame:
    return revenue.store_category_share(_scoped(spark, root))


def product_revenue_ranking(spark: SparkSession, root: str) -> DataFrame:
    return revenue.product_revenue_ranking(_completed(spark, root))


def average_order_value_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    return revenue.average_order_value_by_store_month(_completed(spark, root))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    orders = changelog.current_orders(order_events(spark, root))
    order_lines = lines.order_lines(order_items(spark, root), products(spark, root), orders, ())
    return revenue.order_totals(orders, order_lines)


def order_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return revenue.order_status_mix(_orders(spark, root))


def refund_rate_by_store(spark: SparkSession, root: str) -> DataFrame:
    return revenue.refund_rate_by_store(_orders(spark, root))


def store_coverage(spark: SparkSession, root: str) -> DataFrame:
    return revenue.store_coverage(_orders(spark, root), stores(spark, root))


# -- quality ---------------------------------------------------------------


def status_variant_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_variant_profile(order_events(spark, root))


def timestamp_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.timestamp_format_profile(order_events(spark, root))


def line_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.line_value_profile(order_items(spark, root))


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_line_report(order_items(spark, root))


def create_event_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.create_event_check(order_events(spark, root))


def sequence_gap_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.sequence_gap_check(order_events(spark, root))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_event_report(order_events(spark, root))


def out_of_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.out_of_order_arrivals(order_events(spark, root))


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Write quarantined log rows to their own table and return it read back."""
    folder = run_folder(spark, "quarantine_bad_events")
    quality.quarantine_bad_events(order_events(spark, root)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def model_assertions(spark: SparkSession, root: str) -> DataFrame:
    """Write the counts of violations; fail when there is one."""
    counts = quality.model_assertions(_orders(spark, root), _lines(spark, root), order_items(spark, root))
    written = _written(counts, run_folder(spark, "model_assertions"))
    quality.raise_on_violations(written)
    return written


def delete_rule_impact(spark: SparkSession, root: str) -> DataFrame:
    state = changelog.order_state(order_events(spark, root))
    month_orders = state.where(F.col("create_month") == F.lit(revenue.REPORT_MONTH))
    month_lines = lines.order_lines(
        order_items(spark, root), products(spark, root), month_orders, ("store_id", "current_status", "latest_status")
    )
    return quality.delete_rule_impact(month_lines, month_orders)


def orphan_product_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_product_lines(_lines(spark, root))


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_order_lines(_lines(spark, root), order_events(spark, root))


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    items = order_items(spark, root)
    return quality.control_totals(
        _orders(spark, root), items, _lines(spark, root), _scoped(spark, root)
    )


# -- customers -------------------------------------------------------------


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    orders = _orders(spark, root)
    done = orders.where(F.col("current_status") == revenue.COMPLETED)
    per_order = (
        lines.order_lines(order_items(spark, root), products(spark, root), done, ())
        .groupBy("order_id")
        .agg(F.sum("net_revenue").alias("revenue"))
    )
    return customers.customer_order_summary(orders, per_order)


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_customer_rate(_orders(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohort_retention(_orders(spark, root))


def customer_history_at_order(spark: SparkSession, root: str) -> DataFrame:
    """Each order's customer as known when it arrived, for models that must not see the future."""
    return history.customer_history_at_order(order_events(spark, root), lines.priced_lines(order_items(spark, root)))


# -- layers, landing and incremental runs ----------------------------------


def publish_order_layers(spark: SparkSession, root: str) -> DataFrame:
    return layers.publish_order_layers(spark, root, run_folder(spark, "publish_order_layers"))


def publish_with_metrics(spark: SparkSession, root: str) -> DataFrame:
    return layers.publish_with_metrics(spark, root, run_folder(spark, "publish_with_metrics"))


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Publish the layers, then carry out all erasure requests in them."""
    folder = run_folder(spark, "erase_customers")
    layers.publish_order_layers(spark, root, folder)
    return layers.erase_customers(spark, folder, read_table(spark, root, "erasure_requests"))


def partitioned_event_log(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "partitioned_event_log")
    write_partitioned_log(order_events(spark, root), folder)
    return read_partitioned_log(spark, folder)


def _by_order(spark: SparkSession, root: str, job: str) -> tuple[DataFrame, DataFrame]:
    return order_layout.write_order_layout(order_events(spark, root), order_items(spark, root), run_folder(spark, job))


def order_keyed_layout(spark: SparkSession, root: str) -> DataFrame:
    """Store the log and the lines by order key; return where each order lies."""
    return order_layout.order_placement(*_by_order(spark, root, "order_keyed_layout"))


def revenue_by_store_from_order_layout(spark: SparkSession, root: str) -> DataFrame:
    """The flagship report from tables stored by order key: neither the log nor the lines are shuffled for it."""
    events, items = _by_order(spark, root, "revenue_by_store_from_order_layout")
    return revenue.revenue_by_store(revenue.in_scope_lines(events, items, products(spark, root)))


def incremental_pull(spark: SparkSession, root: str) -> DataFrame:
    """Events that arrived in May 2024, read from the log landed by ingestion date."""
    folder = run_folder(spark, "incremental_pull")
    write_partitioned_log(order_events(spark, root), folder)
    pulled = eventlog.incremental_pull(read_partitioned_log(spark, folder), PULL_AFTER, PULL_UPTO)
    return pulled.drop("ingest_date")


def incremental_upsert_current_orders(spark: SparkSession, root: str) -> DataFrame:
    return refresh.incremental_upsert_current_orders(spark, root, run_folder(spark, "incremental_upsert_current_orders"))


def incremental_revenue_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh.incremental_revenue_refresh(spark, root, run_folder(spark, "incremental_revenue_refresh"))


def incremental_revenue_with_line_corrections(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "incremental_revenue_with_line_corrections")
    return corrections.incremental_revenue_with_line_corrections(spark, root, folder)


def daily_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    return refresh.daily_refresh_run(spark, root, run_folder(spark, "daily_refresh_run"))


def revenue_journal(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an order's booked revenue, on the day it became known."""
    return journal.revenue_journal(order_events(spark, root), lines.priced_lines(order_items(spark, root)))


def revenue_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Lasting levels of each store's daily booked revenue."""
    return levels.revenue_level_shifts(revenue_journal(spark, root))


def month_close_restatements(spark: SparkSession, root: str) -> DataFrame:
    items, prods = order_items(spark, root), products(spark, root)
    return refresh.month_close_restatements(
        order_events(spark, root),
        lambda orders: lines.order_lines(items, prods, orders, ("store_id", "create_month", "report")),
    )


# -- streams ----------------------------------------------------------------


def _landed_log(spark: SparkSession, root: str, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    landing = f"{folder}/landing/order_events"
    write_partitioned_log(order_events(spark, root), landing)
    eventlog.stamp_arrival_times(spark, landing)
    return landing, folder


def stream_current_orders(spark: SparkSession, root: str) -> DataFrame:
    landing, folder = _landed_log(spark, root, "stream_current_orders")
    return log_streams.stream_current_orders(spark, landing, folder)


def stream_revenue_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    landing, folder = _landed_log(spark, root, "stream_revenue_by_store_month")
    clean = refresh.lines_by_order(spark, root, f"{folder}/silver/clean_order_items")
    return log_streams.stream_revenue_by_store_month(spark, landing, folder, clean)


def stream_event_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    landing, folder = _landed_log(spark, root, "stream_event_quality_counts")
    return log_streams.stream_event_quality_counts(spark, landing, folder)


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    landing, folder = _landed_log(spark, root, "stream_late_arrivals")
    return log_streams.stream_late_arrivals(spark, landing, folder)


def stream_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    landing, folder = _landed_log(spark, root, "stream_distinct_events")
    return log_streams.stream_distinct_events(spark, landing, folder)


def hourly_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    landing, folder = _landed_log(spark, root, "hourly_ingest_counts")
    return log_streams.stream_hourly_ingest_counts(spark, landing, folder)


def stalled_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that stayed pending for seven days, from the streamed log."""
    landing, folder = _landed_log(spark, root, "stalled_orders")
    return stalled.stream_stalled_orders(spark, landing, folder)


# -- estimates and models ---------------------------------------------------


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers(_orders(spark, root))


def rolling_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary for each store and day, then answer every 30-day window from the summaries."""
    folder = run_folder(spark, "rolling_distinct_customers")
    return approx.rolling_distinct_customers(_written(approx.daily_customer_summaries(_orders(spark, root)), folder))


def frequent_order_paths(spark: SparkSession, root: str) -> DataFrame:
    return paths.frequent_paths(paths.order_steps(order_events(spark, root)))


def approx_ingest_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_ingest_lag_percentiles(order_events(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(revenue.order_net_totals(_completed(spark, root)))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(_lines(spark, root))


def order_completion_model(spark: SparkSession, root: str) -> DataFrame:
    orders = learning.as_created(_orders(spark, root), order_events(spark, root))
    order_lines = lines.order_lines(order_items(spark, root), products(spark, root), orders, ())
    return learning.order_completion_model(learning.order_features(orders, order_lines))


def order_completion_model_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and AUC per store on orders created since July 2024, which the model has not seen."""
    events = order_events(spark, root)
    examples = completion.completion_examples(
        _orders(spark, root), events, read_table(spark, root, "order_checkouts"), _lines(spark, root), stores(spark, root)
    )
    return completion.store_metrics(completion.score_held_out(examples))


def store_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return learning.store_revenue_forecast(revenue_by_store_month(spark, root))


def line_price_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every clean line of a logged order against its product-and-store peers."""
    orders = _orders(spark, root)
    return learning.line_price_anomaly_model(
        lines.order_lines(order_items(spark, root), products(spark, root), orders, ("store_id",))
    )


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of customers with completed orders; revenue from their clean lines."""
    orders = _orders(spark, root).where((F.col("current_status") == revenue.COMPLETED) & F.col("customer_id").isNotNull())
    per_order = lines.order_lines(order_items(spark, root), products(spark, root), orders, ()).groupBy("order_id").agg(
        F.sum("net_revenue").alias("r")
    )
    summary = (
        orders.join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("create_month").alias("last_month"),
            F.count(F.lit(1)).alias("completed_orders"),
            F.sum("r").alias("completed_revenue"),
        )
    )
    return learning.customer_segments(summary)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each customer with completed orders that they have not bought yet."""
    done = _orders(spark, root).where(F.col("current_status") == revenue.COMPLETED)
    return recommendations.recommend(recommendations.purchases(done, _lines(spark, root)))


def _completed_baskets(spark: SparkSession, root: str) -> DataFrame:
    done = _orders(spark, root).where(F.col("current_status") == revenue.COMPLETED)
    return baskets.baskets(lines.order_lines(order_items(spark, root), products(spark, root), done, ()))


def frequent_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequent_product_pairs(_completed_baskets(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequent_itemsets(_completed_baskets(spark, root))


def revenue_by_store_from_gold(spark: SparkSession, root: str) -> DataFrame:
    """Publish the layers, then compute the flagship report from gold alone (month partitions pruned)."""
    folder = run_folder(spark, "revenue_by_store_from_gold")
    gold = layers.publish_order_layers(spark, root, folder)
    return layers.revenue_by_store_from_gold(gold)
