"""Declared schemas of the raw tables. Inputs are never schema-inferred."""

from pyspark.sql import types as T

ORDER_EVENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("event_seq", T.LongType()),
    T.StructField("event_ts", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.StringType()),
    T.StructField("discount_amount", T.DecimalType(18, 2)),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("base_price", T.DecimalType(18, 2)),
    T.StructField("is_active", T.BooleanType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("tenant_id", T.StringType()),
])

RAW_TABLES = {
    "order_events": ORDER_EVENTS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "stores": STORES,
}

#: Later changes to order lines; each row holds the whole line after the change.
ORDER_ITEM_CHANGES = T.StructType([
    T.StructField("change_id", T.StringType()),
    T.StructField("order_item_id", T.StringType()),
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    *ORDER_ITEMS.fields[1:],
    T.StructField("ingest_ts", T.TimestampNTZType()),
])

#: Customers who asked to be forgotten.
ERASURE_REQUESTS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

#: What was known when an order was placed.
ORDER_CHECKOUTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("promised_minutes", T.LongType()),
])

#: Tables that say what to change in the raw ones; they are applied, not published.
CHANGE_TABLES = {"order_item_changes": ORDER_ITEM_CHANGES, "erasure_requests": ERASURE_REQUESTS}
SIDE_TABLES = {"order_checkouts": ORDER_CHECKOUTS}

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(38, 2)
