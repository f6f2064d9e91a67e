"""How well a model predicts, when an order is placed, whether it will end completed.

The model sees what was known at that moment only: the create event, the checkout, the
lines and the store. It learns from orders before a date and is judged, store by store,
on those created since.

The area under the ROC curve is the chance that a completed order scores above another
one, equal scores counting half. It is exact: scores are counted, and for each score the
other orders below it are summed along ranges of scores, so that no task holds the
orders of a whole store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changelog import create_key, with_event_time
from tidemark.operators.revenue import COMPLETED
from tidemark.session import computed_once, stored_model

HELD_OUT_FROM = dt.date(2024, 7, 1)
NAMED = ("store_id", "state", "channel", "payment_method")
MEASURED = ("promised_minutes", "promise_unknown", "has_customer", "lines", "units", "log_value", "discounted", "known_products")
#: Ranges of scores that the orders of a store are summed in.
RANGES = 4096


def placed_orders(events: DataFrame) -> DataFrame:
    """``order_id, store_id, has_customer``, as the create event that gives the create time says."""
    creates = with_event_time(events).where("op = 'c'")
    first = creates.groupBy("order_id").agg(F.min(F.struct(create_key().alias("key"), "store_id", "customer_id")).alias("first"))
    return first.select("order_id", "first.store_id", F.col("first.customer_id").isNotNull().cast("double").alias("has_customer"))


def completion_examples(
    orders: DataFrame, events: DataFrame, checkouts: DataFrame, lines: DataFrame, stores: DataFrame
) -> DataFrame:
    """One row for each order with a known create month: ``completed``, and what was known when it was placed."""
    ended = orders.where(F.col("create_month").isNotNull()).select(
        "order_id", "create_month", F.coalesce(F.col("current_status") == COMPLETED, F.lit(False)).cast("double").alias("completed")
    )
    baskets = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.sum("quantity").cast("double").alias("units"),
        F.log1p(F.greatest(F.sum("net_revenue"), F.lit(0)).cast("double")).alias("log_value"),
        F.avg((~F.col("discount_was_null")).cast("double")).alias("discounted"),
        F.avg((~F.col("is_orphan_product")).cast("double")).alias("known_products"),
    )
    known = (
        ended.join(placed_orders(events), "order_id")
        .join(checkouts, "order_id", "left")
        .join(baskets, "order_id", "left")
        .join(stores.select("store_id", "state"), "store_id", "left")
    )
    known = known.withColumn("promise_unknown", F.col("promised_minutes").isNull().cast("double"))
    known = known.withColumn("promised_minutes", F.col("promised_minutes").cast("double"))
    return known.fillna("unknown", list(NAMED)).fillna(0.0, list(MEASURED))


def score_held_out(examples: DataFrame, held_out_from: dt.date = HELD_OUT_FROM) -> DataFrame:
    """Learn from the orders created before ``held_out_from``; score the others."""
    examples = computed_once(examples)
    before = examples.where(F.col("create_month") < F.lit(held_out_from))
    coded = [f"{c}_code" for c in NAMED]
    stages = [
        StringIndexer(inputCols=list(NAMED), outputCols=coded, handleInvalid="keep"),
        OneHotEncoder(inputCols=coded, outputCols=[f"{c}_one" for c in NAMED], handleInvalid="keep"),
        VectorAssembler(inputCols=[*(f"{c}_one" for c in NAMED), *MEASURED], outputCol="features"),
        LogisticRegression(labelCol="completed", maxIter=50, regParam=0.001),
    ]
    model = stored_model(examples.sparkSession, Pipeline(stages=stages).fit(before))
    scored = model.transform(examples.where(F.col("create_month") >= F.lit(held_out_from)))
    score = vector_to_array("probability")[1].alias("score")
    return scored.select("order_id", "store_id", F.col("completed").cast("int").alias("completed"), score, F.col("prediction").cast("int").alias("predicted"))


def area_under_curve(scored: DataFrame) -> DataFrame:
    """``store_id, auc`` from ``store_id, completed, score``; scores lie between 0 and 1."""
    counts = scored.groupBy("store_id", "score").agg(F.sum("completed").alias("hits"), F.sum(1 - F.col("completed")).alias("others"))
    counts = computed_once(counts.withColumn("range", F.floor(F.col("score") * RANGES)))
    ahead = Window.unboundedPreceding, -1
    ranges = counts.groupBy("store_id", "range").agg(F.sum("others").alias("others"))
    ranges = ranges.select(
        "store_id", "range", F.coalesce(F.sum("others").over(Window.partitionBy("store_id").orderBy("range").rowsBetween(*ahead)), F.lit(0)).alias("lower")
    )
    within = F.sum("others").over(Window.partitionBy("store_id", "range").orderBy("score").rowsBetween(*ahead))
    placed = counts.withColumn("below", F.coalesce(within, F.lit(0))).join(ranges, ["store_id", "range"])
    won = F.sum(F.col("hits") * (F.col("lower") + F.col("below") + F.col("others") / 2))
    pairs = F.sum("hits").cast("double") * F.sum("others")
    return placed.groupBy("store_id").agg((won / F.nullif(pairs, F.lit(0.0))).alias("auc"))


def store_metrics(scored: DataFrame) -> DataFrame:
    """Per store: orders scored, how many of them completed, the share predicted right, and the AUC."""
    scored = computed_once(scored)
    counts = scored.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("completed").cast("long").alias("completed"),
        F.avg((F.col("predicted") == F.col("completed")).cast("double")).alias("accuracy"),
    )
    return counts.join(area_under_curve(scored), "store_id")
