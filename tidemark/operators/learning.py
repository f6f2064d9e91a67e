"""Models trained on the clean tables with Spark ML.

Each model is a Spark ML pipeline or a closed-form fit from grouped sums, so
training and scoring run on the executors; nothing is gathered to the
driver besides fitted coefficients and a handful of global quantiles.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.revenue import COMPLETED
from tidemark.plans.joins import with_one_row
from tidemark.schemas import MONEY_SUM
from tidemark.session import computed_once, stored_model

# -- order completion ------------------------------------------------------

COMPLETION_FEATURES_NUMERIC = ("lines", "units", "order_value", "create_hour", "create_dow", "has_customer", "is_house_account")


def order_features(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Features known when an order is created: store, time of creation, basket size and value.

    ``order_lines`` are the clean lines of the orders. The label is whether
    the order's current status is 'completed'.
    """
    basket = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("double").alias("order_value"),
    )
    return (
        orders.where(F.col("create_ts").isNotNull())
        .join(basket, "order_id", "left")
        .select(
            "order_id",
            "store_id",
            "create_month",
            F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
            F.coalesce("units", F.lit(0)).cast("double").alias("units"),
            F.coalesce("order_value", F.lit(0.0)).alias("order_value"),
            F.hour("create_ts").cast("double").alias("create_hour"),
            F.dayofweek("create_ts").cast("double").alias("create_dow"),
            F.col("customer_id").isNotNull().cast("double").alias("has_customer"),
            (F.col("customer_id") == "C1").cast("double").alias("is_house_account"),
            F.coalesce(F.col("current_status") == COMPLETED, F.lit(False)).cast("double").alias("label"),
        )
        .fillna({"is_house_account": 0.0})
    )


def as_created(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Current orders with the store and customer that their first create named.

    Later events often lose the customer, so the current values would tell a
    model how the order went on.
    """
    first = F.min(F.struct("event_seq", "store_id", "customer_id")).alias("first")
    created = events.where("op = 'c'").groupBy("order_id").agg(first).select("order_id", "first.store_id", "first.customer_id")
    return orders.drop("store_id", "customer_id").join(created, "order_id")


def order_completion_model(features: DataFrame, holdout_from=None) -> DataFrame:
    """Train a logistic regression on older orders and score every order.

    Orders created before ``holdout_from`` (default: the latest three create
    months) train the model; the rest are held out. Returns one row per
    order with its split, label, completion probability and prediction.
    """
    features = computed_once(features)
    if holdout_from is None:
        months = features.select("create_month").distinct().orderBy(F.desc("create_month")).limit(3)
        holdout_from = months.agg(F.min("create_month")).first()[0]
    split = F.when(F.col("create_month") >= F.lit(holdout_from), "holdout").otherwise("train")
    data = features.withColumn("split", split)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="store_id", outputCol="store_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["store_ix"], outputCols=["store_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["store_vec", *COMPLETION_FEATURES_NUMERIC], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = stored_model(features.sparkSession, pipeline.fit(data.where(F.col("split") == "train")))
    return model.transform(data).select(
        "order_id",
        "store_id",
        "create_month",
        "split",
        F.col("label").cast("int").alias("completed"),
        vector_to_array("probability")[1].alias("p_completed"),
        F.col("prediction").cast("int").alias("predicted_completed"),
    )


# -- store revenue forecast ------------------------------------------------


def store_revenue_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast each store's completed revenue for ``horizon`` months after the data ends.

    Per store, a least-squares line through its monthly revenue (month index
    against revenue) is fitted in closed form from grouped sums, so the fit
    is one aggregation. A store with a single month forecasts that month's
    level. Forecast months follow the latest month present in the data.
    """
    monthly = computed_once(monthly)
    last = monthly.agg(F.max("create_month").alias("last_month"))
    months = F.months_between("create_month", F.lit("2000-01-01").cast("date")).cast("double")
    pts = monthly.where(F.col("net_revenue").isNotNull()).select(
        "store_id", months.alias("x"), F.col("net_revenue").cast("double").alias("y")
    )
    fit = pts.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = with_one_row(fit, last).select(
        "store_id", "n", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last_month"
    )
    month = F.add_months("last_month", F.col("step"))
    x = F.months_between(month, F.lit("2000-01-01").cast("date"))
    return ahead.select(
        "store_id",
        month.alias("forecast_month"),
        "step",
        (F.col("intercept") + F.col("slope") * x).cast(MONEY_SUM).alias("forecast_revenue"),
        F.col("slope").alias("monthly_trend"),
        F.col("n").alias("history_months"),
    )


# -- line price anomalies --------------------------------------------------

#: Scale turning a median absolute deviation into a standard-deviation estimate.
MAD_TO_SIGMA = 1.4826
ANOMALY_THRESHOLD = 3.5
MIN_PEERS = 5
#: Smallest spread per measure, so identical peers do not make tiny deviations
#: infinite: price in currency units (or 5% of the median price), quantity in
#: units, discount as a share of the line's value.
MIN_SPREAD = {"price": 0.01, "qty": 1.0, "disc": 0.05}
RELATIVE_PRICE_SPREAD = 0.05


def line_price_anomaly_model(lines: DataFrame) -> DataFrame:
    """Score clean lines by how far price, quantity and discount sit from their peers.

    Peers are the lines of the same product at the same store; where a
    product has fewer than ``MIN_PEERS`` lines at a store, all its lines are
    the peers. Each measure gets a robust z-score (distance from the peer
    median in MAD units); the line's score is the largest, and a score
    above 3.5 marks an anomaly. Medians and MADs come from approximate
    percentiles, which combine map-side, so a product on a tenth of all
    lines is no hot spot.
    """
    x = lines.where(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()).select(
        "order_item_id",
        "product_id",
        "store_id",
        F.col("unit_price").cast("double").alias("price"),
        F.col("quantity").cast("double").alias("qty"),
        F.when(
            (F.col("quantity") * F.col("unit_price")) != 0,
            F.col("discount_amount").cast("double") / (F.col("quantity") * F.col("unit_price")).cast("double"),
        ).otherwise(F.lit(0.0)).alias("disc"),
    )
    x = computed_once(x)
    measures = ("price", "qty", "disc")

    def medians(keys):
        return x.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("peers"), *[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_med") for m in measures]
        )

    def mads(keys, meds):
        dev = x.join(meds, list(keys)).select(*keys, *[F.abs(F.col(m) - F.col(f"{m}_med")).alias(m) for m in measures])
        return dev.groupBy(*keys).agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_mad") for m in measures])

    ps_keys, p_keys = ("product_id", "store_id"), ("product_id",)
    ps_med = medians(ps_keys)
    p_med = medians(p_keys)
    ps = ps_med.join(mads(ps_keys, ps_med), list(ps_keys))
    pp = p_med.join(mads(p_keys, p_med), list(p_keys))
    stats_cols = [f"{m}_{k}" for m in measures for k in ("med", "mad")]
    joined = x.join(ps.select(*ps_keys, "peers", *[F.col(c).alias(f"ps_{c}") for c in stats_cols]), list(ps_keys), "left").join(
        pp.select(*p_keys, *[F.col(c).alias(f"p_{c}") for c in stats_cols]), list(p_keys), "left"
    )
    use_store = F.col("peers") >= MIN_PEERS

    def z(m):
        med = F.when(use_store, F.col(f"ps_{m}_med")).otherwise(F.col(f"p_{m}_med"))
        mad = F.when(use_store, F.col(f"ps_{m}_mad")).otherwise(F.col(f"p_{m}_mad"))
        floor = F.lit(MIN_SPREAD[m])
        if m == "price":
            floor = F.greatest(floor, F.abs(med) * RELATIVE_PRICE_SPREAD)
        spread = F.greatest(mad * MAD_TO_SIGMA, floor)
        return (F.abs(F.col(m) - med) / spread).alias(f"{m}_score")

    scored = joined.select(
        "order_item_id", "product_id", "store_id", F.when(use_store, "product_store").otherwise("product").alias("peer_group"),
        z("price"), z("qty"), z("disc"),
    )
    score = F.greatest("price_score", "qty_score", "disc_score")
    return scored.withColumn("anomaly_score", score).withColumn("is_anomaly", score > ANOMALY_THRESHOLD)


# -- customer segments -----------------------------------------------------

SEGMENT_RULES = (
    # (segment, condition on recency/frequency/monetary scores 1-4, 4 best)
    ("champions", "r >= 3 and f >= 3 and m >= 3"),
    ("loyal", "f >= 3"),
    ("new", "r = 4 and f = 1"),
    ("at_risk", "r <= 2 and (f >= 2 or m >= 3)"),
    ("lost", "r = 1"),
)


def customer_segments(summary: DataFrame) -> DataFrame:
    """Recency, frequency and value segments of customers with completed orders.

    ``summary`` has one row per customer with ``last_month`` (of a completed
    order), ``completed_orders`` and ``completed_revenue``. Scores 1-4 come
    from the quartiles of each measure over all customers (one global
    approximate-quantile aggregate, attached as a one-row table). A customer
    whose orders have no known month gets the lowest recency score.
    """
    summary = computed_once(summary)
    data_end = summary.agg(F.max("last_month").alias("data_end"))
    base = with_one_row(summary.where(F.col("completed_orders") > 0), data_end).select(
        "customer_id",
        F.months_between("data_end", "last_month").cast("int").alias("recency_months"),
        F.col("completed_orders").alias("frequency"),
        F.coalesce("completed_revenue", F.lit(0)).cast(MONEY_SUM).alias("monetary"),
    )
    cuts = base.agg(
        F.percentile_approx("recency_months", [0.25, 0.5, 0.75], 10_000).alias("rq"),
        F.percentile_approx("frequency", [0.25, 0.5, 0.75], 10_000).alias("fq"),
        F.percentile_approx(F.col("monetary").cast("double"), [0.25, 0.5, 0.75], 10_000).alias("mq"),
    )

    def score(col, q, higher_better=True):
        above = sum((F.col(col) > F.col(q)[i]).cast("int") for i in range(3))
        return (F.lit(1) + above) if higher_better else F.coalesce(F.lit(4) - above, F.lit(1))

    scored = with_one_row(base, cuts).select(
        "customer_id",
        "recency_months",
        "frequency",
        "monetary",
        score("recency_months", "rq", higher_better=False).alias("r"),
        score("frequency", "fq").alias("f"),
        score("monetary", "mq").alias("m"),
    )
    segment = F.lit("regular")
    for name, cond in reversed(SEGMENT_RULES):
        segment = F.when(F.expr(cond), F.lit(name)).otherwise(segment)
    return scored.select(
        "customer_id",
        "recency_months",
        "frequency",
        "monetary",
        F.col("r").alias("r_score"),
        F.col("f").alias("f_score"),
        F.col("m").alias("m_score"),
        segment.alias("segment"),
    )

