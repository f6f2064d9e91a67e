"""Products bought together in completed orders.

A basket is the set of distinct products on the clean lines of one
completed current order. Frequent sets are mined with Spark ML's FP-growth
(parallel FP-growth: baskets are sharded by item and each shard grows its
conditional trees on an executor), so no job enumerates all pairs of a
basket and a product on a tenth of all lines is one shard among many.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changelog import current_orders_cte
from tidemark.operators.lines import clean_items_cte
from tidemark.session import computed_once


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order with its distinct products, sorted."""
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def frequent_sets(basket_df: DataFrame, min_support: float) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the baskets, with its basket count.

    FP-growth keeps sets with count >= ceil(min_support * n), which for whole
    counts is the same as count >= min_support * n.
    """
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(basket_df)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))


def frequent_product_pairs(basket_df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of products (binary text order) in at least ``min_support`` of completed orders.

    A basket is sorted, so its pairs are its sequences of two steps. Mining those stops at
    pairs, where FP-growth would go on to all larger sets.
    """
    basket_df = computed_once(basket_df)
    n = basket_df.count()
    # A little below the limit, so that rounding loses no pair that just meets it.
    miner = PrefixSpan(minSupport=min_support * (1 - 1e-9), maxPatternLength=2, sequenceCol="steps")
    sequences = basket_df.select(F.transform("items", lambda item: F.array(item)).alias("steps"))
    pairs = miner.findFrequentSequentialPatterns(sequences).where(F.size("sequence") == 2)
    return pairs.select(
        F.col("sequence")[0][0].alias("product_a"),
        F.col("sequence")[1][0].alias("product_b"),
        F.col("freq").alias("orders"),
        (F.col("freq") / F.lit(max(n, 1))).cast("double").alias("support"),
    )


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """All product sets of any size in at least ``min_support`` of completed orders."""
    return frequent_sets(basket_df, min_support).select(
        "items", F.size("items").cast("int").alias("size"), "orders"
    )


# Reference SQL (DuckDB): pairs by brute force over baskets.
FREQUENT_PRODUCT_PAIRS_SQL = f"""
with {current_orders_cte()}, {clean_items_cte()},
b as (select distinct i.order_id, i.product_id from clean_items i join current_orders o using (order_id)
      where o.current_status = 'completed'),
n as (select count(distinct order_id) as n from b),
p as (select x.product_id as product_a, y.product_id as product_b, count(*) as orders
      from b x join b y on x.order_id = y.order_id and x.product_id collate "binary" < y.product_id collate "binary"
      group by all)
select product_a, product_b, orders, orders / n.n as support from p, n where orders >= 0.001 * n.n
"""
