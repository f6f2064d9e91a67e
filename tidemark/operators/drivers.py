"""Why a store's revenue changed from one month to the next.

Every product's month is compared with the month before. Its row is therefore sent to two
months, its own and the next, and one aggregate brings both sides together; no join is
needed. Whole cents and units are used throughout, so the effects add up exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.revenue import COMPLETED_LINES_SQL
from tidemark.schemas import MONEY_SUM

#: The change in units at the earlier revenue per unit, in cents, halves away from zero.
VOLUME_CENTS = """
CASE WHEN units_before = 0 THEN 0 ELSE
  sign((units - units_before) * before) * sign(units_before)
  * ((2 * abs((units - units_before) * before) + abs(units_before)) {div} (2 * abs(units_before))) END
"""


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """Per store and month that follows a month with sales: the change in revenue and its four parts.

    ``lines`` are the clean lines of completed orders with ``store_id`` and ``create_month``.
    """
    whole = "decimal(38,0)"
    sold = lines.where(F.col("net_revenue").isNotNull()).groupBy("store_id", "create_month", "product_id").agg(
        F.sum("quantity").cast("decimal(18,0)").alias("units"), (F.sum("net_revenue") * 100).cast("decimal(18,0)").alias("cents")
    )
    sides = F.array(
        F.struct(F.col("create_month").alias("month"), F.lit(True).alias("now")),
        F.struct(F.add_months("create_month", 1).alias("month"), F.lit(False).alias("now")),
    )
    sided = sold.withColumn("side", F.explode(sides))
    now = F.col("side.now")
    value = lambda when, c: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast("decimal(18,0)")
    products = sided.groupBy("store_id", F.col("side.month").alias("create_month"), "product_id").agg(
        F.bool_or(now).alias("is_sold"),
        F.bool_or(~now).alias("was_sold"),
        value(now, "units").alias("units"),
        value(~now, "units").alias("units_before"),
        value(now, "cents").alias("now"),
        value(~now, "cents").alias("before"),
    )
    volume = F.expr(VOLUME_CENTS.format(div="div")).cast(whole)
    both = F.col("is_sold") & F.col("was_sold")
    money = lambda c: (F.coalesce(F.sum(c), F.lit(0)) / 100).cast(MONEY_SUM)
    stores = products.withColumn("volume", F.when(both, volume)).groupBy("store_id", "create_month").agg(
        F.bool_or("is_sold").alias("is_sold"),
        F.bool_or("was_sold").alias("was_sold"),
        money(F.col("now") - F.col("before")).alias("change"),
        money(F.when(~F.col("was_sold"), F.col("now"))).alias("new_products"),
        money(F.when(~F.col("is_sold"), -F.col("before"))).alias("dropped_products"),
        money(F.col("volume")).alias("volume_effect"),
        money(F.when(both, F.col("now") - F.col("before") - F.col("volume"))).alias("price_effect"),
    )
    return stores.where("is_sold AND was_sold").drop("is_sold", "was_sold")


#: The same in DuckDB, with a join of each month to the one before.
REVENUE_CHANGE_DRIVERS_SQL = (
    COMPLETED_LINES_SQL
    + f""",
sold as (
  select store_id, create_month, product_id, sum(quantity)::hugeint as units, (sum(net_revenue) * 100)::hugeint as cents
  from done where net_revenue is not null group by all),
months as (select distinct store_id, create_month from sold),
compared as (
  select m.store_id, m.create_month, p.product_id, n.units, n.cents as now, b.units as units_before, b.cents as before
  from months m join months l on l.store_id = m.store_id and l.create_month + interval 1 month = m.create_month
  join (select distinct store_id, product_id from sold) p on p.store_id = m.store_id
  left join sold n on n.store_id = m.store_id and n.create_month = m.create_month and n.product_id = p.product_id
  left join sold b on b.store_id = l.store_id and b.create_month = l.create_month and b.product_id = p.product_id),
effects as (
  select *, case when now is not null and before is not null then {VOLUME_CENTS.format(div="//")} end as volume from compared)
select store_id, create_month, (sum(coalesce(now, 0) - coalesce(before, 0)) / 100)::decimal(38,2) as change,
       (coalesce(sum(now) filter (before is null), 0) / 100)::decimal(38,2) as new_products,
       (-coalesce(sum(before) filter (now is null), 0) / 100)::decimal(38,2) as dropped_products,
       (coalesce(sum(volume), 0) / 100)::decimal(38,2) as volume_effect,
       (coalesce(sum(now - before - volume), 0) / 100)::decimal(38,2) as price_effect
from effects group by all
"""
)
