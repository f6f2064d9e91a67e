"""Two versions of a table, compared row by row before one replaces the other.

Most lines are equal in both versions. They are found first, by one grouping of both
versions on all columns: versions that were built order by order already have equal lines
in one place, so that only lines that differ are sent on and matched by their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changelog import current_orders_cte
from tidemark.operators.lines import CORRECTED_ITEMS_CTE
from tidemark.operators.revenue import FACT_COLUMNS, MODELS_SQL, ORDER_REVENUE_FACT_SQL
from tidemark.session import computed_once

LINE = "order_item_id"


def unmatched(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that only one version has, and in ``in_new`` whether that is the new one. Nulls equal nulls."""
    both = old.withColumn("in_new", F.lit(False)).unionByName(new.withColumn("in_new", F.lit(True)))
    versions = both.groupBy(*old.columns).agg(F.bool_or("in_new").alias("in_new"), F.bool_and("in_new").alias("_new_only"))
    return versions.where("in_new = _new_only").drop("_new_only")


def gold_version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Lines of the gold table that only one version has or whose columns differ; equal versions give no row.

    Both have the columns of ``order_revenue_fact``. Nulls equal nulls.
    """
    single = computed_once(unmatched(old.select(*FACT_COLUMNS), new.select(*FACT_COLUMNS)))
    old, new = single.where("NOT in_new"), single.where("in_new")
    columns = sorted(c for c in FACT_COLUMNS if c != LINE)
    side = lambda version, name: version.select(LINE, F.struct(*columns).alias(name))
    both = side(old, "old").join(side(new, "new"), LINE, "full").where("NOT old <=> new")
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    place = lambda c: F.when(removed, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c)
    return both.select(
        LINE,
        F.when(added, "added").when(removed, "removed").otherwise("changed").alias("kind"),
        F.when(added | removed, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        place("store_id"),
        place("create_month"),
        F.col("old.net_revenue").cast("decimal(38,2)").alias("old_revenue"),
        F.col("new.net_revenue").cast("decimal(38,2)").alias("new_revenue"),
    )


_DIFFERS = ", ".join(f"case when o.{c} is distinct from n.{c} then '{c}' end" for c in sorted(FACT_COLUMNS) if c != LINE)

#: The gold table before and after all line corrections, compared in DuckDB.
GOLD_VERSION_DIFF_SQL = f"""
with old_version as ({ORDER_REVENUE_FACT_SQL}),
new_version as (with {current_orders_cte()}, {CORRECTED_ITEMS_CTE} {ORDER_REVENUE_FACT_SQL.removeprefix(MODELS_SQL)}),
compared as (
  select coalesce(o.order_item_id, n.order_item_id) as order_item_id,
         case when o.order_item_id is null then 'added' when n.order_item_id is null then 'removed' else 'changed' end as kind,
         list_filter([{_DIFFERS}], lambda c: c is not null) as differing,
         case when n.order_item_id is null then o.store_id else n.store_id end as store_id,
         case when n.order_item_id is null then o.create_month else n.create_month end as create_month,
         o.net_revenue::decimal(38,2) as old_revenue, n.net_revenue::decimal(38,2) as new_revenue
  from old_version o full join new_version n on o.order_item_id = n.order_item_id)
select order_item_id, kind, case when kind = 'changed' then differing else [] end as changed_columns,
       store_id, create_month, old_revenue, new_revenue
from compared where kind <> 'changed' or len(differing) > 0
"""
