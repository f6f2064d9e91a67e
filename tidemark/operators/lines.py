"""Clean, flag, enrich and de-duplicate raw order lines.

Raw lines carry prices as text (some with '$', some junk), NULL discounts,
zero and negative values, unknown products, and copies: the same line under
another id once the price and discount are cleaned, and whole rows delivered
twice. Cleaning never removes a line for a suspect value; it flags it.

De-duplication compares cleaned values and keeps the lowest
``order_item_id`` in binary text order. It is an aggregate on the whole
business key, partial on the map side and shuffled on every key column, so
the copies of one line and the lines of one huge order spread over tasks
instead of landing in the one task of their ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import clean_discount, clean_price
from tidemark.schemas import MONEY_SUM

#: Columns of the clean-lines model, in order.
CLEAN_LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_amount",
    "discount_was_null",
    "category",
    "is_active",
    "is_orphan_product",
    "has_zero_qty",
    "has_zero_price",
    "has_negative_price",
    "net_revenue",
)

#: Columns that :func:`flag_and_price` derives from a line's other values.
DERIVED_COLUMNS = ("has_zero_qty", "has_zero_price", "has_negative_price", "net_revenue")

#: Values that make two lines the same line.
BUSINESS_KEY = ("order_id", "product_id", "quantity", "unit_price", "discount_amount")

UNCATEGORIZED = "Uncategorized"


def parse_lines(items: DataFrame) -> DataFrame:
    """Clean price and discount; remember whether the discount was missing."""
    return items.select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        clean_price("unit_price").alias("unit_price"),
        clean_discount("discount_amount").alias("discount_amount"),
        F.col("discount_amount").isNull().alias("discount_was_null"),
    )


def dedup_lines(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Keep one line per business key: the lowest ``order_item_id``.

    ``carry`` names columns that depend only on ``order_id`` (order
    attributes joined in before); they ride along in the grouping key.
    NULLs group together, so lines equal up to NULLs are one line.
    """
    return (
        lines.groupBy(*BUSINESS_KEY, *carry)
        .agg(F.min(F.struct("order_item_id", "discount_was_null")).alias("kept"))
        .select(
            F.col("kept.order_item_id").alias("order_item_id"),
            *BUSINESS_KEY,
            F.col("kept.discount_was_null").alias("discount_was_null"),
            *carry,
        )
    )


def product_choice(products: DataFrame) -> DataFrame:
    """One row per product_id: lowest category (NULLs last), then inactive first.

    A repeated key in the dimension must not fan out lines, so the dimension
    is reduced before any join.
    """
    return (
        products.groupBy("product_id")
        .agg(
            F.min(F.struct(F.col("category").isNull().alias("no_category"), "category", "is_active")).alias("chosen"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("category").alias("categories"),
            F.count_distinct("is_active").alias("active_values"),
        )
        .select(
            "product_id",
            F.col("chosen.category").alias("category"),
            F.col("chosen.is_active").alias("is_active"),
            "rows",
            "categories",
            "active_values",
        )
    )


def enrich_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left lookup of category and ``is_active``; unknown products are orphans.

    Orphans keep their revenue with ``is_active`` NULL and category
    'Uncategorized'; a known product with no category is also
    'Uncategorized' but is not an orphan.
    """
    dim = product_choice(products).select("product_id", "category", "is_active", F.lit(True).alias("_known"))
    joined = lines.join(dim, "product_id", "left")
    return joined.withColumns(
        {
            "category": F.coalesce(F.col("category"), F.lit(UNCATEGORIZED)),
            "is_orphan_product": F.col("_known").isNull(),
        }
    ).drop("_known")


def flag_and_price(lines: DataFrame) -> DataFrame:
    """Add the anomaly flags and ``net_revenue``; nothing is removed or altered.

    A discount is an amount off the whole line. Net revenue is never clipped
    and is NULL when quantity or price is.
    """
    price = F.col("unit_price")
    return lines.withColumns(
        {
            "has_zero_qty": F.col("quantity") == 0,
            "has_zero_price": price == 0,
            "has_negative_price": price < 0,
            "net_revenue": (F.col("quantity") * price - F.col("discount_amount")).cast(MONEY_SUM),
        }
    )


def clean_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """The silver lines model: one row per distinct business key, cleaned, flagged and enriched."""
    return (
        parse_lines(items)
        .transform(dedup_lines)
        .transform(enrich_products, products)
        .transform(flag_and_price)
        .select(*CLEAN_LINE_COLUMNS)
    )


def corrected_items(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Raw lines as they stand after all corrections.

    A line's latest change has the highest ``change_seq``, whenever it arrived. It
    replaces the whole line, adds one that was not there, or removes it.
    """
    values = items.columns[1:]
    latest = changes.groupBy("order_item_id").agg(F.max(F.struct("change_seq", "change_id", "op", *values)).alias("c"))
    untouched = items.join(latest.select("order_item_id"), "order_item_id", "left_anti")
    return untouched.unionByName(latest.where("c.op != 'd'").select("order_item_id", *[f"c.{v}" for v in values]))


def priced_lines(items: DataFrame) -> DataFrame:
    """Clean lines without their products, for sums that need none."""
    return flag_and_price(dedup_lines(parse_lines(items)))


def order_lines(items: DataFrame, products: DataFrame, orders: DataFrame, order_columns: tuple[str, ...]) -> DataFrame:
    """Clean lines of the given orders, with ``order_columns`` of their order attached.

    Lines with no order in ``orders`` are dropped first, so only the lines of
    those orders are de-duplicated and looked up. The join is many-to-one, and
    copies of a line have the same order, so the order's columns ride along.
    """
    scoped = parse_lines(items).join(orders.select("order_id", *order_columns), "order_id", "inner")
    return dedup_lines(scoped, order_columns).transform(enrich_products, products).transform(flag_and_price)


def unparseable_prices(items: DataFrame) -> DataFrame:
    """Count raw lines whose price text is present but does not read as money."""
    bad = F.col("unit_price").isNotNull() & clean_price("unit_price").isNull()
    return items.agg(F.count_if(bad).alias("unparseable_prices"))


def product_dimension_conflicts(products: DataFrame) -> DataFrame:
    """Product keys that repeat in the dimension, how they disagree, and the row the models use."""
    return (
        product_choice(products)
        .where(F.col("rows") > 1)
        .select(
            "product_id",
            "rows",
            "categories",
            "active_values",
            F.col("category").alias("chosen_category"),
            F.col("is_active").alias("chosen_is_active"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------


def clean_items_cte(source: str = "order_items", name: str = "clean_items") -> str:
    """CTEs (without WITH) defining the clean-lines model from raw lines ``source``."""
    return f"""
{name}__dim as (
  select product_id, category, is_active from (
    select *, row_number() over (partition by product_id order by category asc nulls last, is_active asc) as rn
    from products) where rn = 1),
{name}__parsed as (
  select order_item_id, order_id, product_id, quantity,
         try_cast(replace(unit_price, '$', '') as decimal(18,2)) as unit_price,
         coalesce(discount_amount, 0)::decimal(18,2) as discount_amount,
         discount_amount is null as discount_was_null
  from {source}),
{name}__kept as (
  select * from (
    select *, row_number() over (
      partition by order_id, product_id, quantity, unit_price, discount_amount
      order by order_item_id collate "binary") as rn
    from {name}__parsed) where rn = 1),
{name} as (
  select k.order_item_id, k.order_id, k.product_id, k.quantity, k.unit_price, k.discount_amount,
         k.discount_was_null, coalesce(d.category, 'Uncategorized') as category, d.is_active,
         d.product_id is null as is_orphan_product,
         k.quantity = 0 as has_zero_qty, k.unit_price = 0 as has_zero_price, k.unit_price < 0 as has_negative_price,
         (k.quantity * k.unit_price - k.discount_amount)::decimal(38,2) as net_revenue
  from {name}__kept k left join {name}__dim d using (product_id))"""


CLEAN_ORDER_ITEMS_SQL = f"with {clean_items_cte()} select * from clean_items"

#: CTEs (without WITH) that define the clean lines after all corrections, as ``clean_items``.
CORRECTED_ITEMS_CTE = f"""
last_changes as (
  select * from (select *, row_number() over (partition by order_item_id order by change_seq desc, change_id collate "binary" desc) as rn
                 from order_item_changes) where rn = 1),
corrected as (
  select * from order_items where order_item_id not in (select order_item_id from last_changes)
  union all
  select order_item_id, order_id, product_id, quantity, unit_price, discount_amount from last_changes where op <> 'd'),
{clean_items_cte('corrected')}"""

CORRECTED_ORDER_ITEMS_SQL = f"with {CORRECTED_ITEMS_CTE} select * from clean_items"

PRODUCT_DIMENSION_CONFLICTS_SQL = """
with chosen as (
  select product_id, category, is_active from (
    select *, row_number() over (partition by product_id order by category asc nulls last, is_active asc) as rn
    from products) where rn = 1)
select p.product_id, count(*) as rows, count(distinct p.category) as categories,
       count(distinct p.is_active) as active_values,
       any_value(c.category) as chosen_category, any_value(c.is_active) as chosen_is_active
from products p join chosen c using (product_id)
group by p.product_id having count(*) > 1
"""
