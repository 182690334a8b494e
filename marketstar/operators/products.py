"""Product and category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.dates import month_start
from marketstar.functions.exact import money
from marketstar.functions.ranking import top_k_per_group
from marketstar.functions.stats import describe
from marketstar.operators.models import STAR_CTES_SQL

PRODUCT_NUMERIC_COLUMNS = ("product_name_lenght", "product_description_lenght",
                           "product_photos_qty", "product_weight_g",
                           "product_length_cm", "product_height_cm", "product_width_cm")


def items_with_categories(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Items joined to the product dimension (inner): dropped products fall out."""
    items = fact_order_items.select("order_id", "product_id", money("price").alias("price"))
    return items.join(dim_products.select("product_id", "product_category_name"),
                      "product_id", "inner")


def category_revenue(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Items, orders, revenue and mean price per English category.

    Items of one order and product are totalled first, so the product join,
    where item volume is skewed, carries one row per (order, product); when
    the fact join shuffles on order id (large inputs) the grouping reuses
    that partitioning.
    Repeated dimension rows still multiply every measure.
    """
    pairs = (fact_order_items.filter(F.col("product_id").isNotNull())
             .groupBy("order_id", "product_id")
             .agg(F.count(F.lit(1)).alias("_items"), F.sum(money("price")).alias("_rev"),
                  F.count("price").alias("_priced")))
    joined = pairs.join(dim_products.select("product_id", "product_category_name"),
                        "product_id", "inner")
    g = (joined.groupBy("product_category_name")
         .agg(F.sum("_items").alias("_items"), F.count_distinct("order_id").alias("_orders"),
              F.sum("_rev").alias("_rev"), F.sum("_priced").alias("_priced")))
    return g.select("product_category_name", F.col("_items").cast("bigint").alias("items"),
                    F.col("_orders").cast("bigint").alias("orders"),
                    F.col("_rev").cast("double").alias("revenue"),
                    F.when(F.col("_priced") > 0,
                           F.col("_rev").cast("double") / F.col("_priced")).alias("avg_price"))


def top_products_per_category(fact_order_items: DataFrame, dim_products: DataFrame,
                              k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of each category (ties by product id).

    Items are totalled per product before meeting the product dimension, so
    the join sees one row per product however skewed item volume is; a
    product listed under two English names keeps its totals under each, and
    one listed twice under the same name counts twice.
    """
    totals = (fact_order_items.filter(F.col("product_id").isNotNull())
              .groupBy("product_id")
              .agg(F.sum(money("price")).alias("_rev"), F.count(F.lit(1)).alias("_items")))
    # Repeated dimension rows (a repeated translation) multiply, as a join of
    # every item row would; totals are summed again per category and product.
    joined = totals.join(dim_products.select("product_id", "product_category_name"),
                         "product_id", "inner")
    per_product = (joined.groupBy("product_category_name", "product_id")
                   .agg(F.sum("_rev").cast("double").alias("revenue"),
                        F.sum("_items").cast("bigint").alias("items")))
    order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    ranked = top_k_per_group(per_product, ["product_category_name"], order, k)
    return ranked.select("product_category_name", "rank", "product_id", "revenue", "items")


def product_numeric_summary(products: DataFrame) -> DataFrame:
    """Eight statistics for each numeric raw product column."""
    return describe(products, list(PRODUCT_NUMERIC_COLUMNS))


def category_translation_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    """How raw categories map to English names: ok, untranslated, ambiguous or missing."""
    per_category = (products.groupBy(F.col("product_category_name").alias("category"))
                    .agg(F.count(F.lit(1)).cast("bigint").alias("products")))
    names = (translation.filter(F.col("string_field_0").isNotNull())
             .groupBy(F.col("string_field_0").alias("_key"))
             .agg(F.count_distinct("string_field_1").cast("bigint").alias("_translations")))
    joined = per_category.join(names, per_category["category"] == names["_key"], "left")
    translations = F.coalesce(F.col("_translations"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("category").isNull(), "missing")
              .when(translations == 0, "untranslated")
              .when(translations > 1, "ambiguous")
              .otherwise("ok"))
    return joined.select("category", "products", translations.alias("translations"),
                         status.alias("status"))


# SQL twins over the raw tables.
_ITEMS_WITH_CATEGORIES = """fact_order_items i JOIN dim_products p ON i.product_id = p.product_id"""

CATEGORY_REVENUE_SQL = STAR_CTES_SQL + f"""
SELECT p.product_category_name, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(sum(i.price) AS DOUBLE) AS revenue,
       CAST(sum(i.price) AS DOUBLE) / count(i.price) AS avg_price
FROM {_ITEMS_WITH_CATEGORIES} GROUP BY 1"""

TOP_PRODUCTS_PER_CATEGORY_SQL = STAR_CTES_SQL + f""",
pp AS (SELECT p.product_category_name, i.product_id, CAST(sum(i.price) AS DOUBLE) AS revenue,
              CAST(count(*) AS BIGINT) AS items
       FROM {_ITEMS_WITH_CATEGORIES} GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_category_name
                     ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS BIGINT) AS rank
      FROM pp)
SELECT product_category_name, rank, product_id, revenue, items FROM r WHERE rank <= 3"""


def _product_stats_sql() -> str:
    parts = []
    for c in PRODUCT_NUMERIC_COLUMNS:
        parts.append(f"""
SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count,
       CAST(sum({c}) AS DOUBLE) / NULLIF(count({c}), 0) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS p75,
       CAST(max({c}) AS DOUBLE) AS max
FROM raw_products""")
    return " UNION ALL ".join(parts)


PRODUCT_NUMERIC_SUMMARY_SQL = _product_stats_sql()

CATEGORY_TRANSLATION_COVERAGE_SQL = """
WITH pc AS (SELECT product_category_name AS category, count(*) AS products
            FROM raw_products GROUP BY 1),
     t AS (SELECT string_field_0 AS k, count(DISTINCT string_field_1) AS n
           FROM raw_category_translation WHERE string_field_0 IS NOT NULL GROUP BY 1)
SELECT pc.category, CAST(pc.products AS BIGINT) AS products,
       CAST(coalesce(t.n, 0) AS BIGINT) AS translations,
       CASE WHEN pc.category IS NULL THEN 'missing'
            WHEN coalesce(t.n, 0) = 0 THEN 'untranslated'
            WHEN t.n > 1 THEN 'ambiguous' ELSE 'ok' END AS status
FROM pc LEFT JOIN t ON pc.category = t.k"""


def category_monthly_revenue(fact_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Items, orders and revenue per English category and UTC purchase month.

    Items join the product dimension as in :func:`category_revenue` (dropped
    and unknown products fall out; repeated dimension rows multiply).
    """
    # Totals by order come first: one product can hold a large part of all items.
    items = (fact_order_items.filter(F.col("product_id").isNotNull())
             .groupBy("order_id", "product_id", month_start("order_purchase_timestamp").alias("month"))
             .agg(F.count(F.lit(1)).alias("items"), F.sum(money("price")).alias("price")))
    joined = items.join(dim_products.select("product_id", "product_category_name"),
                        "product_id", "inner")
    return (joined.groupBy("product_category_name", "month")
            .agg(F.sum("items").alias("items"),
                 F.count_distinct("order_id").cast("bigint").alias("orders"),
                 F.sum("price").cast("double").alias("revenue")))


CATEGORY_MONTHLY_REVENUE_SQL = STAR_CTES_SQL + f"""
SELECT p.product_category_name,
       CAST(date_trunc('month', i.order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(sum(i.price) AS DOUBLE) AS revenue
FROM {_ITEMS_WITH_CATEGORIES} GROUP BY 1, 2"""
