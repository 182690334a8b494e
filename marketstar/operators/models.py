"""The star schema: three dimensions and two facts built from the raw tables.

Every model reads raw tables only, so the five builds are independent.
Aggregations run before joins (item totals per order, revenue per seller),
which keeps the shuffled join inputs one row per key.  Money is summed as
exact decimal; with ``exact=False`` (the published form) it is given as
double at the very end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.dates import minutes_between

DIM_CUSTOMERS_COLUMNS = ("customer_id", "customer_unique_id",
                         "customer_zip_code_prefix", "customer_city",
                         "customer_state")
DIM_PRODUCTS_COLUMNS = ("product_id", "product_category_name",
                        "product_name_length", "product_description_length",
                        "product_photos_qty", "product_weight_g",
                        "product_volume_cm3")
DIM_SELLERS_COLUMNS = ("seller_id", "seller_zip_code_prefix", "seller_city",
                       "seller_state", "seller_total_order_revenue")
FACT_ORDER_ITEMS_COLUMNS = ("order_id", "customer_id", "order_status",
                            "order_purchase_timestamp", "order_item_id",
                            "product_id", "seller_id", "price")
FACT_ORDERS_COLUMNS = ("order_id", "customer_id", "order_status",
                       "order_purchase_timestamp",
                       "order_delivered_customer_date",
                       "order_estimated_delivery_date", "num_items",
                       "total_order_revenue", "total_freight_cost",
                       "avg_item_price_per_order", "delivery_time_minutes")

# Category used when a product has no category or no English translation.
UNKNOWN_CATEGORY = "others"


def _money_out(col: F.Column, exact: bool) -> F.Column:
    return col if exact else col.cast("double")


def dim_customers(customers: DataFrame) -> DataFrame:
    """Every raw customer row, five columns, unfiltered and undeduplicated."""
    return customers.select(*DIM_CUSTOMERS_COLUMNS)


def product_volume(length: F.Column, height: F.Column, width: F.Column) -> F.Column:
    """Volume in cm3; NULL if any side is NULL (or the product overflows)."""
    return F.try_multiply(F.try_multiply(length, height), width)


def dim_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with English categories, defaulted counts and derived volume.

    Keeps products with positive weight and a known volume (zero allowed).
    A category matches translation rows by exact text; several matching rows
    repeat the product.  Unmatched or NULL categories become ``others``.
    """
    kept = (products
            .select("product_id", "product_category_name",
                    "product_name_lenght", "product_description_lenght",
                    "product_photos_qty", "product_weight_g",
                    product_volume(F.col("product_length_cm"),
                                   F.col("product_height_cm"),
                                   F.col("product_width_cm")).alias("product_volume_cm3"))
            .filter((F.col("product_weight_g") > 0)
                    & F.col("product_volume_cm3").isNotNull()))
    names = translation.select(F.col("string_field_0").alias("_category"),
                               F.col("string_field_1").alias("_english"))
    joined = kept.join(names, kept["product_category_name"] == names["_category"], "left")
    return joined.select(
        "product_id",
        F.coalesce("_english", F.lit(UNKNOWN_CATEGORY)).alias("product_category_name"),
        F.coalesce("product_name_lenght", F.lit(0)).cast("bigint").alias("product_name_length"),
        F.coalesce("product_description_lenght", F.lit(0)).cast("bigint").alias("product_description_length"),
        F.coalesce("product_photos_qty", F.lit(0)).cast("bigint").alias("product_photos_qty"),
        "product_weight_g",
        "product_volume_cm3",
    )


def seller_item_revenue(items: DataFrame) -> DataFrame:
    """Exact lifetime item revenue per non-NULL seller id (orders not consulted)."""
    return (items.select("seller_id", "price")
            .filter(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.sum("price").alias("seller_total_order_revenue")))


def dim_sellers(sellers: DataFrame, items: DataFrame, exact: bool = False) -> DataFrame:
    """Seller location plus lifetime revenue, for sellers with at least one item."""
    revenue = seller_item_revenue(items)
    joined = sellers.select("seller_id", "seller_zip_code_prefix", "seller_city",
                            "seller_state").join(revenue, "seller_id", "inner")
    return joined.select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
        _money_out(F.col("seller_total_order_revenue"), exact).alias("seller_total_order_revenue"))


def fact_order_items(orders: DataFrame, items: DataFrame, exact: bool = False) -> DataFrame:
    """Each item with its order's customer, status and purchase time (inner join)."""
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    i = items.select("order_id", "order_item_id", "product_id", "seller_id", "price")
    joined = o.join(i, "order_id", "inner")
    return joined.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_item_id", "product_id", "seller_id",
        _money_out(F.col("price"), exact).alias("price"))


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order id: item rows, exact price and freight sums, priced item count."""
    return (items.select("order_id", "price", "freight_value")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("num_items"),
                 F.sum("price").alias("total_order_revenue"),
                 F.sum("freight_value").alias("total_freight_cost"),
                 F.count("price").alias("_priced_items")))


def fact_orders(orders: DataFrame, items: DataFrame, exact: bool = False) -> DataFrame:
    """One row per raw order row that has items, with its item measures.

    The item side is aggregated first, so the join sees one row per order id
    on that side and reuses its hash partitioning.
    """
    return fact_orders_from_totals(orders, order_item_totals(items), exact)


def merge_item_totals(totals: DataFrame) -> DataFrame:
    """Combine partial per-order totals (e.g. old state and a new batch) into one row per order."""
    return (totals.groupBy("order_id")
            .agg(F.sum("num_items").alias("num_items"),
                 F.sum("total_order_revenue").alias("total_order_revenue"),
                 F.sum("total_freight_cost").alias("total_freight_cost"),
                 F.sum("_priced_items").alias("_priced_items")))


def fact_orders_from_totals(orders: DataFrame, totals: DataFrame, exact: bool = False) -> DataFrame:
    """Join order rows to per-order item totals (see :func:`order_item_totals`)."""
    o = orders.select("order_id", "customer_id", "order_status",
                      "order_purchase_timestamp", "order_delivered_customer_date",
                      "order_estimated_delivery_date")
    joined = o.join(totals, "order_id", "inner")
    avg_price = F.when(F.col("_priced_items") > 0,
                       F.col("total_order_revenue").cast("double") / F.col("_priced_items"))
    return joined.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        F.col("num_items").cast("bigint").alias("num_items"),
        _money_out(F.col("total_order_revenue"), exact).alias("total_order_revenue"),
        _money_out(F.col("total_freight_cost"), exact).alias("total_freight_cost"),
        avg_price.alias("avg_item_price_per_order"),
        minutes_between("order_purchase_timestamp",
                        "order_delivered_customer_date").alias("delivery_time_minutes"),
    )


def star_schema(raw, exact: bool = False) -> dict[str, DataFrame]:
    """The five star tables of a :class:`~marketstar.sources.raw.RawTables`."""
    return {
        "dim_customers": dim_customers(raw.customers),
        "dim_products": dim_products(raw.products, raw.translation),
        "dim_sellers": dim_sellers(raw.sellers, raw.items, exact),
        "fact_order_items": fact_order_items(raw.orders, raw.items, exact),
        "fact_orders": fact_orders(raw.orders, raw.items, exact),
    }


# The same five models in SQL over the raw tables, with money kept exact
# (the analyses' SQL builds on these common table expressions).
DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       customer_city, customer_state
FROM raw_customers
"""

DIM_PRODUCTS_SQL = """
SELECT p.product_id,
       coalesce(t.string_field_1, 'others') AS product_category_name,
       CAST(coalesce(p.product_name_lenght, 0) AS BIGINT) AS product_name_length,
       CAST(coalesce(p.product_description_lenght, 0) AS BIGINT) AS product_description_length,
       CAST(coalesce(p.product_photos_qty, 0) AS BIGINT) AS product_photos_qty,
       p.product_weight_g,
       p.product_length_cm * p.product_height_cm * p.product_width_cm AS product_volume_cm3
FROM raw_products p
LEFT JOIN raw_category_translation t ON p.product_category_name = t.string_field_0
WHERE p.product_weight_g > 0
  AND p.product_length_cm * p.product_height_cm * p.product_width_cm IS NOT NULL
"""

DIM_SELLERS_SQL = """
SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       r.revenue AS seller_total_order_revenue
FROM raw_sellers s
JOIN (SELECT seller_id, sum(price) AS revenue FROM raw_order_items
      WHERE seller_id IS NOT NULL GROUP BY seller_id) r
  ON s.seller_id = r.seller_id
"""

FACT_ORDER_ITEMS_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       i.order_item_id, i.product_id, i.seller_id, i.price
FROM raw_orders o JOIN raw_order_items i ON o.order_id = i.order_id
"""

FACT_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.num_items, i.total_order_revenue, i.total_freight_cost,
       i.avg_item_price_per_order,
       (epoch_us(o.order_delivered_customer_date)
        - epoch_us(o.order_purchase_timestamp)) // 60000000 AS delivery_time_minutes
FROM raw_orders o
JOIN (SELECT order_id, CAST(count(*) AS BIGINT) AS num_items,
             sum(price) AS total_order_revenue,
             sum(freight_value) AS total_freight_cost,
             CAST(sum(price) AS DOUBLE) / NULLIF(count(price), 0) AS avg_item_price_per_order
      FROM raw_order_items GROUP BY order_id) i
  ON o.order_id = i.order_id
"""

STAR_CTES_SQL = (
    "WITH dim_customers AS (" + DIM_CUSTOMERS_SQL + "),\n"
    "dim_products AS (" + DIM_PRODUCTS_SQL + "),\n"
    "dim_sellers AS (" + DIM_SELLERS_SQL + "),\n"
    "fact_order_items AS (" + FACT_ORDER_ITEMS_SQL + "),\n"
    "fact_orders AS (" + FACT_ORDERS_SQL + ")\n"
)

BUILD_DIM_CUSTOMERS_SQL = STAR_CTES_SQL + "SELECT * FROM dim_customers"
BUILD_DIM_PRODUCTS_SQL = STAR_CTES_SQL + "SELECT * FROM dim_products"
BUILD_DIM_SELLERS_SQL = STAR_CTES_SQL + """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
       CAST(seller_total_order_revenue AS DOUBLE) AS seller_total_order_revenue
FROM dim_sellers"""
BUILD_FACT_ORDER_ITEMS_SQL = STAR_CTES_SQL + """
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AT TIME ZONE 'UTC' AS order_purchase_timestamp,
       order_item_id, product_id, seller_id, CAST(price AS DOUBLE) AS price
FROM fact_order_items"""
BUILD_FACT_ORDERS_SQL = STAR_CTES_SQL + """
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AT TIME ZONE 'UTC' AS order_purchase_timestamp,
       order_delivered_customer_date AT TIME ZONE 'UTC' AS order_delivered_customer_date,
       order_estimated_delivery_date AT TIME ZONE 'UTC' AS order_estimated_delivery_date, num_items,
       CAST(total_order_revenue AS DOUBLE) AS total_order_revenue,
       CAST(total_freight_cost AS DOUBLE) AS total_freight_cost,
       avg_item_price_per_order, delivery_time_minutes
FROM fact_orders"""
