"""Declared schemas of the six raw tables and column lists of the star tables.

Money is exact ``decimal(18,2)``, ids are text, timestamps are UTC instants and
zip prefixes are integers (so a leading zero is dropped, as in the exports).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

RAW_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.TimestampType()),
    T.StructField("order_approved_at", T.TimestampType()),
    T.StructField("order_delivered_carrier_date", T.TimestampType()),
    T.StructField("order_delivered_customer_date", T.TimestampType()),
    T.StructField("order_estimated_delivery_date", T.TimestampType()),
])

RAW_ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.TimestampType()),
    T.StructField("price", MONEY),
    T.StructField("freight_value", MONEY),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_name_lenght", T.LongType()),
    T.StructField("product_description_lenght", T.LongType()),
    T.StructField("product_photos_qty", T.LongType()),
    T.StructField("product_weight_g", T.LongType()),
    T.StructField("product_length_cm", T.LongType()),
    T.StructField("product_height_cm", T.LongType()),
    T.StructField("product_width_cm", T.LongType()),
])

RAW_CATEGORY_TRANSLATION = T.StructType([
    T.StructField("string_field_0", T.StringType()),
    T.StructField("string_field_1", T.StringType()),
])

RAW_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.LongType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

RAW_SELLERS = T.StructType([
    T.StructField("seller_id", T.StringType()),
    T.StructField("seller_zip_code_prefix", T.LongType()),
    T.StructField("seller_city", T.StringType()),
    T.StructField("seller_state", T.StringType()),
])

# Not needed for the star schema, so not one of its six raw tables.
RAW_ORDER_PAYMENTS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_sequential", T.LongType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.LongType()),
    T.StructField("payment_value", MONEY),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_products": RAW_PRODUCTS,
    "raw_category_translation": RAW_CATEGORY_TRANSLATION,
    "raw_customers": RAW_CUSTOMERS,
    "raw_sellers": RAW_SELLERS,
}

STAR_TABLES = ("dim_customers", "dim_products", "dim_sellers",
               "fact_order_items", "fact_orders")

# Order statuses the fact table accepts; anything else fails the set check.
ACCEPTED_ORDER_STATUSES = ("delivered", "processing", "shipped", "invoiced",
                           "canceled", "approved", "unavailable")
