"""Audits of the raw tables: keys, duplicates, profiles, statuses and reconciliations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.exact import money
from marketstar.operators.profile import column_profile
from marketstar.schemas import ACCEPTED_ORDER_STATUSES, RAW_SCHEMAS


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def status_value_audit(orders: DataFrame) -> DataFrame:
    """Rows per exact status value, whether it is accepted, and its trimmed lower form."""
    g = orders.groupBy("order_status").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    status = F.col("order_status")
    accepted = status.isNull() | status.isin(*ACCEPTED_ORDER_STATUSES)
    normalized = F.lower(F.regexp_replace(status, r"^\s+|\s+$", ""))
    return g.select("order_status", "rows", accepted.alias("accepted"),
                    normalized.alias("normalized"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Raw order rows that no item references (they vanish from both facts)."""
    return (orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
            .join(items.select("order_id"), "order_id", "left_anti"))


def orphan_keys(child: DataFrame, key: str, parent: DataFrame, parent_key: str,
                relation: str) -> DataFrame:
    """Non-NULL child key values with no parent row, with the child rows holding each.

    The child is reduced to one row per key value before the anti-join, so
    the join moves distinct keys rather than rows.
    """
    per_key = (child.filter(F.col(key).isNotNull())
               .groupBy(F.col(key).alias("key_value"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("child_rows")))
    parents = parent.select(F.col(parent_key).alias("key_value"))
    orphans = per_key.join(parents, "key_value", "left_anti")
    return orphans.select(F.lit(relation).alias("relation"), "key_value", "child_rows")


def orphan_key_report(raw) -> DataFrame:
    """Orphans of every reference between raw tables, the product reference included."""
    return union_all([
        orphan_keys(raw.orders, "customer_id", raw.customers, "customer_id", "orders.customer_id"),
        orphan_keys(raw.items, "order_id", raw.orders, "order_id", "items.order_id"),
        orphan_keys(raw.items, "product_id", raw.products, "product_id", "items.product_id"),
        orphan_keys(raw.items, "seller_id", raw.sellers, "seller_id", "items.seller_id"),
    ])


def raw_keys() -> dict[str, F.Column]:
    """Key of each raw table; items are keyed by order id and item number together."""
    return {
        "raw_orders": F.col("order_id"),
        "raw_order_items": F.concat(F.col("order_id"), F.lit("#"),
                                    F.col("order_item_id").cast("string")),
        "raw_products": F.col("product_id"),
        "raw_category_translation": F.col("string_field_0"),
        "raw_customers": F.col("customer_id"),
        "raw_sellers": F.col("seller_id"),
    }


def duplicate_keys(df: DataFrame, key: F.Column, table_name: str) -> DataFrame:
    """Key values held by two or more rows, with how many distinct whole rows share them.

    Whole rows are first counted per distinct row (one shuffle on the row),
    then per key, so no distinct aggregate over wide rows is needed.
    """
    per_row = (df.withColumn("_key", key)
               .filter(F.col("_key").isNotNull())
               .groupBy(*[F.col(f"`{c}`") for c in df.columns], "_key")
               .agg(F.count(F.lit(1)).alias("_copies")))
    per_key = (per_row.groupBy("_key")
               .agg(F.sum("_copies").cast("bigint").alias("rows"),
                    F.count(F.lit(1)).cast("bigint").alias("distinct_rows")))
    return (per_key.filter(F.col("rows") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col("_key").alias("key_value"),
                    "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")))


def duplicate_key_report(raw) -> DataFrame:
    return union_all([duplicate_keys(raw[name], key, name) for name, key in raw_keys().items()])


def raw_column_profile(raw) -> DataFrame:
    """Position, type and non-NULL count of every column of the six raw tables."""
    return union_all([column_profile(raw[name], name) for name in RAW_SCHEMAS])


def schema_matches(df: DataFrame, expected) -> bool:
    """Column names in order and types equal the declared schema (nullability ignored)."""
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    wanted = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    return actual == wanted


def audit_table(df: DataFrame, table_name: str, expected) -> DataFrame:
    """Row count, schema match, NULL first-column keys and repeated rows of one table."""
    first = df.columns[0]
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    totals = per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("_distinct"),
        F.coalesce(F.sum(F.when(F.col(f"`{first}`").isNull(), F.col("_copies"))), F.lit(0))
        .cast("bigint").alias("null_keys"))
    return totals.select(F.lit(table_name).alias("table_name"), "row_count",
                         F.lit(schema_matches(df, expected)).alias("schema_ok"),
                         "null_keys",
                         (F.col("row_count") - F.col("_distinct")).cast("bigint").alias("duplicate_rows"))


def audit_raw_load(raw) -> DataFrame:
    return union_all([audit_table(raw[name], name, schema) for name, schema in RAW_SCHEMAS.items()])


def fact_reconciliation(fact_orders: DataFrame, fact_order_items: DataFrame,
                        dim_sellers: DataFrame, sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Both sides of three invariants between the facts, the seller dimension and raw items.

    Each side is one exact sum; the six sums are stacked and paired by
    invariant with a grouped aggregation (no join between them).
    """
    def side(df: DataFrame, invariant: str, which: str, expr: F.Column) -> DataFrame:
        return df.agg(expr.cast("decimal(38,2)").alias("v")).select(
            F.lit(invariant).alias("invariant"), F.lit(which).alias("side"), "v")

    totals = (items.filter(F.col("seller_id").isNotNull()).groupBy("seller_id")
              .agg(F.sum("price").alias("_t")))
    per_seller_row = sellers.select("seller_id").join(totals, "seller_id", "left")
    sides = union_all([
        side(fact_orders, "revenue_facts", "left", F.sum(money("total_order_revenue"))),
        side(fact_order_items, "revenue_facts", "right", F.sum(money("price"))),
        side(fact_orders, "items_facts", "left", F.sum("num_items")),
        side(fact_order_items, "items_facts", "right", F.count(F.lit(1))),
        side(dim_sellers, "seller_revenue", "left", F.sum(money("seller_total_order_revenue"))),
        side(per_seller_row, "seller_revenue", "right", F.sum("_t")),
    ])
    paired = sides.groupBy("invariant").agg(
        F.max(F.when(F.col("side") == "left", F.col("v"))).alias("l"),
        F.max(F.when(F.col("side") == "right", F.col("v"))).alias("r"))
    return paired.select(
        "invariant", F.col("l").cast("double").alias("left_value"),
        F.col("r").cast("double").alias("right_value"),
        F.coalesce(F.col("l") == F.col("r"), F.col("l").isNull() & F.col("r").isNull()).alias("holds"))


# SQL twins over the raw tables.
STATUS_VALUE_AUDIT_SQL = """
SELECT order_status, CAST(count(*) AS BIGINT) AS rows,
       (order_status IS NULL OR order_status IN ('delivered', 'processing', 'shipped',
        'invoiced', 'canceled', 'approved', 'unavailable')) AS accepted,
       lower(regexp_replace(order_status, '^\\s+|\\s+$', '', 'g')) AS normalized
FROM raw_orders GROUP BY order_status"""

ORDERS_WITHOUT_ITEMS_SQL = """
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AT TIME ZONE 'UTC' AS order_purchase_timestamp
FROM raw_orders o
WHERE NOT EXISTS (SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id)"""


def _orphan_sql(child: str, key: str, parent: str, pkey: str, relation: str) -> str:
    return f"""
SELECT '{relation}' AS relation, c.{key} AS key_value, CAST(count(*) AS BIGINT) AS child_rows
FROM {child} c WHERE c.{key} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{key})
GROUP BY c.{key}"""


ORPHAN_KEY_REPORT_SQL = " UNION ALL ".join([
    _orphan_sql("raw_orders", "customer_id", "raw_customers", "customer_id", "orders.customer_id"),
    _orphan_sql("raw_order_items", "order_id", "raw_orders", "order_id", "items.order_id"),
    _orphan_sql("raw_order_items", "product_id", "raw_products", "product_id", "items.product_id"),
    _orphan_sql("raw_order_items", "seller_id", "raw_sellers", "seller_id", "items.seller_id"),
])

_KEY_SQL = {
    "raw_orders": "order_id",
    "raw_order_items": "order_id || '#' || CAST(order_item_id AS VARCHAR)",
    "raw_products": "product_id",
    "raw_category_translation": "string_field_0",
    "raw_customers": "customer_id",
    "raw_sellers": "seller_id",
}

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, a.k AS key_value, CAST(a.n AS BIGINT) AS rows,
       CAST(d.n AS BIGINT) AS distinct_rows, d.n > 1 AS conflicting
FROM (SELECT {k} AS k, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY 1) a
JOIN (SELECT {k} AS k, count(*) AS n FROM (SELECT DISTINCT * FROM {t})
      WHERE {k} IS NOT NULL GROUP BY 1) d ON a.k = d.k
WHERE a.n >= 2""" for t, k in _KEY_SQL.items())

AUDIT_RAW_LOAD_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, true AS schema_ok,
       CAST(count(*) FILTER (WHERE {first} IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS duplicate_rows
FROM {t}""" for t, first in {
    "raw_orders": "order_id", "raw_order_items": "order_id", "raw_products": "product_id",
    "raw_category_translation": "string_field_0", "raw_customers": "customer_id",
    "raw_sellers": "seller_id"}.items())
