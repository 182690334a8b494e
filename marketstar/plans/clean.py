"""Publish a star schema from dirty exports: set aside the rows that the data checks reject.

The checks that :mod:`marketstar.operators.quality` runs on the star tables
are turned into reasons to set raw rows aside.  Tables are judged in an order
in which each judgement sees only what the ones before it kept:

1. customers and sellers, by the checks on their own columns;
2. products, by the rows that they have in ``dim_products``;
3. items, by their own columns and by the sellers kept;
4. orders, by their own columns, the customers kept and their kept items.

An id of an order or seller with several different rows tells nobody which of
them is right, so all of them go.  Exact repeats of a row count once.

Every judged table is written with a reason for each rejected row, so later
judgements, the quarantine and the star schema read it instead of judging
again.  The checks then run on the kept rows and the tables built from them,
and these are published only if all pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.operators import models, quality
from marketstar.operators.models import STAR_CTES_SQL
from marketstar.operators.quality import row_checks_sql
from marketstar.plans import star
from marketstar.plans.concurrent import run_all
from marketstar.sources.raw import RawTables
from marketstar.sources.store import TableStore, new_version

REASON = "_reason"
QUARANTINE = "quarantined_raw_rows"
SEVERAL_ROWS = "several different rows have this id"


def failed_check(table: str, as_of: Column | None = None, *columns: str) -> Column:
    """The first row check of ``table`` (on ``columns``, if given) that a row fails, or NULL."""
    checks = [c for c in quality.default_suite() if c.table == table and c.rule in quality.ROW_RULES
              and (not columns or c.column in columns)]
    return F.coalesce(*(F.when(c.violation(as_of), F.lit(f"{c.table}.{c.column} {c.rule}")) for c in checks))


def _several(key: str) -> Column:
    return F.when(F.count("*").over(Window.partitionBy(key)) > 1, F.lit(SEVERAL_ROWS))


def judge_customers(customers: DataFrame) -> DataFrame:
    return customers.distinct().withColumn(REASON, failed_check("dim_customers"))


def judge_sellers(sellers: DataFrame) -> DataFrame:
    own = failed_check("dim_sellers", None, *sellers.columns)
    return sellers.distinct().withColumn(REASON, F.coalesce(_several("seller_id"), own))


def judge_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products whose row in the dimension fails a check, or that have more than one, are rejected."""
    products = products.distinct()
    built = models.dim_products(products, translation.distinct())
    failed = (built.withColumn("_check", failed_check("dim_products")).groupBy("product_id")
              .agg(F.count("*").alias("_rows"), F.min("_check").alias("_check"))
              .select("product_id", F.coalesce("_check", F.when(F.col("_rows") > 1, F.lit("dim_products.product_id unique"))).alias(REASON))
              .filter(F.col(REASON).isNotNull()))
    return products.join(failed, "product_id", "left").select(*products.columns, REASON)


def missing_sellers(items: DataFrame, sellers_kept: DataFrame) -> DataFrame:
    """Ids of sellers that items name and that are not kept."""
    return (items.select("seller_id").filter(F.col("seller_id").isNotNull()).distinct()
            .join(sellers_kept.select("seller_id"), "seller_id", "left_anti"))


def judge_items(items: DataFrame, sellers_missing: DataFrame) -> DataFrame:
    """Items that fail a check of their own, or name a missing seller, are rejected."""
    items = items.distinct()
    missing = sellers_missing.withColumn("_missing", F.lit("fact_order_items.seller_id relationships"))
    return (items.join(missing, "seller_id", "left")
            .select(*items.columns, F.coalesce(failed_check("raw_order_items"), "_missing").alias(REASON)))


def judge_orders(orders: DataFrame, items_judged: DataFrame, customers_kept: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Orders that fail a check of their own, or whose row in the fact would, are rejected.

    An order without items has no row in the fact and only its own checks count.
    """
    kept = F.col(REASON).isNull()
    totals = items_judged.groupBy("order_id").agg(
        F.count_if(kept).alias("num_items"), F.sum(F.when(kept, F.col("price"))).alias("total_order_revenue"))
    totals = totals.withColumn("avg_item_price_per_order", F.col("total_order_revenue").cast("double") / F.nullif("num_items", F.lit(0)))
    # Only ids travel to the customers.  An id with several orders is rejected whichever of them has no customer.
    unknown = (orders.select("order_id", "customer_id").filter(F.col("customer_id").isNotNull())
               .join(customers_kept.select("customer_id"), "customer_id", "left_anti")
               .select("order_id").distinct().withColumn("_unknown", F.lit(True)))
    in_fact = F.coalesce(
        failed_check("fact_orders", as_of, "order_status", "order_purchase_timestamp"),
        F.when(F.col("_unknown"), F.lit("fact_orders.customer_id relationships")),
        F.when(F.col("num_items") > 0, failed_check("fact_orders", as_of, "num_items", "total_order_revenue", "avg_item_price_per_order")))
    judged = (orders.join(totals, "order_id", "left").join(unknown, "order_id", "left")
              .select(*orders.columns, F.coalesce(failed_check("raw_orders"), F.when(F.col("num_items").isNotNull(), in_fact)).alias(REASON)))
    # Repeats go after the joins, which have brought the rows of an id together: whole orders are exchanged once.
    return judged.distinct().withColumn(REASON, F.coalesce(_several("order_id"), REASON))


def publish_clean_star_schema(raw: RawTables, store: TableStore, as_of=None) -> star.StarBuild:
    """Set rejected raw rows aside, then build, check and publish the star schema from the rest.

    The rejected rows go to the table ``quarantined_raw_rows`` with their table,
    reason and content, whether or not the checks pass in the end.
    """
    version = new_version()
    latest = quality.as_of_column(as_of)

    def stage(name: str, judged: DataFrame) -> DataFrame:
        store.stage(f"judged_{name}", judged, version)
        return store.read_version(f"judged_{name}", version)

    def kept(judged: DataFrame) -> DataFrame:
        return judged.filter(F.col(REASON).isNull()).drop(REASON)

    independent = {"raw_customers": judge_customers(raw.customers), "raw_sellers": judge_sellers(raw.sellers),
                   "raw_products": judge_products(raw.products, raw.translation)}
    judged = dict(zip(independent, run_all(lambda name: stage(name, independent[name]), independent)))
    # The few missing sellers are written first: Spark then knows how few they are and leaves the items where they are.
    store.stage("missing_sellers", missing_sellers(raw.items, kept(judged["raw_sellers"])), version)
    judged["raw_order_items"] = stage("raw_order_items", judge_items(raw.items, store.read_version("missing_sellers", version)))
    judged["raw_orders"] = stage("raw_orders", judge_orders(
        raw.orders, judged["raw_order_items"], kept(judged["raw_customers"]), latest))

    rejected = [df.filter(F.col(REASON).isNotNull()).select(
        F.lit(name).alias("table_name"), F.col(REASON).alias("reason"),
        F.to_json(F.struct(*(c for c in df.columns if c != REASON)), {"ignoreNullFields": "false"}).alias("row_json"))
        for name, df in judged.items()]
    store.write(QUARANTINE, reduce(DataFrame.unionByName, rejected), version)

    clean = RawTables(raw.spark, tables={**{name: kept(df) for name, df in judged.items()},
                                         "raw_category_translation": raw.translation.distinct()})
    return star.build_star_schema(clean, store, as_of=as_of, version=version)


# The rows of the summary in SQL: kept raw tables under the names of the raw ones, then the star tables and checks.
PUBLISH_CLEAN_STAR_SCHEMA_SQL = f"""
WITH raw_customers AS (
    SELECT * FROM (SELECT DISTINCT * FROM main.raw_customers) WHERE NOT ({row_checks_sql("dim_customers")})),
raw_sellers AS (
    SELECT * FROM (SELECT DISTINCT * FROM main.raw_sellers)
    WHERE NOT ({row_checks_sql("dim_sellers", "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")})
    AND seller_id NOT IN (SELECT seller_id FROM (SELECT DISTINCT * FROM main.raw_sellers) GROUP BY seller_id HAVING count(*) > 1)),
raw_category_translation AS (SELECT DISTINCT * FROM main.raw_category_translation),
all_products AS (
    {models.DIM_PRODUCTS_SQL.replace("raw_products p", "(SELECT DISTINCT * FROM main.raw_products) p")}),
raw_products AS (
    SELECT DISTINCT * FROM main.raw_products WHERE product_id NOT IN (
        SELECT product_id FROM all_products GROUP BY product_id HAVING count(*) > 1 OR bool_or({row_checks_sql("dim_products")}))),
raw_order_items AS (
    SELECT * FROM (SELECT DISTINCT * FROM main.raw_order_items)
    WHERE NOT ({row_checks_sql("raw_order_items")}) AND (seller_id IS NULL OR seller_id IN (SELECT seller_id FROM raw_sellers))),
item_totals AS (
    SELECT order_id, count(*) AS num_items, sum(price) AS total_order_revenue,
           CAST(sum(price) AS DOUBLE) / count(price) AS avg_item_price_per_order FROM raw_order_items GROUP BY order_id),
raw_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM main.raw_orders) WHERE NOT ({row_checks_sql("raw_orders")})
    AND order_id NOT IN (SELECT order_id FROM (SELECT DISTINCT * FROM main.raw_orders) GROUP BY order_id HAVING count(*) > 1)
    AND order_id NOT IN (SELECT order_id FROM item_totals
                         WHERE {row_checks_sql("fact_orders", "num_items", "total_order_revenue", "avg_item_price_per_order")})
    AND (order_id NOT IN (SELECT order_id FROM main.raw_order_items)
         OR (NOT ({row_checks_sql("fact_orders", "order_status", "order_purchase_timestamp")})
             AND customer_id IN (SELECT customer_id FROM raw_customers)))),
{quality.suite_sql(STAR_CTES_SQL.strip().removeprefix("WITH"), final="")},
counts AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in star.STAR_TABLES)})
SELECT *, (SELECT sum(failures) = 0 FROM results) AS published FROM counts
"""
