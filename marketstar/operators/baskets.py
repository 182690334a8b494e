"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1000  # products of one basket that a task pairs with the rest of it


def products_bought_together(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per pair of products that share an order, with its orders, shares and lift.

    A basket is the set of products of an order.  ``share_of_a`` is the part
    of the baskets with ``product_a`` that also hold ``product_b``; ``lift``
    tells how much more often both meet than if they were bought independently.

    A basket of more than ``block`` products is cut into blocks by the hash of
    the first product.  Each block meets the whole basket in a task of its own,
    so a huge order is paired by many tasks.
    """
    baskets = items.select("order_id", "product_id").where("product_id IS NOT NULL").distinct()
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("size"))
    shared = baskets.join(sizes.where("size > 1"), "order_id").withColumn("blocks", F.ceil(F.col("size") / block))
    first = shared.select("order_id", F.col("product_id").alias("product_a"),
                          F.expr("pmod(xxhash64(product_id), blocks)").alias("block"))
    second = shared.select("order_id", F.col("product_id").alias("product_b"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"))
    pairs = (first.join(second, ["order_id", "block"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders")))

    holding = baskets.groupBy("product_id").agg(F.count("*").alias("baskets"))
    a, b = (holding.select(F.col("product_id").alias(f"product_{x}"), F.col("baskets").alias(f"baskets_{x}")) for x in "ab")
    together = F.col("orders").cast("double") * sizes.agg(F.count("*")).scalar()
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders",
                    (F.col("orders") / F.col("baskets_a")).alias("share_of_a"),
                    (F.col("orders") / F.col("baskets_b")).alias("share_of_b"),
                    (together / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL),
holding AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, orders / a.n AS share_of_a, orders / b.n AS share_of_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN holding a ON a.product_id = product_a JOIN holding b ON b.product_id = product_b"""
