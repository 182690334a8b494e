"""Persons scored by how recently, how often and for how much they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.functions.ranking import score
from marketstar.operators.customers import orders_with_customers
from marketstar.operators.models import STAR_CTES_SQL
from marketstar.session import checkpoint_root

BELOW_ALL = -(1 << 62)


def customer_rfm_scores(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per person: last purchase, orders, revenue and a score from 1 to 5 (best) for each.

    Equal values get equal scores; a missing value ranks below all others.
    """
    persons = (orders_with_customers(fact_orders, dim_customers, "customer_unique_id")
               .groupBy("customer_unique_id")
               .agg(F.max("order_purchase_timestamp").alias("last_purchase"),
                    F.count_distinct("order_id").alias("orders"), F.sum("total_order_revenue").alias("revenue")))

    def rankable(value: Column) -> Column:
        return F.coalesce(value.cast("bigint"), F.lit(BELOW_ALL))

    checkpoint_root(persons.sparkSession)
    persons = persons.select("*", rankable(F.unix_micros("last_purchase")).alias("_recency"), F.col("orders").alias("_frequency"),
                             rankable(F.col("revenue") * 100).alias("_monetary")).checkpoint()  # each score reads it
    return persons.select("customer_unique_id", "last_purchase", "orders", F.col("revenue").cast("double").alias("revenue"),
                          *(score(persons, f"_{name}").alias(f"{name}_score") for name in ("recency", "frequency", "monetary")))


CUSTOMER_RFM_SCORES_SQL = STAR_CTES_SQL + """,
persons AS (SELECT c.customer_unique_id, max(f.order_purchase_timestamp) AS last_purchase,
                   count(DISTINCT f.order_id) AS orders, sum(f.total_order_revenue) AS revenue
            FROM fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id GROUP BY 1)
SELECT customer_unique_id, last_purchase AT TIME ZONE 'UTC' AS last_purchase, orders, CAST(revenue AS DOUBLE) AS revenue,
       1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER () AS monetary_score
FROM persons"""
