"""Payments against what orders cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.exact import money


def payment_reconciliation(payments: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order with payments or items: what was paid, what was due, and how they compare.

    Both tables are totalled per order before they meet, so an order of many
    payments and items multiplies nothing.  NULL amounts count as 0.
    ``result`` is no_payment, no_items, settled, underpaid or overpaid.
    """
    def total(column: str):
        return F.sum(F.coalesce(money(column), money(F.lit(0))))

    paid = payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sort_array(F.collect_set("payment_type")).alias("payment_types"),
        F.max("payment_installments").alias("max_installments"), total("payment_value").alias("paid"))
    due = items.groupBy("order_id").agg((total("price") + total("freight_value")).alias("due"))
    paid_value, due_value = (F.coalesce(c, F.lit(0)) for c in ("paid", "due"))
    difference = paid_value - due_value
    result = (F.when(F.col("paid").isNull(), "no_payment").when(F.col("due").isNull(), "no_items")
              .when(difference == 0, "settled").when(difference < 0, "underpaid").otherwise("overpaid"))
    return paid.join(due, "order_id", "full").select(
        "order_id", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("payment_types", F.array().cast("array<string>")).alias("payment_types"), "max_installments",
        paid_value.cast("double").alias("paid_value"), due_value.cast("double").alias("due_value"),
        difference.cast("double").alias("difference"), result.alias("result"))


PAYMENT_RECONCILIATION_SQL = """
WITH paid AS (
    SELECT order_id, count(*) AS payments, max(payment_installments) AS max_installments,
           coalesce(list_sort(list(DISTINCT payment_type) FILTER (payment_type IS NOT NULL)), []) AS payment_types,
           sum(coalesce(payment_value, 0)) AS paid FROM raw_order_payments GROUP BY order_id),
due AS (SELECT order_id, sum(coalesce(price, 0)) + sum(coalesce(freight_value, 0)) AS due FROM raw_order_items GROUP BY order_id)
SELECT coalesce(paid.order_id, due.order_id) AS order_id, CAST(coalesce(payments, 0) AS BIGINT) AS payments,
       coalesce(payment_types, []) AS payment_types, max_installments,
       CAST(coalesce(paid, 0) AS DOUBLE) AS paid_value, CAST(coalesce(due, 0) AS DOUBLE) AS due_value,
       CAST(coalesce(paid, 0) - coalesce(due, 0) AS DOUBLE) AS difference,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN due IS NULL THEN 'no_items' WHEN paid = due THEN 'settled'
            WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS result
FROM paid FULL JOIN due ON paid.order_id = due.order_id"""
