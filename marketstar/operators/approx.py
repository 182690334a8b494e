"""Sketch-based estimates for reports whose exact form is costly at scale.

* Distinct persons use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  register array per group instead of a shuffle of every distinct id.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary) and
  return actual input values.
* Heavy hitters are counted per partition before anything is exchanged, then
  cut at a share of all rows; these counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.dates import month_start
from marketstar.functions.exact import money
from marketstar.operators.customers import orders_with_customers

# Relative standard deviation of the distinct-count sketches; 1% keeps the
# error of every group far inside a 5% tolerance.
DISTINCT_RSD = 0.01
REVENUE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Rank accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_persons_by(fact_orders: DataFrame, dim_customers: DataFrame,
                      key: F.Column, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    joined = orders_with_customers(fact_orders, dim_customers, "customer_state",
                                   "customer_unique_id")
    return (joined.groupBy(key.alias(name))
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("bigint")
                 .alias("approx_persons")))


def approx_customers_by_state(fact_orders: DataFrame, dim_customers: DataFrame,
                              rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct persons with orders per customer state."""
    return approx_persons_by(fact_orders, dim_customers, F.col("customer_state"),
                             "customer_state", rsd)


def approx_monthly_distinct_buyers(fact_orders: DataFrame, dim_customers: DataFrame,
                                   rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct persons with orders per UTC purchase month."""
    return approx_persons_by(fact_orders, dim_customers,
                             month_start("order_purchase_timestamp"), "month", rsd)


def approx_seller_revenue_quantiles(dim_sellers: DataFrame,
                                    quantiles: Sequence[float] = REVENUE_QUANTILES,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of seller lifetime revenue, one row per q."""
    values = dim_sellers.select(money("seller_total_order_revenue").cast("double").alias("v"))
    qs = [float(q) for q in quantiles]
    summary = values.agg(F.percentile_approx("v", qs, accuracy).alias("vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("value"))
    return (summary.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").alias("q"), F.col("p.value").alias("value")))


def approx_top_cities_by_orders(fact_orders: DataFrame, dim_customers: DataFrame,
                                share: float = 0.01) -> DataFrame:
    """Customer cities holding at least ``share`` of joined order rows.

    Rows are counted per city where they are read, so only counts are
    exchanged; they spill to disk when there are more cities than memory holds.
    """
    counts = (orders_with_customers(fact_orders, dim_customers, "customer_city")
              .groupBy("customer_city").agg(F.count(F.lit(1)).alias("est_rows")))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)
