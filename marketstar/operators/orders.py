"""Order-level reports over ``fact_orders``.

Revenue is ``total_order_revenue`` (item prices; freight excluded, canceled
orders included).  Orders without items never reach the fact, so they are
absent from every count and share.  Rounded figures use two places, half
away from zero, computed from exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.dates import month_start, utc_day
from marketstar.functions.exact import (cents, money, round_amount,
                                        round_money_mean, round_ratio,
                                        sql_cents, sql_round_ratio)
from marketstar.functions.stats import describe, exact_quantiles
from marketstar.operators.models import STAR_CTES_SQL


def period_over_period(df: DataFrame, period: str, value: str,
                       months: int = 1) -> tuple[F.Column, F.Column]:
    """The previous calendar period's ``value``, or NULL when that period has no row.

    Returns ``(previous_value, ordering_window)`` helpers: a bare previous-row
    lookup would compare across gaps, so the previous row only counts when
    it is exactly ``months`` calendar months earlier.  The window is
    unpartitioned and meant for already aggregated rows (one per period).
    """
    w = Window.orderBy(F.col(period).asc_nulls_first())
    prev_period = F.lag(period).over(w)
    prev_value = F.lag(value).over(w)
    return F.when(F.add_months(prev_period, months) == F.col(period), prev_value), w


def monthly_revenue(fact_orders: DataFrame) -> DataFrame:
    """Revenue per UTC purchase month with change and growth vs the previous month."""
    per_month = (fact_orders
                 .select(month_start("order_purchase_timestamp").alias("month"),
                         "order_id", money("total_order_revenue").alias("_rev"))
                 .groupBy("month")
                 .agg(F.sum("_rev").alias("_total"),
                      F.count("_rev").alias("_n"),
                      F.count_distinct("order_id").alias("total_orders")))
    previous, _ = period_over_period(per_month, "month", "_total")
    with_prev = per_month.withColumn("_prev", previous)
    total = F.col("_total")
    prev = F.col("_prev")
    return (with_prev.select(
        "month",
        round_amount(total).alias("total_monthly_revenue"),
        round_money_mean(total, F.col("_n")).alias("average_order_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        round_amount(total - F.coalesce(prev, F.lit(0))).alias("revenue_change"),
        F.when(prev.isNotNull() & (prev != 0),
               round_ratio(cents(total - prev) * 100, cents(prev))).alias("revenue_growth_percentage"))
        .orderBy(F.col("month").asc_nulls_first()))


def share_of_total(value: str | F.Column) -> F.Column:
    """Sum of ``value`` over all rows, for share computations on grouped rows."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).over(Window.partitionBy())


def order_status_breakdown(fact_orders: DataFrame) -> DataFrame:
    """Orders, share of orders, revenue and mean revenue per exact status."""
    per_status = (fact_orders
                  .select("order_status", money("total_order_revenue").alias("_rev"))
                  .groupBy("order_status")
                  .agg(F.count(F.lit(1)).alias("total_orders"),
                       F.sum("_rev").alias("_sum"),
                       F.count("_rev").alias("_n")))
    all_rows = share_of_total("total_orders")
    return (per_status.select(
        "order_status",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        round_ratio(F.col("total_orders") * 100, all_rows).alias("percentage_of_total_orders"),
        round_amount(F.col("_sum")).alias("total_revenue_by_status"),
        round_money_mean(F.col("_sum"), F.col("_n")).alias("average_revenue_per_order"))
        .orderBy(F.col("total_orders").desc(), F.col("order_status").asc_nulls_first()))


# Delivery-time buckets: inclusive upper bounds in minutes and their labels;
# anything above the last bound, or unknown, takes the default label.
DELIVERY_BUCKETS = ((60, "0-1 hour"), (360, "1-6 hours"), (1440, "6-24 hours"))
DELIVERY_BUCKET_DEFAULT = "Over 24 hours"


def bucketize(col: str | F.Column, bounds=DELIVERY_BUCKETS,
              default: str = DELIVERY_BUCKET_DEFAULT) -> F.Column:
    """Label of the first inclusive upper bound the value is under; NULL takes ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for bound, label in bounds:
        expr = (F.when(c <= bound, label) if expr is None
                else expr.when(c <= bound, label))
    return expr.otherwise(default)


def delivery_time_revenue(fact_orders: DataFrame) -> DataFrame:
    """Delivered orders per delivery-time bucket with revenue, freight and net revenue."""
    delivered = (fact_orders
                 .filter(F.col("order_status") == "delivered")
                 .select(bucketize("delivery_time_minutes").alias("delivery_time_bucket"),
                         money("total_order_revenue").alias("_rev"),
                         money("total_freight_cost").alias("_freight")))
    g = (delivered.groupBy("delivery_time_bucket")
         .agg(F.count(F.lit(1)).alias("total_orders"),
              F.sum("_rev").alias("_rev"), F.count("_rev").alias("_n"),
              F.sum("_freight").alias("_freight")))
    return (g.select(
        "delivery_time_bucket",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        round_money_mean(F.col("_rev"), F.col("_n")).alias("average_order_revenue"),
        round_amount(F.col("_rev")).alias("total_revenue"),
        round_amount(F.col("_freight")).alias("total_freight_cost"),
        round_amount(F.col("_rev") - F.col("_freight")).alias("net_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), "delivery_time_bucket"))


def daily_revenue(fact_orders: DataFrame) -> DataFrame:
    """Orders, revenue and freight per UTC purchase day (days without orders absent)."""
    return (fact_orders
            .select(utc_day("order_purchase_timestamp").alias("day"), "order_id",
                    money("total_order_revenue").alias("_rev"),
                    money("total_freight_cost").alias("_freight"))
            .groupBy("day")
            .agg(F.count_distinct("order_id").cast("bigint").alias("orders"),
                 F.sum("_rev").cast("double").alias("revenue"),
                 F.sum("_freight").cast("double").alias("freight")))


def order_revenue_stats_by_status(fact_orders: DataFrame) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of order revenue per status."""
    values = fact_orders.select("order_status",
                                money("total_order_revenue").alias("revenue"))
    return describe(values, ["revenue"], keys=["order_status"], name_column=None)


def monthly_delivery_time_stats(fact_orders: DataFrame) -> DataFrame:
    """Median, 90th percentile, mean and negatives of delivery minutes per purchase month."""
    timed = (fact_orders
             .filter(F.col("delivery_time_minutes").isNotNull())
             .select(month_start("order_purchase_timestamp").alias("month"),
                     F.col("delivery_time_minutes").alias("_m")))
    moments = timed.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.sum("_m").cast("double") / F.count(F.lit(1))).alias("mean_minutes"),
        F.count(F.when(F.col("_m") < 0, 1)).alias("negative"))
    quant = exact_quantiles(timed, "_m", ["month"], (0.5, 0.9))
    joined = moments.join(quant, moments["month"].eqNullSafe(quant["month"]), "inner")
    return joined.select(moments["month"], F.col("orders").cast("bigint").alias("orders"),
                         "mean_minutes", F.col("p50").alias("p50_minutes"),
                         F.col("p90").alias("p90_minutes"),
                         F.col("negative").cast("bigint").alias("negative"))


# SQL twins over the raw tables, used to test the operators above.
_MONTH = "CAST(date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE)"

MONTHLY_REVENUE_SQL = STAR_CTES_SQL + f""",
m AS (SELECT {_MONTH} AS month, sum(total_order_revenue) AS total,
             count(total_order_revenue) AS n, count(DISTINCT order_id) AS orders
      FROM fact_orders GROUP BY 1),
p AS (SELECT cur.*, prev.total AS prev_total
      FROM m cur LEFT JOIN m prev
        ON prev.month = CAST(cur.month - INTERVAL 1 MONTH AS DATE))
SELECT month,
       CAST(total AS DOUBLE) AS total_monthly_revenue,
       {sql_round_ratio(sql_cents('total'), 'n', 0)} / 100 AS average_order_revenue,
       CAST(orders AS BIGINT) AS total_orders,
       CAST(total - coalesce(prev_total, 0) AS DOUBLE) AS revenue_change,
       CASE WHEN prev_total IS NULL OR prev_total = 0 THEN NULL
            ELSE {sql_round_ratio(sql_cents('total - prev_total') + ' * 100', sql_cents('prev_total'))}
       END AS revenue_growth_percentage
FROM p ORDER BY month NULLS FIRST
"""

ORDER_STATUS_BREAKDOWN_SQL = STAR_CTES_SQL + f""",
s AS (SELECT order_status, count(*) AS total_orders, sum(total_order_revenue) AS total,
             count(total_order_revenue) AS n
      FROM fact_orders GROUP BY order_status)
SELECT order_status, CAST(total_orders AS BIGINT) AS total_orders,
       {sql_round_ratio('total_orders * 100', '(SELECT count(*) FROM fact_orders)')} AS percentage_of_total_orders,
       CAST(total AS DOUBLE) AS total_revenue_by_status,
       {sql_round_ratio(sql_cents('total'), 'n', 0)} / 100 AS average_revenue_per_order
FROM s ORDER BY total_orders DESC
"""

DELIVERY_TIME_REVENUE_SQL = STAR_CTES_SQL + f""",
b AS (SELECT CASE WHEN delivery_time_minutes <= 60 THEN '0-1 hour'
                  WHEN delivery_time_minutes <= 360 THEN '1-6 hours'
                  WHEN delivery_time_minutes <= 1440 THEN '6-24 hours'
                  ELSE 'Over 24 hours' END AS delivery_time_bucket,
             total_order_revenue, total_freight_cost
      FROM fact_orders WHERE order_status = 'delivered'),
g AS (SELECT delivery_time_bucket, count(*) AS total_orders,
             sum(total_order_revenue) AS rev, count(total_order_revenue) AS n,
             sum(total_freight_cost) AS freight
      FROM b GROUP BY 1)
SELECT delivery_time_bucket, CAST(total_orders AS BIGINT) AS total_orders,
       {sql_round_ratio(sql_cents('rev'), 'n', 0)} / 100 AS average_order_revenue,
       CAST(rev AS DOUBLE) AS total_revenue, CAST(freight AS DOUBLE) AS total_freight_cost,
       CAST(rev - freight AS DOUBLE) AS net_revenue
FROM g ORDER BY total_revenue DESC NULLS LAST
"""

DAILY_REVENUE_SQL = STAR_CTES_SQL + """
SELECT CAST(order_purchase_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(total_order_revenue) AS DOUBLE) AS revenue,
       CAST(sum(total_freight_cost) AS DOUBLE) AS freight
FROM fact_orders GROUP BY 1
"""

ORDER_REVENUE_STATS_BY_STATUS_SQL = STAR_CTES_SQL + """
SELECT order_status, CAST(count(total_order_revenue) AS BIGINT) AS count,
       CAST(sum(total_order_revenue) AS DOUBLE) / count(total_order_revenue) AS mean,
       stddev_samp(CAST(total_order_revenue AS DOUBLE)) AS std,
       CAST(min(total_order_revenue) AS DOUBLE) AS min,
       quantile_cont(CAST(total_order_revenue AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(total_order_revenue AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(total_order_revenue AS DOUBLE), 0.75) AS p75,
       CAST(max(total_order_revenue) AS DOUBLE) AS max
FROM fact_orders GROUP BY order_status
"""

MONTHLY_DELIVERY_TIME_STATS_SQL = STAR_CTES_SQL + f"""
SELECT {_MONTH} AS month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(delivery_time_minutes) AS DOUBLE) / count(*) AS mean_minutes,
       quantile_cont(CAST(delivery_time_minutes AS DOUBLE), 0.5) AS p50_minutes,
       quantile_cont(CAST(delivery_time_minutes AS DOUBLE), 0.9) AS p90_minutes,
       CAST(count(*) FILTER (WHERE delivery_time_minutes < 0) AS BIGINT) AS negative
FROM fact_orders WHERE delivery_time_minutes IS NOT NULL GROUP BY 1
"""
