"""Seller reports over the seller dimension (lifetime item revenue per seller).

Seller revenue never looks at orders, so items of missing orders count.  The
grouped reports drop NULL places and give 0 for a place whose revenues are
all NULL.  All sellers are used; the optional fetch cap exists only to mirror
a capped listing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.dates import month_start
from marketstar.functions.exact import money
from marketstar.functions.ranking import top_k
from marketstar.functions.stats import describe
from marketstar.operators.models import STAR_CTES_SQL
from marketstar.operators.profile import column_profile

# Known bad seller city values and their corrections (whole values only).
DEFAULT_CITY_FIXES = {"4482255": "rio de janeiro"}
SELLER_TEXT_COLUMNS = ("seller_id", "seller_city", "seller_state")
SELLER_FETCH_CAP = 5000


def seller_profile(dim_sellers: DataFrame) -> DataFrame:
    """Type and non-NULL count of every seller column, text columns cast to string."""
    cast = dim_sellers.select(*[
        F.col(c).cast("string").alias(c) if c in SELLER_TEXT_COLUMNS else F.col(c)
        for c in dim_sellers.columns])
    return column_profile(cast)


def seller_summary_stats(dim_sellers: DataFrame) -> DataFrame:
    """Eight statistics for the zip prefix and the lifetime revenue."""
    values = dim_sellers.select("seller_zip_code_prefix",
                                money("seller_total_order_revenue").alias("seller_total_order_revenue"))
    return describe(values, ["seller_zip_code_prefix", "seller_total_order_revenue"])


def revenue_by(dim_sellers: DataFrame, place: str | F.Column, name: str) -> DataFrame:
    """Exact revenue per non-NULL place; all-NULL revenue gives 0."""
    keyed = dim_sellers.select((F.col(place) if isinstance(place, str) else place).alias(name),
                               money("seller_total_order_revenue").alias("_rev"))
    return (keyed.filter(F.col(name).isNotNull())
            .groupBy(name)
            .agg(F.coalesce(F.sum("_rev"), F.lit(0)).cast("double")
                 .alias("seller_total_order_revenue")))


def seller_revenue_by_city(dim_sellers: DataFrame) -> DataFrame:
    return revenue_by(dim_sellers, "seller_city", "seller_city").orderBy("seller_city")


def replace_values(col: str | F.Column, fixes: Mapping[str, str]) -> F.Column:
    """Replace whole values found in ``fixes``; other values pass unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    if not fixes:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in fixes.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def seller_revenue_by_clean_city(dim_sellers: DataFrame,
                                 fixes: Mapping[str, str] | None = None) -> DataFrame:
    """Revenue per city after whole-value corrections, which merge groups."""
    fixes = DEFAULT_CITY_FIXES if fixes is None else fixes
    return (revenue_by(dim_sellers, replace_values("seller_city", fixes), "seller_city")
            .orderBy("seller_city"))


def seller_city_revenue_stats(dim_sellers: DataFrame,
                              fixes: Mapping[str, str] | None = None) -> DataFrame:
    """Eight statistics over the corrected per-city revenue totals."""
    fixes = DEFAULT_CITY_FIXES if fixes is None else fixes
    per_city = revenue_by(dim_sellers, replace_values("seller_city", fixes), "seller_city")
    return describe(per_city, ["seller_total_order_revenue"], name_column=None)


def seller_revenue_by_state(dim_sellers: DataFrame) -> DataFrame:
    """Revenue per seller state, smallest first (ties by state)."""
    return (revenue_by(dim_sellers, "seller_state", "seller_state")
            .orderBy("seller_total_order_revenue", "seller_state"))


def seller_state_revenue_share(by_state: DataFrame) -> DataFrame:
    """Adds each state's unrounded percentage of all seller revenue."""
    from marketstar.operators.orders import share_of_total
    total = share_of_total(F.col("seller_total_order_revenue"))
    pct = F.when(total != 0, F.col("seller_total_order_revenue") * 100 / total)
    return (by_state.withColumn("seller_total_order_revenue_pct", pct)
            .orderBy("seller_total_order_revenue", "seller_state"))


def seller_capped_fetch(dim_sellers: DataFrame, cap: int = SELLER_FETCH_CAP) -> DataFrame:
    """At most ``cap`` seller rows, in no particular order."""
    return dim_sellers.limit(cap)


def top_sellers_by_revenue(dim_sellers: DataFrame, k: int = 30) -> DataFrame:
    # Repeated seller rows tie on revenue and id; their other columns decide.
    order = [F.col("seller_total_order_revenue").desc_nulls_last(),
             *[F.col(c).asc_nulls_last() for c in ("seller_id", "seller_zip_code_prefix",
                                                   "seller_city", "seller_state")]]
    return top_k(dim_sellers, order, k)


def seller_monthly_revenue(fact_order_items: DataFrame) -> DataFrame:
    """Items, orders and revenue per seller and UTC purchase month."""
    return (fact_order_items
            .filter(F.col("seller_id").isNotNull())
            .select("seller_id", month_start("order_purchase_timestamp").alias("month"),
                    "order_id", money("price").alias("_price"))
            .groupBy("seller_id", "month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("items"),
                 F.count_distinct("order_id").cast("bigint").alias("orders"),
                 F.sum("_price").cast("double").alias("revenue")))


def state_to_state_revenue(fact_order_items: DataFrame, dim_customers: DataFrame,
                           dim_sellers: DataFrame) -> DataFrame:
    """Item revenue between each seller state and each customer state.

    Items meet customers on customer_id and sellers on seller_id (both
    inner).  The seller join is where item skew lives (a few sellers hold
    much of the volume); adaptive execution splits such partitions.
    """
    # Items of one order and seller are totalled first, so the skewed seller
    # join carries one row per (order, seller).  When the fact join is a
    # shuffle join on order id (large inputs) this grouping reuses that
    # partitioning instead of shuffling again.
    items = (fact_order_items.groupBy("order_id", "customer_id", "seller_id")
             .agg(F.count(F.lit(1)).alias("_items"), F.sum(money("price")).alias("_price")))
    with_customer = items.join(dim_customers.select("customer_id", "customer_state"),
                               "customer_id", "inner")
    with_seller = with_customer.join(dim_sellers.select("seller_id", "seller_state"),
                                     "seller_id", "inner")
    return (with_seller.groupBy("seller_state", "customer_state")
            .agg(F.sum("_items").cast("bigint").alias("items"),
                 F.count_distinct("order_id").cast("bigint").alias("orders"),
                 F.sum("_price").cast("double").alias("revenue")))


# SQL twins over the raw tables.
SELLER_REVENUE_BY_CITY_SQL = STAR_CTES_SQL + """
SELECT seller_city, CAST(coalesce(sum(seller_total_order_revenue), 0) AS DOUBLE) AS seller_total_order_revenue
FROM dim_sellers WHERE seller_city IS NOT NULL GROUP BY 1 ORDER BY 1"""

SELLER_REVENUE_BY_CLEAN_CITY_SQL = STAR_CTES_SQL + """
SELECT CASE WHEN seller_city = '4482255' THEN 'rio de janeiro' ELSE seller_city END AS seller_city,
       CAST(coalesce(sum(seller_total_order_revenue), 0) AS DOUBLE) AS seller_total_order_revenue
FROM dim_sellers WHERE seller_city IS NOT NULL GROUP BY 1 ORDER BY 1"""

SELLER_REVENUE_BY_STATE_SQL = STAR_CTES_SQL + """
SELECT seller_state, CAST(coalesce(sum(seller_total_order_revenue), 0) AS DOUBLE) AS seller_total_order_revenue
FROM dim_sellers WHERE seller_state IS NOT NULL GROUP BY 1 ORDER BY 2, 1"""

SELLER_STATE_REVENUE_SHARE_SQL = f"""
SELECT seller_state, seller_total_order_revenue,
       CASE WHEN sum(seller_total_order_revenue) OVER () = 0 THEN NULL
            ELSE seller_total_order_revenue * 100 / sum(seller_total_order_revenue) OVER () END
         AS seller_total_order_revenue_pct
FROM ({SELLER_REVENUE_BY_STATE_SQL}) ORDER BY 2, 1"""


def _describe_sql(values_sql: str, column: str, label: str | None) -> str:
    name = f"'{label}' AS column_name, " if label else ""
    return f"""
SELECT {name}CAST(count({column}) AS BIGINT) AS count,
       CAST(sum({column}) AS DOUBLE) / NULLIF(count({column}), 0) AS mean,
       stddev_samp(CAST({column} AS DOUBLE)) AS std,
       CAST(min({column}) AS DOUBLE) AS min,
       quantile_cont(CAST({column} AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST({column} AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST({column} AS DOUBLE), 0.75) AS p75,
       CAST(max({column}) AS DOUBLE) AS max
FROM ({values_sql})"""


SELLER_SUMMARY_STATS_SQL = STAR_CTES_SQL + (
    _describe_sql("SELECT * FROM dim_sellers", "seller_zip_code_prefix", "seller_zip_code_prefix")
    + " UNION ALL "
    + _describe_sql("SELECT * FROM dim_sellers", "seller_total_order_revenue",
                    "seller_total_order_revenue"))

SELLER_CITY_REVENUE_STATS_SQL = _describe_sql(SELLER_REVENUE_BY_CLEAN_CITY_SQL,
                                              "seller_total_order_revenue", None)

TOP_SELLERS_BY_REVENUE_SQL = STAR_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY seller_total_order_revenue DESC NULLS LAST,
                                seller_id ASC NULLS LAST, seller_zip_code_prefix ASC NULLS LAST,
                                seller_city ASC NULLS LAST, seller_state ASC NULLS LAST) AS BIGINT) AS rank,
       seller_id, seller_zip_code_prefix, seller_city, seller_state,
       CAST(seller_total_order_revenue AS DOUBLE) AS seller_total_order_revenue
FROM dim_sellers
ORDER BY rank LIMIT 30"""

SELLER_MONTHLY_REVENUE_SQL = STAR_CTES_SQL + """
SELECT seller_id,
       CAST(date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(price) AS DOUBLE) AS revenue
FROM fact_order_items WHERE seller_id IS NOT NULL GROUP BY 1, 2"""

STATE_TO_STATE_REVENUE_SQL = STAR_CTES_SQL + """
SELECT s.seller_state, c.customer_state, CAST(count(*) AS BIGINT) AS items,
       CAST(count(DISTINCT i.order_id) AS BIGINT) AS orders,
       CAST(sum(i.price) AS DOUBLE) AS revenue
FROM fact_order_items i
JOIN dim_customers c ON i.customer_id = c.customer_id
JOIN dim_sellers s ON i.seller_id = s.seller_id
GROUP BY 1, 2"""

SELLER_PROFILE_SQL = STAR_CTES_SQL + """
SELECT * FROM (VALUES
  ('seller_id', 1, 'string', (SELECT count(seller_id) FROM dim_sellers)),
  ('seller_zip_code_prefix', 2, 'bigint', (SELECT count(seller_zip_code_prefix) FROM dim_sellers)),
  ('seller_city', 3, 'string', (SELECT count(seller_city) FROM dim_sellers)),
  ('seller_state', 4, 'string', (SELECT count(seller_state) FROM dim_sellers)),
  ('seller_total_order_revenue', 5, 'double', (SELECT count(seller_total_order_revenue) FROM dim_sellers))
) v(column_name, position, data_type, non_null),
(SELECT CAST(count(*) AS BIGINT) AS rows FROM dim_sellers) r"""


def seller_delivery_performance(fact_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivery service per seller: delivered orders, late share and median minutes.

    Orders count for a seller when one of its item rows names the order and
    the order row has both a delivery and an estimated date (status is not
    filtered).  The item side is reduced to distinct (order, seller) pairs
    before the join, so a seller's repeated items do not multiply its orders.
    """
    from marketstar.functions.stats import exact_quantiles
    pairs = (items.select("order_id", "seller_id")
             .filter(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
             .distinct())
    delivered = (fact_orders
                 .filter(F.col("order_delivered_customer_date").isNotNull()
                         & F.col("order_estimated_delivery_date").isNotNull())
                 .select("order_id", "delivery_time_minutes",
                         (F.col("order_delivered_customer_date")
                          > F.col("order_estimated_delivery_date")).alias("_late")))
    joined = delivered.join(pairs, "order_id", "inner")
    counts = (joined.groupBy("seller_id")
              .agg(F.count_distinct("order_id").cast("bigint").alias("delivered_orders"),
                   F.count_distinct(F.when(F.col("_late"), F.col("order_id"))).cast("bigint")
                   .alias("late_orders")))
    # Repeated rows of an order weigh once, as in the counts.
    per_order = joined.groupBy("seller_id", "order_id").agg(F.max("delivery_time_minutes").alias("delivery_time_minutes"))
    medians = exact_quantiles(per_order, "delivery_time_minutes", ["seller_id"], (0.5,))
    out = counts.join(medians, "seller_id", "left")
    return out.select("seller_id", "delivered_orders", "late_orders",
                      (F.col("late_orders").cast("double") / F.col("delivered_orders")).alias("late_rate"),
                      F.col("p50").alias("median_delivery_minutes"))


SELLER_DELIVERY_PERFORMANCE_SQL = STAR_CTES_SQL + """,
pairs AS (SELECT DISTINCT order_id, seller_id FROM raw_order_items
          WHERE order_id IS NOT NULL AND seller_id IS NOT NULL),
j AS (SELECT p.seller_id, f.order_id, f.delivery_time_minutes,
             f.order_delivered_customer_date > f.order_estimated_delivery_date AS late
      FROM fact_orders f JOIN pairs p ON f.order_id = p.order_id
      WHERE f.order_delivered_customer_date IS NOT NULL AND f.order_estimated_delivery_date IS NOT NULL),
o AS (SELECT seller_id, order_id, max(delivery_time_minutes) AS minutes, bool_or(late) AS late FROM j GROUP BY 1, 2)
SELECT seller_id, CAST(count(DISTINCT order_id) AS BIGINT) AS delivered_orders,
       CAST(count(DISTINCT CASE WHEN late THEN order_id END) AS BIGINT) AS late_orders,
       CAST(count(DISTINCT CASE WHEN late THEN order_id END) AS DOUBLE) / count(DISTINCT order_id) AS late_rate,
       quantile_cont(CAST(minutes AS DOUBLE), 0.5) AS median_delivery_minutes
FROM o GROUP BY seller_id"""


def seller_cohort_activity(fact_order_items: DataFrame) -> DataFrame:
    """Sellers by UTC month of first sale, and how many still sell N months later.

    A seller's activity months are the purchase months of its item rows
    (orders must exist; items without a purchase time are ignored).
    ``months_since`` 0 is the first month.
    """
    active = (fact_order_items
              .filter(F.col("seller_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
              .select("seller_id", month_start("order_purchase_timestamp").alias("month"))
              .distinct())
    first = active.groupBy("seller_id").agg(F.min("month").alias("cohort_month"))
    spans = active.join(first, "seller_id", "inner").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    counts = spans.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).cast("bigint").alias("sellers"))
    sizes = counts.filter(F.col("months_since") == 0).select(
        "cohort_month", F.col("sellers").alias("cohort_size"))
    out = counts.join(sizes, "cohort_month", "inner")
    return out.select("cohort_month", "months_since", "sellers", "cohort_size",
                      (F.col("sellers") / F.col("cohort_size")).alias("retention"))


SELLER_COHORT_ACTIVITY_SQL = STAR_CTES_SQL + """,
active AS (SELECT DISTINCT seller_id,
                  CAST(date_trunc('month', order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month
           FROM fact_order_items
           WHERE seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
first AS (SELECT seller_id, min(month) AS cohort_month FROM active GROUP BY 1),
counts AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
                  CAST(count(*) AS BIGINT) AS sellers
           FROM active a JOIN first f USING (seller_id) GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since, c.sellers, s.sellers AS cohort_size,
       CAST(c.sellers AS DOUBLE) / s.sellers AS retention
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since = 0"""
