"""Customer-location reports: facts joined to the customer dimension.

Orders join every customer row with the same ``customer_id`` (inner), so an
order with an unknown customer drops out and a repeated customer row counts
twice.  Places are grouped by their stored text: the same city name in two
states is one group, while case and accent variants stay apart (see
:func:`customer_city_revenue_normalized` for the folded view).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.dates import month_start
from marketstar.functions.exact import money
from marketstar.functions.ranking import top_k
from marketstar.functions.text import fold_place
from marketstar.operators.models import STAR_CTES_SQL

MEASURES = ("num_orders", "num_customers", "total_items", "total_revenue",
            "total_freight_cost")


def orders_with_customers(fact_orders: DataFrame, dim_customers: DataFrame,
                          *customer_columns: str) -> DataFrame:
    """Fact orders joined to the customer columns they need (inner on customer_id)."""
    facts = fact_orders.select("order_id", "customer_id", "order_purchase_timestamp",
                               "order_delivered_customer_date",
                               "order_estimated_delivery_date", "num_items",
                               money("total_order_revenue").alias("total_order_revenue"),
                               money("total_freight_cost").alias("total_freight_cost"))
    customers = dim_customers.select("customer_id", *customer_columns)
    return facts.join(customers, "customer_id", "inner")


def orders_by_place(fact_orders: DataFrame, dim_customers: DataFrame,
                    place: str) -> DataFrame:
    """Orders, customers, items, revenue and freight per customer place column."""
    joined = orders_with_customers(fact_orders, dim_customers, place)
    return (joined.groupBy(place)
            .agg(F.count_distinct("order_id").cast("bigint").alias("num_orders"),
                 F.count_distinct("customer_id").cast("bigint").alias("num_customers"),
                 F.sum("num_items").cast("bigint").alias("total_items"),
                 F.sum("total_order_revenue").cast("double").alias("total_revenue"),
                 F.sum("total_freight_cost").cast("double").alias("total_freight_cost")))


def orders_by_customer_state(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return orders_by_place(fact_orders, dim_customers, "customer_state")


def orders_by_customer_city(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return orders_by_place(fact_orders, dim_customers, "customer_city")


def top_places(by_place: DataFrame, place: str, k: int) -> DataFrame:
    """The ``k`` places with the most revenue; ties by place, NULLs last."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col(place).asc_nulls_last()]
    return top_k(by_place, order, k)


def top_customer_states(by_state: DataFrame, k: int = 5) -> DataFrame:
    return top_places(by_state, "customer_state", k)


def top_customer_cities(by_city: DataFrame, k: int = 30) -> DataFrame:
    return top_places(by_city, "customer_city", k)


def customer_location_counts(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Distinct non-NULL states and cities that have orders (before any top-k cut)."""
    joined = orders_with_customers(fact_orders, dim_customers, "customer_state", "customer_city")
    return joined.agg(
        F.count_distinct("customer_state").cast("bigint").alias("num_customer_states"),
        F.count_distinct("customer_city").cast("bigint").alias("num_customer_city"))


def monthly_revenue_by_customer_state(fact_orders: DataFrame,
                                      dim_customers: DataFrame) -> DataFrame:
    """Orders, revenue and items per customer state and UTC purchase month."""
    joined = orders_with_customers(fact_orders, dim_customers, "customer_state")
    return (joined
            .withColumn("month", month_start("order_purchase_timestamp"))
            .groupBy("customer_state", "month")
            .agg(F.count_distinct("order_id").cast("bigint").alias("orders"),
                 F.sum("total_order_revenue").cast("double").alias("revenue"),
                 F.sum("num_items").cast("bigint").alias("items")))


def late_delivery_by_state(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Share of orders delivered after their estimate, per customer state."""
    joined = (orders_with_customers(fact_orders, dim_customers, "customer_state")
              .filter(F.col("order_delivered_customer_date").isNotNull()
                      & F.col("order_estimated_delivery_date").isNotNull()))
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    g = (joined.groupBy("customer_state")
         .agg(F.count_distinct("order_id").cast("bigint").alias("delivered_orders"),
              F.count_distinct(F.when(late, F.col("order_id"))).cast("bigint").alias("late_orders")))
    return g.withColumn("late_rate",
                        F.col("late_orders").cast("double") / F.col("delivered_orders"))


def repeat_buyers(fact_orders: DataFrame, dim_customers: DataFrame,
                  min_orders: int = 2) -> DataFrame:
    """Persons (customer_unique_id) with at least ``min_orders`` distinct orders."""
    joined = orders_with_customers(fact_orders, dim_customers, "customer_unique_id")
    g = (joined.groupBy("customer_unique_id")
         .agg(F.count_distinct("order_id").cast("bigint").alias("orders"),
              F.count_distinct("customer_id").cast("bigint").alias("customer_ids"),
              F.sum("total_order_revenue").cast("double").alias("revenue"),
              F.min("order_purchase_timestamp").alias("first_purchase"),
              F.max("order_purchase_timestamp").alias("last_purchase")))
    return g.filter(F.col("orders") >= min_orders)


def customer_city_revenue_normalized(fact_orders: DataFrame,
                                     dim_customers: DataFrame) -> DataFrame:
    """Orders and revenue per folded city name (case, accents and edge spaces ignored)."""
    joined = orders_with_customers(fact_orders, dim_customers, "customer_city")
    # Fold each distinct city name once (Python work grows with distinct
    # names, not rows), then attach the key; adaptive execution broadcasts
    # the name map when its measured size allows and splits skewed cities
    # otherwise.
    names = (dim_customers.select("customer_city").filter(F.col("customer_city").isNotNull())
             .distinct().withColumn("city_key", fold_place("customer_city")))
    keyed = joined.join(names, "customer_city", "left")
    return (keyed.groupBy("city_key")
            .agg(F.count_distinct("order_id").cast("bigint").alias("num_orders"),
                 F.count_distinct("customer_id").cast("bigint").alias("num_customers"),
                 F.sum("total_order_revenue").cast("double").alias("total_revenue"),
                 F.count_distinct("customer_city").cast("bigint").alias("variants")))


# SQL twins over the raw tables.
_JOINED = "fact_orders f JOIN dim_customers c ON f.customer_id = c.customer_id"


def _by_place_sql(place: str) -> str:
    return STAR_CTES_SQL + f"""
SELECT c.{place}, CAST(count(DISTINCT f.order_id) AS BIGINT) AS num_orders,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS num_customers,
       CAST(sum(f.num_items) AS BIGINT) AS total_items,
       CAST(sum(f.total_order_revenue) AS DOUBLE) AS total_revenue,
       CAST(sum(f.total_freight_cost) AS DOUBLE) AS total_freight_cost
FROM {_JOINED} GROUP BY c.{place}"""


ORDERS_BY_CUSTOMER_STATE_SQL = _by_place_sql("customer_state")
ORDERS_BY_CUSTOMER_CITY_SQL = _by_place_sql("customer_city")

TOP_CUSTOMER_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
                                customer_state ASC NULLS LAST) AS BIGINT) AS rank, *
FROM ({ORDERS_BY_CUSTOMER_STATE_SQL})
ORDER BY total_revenue DESC NULLS LAST, customer_state ASC NULLS LAST LIMIT 5"""

TOP_CUSTOMER_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
                                customer_city ASC NULLS LAST) AS BIGINT) AS rank, *
FROM ({ORDERS_BY_CUSTOMER_CITY_SQL})
ORDER BY total_revenue DESC NULLS LAST, customer_city ASC NULLS LAST LIMIT 30"""

CUSTOMER_LOCATION_COUNTS_SQL = STAR_CTES_SQL + f"""
SELECT CAST(count(DISTINCT c.customer_state) AS BIGINT) AS num_customer_states,
       CAST(count(DISTINCT c.customer_city) AS BIGINT) AS num_customer_city
FROM {_JOINED}"""

MONTHLY_REVENUE_BY_CUSTOMER_STATE_SQL = STAR_CTES_SQL + f"""
SELECT c.customer_state,
       CAST(date_trunc('month', f.order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(sum(f.total_order_revenue) AS DOUBLE) AS revenue,
       CAST(sum(f.num_items) AS BIGINT) AS items
FROM {_JOINED} GROUP BY 1, 2"""

LATE_DELIVERY_BY_STATE_SQL = STAR_CTES_SQL + f"""
SELECT c.customer_state, CAST(count(DISTINCT f.order_id) AS BIGINT) AS delivered_orders,
       CAST(count(DISTINCT CASE WHEN f.order_delivered_customer_date > f.order_estimated_delivery_date
                                THEN f.order_id END) AS BIGINT) AS late_orders,
       CAST(count(DISTINCT CASE WHEN f.order_delivered_customer_date > f.order_estimated_delivery_date
                                THEN f.order_id END) AS DOUBLE)
         / count(DISTINCT f.order_id) AS late_rate
FROM {_JOINED}
WHERE f.order_delivered_customer_date IS NOT NULL AND f.order_estimated_delivery_date IS NOT NULL
GROUP BY 1"""

REPEAT_BUYERS_SQL = STAR_CTES_SQL + f"""
SELECT c.customer_unique_id, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customer_ids,
       CAST(sum(f.total_order_revenue) AS DOUBLE) AS revenue,
       min(f.order_purchase_timestamp) AT TIME ZONE 'UTC' AS first_purchase,
       max(f.order_purchase_timestamp) AT TIME ZONE 'UTC' AS last_purchase
FROM {_JOINED} GROUP BY 1 HAVING count(DISTINCT f.order_id) >= 2"""

CUSTOMER_CITY_REVENUE_NORMALIZED_SQL = STAR_CTES_SQL + f"""
SELECT nullif(regexp_replace(lower(strip_accents(c.customer_city)), '^\\s+|\\s+$', '', 'g'), '') AS city_key,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS num_orders,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS num_customers,
       CAST(sum(f.total_order_revenue) AS DOUBLE) AS total_revenue,
       CAST(count(DISTINCT c.customer_city) AS BIGINT) AS variants
FROM {_JOINED} GROUP BY 1"""


def freight_share_by_customer_state(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Item revenue, freight and freight as a share of revenue per customer state."""
    joined = orders_with_customers(fact_orders, dim_customers, "customer_state")
    g = (joined.groupBy("customer_state")
         .agg(F.sum("total_order_revenue").alias("_rev"), F.sum("total_freight_cost").alias("_freight")))
    share = F.when(F.col("_rev") != 0, F.col("_freight").cast("double") / F.col("_rev").cast("double"))
    return g.select("customer_state", F.col("_rev").cast("double").alias("revenue"),
                    F.col("_freight").cast("double").alias("freight"), share.alias("freight_share"))


def customer_cohort_retention(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Persons by month of first purchase, and how many buy again N months later.

    A person (customer_unique_id) belongs to the cohort of the UTC month of
    their first purchase; ``months_since`` 0 is that month.  Orders without a
    purchase time are ignored.
    """
    joined = orders_with_customers(fact_orders, dim_customers, "customer_unique_id")
    active = (joined.filter(F.col("order_purchase_timestamp").isNotNull()
                            & F.col("customer_unique_id").isNotNull())
              .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
              .distinct())
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    spans = active.join(first, "customer_unique_id", "inner").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int"))
    counts = spans.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).cast("bigint").alias("persons"))
    sizes = counts.filter(F.col("months_since") == 0).select(
        "cohort_month", F.col("persons").alias("cohort_size"))
    out = counts.join(sizes, "cohort_month", "inner")
    return out.select("cohort_month", "months_since", "persons", "cohort_size",
                      (F.col("persons") / F.col("cohort_size")).alias("retention"))


FREIGHT_SHARE_BY_CUSTOMER_STATE_SQL = STAR_CTES_SQL + f"""
SELECT c.customer_state, CAST(sum(f.total_order_revenue) AS DOUBLE) AS revenue,
       CAST(sum(f.total_freight_cost) AS DOUBLE) AS freight,
       CASE WHEN sum(f.total_order_revenue) = 0 THEN NULL
            ELSE CAST(sum(f.total_freight_cost) AS DOUBLE) / CAST(sum(f.total_order_revenue) AS DOUBLE)
       END AS freight_share
FROM {_JOINED} GROUP BY c.customer_state"""

CUSTOMER_COHORT_RETENTION_SQL = STAR_CTES_SQL + f""",
active AS (SELECT DISTINCT c.customer_unique_id,
                  CAST(date_trunc('month', f.order_purchase_timestamp AT TIME ZONE 'UTC') AS DATE) AS month
           FROM {_JOINED}
           WHERE f.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
first AS (SELECT customer_unique_id, min(month) AS cohort_month FROM active GROUP BY 1),
counts AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
                  CAST(count(*) AS BIGINT) AS persons
           FROM active a JOIN first f USING (customer_unique_id) GROUP BY 1, 2)
SELECT c.cohort_month, c.months_since, c.persons, s.persons AS cohort_size,
       CAST(c.persons AS DOUBLE) / s.persons AS retention
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since = 0"""
