"""Where orders lose time, what their transport costs, and when they will arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.dates import minutes_between
from marketstar.functions.exact import money
from marketstar.functions.stats import exact_quantiles, null_safe_join

# The stages of a delivery in order, each between two timestamps of the order.
STAGES = {"approval": ("order_purchase_timestamp", "order_approved_at"),
          "handling": ("order_approved_at", "order_delivered_carrier_date"),
          "transport": ("order_delivered_carrier_date", "order_delivered_customer_date")}
CUTOFF = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def late_delivery_causes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Late orders per customer state and the stage that made them late, with the median minutes lost in it.

    A stage's normal time is its median over the orders that came in time.
    The stage furthest above its normal time is the cause, the earlier one on ties.
    """
    times = [c for c in orders.columns if c in {t for pair in STAGES.values() for t in pair} | {"order_estimated_delivery_date"}]
    timed = (orders.dropna(subset=times).distinct()
             .select("order_id", "customer_id", *(minutes_between(*ends).alias(stage) for stage, ends in STAGES.items()),
                     (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late")))
    stages = F.explode(F.create_map(*(c for stage in STAGES for c in (F.lit(stage), F.col(stage))))).alias("stage", "minutes")
    medians = exact_quantiles(timed.where("NOT late").select(stages), "minutes", ["stage"], (0.5,))
    normal = medians.agg(F.map_from_entries(F.collect_list(F.struct("stage", "p50")))).scalar()  # an entry per stage

    over = {stage: F.col(stage) - F.coalesce(F.try_element_at(normal, F.lit(stage)), F.lit(0.0)) for stage in STAGES}
    late = timed.where("late").select("order_id", "customer_id", *(c.alias(stage) for stage, c in over.items()))
    most = F.greatest(*STAGES)
    late = late.select("order_id", "customer_id", most.alias("excess"),
                       F.coalesce(*(F.when(F.col(stage) == most, F.lit(stage)) for stage in STAGES)).alias("cause"))
    placed = late.join(customers.select("customer_id", "customer_state"), "customer_id")
    keys = ["customer_state", "cause"]
    counts = placed.groupBy(*keys).agg(F.count_distinct("order_id").alias("late_orders"))
    return (null_safe_join(counts, exact_quantiles(placed, "excess", keys, (0.5,)), keys)
            .select(*keys, "late_orders", F.col("p50").alias("median_excess_minutes")))


def seller_freight_by_distance(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items, freight, freight per item and share of all freight for each seller state and customer state."""
    # Totals per order and seller keep the joins small; the largest sellers have many items.
    totals = (items.groupBy("order_id", "seller_id")
              .agg(F.count("*").alias("n"), F.count("freight_value").alias("paid"), F.sum(money("freight_value")).alias("freight")))
    joined = (totals.join(orders.select("order_id", "customer_id"), "order_id")
              .join(customers.select("customer_id", "customer_state"), "customer_id")
              .join(sellers.select("seller_id", "seller_state"), "seller_id"))
    pairs = (joined.groupBy("seller_state", "customer_state")
             .agg(F.sum("n").alias("items"), F.sum("paid").alias("paid"), F.sum("freight").alias("freight")))
    freight = F.col("freight").cast("double")
    everything = F.sum("freight").over(Window.partitionBy()).cast("double")  # over one row per pair of states
    return pairs.select("seller_state", "customer_state", "items", freight.alias("total_freight"),
                        (freight / F.nullif("paid", F.lit(0))).alias("freight_per_item"),
                        (freight / F.nullif(everything, F.lit(0.0))).alias("freight_share"))


def estimate_delivery_dates(orders: DataFrame, customers: DataFrame, cutoff: dt.datetime = CUTOFF,
                            enough: int = 100) -> DataFrame:
    """When orders that the carrier got from ``cutoff`` on will arrive, one row per order.

    The estimate adds the median transport time of earlier deliveries to the
    same state, or of all of them for states with fewer than ``enough``.  Only
    orders delivered before ``cutoff`` are learned from.
    """
    state = customers.groupBy("customer_id").agg(F.min("customer_state").alias("state"))
    shipped = orders.where("order_delivered_carrier_date IS NOT NULL").join(state, "customer_id", "left")
    at = F.lit(cutoff)
    carrier, customer = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    learned = shipped.where((carrier < at) & (customer < at)).select(
        "state", (F.unix_micros(customer) - F.unix_micros(carrier)).alias("micros"))
    counts = learned.where("state IS NOT NULL").groupBy("state").agg(F.count("*").alias("n")).where(F.col("n") >= enough)
    by_state = exact_quantiles(learned.join(counts, "state"), "micros", ["state"], (0.5,))
    usual = F.coalesce(exact_quantiles(learned, "micros", (), (0.5,)).scalar(), F.lit(0.0))

    coming = (shipped.where(carrier >= at).groupBy("order_id")
              .agg(F.max(F.struct(carrier.alias("carrier_date"), "state")).alias("last")).select("order_id", "last.*"))
    arrival = F.unix_micros("carrier_date") + F.coalesce("p50", usual).cast("bigint")
    return coming.join(by_state, "state", "left").select("order_id", "carrier_date", F.timestamp_micros(arrival).alias("estimated_delivery"))


LATE_DELIVERY_CAUSES_SQL = """
WITH timed AS (
    SELECT order_id, customer_id, order_delivered_customer_date > order_estimated_delivery_date AS late,
           trunc((epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 60000000) AS a,
           trunc((epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 60000000) AS h,
           trunc((epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 60000000) AS t
    FROM (SELECT DISTINCT * FROM raw_orders) WHERE a IS NOT NULL AND h IS NOT NULL AND t IS NOT NULL AND late IS NOT NULL),
normal AS (SELECT coalesce(median(a), 0) AS na, coalesce(median(h), 0) AS nh, coalesce(median(t), 0) AS nt FROM timed WHERE NOT late),
late AS (SELECT order_id, customer_id, a - na AS a, h - nh AS h, t - nt AS t FROM timed, normal WHERE late)
SELECT customer_state, CASE WHEN a >= h AND a >= t THEN 'approval' WHEN h >= t THEN 'handling' ELSE 'transport' END AS cause,
       count(DISTINCT order_id) AS late_orders, median(greatest(a, h, t)) AS median_excess_minutes
FROM late JOIN raw_customers USING (customer_id) GROUP BY 1, 2"""

SELLER_FREIGHT_BY_DISTANCE_SQL = """
SELECT seller_state, customer_state, count(*) AS items, CAST(sum(freight_value) AS DOUBLE) AS total_freight,
       CAST(sum(freight_value) AS DOUBLE) / nullif(count(freight_value), 0) AS freight_per_item,
       CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(sum(freight_value)) OVER () AS DOUBLE), 0) AS freight_share
FROM raw_order_items JOIN raw_orders USING (order_id) JOIN raw_customers USING (customer_id) JOIN raw_sellers USING (seller_id)
GROUP BY 1, 2"""
