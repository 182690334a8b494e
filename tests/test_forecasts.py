"""Delivery estimates and item forecasts against what really happened, and against simple rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketstar.operators import models
from marketstar.operators.forecasts import forecast_category_items
from marketstar.operators.transport import CUTOFF, estimate_delivery_dates
from marketstar.sources.raw import RawTables

DAY = 86_400_000_000


@pytest.mark.parametrize("first", [dt.date(2020, 9, 1), dt.date(2021, 4, 1)])
def test_forecast_beats_repeating_the_last_month(spark, sf001, first):
    raw = RawTables(spark, sf001)
    items, products = models.fact_order_items(raw.orders, raw.items), models.dim_products(raw.products, raw.translation)
    sold = items.join(products, "product_id").withColumn("month", F.trunc("order_purchase_timestamp", "month"))
    real = {(r[0], r[1]): r[2] for r in sold.groupBy("product_category_name", "month").count().collect() if r[1]}
    got = forecast_category_items(items, products, first).collect()
    months = sorted({r.month for r in got})
    assert months == [first, first.replace(month=first.month + 1), first.replace(month=first.month + 2)]
    assert {r.product_category_name for r in got} == {c for c, m in real if m < first} and len(got) == len({r[:2] for r in got})
    before = first.replace(month=first.month - 1)
    error = sum(abs(r.expected_items - real.get((r[0], r.month), 0)) for r in got)
    simple = sum(abs(real.get((r[0], before), 0) - real.get((r[0], r.month), 0)) for r in got)
    assert error < 0.9 * simple and min(r.expected_items for r in got) >= 0

    later = items.withColumn("order_purchase_timestamp", F.when(F.col("order_purchase_timestamp") < first, F.col("order_purchase_timestamp")))
    assert sorted(forecast_category_items(later, products, first).collect()) == sorted(got)


def _orders(spark, rows):
    return spark.createDataFrame([(o, c, None if a is None else CUTOFF + dt.timedelta(a), None if b is None else CUTOFF + dt.timedelta(b))
                                  for o, c, a, b in rows],
                                 "order_id string, customer_id string, order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp")


def test_estimates_follow_the_destination(spark):
    """Made-up orders: a near state takes 2 days, a far one 9; one delivery alone says nothing about its state."""
    customers = spark.createDataFrame([("n", "SP"), ("n", "SP"), ("f", "AM"), ("r", "RR"), ("x", None)], "customer_id string, customer_state string")
    past = [(f"{c}{i}", c, -30 + i, -30 + i + took) for c, took in (("n", 2), ("f", 9)) for i in range(5)] + [("r0", "r", -50, -10)]
    # Deliveries after the cutoff teach nothing, whenever the carrier got them.
    late = [(f"l{i}", "n", -1, 300) for i in range(9)]
    new = [("a", "n", 1, 400), ("b", "f", 1, None), ("b", "f", 3, None), ("c", "r", 1, None), ("d", "x", 1, None), ("e", None, 1, None), ("g", "n", None, None)]
    got = estimate_delivery_dates(_orders(spark, past + late + new), customers, enough=3)
    days = {r.order_id: (r.carrier, r.total) for r in got.select(
        "order_id", ((F.unix_micros("carrier_date") - F.unix_micros(F.lit(CUTOFF))) / DAY).alias("carrier"),
        ((F.unix_micros("estimated_delivery") - F.unix_micros(F.lit(CUTOFF))) / DAY).alias("total")).collect()}
    assert days == {"a": (1, 3), "b": (3, 12), "c": (1, 10), "d": (1, 10), "e": (1, 10)}
    nothing = estimate_delivery_dates(_orders(spark, new), customers).where("estimated_delivery = carrier_date")
    assert nothing.count() == 5
