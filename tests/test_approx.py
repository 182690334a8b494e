"""Estimates stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from marketstar import jobs
from marketstar.operators import customers, models
from marketstar.sources.raw import RawTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _joined(spark, folder):
    raw = RawTables(spark, folder)
    return customers.orders_with_customers(models.fact_orders(raw.orders, raw.items),
                                           models.dim_customers(raw.customers),
                                           "customer_state", "customer_city", "customer_unique_id")


def test_distinct_persons_by_state(spark, folder):
    exact = {r[0]: r[1] for r in _joined(spark, folder).groupBy("customer_state")
             .agg(F.count_distinct("customer_unique_id")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_customers_by_state(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.05 * v, 2)


def test_distinct_buyers_by_month(spark, folder):
    joined = _joined(spark, folder).withColumn(
        "month", F.trunc(F.to_date("order_purchase_timestamp"), "month"))
    exact = {r[0]: r[1] for r in joined.groupBy("month")
             .agg(F.count_distinct("customer_unique_id")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_monthly_distinct_buyers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(0.05 * v, 2)


def test_seller_revenue_quantiles(spark, folder):
    raw = RawTables(spark, folder)
    values = sorted(r[0] for r in models.dim_sellers(raw.sellers, raw.items)
                    .select("seller_total_order_revenue").collect() if r[0] is not None)
    n = len(values)
    for row in jobs.approx_seller_revenue_quantiles(spark, folder).collect():
        assert row["value"] in values
        ranks = [i for i, v in enumerate(values) if v == row["value"]]
        target = row["q"] * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitter_cities(spark, folder):
    joined = _joined(spark, folder)
    n = joined.count()
    exact = {r[0]: r[1] for r in joined.groupBy("customer_city").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_top_cities_by_orders(spark, folder).collect()}
    for city, count in exact.items():
        if count >= 0.01 * n:
            assert city in got
        if count < 0.005 * n:
            assert city not in got
    for city, est in got.items():
        assert abs(est - exact[city]) <= 0.005 * n
