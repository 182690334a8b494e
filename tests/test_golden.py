"""Reports on the hand-built fixture equal values derived by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketstar.operators import customers, models, orders, quality, sellers
from tests.conftest import assert_same_rows
from tests.fixture import fixture_tables


@pytest.fixture(scope="module")
def raw(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def fact(raw):
    return models.fact_orders(raw.orders, raw.items)


def test_dim_products_defaults_and_filter(raw):
    got = models.dim_products(raw.products, raw.translation).collect()
    assert_same_rows(got, [("p1", "books", 10, 100, 1, 500, 100),
                           ("p2", "others", 0, 0, 0, 200, 1),
                           ("p3", "others", 20, 200, 2, 300, 0)])


def test_dim_sellers_counts_items_of_missing_orders(raw):
    got = models.dim_sellers(raw.sellers, raw.items).select("seller_id", "seller_total_order_revenue")
    assert_same_rows(got.collect(), [("s1", 70.0), ("s2", 30.0), ("s3", 300.0)])


def test_fact_order_items_drops_missing_orders(raw):
    got = models.fact_order_items(raw.orders, raw.items)
    assert got.count() == 6
    assert got.filter(F.col("order_id") == "o9").count() == 0


def test_fact_orders_measures(fact):
    got = fact.select("order_id", "num_items", "total_order_revenue", "total_freight_cost",
                      "avg_item_price_per_order", "delivery_time_minutes").collect()
    assert_same_rows(got, [("o1", 2, 40.0, 3.0, 20.0, 60), ("o2", 1, 60.0, 5.0, 60.0, None),
                           ("o3", 1, 150.0, None, 150.0, None), ("o4", 1, 20.0, 4.0, 20.0, 1440),
                           ("o6", 1, 30.0, 3.0, 30.0, None)])


def test_monthly_revenue_compares_calendar_months(fact):
    got = orders.monthly_revenue(fact).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2017, 1, 1), 100.0, 50.0, 2, 100.0, None),
        (dt.date(2017, 2, 1), 150.0, 150.0, 1, 50.0, 50.0),
        (dt.date(2017, 4, 1), 50.0, 25.0, 2, 50.0, None),
    ]


def test_order_status_breakdown_denominator_excludes_itemless(fact):
    got = orders.order_status_breakdown(fact).collect()
    assert [tuple(r) for r in got] == [("delivered", 3, 60.0, 120.0, 40.0),
                                       ("canceled", 1, 20.0, 150.0, 150.0),
                                       ("shipped", 1, 20.0, 30.0, 30.0)]


def test_delivery_time_buckets(fact):
    got = orders.delivery_time_revenue(fact).collect()
    assert [tuple(r) for r in got] == [("Over 24 hours", 1, 60.0, 60.0, 5.0, 55.0),
                                       ("0-1 hour", 1, 40.0, 40.0, 3.0, 37.0),
                                       ("6-24 hours", 1, 20.0, 20.0, 4.0, 16.0)]


def test_orders_by_state_and_city(raw, fact):
    dim = models.dim_customers(raw.customers)
    assert_same_rows(customers.orders_by_customer_state(fact, dim).collect(),
                     [("AA", 2, 2, 3, 100.0, 8.0), ("BB", 2, 2, 2, 170.0, 4.0)])
    assert_same_rows(customers.orders_by_customer_city(fact, dim).collect(),
                     [("alpha", 3, 3, 4, 250.0, 8.0), ("beta", 1, 1, 1, 20.0, 4.0)])
    assert tuple(customers.customer_location_counts(fact, dim).first()) == (2, 2)


def test_seller_reports(raw):
    dim = models.dim_sellers(raw.sellers, raw.items)
    assert [tuple(r) for r in sellers.seller_revenue_by_clean_city(dim).collect()] == [
        ("gamma", 300.0), ("rio de janeiro", 100.0)]
    share = sellers.seller_state_revenue_share(sellers.seller_revenue_by_state(dim)).collect()
    assert [tuple(r) for r in share] == [("RJ", 100.0, 25.0), ("SP", 300.0, 75.0)]
    stats = sellers.seller_summary_stats(dim).filter(
        F.col("column_name") == "seller_total_order_revenue").first()
    assert stats["count"] == 3 and stats["min"] == 30.0 and stats["max"] == 300.0
    assert stats["p25"] == 50.0 and stats["p50"] == 70.0 and stats["p75"] == 185.0
    assert stats["mean"] == pytest.approx(133.3333333)
    assert stats["std"] == pytest.approx(145.7166, abs=1e-4)


def test_quality_suite_finds_the_three_defects(spark, raw):
    tables = {"raw_orders": raw.orders, "raw_order_items": raw.items,
              **models.star_schema(raw)}
    results = quality.run_checks(spark, tables, as_of=dt.datetime(2020, 1, 1))
    failed = {(r["table_name"], r["column_name"], r["check_name"]): r["failures"]
              for r in results.filter("not passed").collect()}
    assert failed == {("dim_products", "product_volume_cm3", "between"): 1,
                      ("fact_orders", "customer_id", "relationships"): 1,
                      ("fact_order_items", "seller_id", "relationships"): 1}
    assert results.count() == 37
    gate = quality.quality_gate(results).first()
    assert (gate["passed"], gate["failed_checks"], gate["failed_rows"]) == (False, 3, 3)
    report = quality.failure_report(spark, tables, as_of=dt.datetime(2020, 1, 1)).collect()
    assert sorted((r["check_name"], r["offending_key"]) for r in report) == [
        ("between", "p3"), ("relationships", "o6"), ("relationships", "o6")]
