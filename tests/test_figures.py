"""Hand-worked figures that NULLs and repeated rows must not bend. All rows are made up."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

from marketstar.functions.stats import describe
from marketstar.operators import orders, quality, sellers


def test_describe_keeps_columns_and_groups_of_nulls(spark):
    rows = spark.createDataFrame([("a", 1, None), ("b", None, None)], "k string, x bigint, y bigint")
    by_column = {r.column_name: r for r in describe(rows, ["x", "y"]).collect()}
    assert by_column["x"]["count"] == 1 and by_column["y"]["count"] == 0 and by_column["y"]["mean"] is None
    by_group = {r.k: r for r in describe(rows, ["x"], ["k"], name_column=None).collect()}
    assert by_group["b"]["count"] == 0 and by_group["a"]["50%" if "50%" in by_group["a"] else "p50"] == 1


def test_a_month_without_known_revenue_has_no_change(spark):
    facts = spark.createDataFrame(
        [("o1", datetime(2024, 1, 5), Decimal("10.00")), ("o2", datetime(2024, 2, 5), None)],
        "order_id string, order_purchase_timestamp timestamp, total_order_revenue decimal(18,2)")
    january, february = orders.monthly_revenue(facts).collect()
    assert float(january.revenue_change) == 10.0 and february.revenue_change is None


def test_a_repeated_order_weighs_once_in_the_median(spark):
    day = datetime(2024, 1, 1)
    minutes = [("o1", 10), ("o1", 10), ("o1", 10), ("o2", 20), ("o3", 30)]
    facts = spark.createDataFrame([(o, day, day + timedelta(1), m) for o, m in minutes],
                                  "order_id string, order_delivered_customer_date timestamp, "
                                  "order_estimated_delivery_date timestamp, delivery_time_minutes bigint")
    items = spark.createDataFrame([(o, "s") for o in ("o1", "o2", "o3")], "order_id string, seller_id string")
    row = sellers.seller_delivery_performance(facts, items).first()
    assert (row.delivered_orders, row.median_delivery_minutes) == (3, 20)


def test_a_failure_report_shows_the_missing_column(spark):
    suite = [quality.Check("t", "b", "not_null")]
    table = spark.createDataFrame([("x", None)], "a string, b string")
    row = quality.failure_report(spark, {"t": table}, suite=suite).first()
    assert json.loads(row.row_json) == {"a": "x", "b": None}
