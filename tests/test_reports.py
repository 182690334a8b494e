"""Written CSV reports: one sorted file each, header first, awkward text quoted."""

import csv
import io
import os

from marketstar.operators import customers, models
from marketstar.plans import reports
from tests.fixture import fixture_tables


def test_customer_reports_files(spark, tmp_path):
    raw = fixture_tables(spark)
    # A made-up city name holding a comma, doubled quotes and a line break.
    odd_city = 'beta, "old"\ntown'
    dim = models.dim_customers(raw.customers).replace("beta", odd_city, subset=["customer_city"])
    fact = models.fact_orders(raw.orders, raw.items)
    by_state = customers.orders_by_customer_state(fact, dim)
    top = customers.top_customer_cities(customers.orders_by_customer_city(fact, dim))
    paths = reports.export_customer_reports(by_state, top, str(tmp_path / "out"))
    visible = sorted(n for n in os.listdir(tmp_path / "out") if not n.startswith("."))
    assert visible == ["orders_by_customer_city.csv", "orders_by_customer_state.csv"]
    with open(paths["city"], newline="") as f:
        text = f.read()
    rows = list(csv.reader(io.StringIO(text)))
    assert rows[0] == ["customer_city", "num_orders", "num_customers", "total_items",
                       "total_revenue", "total_freight_cost"]
    assert [r[0] for r in rows[1:]] == ["alpha", odd_city]
    assert '"beta, ""old""\ntown"' in text
    with open(paths["state"], newline="") as f:
        states = list(csv.reader(f))
    assert [r[0] for r in states[1:]] == ["BB", "AA"]
    back = reports.read_customer_reports(spark, paths).collect()
    assert sorted((r.report, r.place, r.total_revenue) for r in back) == [
        ("city", "alpha", 250.0), ("city", odd_city, 20.0),
        ("state", "AA", 100.0), ("state", "BB", 170.0)]
