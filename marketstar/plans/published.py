"""Reports over the published star tables.

Publishing decides what readers see: a report changes when new tables are
published, not when raw data arrives.  All reports of a run read one snapshot
of the store, so they agree with each other even if a refresh publishes new
tables between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators import customers, orders, sellers
from marketstar.plans.concurrent import run_all
from marketstar.sources.store import Snapshot, TableStore, new_version


def star_reports(tables: Snapshot) -> dict[str, DataFrame]:
    """Each revenue report: its group as text, its orders (if it counts them) and its revenue."""
    fact, dim = tables.read("fact_orders"), tables.read("dim_customers")
    reports = {
        "month": (orders.monthly_revenue(fact), "month", "total_orders", "total_monthly_revenue"),
        "status": (orders.order_status_breakdown(fact), "order_status", "total_orders", "total_revenue_by_status"),
        "customer_state": (customers.orders_by_customer_state(fact, dim), "customer_state", "num_orders", "total_revenue"),
        "customer_city": (customers.orders_by_customer_city(fact, dim), "customer_city", "num_orders", "total_revenue"),
        "seller_state": (sellers.seller_revenue_by_state(tables.read("dim_sellers")), "seller_state", None,
                         "seller_total_order_revenue"),
    }
    return {name: df.select(F.lit(name).alias("report"), F.col(group).cast("string").alias("group_value"),
                            (F.col(count) if count else F.lit(None)).cast("bigint").alias("orders"),
                            F.col(revenue).cast("double").alias("revenue"))
            for name, (df, group, count, revenue) in reports.items()}


def publish_reports(store: TableStore, tables: Snapshot | None = None) -> DataFrame:
    """Write each report of the published tables as a table ``report_<name>``; returns all rows together."""
    reports, version = star_reports(tables or store.snapshot()), new_version()
    names = {name: f"report_{name}" for name in reports}
    run_all(lambda name: store.stage(names[name], reports[name], version), reports)
    store.publish(names.values(), version)
    return reduce(DataFrame.unionByName, [store.read_version(name, version) for name in names.values()])


PUBLISHED_STAR_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST({group} AS VARCHAR) AS group_value, CAST({count} AS BIGINT) AS orders, "
    f"CAST({revenue} AS DOUBLE) AS revenue FROM ({sql})"
    for name, sql, group, count, revenue in [
        ("month", orders.MONTHLY_REVENUE_SQL, "month", "total_orders", "total_monthly_revenue"),
        ("status", orders.ORDER_STATUS_BREAKDOWN_SQL, "order_status", "total_orders", "total_revenue_by_status"),
        ("customer_state", customers.ORDERS_BY_CUSTOMER_STATE_SQL, "customer_state", "num_orders", "total_revenue"),
        ("customer_city", customers.ORDERS_BY_CUSTOMER_CITY_SQL, "customer_city", "num_orders", "total_revenue"),
        ("seller_state", sellers.SELLER_REVENUE_BY_STATE_SQL, "seller_state", "NULL", "seller_total_order_revenue"),
    ])
