"""Cross-table invariants, partition independence and plan shape."""

import pytest
from pyspark.sql import functions as F

from marketstar import jobs
from marketstar.__main__ import job_names
from marketstar.operators import models, orders, sellers
from marketstar.sources.raw import RawTables
from marketstar.sources.store import TableStore
from tests.conftest import assert_same_rows


def test_fact_invariants_hold(spark, sf001):
    rows = {r.invariant: r for r in jobs.fact_reconciliation(spark, sf001).collect()}
    assert set(rows) == {"revenue_facts", "items_facts", "seller_revenue"}
    assert all(r.holds for r in rows.values())


def test_state_shares_add_up_to_100(spark, sf001):
    shares = [r.seller_total_order_revenue_pct for r in jobs.seller_state_revenue_share(spark, sf001).collect()]
    assert sum(shares) == pytest.approx(100.0)


@pytest.mark.parametrize("job", [jobs.monthly_revenue, jobs.order_status_breakdown,
                                 jobs.orders_by_customer_city, jobs.seller_summary_stats])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1], rel=0.0)


# Jobs that write or stream before returning are checked by their own tests.
EAGER = {"build_star_schema", "refresh_restart_after_stop", "full_refresh", "load_landing_folder",
         "stream_load_landed_csv", "incremental_fact_orders", "export_customer_reports",
         "extract_archives", "infer_csv_schema", "load_raw_orders_csv", "load_raw_order_items_csv",
         "load_raw_customers_csv", "load_category_translation_csv", "quarantine_bad_csv_rows",
         "stream_order_status_counts", "stream_seller_revenue", "stream_dedupe_orders",
         "stream_hourly_orders_watermark", "stream_monthly_revenue",
         "publish_clean_star_schema", "published_star_reports", "star_schema_from_landed_files",
         "run_quality_checks", "quality_gate", "quality_failure_report"}
# The only Python evaluated inside plans: accent folding of city names.
PYTHON_ALLOWED = {"customer_city_revenue_normalized", "places_by_zip_prefix"}


@pytest.mark.parametrize("name", [n for n in job_names() if n not in EAGER])
def test_plans_have_no_pair_explosion_or_stray_python(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    raw = RawTables(spark, sf001)
    plan = models.dim_products(raw.products, raw.translation)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_weight_g)" in plan
    fact = orders.monthly_revenue(models.fact_orders(raw.orders, raw.items, exact=True))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,price:decimal(18,2)>" in plan


def test_published_tables_as_views(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    store = TableStore(spark, str(tmp_path / "w"))
    store.write("dim_sellers", models.dim_sellers(raw.sellers, raw.items))
    assert store.register_views(["dim_sellers", "missing"]) == ["dim_sellers"]
    total = spark.sql("SELECT sum(seller_total_order_revenue) AS t FROM dim_sellers").first().t
    expected = sellers.seller_revenue_by_state(models.dim_sellers(raw.sellers, raw.items)).agg(
        F.sum("seller_total_order_revenue")).first()[0]
    no_state = (models.dim_sellers(raw.sellers, raw.items).filter("seller_state IS NULL")
                .agg(F.coalesce(F.sum("seller_total_order_revenue"), F.lit(0.0))).first()[0])
    assert total == pytest.approx(expected + no_state)
