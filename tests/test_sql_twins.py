"""Each report equals its SQL twin evaluated by DuckDB over the same raw tables."""

import pytest

from marketstar import jobs
from marketstar.operators import (audits, baskets, customers, listing, models, orders, payments, persons, places,
                                  products, quality, sellers, transport)
from marketstar.sources.raw import RAW_TABLE_NAMES
from tests.conftest import assert_same_rows, duck_over

CASES = [
    (jobs.build_dim_customers, models.BUILD_DIM_CUSTOMERS_SQL),
    (jobs.build_dim_products, models.BUILD_DIM_PRODUCTS_SQL),
    (jobs.build_dim_sellers, models.BUILD_DIM_SELLERS_SQL),
    (jobs.build_fact_order_items, models.BUILD_FACT_ORDER_ITEMS_SQL),
    (jobs.build_fact_orders, models.BUILD_FACT_ORDERS_SQL),
    (jobs.monthly_revenue, orders.MONTHLY_REVENUE_SQL),
    (jobs.order_status_breakdown, orders.ORDER_STATUS_BREAKDOWN_SQL),
    (jobs.delivery_time_revenue, orders.DELIVERY_TIME_REVENUE_SQL),
    (jobs.daily_revenue, orders.DAILY_REVENUE_SQL),
    (jobs.order_revenue_stats_by_status, orders.ORDER_REVENUE_STATS_BY_STATUS_SQL),
    (jobs.monthly_delivery_time_stats, orders.MONTHLY_DELIVERY_TIME_STATS_SQL),
    (jobs.orders_by_customer_state, customers.ORDERS_BY_CUSTOMER_STATE_SQL),
    (jobs.orders_by_customer_city, customers.ORDERS_BY_CUSTOMER_CITY_SQL),
    (jobs.top_customer_states, customers.TOP_CUSTOMER_STATES_SQL),
    (jobs.top_customer_cities, customers.TOP_CUSTOMER_CITIES_SQL),
    (jobs.customer_location_counts, customers.CUSTOMER_LOCATION_COUNTS_SQL),
    (jobs.monthly_revenue_by_customer_state, customers.MONTHLY_REVENUE_BY_CUSTOMER_STATE_SQL),
    (jobs.late_delivery_by_state, customers.LATE_DELIVERY_BY_STATE_SQL),
    (jobs.repeat_buyers, customers.REPEAT_BUYERS_SQL),
    (jobs.customer_city_revenue_normalized, customers.CUSTOMER_CITY_REVENUE_NORMALIZED_SQL),
    (jobs.seller_profile, sellers.SELLER_PROFILE_SQL),
    (jobs.seller_summary_stats, sellers.SELLER_SUMMARY_STATS_SQL),
    (jobs.seller_revenue_by_city, sellers.SELLER_REVENUE_BY_CITY_SQL),
    (jobs.seller_revenue_by_clean_city, sellers.SELLER_REVENUE_BY_CLEAN_CITY_SQL),
    (jobs.seller_city_revenue_stats, sellers.SELLER_CITY_REVENUE_STATS_SQL),
    (jobs.seller_revenue_by_state, sellers.SELLER_REVENUE_BY_STATE_SQL),
    (jobs.seller_state_revenue_share, sellers.SELLER_STATE_REVENUE_SHARE_SQL),
    (jobs.top_sellers_by_revenue, sellers.TOP_SELLERS_BY_REVENUE_SQL),
    (jobs.seller_monthly_revenue, sellers.SELLER_MONTHLY_REVENUE_SQL),
    (jobs.state_to_state_revenue, sellers.STATE_TO_STATE_REVENUE_SQL),
    (jobs.category_revenue, products.CATEGORY_REVENUE_SQL),
    (jobs.top_products_per_category, products.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (jobs.product_numeric_summary, products.PRODUCT_NUMERIC_SUMMARY_SQL),
    (jobs.category_translation_coverage, products.CATEGORY_TRANSLATION_COVERAGE_SQL),
    (jobs.status_value_audit, audits.STATUS_VALUE_AUDIT_SQL),
    (jobs.orders_without_items, audits.ORDERS_WITHOUT_ITEMS_SQL),
    (jobs.orphan_key_report, audits.ORPHAN_KEY_REPORT_SQL),
    (jobs.duplicate_key_report, audits.DUPLICATE_KEY_REPORT_SQL),
    (jobs.audit_raw_load, audits.AUDIT_RAW_LOAD_SQL),
    (jobs.order_item_lists, listing.ORDER_ITEM_LISTS_SQL),
    (jobs.run_quality_checks, quality.RUN_QUALITY_CHECKS_SQL),
    (jobs.quality_gate, quality.QUALITY_GATE_SQL),
    (jobs.seller_delivery_performance, sellers.SELLER_DELIVERY_PERFORMANCE_SQL),
    (jobs.freight_share_by_customer_state, customers.FREIGHT_SHARE_BY_CUSTOMER_STATE_SQL),
    (jobs.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.category_monthly_revenue, products.CATEGORY_MONTHLY_REVENUE_SQL),
    (jobs.seller_cohort_activity, sellers.SELLER_COHORT_ACTIVITY_SQL),
    (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL),
    (jobs.customer_rfm_scores, persons.CUSTOMER_RFM_SCORES_SQL),
    (jobs.places_by_zip_prefix, places.PLACES_BY_ZIP_PREFIX_SQL),
    (jobs.late_delivery_causes, transport.LATE_DELIVERY_CAUSES_SQL),
    (jobs.seller_freight_by_distance, transport.SELLER_FREIGHT_BY_DISTANCE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    actual = job(spark, folder).collect()
    expected = duck_over(folder, (*RAW_TABLE_NAMES, "raw_order_payments")).execute(sql).fetchall()
    assert_same_rows(actual, expected)
