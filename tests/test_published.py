"""Reports over published tables, and publishing what is left of dirty exports."""

import re

import pytest
from pyspark.sql import functions as F

from marketstar import jobs
from marketstar.operators.models import star_schema
from marketstar.plans import clean, published, star
from marketstar.schemas import STAR_TABLES
from marketstar.sources.store import TableStore
from tests.conftest import assert_same_rows, duck_over
from tests.fixture import fixture_tables


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.published_star_reports, published.PUBLISHED_STAR_REPORTS_SQL),
                                     (jobs.publish_clean_star_schema, clean.PUBLISH_CLEAN_STAR_SCHEMA_SQL)])
def test_matches_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert_same_rows(job(spark, folder).collect(), duck_over(folder).execute(sql).fetchall())


def test_reports_keep_to_their_snapshot(spark, store):
    raw = fixture_tables(spark)
    star.build_star_schema(raw, store, publish_first=True)
    before = store.snapshot()
    expected = published.publish_reports(store, before).collect()
    assert {r.report for r in expected} == {"month", "status", "customer_state", "customer_city", "seller_state"}
    star.build_star_schema(raw.with_tables(items=raw.items.where("order_id = 'o1'")), store, publish_first=True)
    assert_same_rows(published.publish_reports(store, before).collect(), expected)
    later = published.publish_reports(store).collect()
    assert [(r.group_value, r.orders, r.revenue) for r in later if r.report == "status"] == [("delivered", 1, 40.0)]
    assert store.read("report_status").count() == 1


def test_clean_publishing_sets_aside_what_fails(spark, store):
    raw = fixture_tables(spark)
    dirty = raw.with_tables(
        customers=raw.customers.union(raw.customers),  # exact repeats count once
        sellers=raw.sellers.union(spark.createDataFrame([("s2", 2000, "niteroi", "RJ")], raw.sellers.schema)))
    build = clean.publish_clean_star_schema(dirty, store)
    assert build.gate_passed and build.published
    aside = {(r.table_name, r.reason, r.row_json.split('"')[3]) for r in store.read(clean.QUARANTINE).collect()}
    assert {("raw_sellers", clean.SEVERAL_ROWS, "s2"), ("raw_order_items", "fact_order_items.seller_id relationships", "o1"),
            ("raw_orders", "fact_orders.customer_id relationships", "o6")} <= aside
    judged = {name: store.read_version(f"judged_{name}", build.version) for name in
              ("raw_customers", "raw_sellers", "raw_products", "raw_order_items", "raw_orders")}
    kept = sum(df.where(f"{clean.REASON} IS NULL").count() for df in judged.values())
    distinct = sum(dirty[name].distinct().count() for name in judged)
    assert kept + store.read(clean.QUARANTINE).count() == distinct
    assert {name: store.read(name).count() for name in STAR_TABLES} == build.row_counts


def test_clean_exports_lose_nothing(spark, store):
    raw = fixture_tables(spark)
    sound = raw.with_tables(products=raw.products.where("product_id <> 'p3'"), orders=raw.orders.where("order_id <> 'o6'"),
                            items=raw.items.where("seller_id <> 's9'"))
    build = clean.publish_clean_star_schema(sound, store)
    assert build.published and store.read(clean.QUARANTINE).isEmpty()
    assert build.row_counts == {name: df.count() for name, df in star_schema(sound).items()}


def test_whole_orders_are_exchanged_once(spark, capsys):
    raw = fixture_tables(spark)
    items = raw.items.withColumn(clean.REASON, F.lit(None).cast("string"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        clean.judge_orders(raw.orders, items, raw.customers).explain(mode="formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanged = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert sum("order_estimated_delivery_date" in columns for columns in exchanged) == 1


def test_repeated_and_conflicting_orders(spark):
    raw = fixture_tables(spark)
    first = raw.orders.where("order_id = 'o1'")
    orders = raw.orders.union(raw.orders).union(first.withColumn("customer_id", F.lit("c9")))
    items = raw.items.withColumn(clean.REASON, F.lit(None).cast("string"))
    judged = clean.judge_orders(orders, items, raw.customers).select("order_id", "customer_id", clean.REASON).collect()
    assert sorted(map(tuple, judged), key=repr) == [
        ("o1", "c1", clean.SEVERAL_ROWS), ("o1", "c9", clean.SEVERAL_ROWS), ("o2", "c2", None), ("o3", "c3", None),
        ("o4", "c4", None), ("o5", "c4", None), ("o6", "c9", "fact_orders.customer_id relationships")]
