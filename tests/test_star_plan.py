"""Staging, checking and publishing the star schema; restarts; the table store."""

import pytest

from marketstar.operators import models, quality
from marketstar.plans import star
from marketstar.schemas import STAR_TABLES
from marketstar.sources.store import TableStore
from tests.fixture import fixture_tables


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "warehouse"))


def test_store_publishes_whole_versions(spark, store):
    first = spark.createDataFrame([(1,), (2,)], "x int")
    store.write("t", first, version="a")
    store.stage("t", spark.createDataFrame([(3,)], "x int"), version="b")
    # Staged but unpublished versions stay invisible.
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.publish("t", "b")
    assert [r.x for r in store.read("t").collect()] == [3]
    with pytest.raises(FileNotFoundError):
        store.publish("t", "never-written")


def test_failed_gate_blocks_publication(spark, store):
    raw = fixture_tables(spark)
    build = star.build_star_schema(raw, store)
    assert not build.gate_passed and not build.published
    assert all(not store.exists(name) for name in STAR_TABLES)
    assert store.read("quality_results").count() == 37
    rows = {r.table_name: (r.row_count, r.published) for r in build.summary(spark).collect()}
    assert rows == {"dim_customers": (4, False), "dim_products": (3, False),
                    "dim_sellers": (3, False), "fact_order_items": (6, False),
                    "fact_orders": (5, False)}
    with pytest.raises(quality.QualityGateError):
        star.build_star_schema(raw, store, raise_on_error=True)


def test_passing_gate_publishes(spark, store):
    raw = fixture_tables(spark)
    # Without the three defective rows every check passes.
    clean = raw.with_tables(
        products=raw.products.filter("product_id <> 'p3'"),
        orders=raw.orders.filter("order_id <> 'o6'"),
        items=raw.items.filter("seller_id <> 's9'"))
    build = star.build_star_schema(clean, store)
    assert build.gate_passed and build.published
    assert store.read("fact_orders").count() == 4
    assert store.read("quality_failures").columns == list(quality.REPORT_COLUMNS)
    assert store.read("quality_failures").isEmpty()


def test_only_failed_checks_are_searched_for_rows(spark, store, monkeypatch):
    searched = []
    report = quality.failure_report
    monkeypatch.setattr(quality, "failure_report", lambda spark, tables, suite=None, **options: (
        searched.extend(quality.default_suite() if suite is None else suite), report(spark, tables, suite, **options))[1])
    raw = fixture_tables(spark)
    star.build_star_schema(raw, store)
    failed = store.read("quality_results").where("NOT passed").collect()
    assert {(c.table, c.column, c.rule) for c in searched} == {(r.table_name, r.column_name, r.check_name) for r in failed}
    whole = report(spark, {"raw_orders": raw.orders, "raw_order_items": raw.items, **models.star_schema(raw)})
    assert sorted(store.read("quality_failures").collect()) == sorted(whole.collect())


@pytest.mark.parametrize("stop_at", ["stage:dim_products", "stage:fact_orders",
                                     "publish:dim_sellers", "check"])
def test_restart_gives_one_clean_run(spark, store, stop_at):
    raw = fixture_tables(spark)
    build = star.rerun_after_stop(raw, store, stop_at=stop_at, publish_first=True)
    expected = {name: df.count() for name, df in models.star_schema(raw).items()}
    assert build.row_counts == expected
    for name in STAR_TABLES:
        published = store.read(name)
        assert published.count() == expected[name]
        assert published.exceptAll(models.star_schema(raw)[name]).count() == 0
