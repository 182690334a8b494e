"""Batch merges of fact_orders equal the full build, also across replays and stops."""

from pyspark.sql import functions as F

from marketstar.operators import models
from marketstar.plans.incremental import IncrementalFactOrders, row_order_batches
from marketstar.sources.raw import RawTables


def test_batches_equal_full_build(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    state = IncrementalFactOrders(spark, str(tmp_path / "state"), fan=3)
    orders = row_order_batches(raw.orders, 4)
    items = row_order_batches(raw.items, 4)
    assert sum(b.count() for b in orders) == raw.orders.count()
    full = models.fact_orders(raw.orders, raw.items)
    for batch_id, (o, i) in enumerate(zip(orders, items), start=1):
        assert state.merge(batch_id, o, i)
        if batch_id == 2:
            # A stopped third batch left files behind without committing them.
            (raw.orders.limit(3).withColumn("bucket", F.lit(0)).write.mode("overwrite")
             .parquet(str(tmp_path / "state" / "orders" / "batch=3" / "bucket=0" / "x")))
            so_far = models.fact_orders(orders[0].unionByName(orders[1]), items[0].unionByName(items[1]))
            current = state.fact_orders()
            assert current.exceptAll(so_far).count() == 0 and so_far.exceptAll(current).count() == 0
    assert not state.merge(4, orders[3], items[3])
    current = state.fact_orders()
    assert current.count() == full.count()
    assert current.exceptAll(full).count() == 0 and full.exceptAll(current).count() == 0


def test_items_arriving_after_their_order(spark, tmp_path):
    from tests.fixture import fixture_tables
    raw = fixture_tables(spark)
    state = IncrementalFactOrders(spark, str(tmp_path / "state"), fan=2)
    empty_items = raw.items.limit(0)
    state.merge(1, raw.orders, empty_items)
    assert state.fact_orders().count() == 0
    state.merge(2, raw.orders.limit(0), raw.items.filter("order_id = 'o1'"))
    assert [r.num_items for r in state.fact_orders().collect()] == [2]
    state.merge(3, raw.orders.limit(0), raw.items.filter("order_id <> 'o1'"))
    full = models.fact_orders(raw.orders, raw.items)
    current = state.fact_orders()
    assert current.exceptAll(full).count() == 0 and full.exceptAll(current).count() == 0


def test_a_batch_writes_only_its_own_rows(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    state = IncrementalFactOrders(spark, str(tmp_path / "state"))
    state.merge(1, raw.orders, raw.items)
    batch = raw.orders.limit(200).persist()
    state.merge(2, batch, raw.items.join(batch.select("order_id").distinct(), "order_id", "left_semi"))
    written = spark.read.parquet(str(tmp_path / "state" / "orders" / "batch=2"))
    assert written.count() == 200
    assert spark.read.parquet(str(tmp_path / "state" / "totals" / "batch=2")).count() <= 200


def test_stop_before_the_marker_is_complete(spark, tmp_path):
    from tests.fixture import fixture_tables
    raw = fixture_tables(spark)
    state = IncrementalFactOrders(spark, str(tmp_path / "state"))
    # What a writer leaves that stops between creating a marker and filling it.
    (tmp_path / "state" / "_commits").mkdir(parents=True)
    (tmp_path / "state" / "_commits" / ".0000000001.json.0.tmp").write_text("")
    assert state.merge(1, raw.orders, raw.items)
    assert not state.merge(1, raw.orders, raw.items)
    assert state.fact_orders().exceptAll(models.fact_orders(raw.orders, raw.items)).count() == 0
