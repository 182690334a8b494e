"""Streams equal their batch reports, survive restarts and apply the watermark."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.operators import models, orders
from marketstar.schemas import RAW_ORDERS
from marketstar.sources.raw import RawTables
from marketstar.streaming import reports
from marketstar.streaming.sinks import BatchLog
from tests.conftest import assert_same_rows


def _arrive(df, folder, name, parts, first, last):
    """Append row-order slices ``first..last-1`` of ``parts`` as new files of table ``name``."""
    numbered = df.withColumn("_r", F.monotonically_increasing_id())
    cuts = numbered.agg(F.percentile_approx("_r", [i / parts for i in range(1, parts)]).alias("c")).first().c
    bounds = [-1, *cuts, 1 << 62]
    for i in range(first, last):
        (numbered.filter((F.col("_r") > bounds[i]) & (F.col("_r") <= bounds[i + 1])).drop("_r")
         .coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet"))


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return RawTables(spark, sf001)


def _run_with_a_restart(spark, tmp_path, raw, run):
    source = str(tmp_path / "source")
    work = str(tmp_path / "work")
    _arrive(raw.orders, source, "raw_orders", 4, 0, 2)
    _arrive(raw.items, source, "raw_order_items", 4, 0, 2)
    run(source, work)
    # The stream stops; more files arrive; it starts again on the same checkpoint.
    _arrive(raw.orders, source, "raw_orders", 4, 2, 4)
    _arrive(raw.items, source, "raw_order_items", 4, 2, 4)
    return run(source, work)


def test_status_counts_across_restart(spark, tmp_path, raw):
    def run(source, work):
        stream = reports.stream_sources(spark, source, files_per_trigger=1)[0]
        return reports.stream_order_status_counts(stream, work)
    got = _run_with_a_restart(spark, tmp_path, raw, run).collect()
    expected = (raw.orders.groupBy("order_status")
                .agg(F.count(F.lit(1)), F.count_distinct("order_id")).collect())
    assert_same_rows(got, expected)


def test_seller_revenue_across_restart(spark, tmp_path, raw):
    def run(source, work):
        stream = reports.stream_sources(spark, source, files_per_trigger=1)[1]
        return reports.stream_seller_revenue(stream, work)
    got = _run_with_a_restart(spark, tmp_path, raw, run).collect()
    expected = (raw.items.filter("seller_id is not null").groupBy("seller_id")
                .agg(F.count(F.lit(1)), F.sum("price").cast("double")).collect())
    assert_same_rows(got, expected)


def test_dedupe_keeps_one_row_per_order(spark, tmp_path, raw):
    def run(source, work):
        stream = reports.stream_sources(spark, source, files_per_trigger=1)[0]
        return reports.stream_dedupe_orders(stream, work)
    got = _run_with_a_restart(spark, tmp_path, raw, run)
    assert got.count() == raw.orders.select("order_id").distinct().count()
    assert got.groupBy("order_id").count().filter("count > 1").count() == 0
    assert got.exceptAll(raw.orders).count() == 0


def test_monthly_revenue_across_restart(spark, tmp_path, raw):
    def run(source, work):
        o, i = reports.stream_sources(spark, source, files_per_trigger=1)
        return reports.stream_monthly_revenue(o, i, work)
    got = _run_with_a_restart(spark, tmp_path, raw, run).collect()
    expected = orders.monthly_revenue(models.fact_orders(raw.orders, raw.items, exact=True)).collect()
    assert_same_rows(got, expected)


def test_watermark_drops_only_late_rows(spark, tmp_path):
    source, work = str(tmp_path / "src"), str(tmp_path / "work")

    def orders_at(*times):
        # Made-up order rows that only carry an id and a purchase time.
        rows = [(f"o{t}", None, None, dt.datetime(2020, 1, 1) + dt.timedelta(hours=t), None, None, None, None)
                for t in times]
        return spark.createDataFrame(rows, RAW_ORDERS)

    orders_at(0, 240).coalesce(1).write.mode("append").parquet(f"{source}/raw_orders.parquet")
    reports.stream_hourly_orders(reports.stream_sources(spark, source)[0], work)
    orders_at(1, 239).coalesce(1).write.mode("append").parquet(f"{source}/raw_orders.parquet")
    stream = reports.stream_sources(spark, source)[0]
    got = {r.hour_start: r.orders for r in reports.stream_hourly_orders(stream, work).collect()}
    # Hour 1 arrives ten days after the watermark passed it; hour 239 is within two days.
    assert got == {dt.datetime(2020, 1, 1): 1, dt.datetime(2020, 1, 11): 1,
                   dt.datetime(2020, 1, 10, 23): 1}


@pytest.mark.parametrize("keys", [["k"], []])
def test_a_merged_log_reads_the_same_without_its_old_batches(spark, tmp_path, keys):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    log = BatchLog(str(tmp_path / "log"), schema, keys, merge_every=3)
    whole = BatchLog(str(tmp_path / "whole"), schema, keys, merge_every=1000)
    assert log.read(spark).isEmpty()
    for batch in range(8):
        rows = spark.createDataFrame([("a", batch), (None, -batch), (f"b{batch % 2}", batch)], schema)
        for each in (log, whole):
            each(rows, batch)
    log(rows, 7)  # a restart writes the last batch again
    read = (lambda x: x.latest(spark)) if keys else (lambda x: x.read(spark))
    assert_same_rows(read(log).collect(), read(whole).collect())
    assert not any(f"batch_id={n}/" in path for path in log.read(spark).inputFiles() for n in range(6))
