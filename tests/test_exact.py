"""Exact rounding and guarded divisions (ANSI mode raises on division by zero)."""

from decimal import Decimal

from pyspark.sql import functions as F

from marketstar.functions.dates import minutes_between
from marketstar.functions.exact import round_money_mean, round_ratio
from marketstar.operators.products import category_revenue


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 0), (7, 2), (-7, 2), (1, 3), (2, 3), (None, 3), (-1, -2)],
                               "n bigint, d bigint")
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d"), 0).alias("r")).collect()]
    assert got == [None, 4.0, -4.0, 0.0, 1.0, None, 1.0]
    # 1.005 as an exact mean rounds up to 1.01 (a binary double would give 1.0).
    money = spark.createDataFrame([(Decimal("2.01"), 2)], "t decimal(18,2), n bigint")
    assert money.select(round_money_mean(F.col("t"), F.col("n"))).first()[0] == 1.01


def test_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame([("2020-01-01 00:00:59", "2020-01-01 00:02:58"),
                                ("2020-01-01 00:02:58", "2020-01-01 00:00:59")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp").alias("a"), F.col("b").cast("timestamp").alias("b"))
    assert [r[0] for r in df.select(minutes_between("a", "b")).collect()] == [1, -1]


def test_category_mean_of_no_prices_is_null(spark):
    items = spark.createDataFrame([("o1", "p1", None)], "order_id string, product_id string, price decimal(18,2)")
    products = spark.createDataFrame([("p1", "books")], "product_id string, product_category_name string")
    row = category_revenue(items, products).first()
    assert (row.items, row.revenue, row.avg_price) == (1, None, None)
