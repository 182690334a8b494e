"""How many items of each category will be bought in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.dates import month_start

FIRST_MONTH = dt.date(2021, 4, 1)


def forecast_category_items(fact_order_items: DataFrame, dim_products: DataFrame, first: dt.date = FIRST_MONTH,
                            months: int = 3, history: int = 12) -> DataFrame:
    """Expected items per category for ``months`` months from ``first``, learned from purchases before it.

    Single categories sell too few items for a trend of their own.  So a
    straight line through all items a day of the last ``history`` months is carried
    on, and every category gets the share that it had in these months; one
    that sold nothing in them gets 0.
    """
    # Totals by product come first, so that a bestseller's items don't meet in the join.
    sold = (fact_order_items.select("product_id", month_start("order_purchase_timestamp").alias("month")).where(F.col("month") < first)
            .groupBy("product_id", "month").agg(F.count("*").alias("n"))
            .join(dim_products.select("product_id", "product_category_name"), "product_id")
            .groupBy("product_category_name", "month").agg(F.sum("n").alias("n")))
    start = F.lit(first)

    def days(month):
        return F.day(F.last_day(month))

    recent = F.col("month") >= F.add_months(start, -history)
    daily = (sold.where(recent).groupBy("month")
             .agg((F.sum("n") / days(F.col("month"))).alias("items"), F.months_between("month", start).alias("at")))
    line = daily.agg(F.struct(F.avg("items").alias("items"), F.avg("at").alias("at"),
                              F.coalesce(F.regr_slope("items", "at"), F.lit(0.0)).alias("slope"))).scalar()
    total = sold.where(recent).agg(F.sum("n")).scalar()
    shares = sold.groupBy("product_category_name").agg((F.sum(F.when(recent, F.col("n"))) / total).alias("share"))
    ahead = shares.select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead"))
    month = F.add_months(start, F.col("ahead"))
    expected = F.greatest(line["items"] + line["slope"] * (F.col("ahead") - line["at"]), F.lit(0.0)) * days(month)
    return ahead.select("product_category_name", month.alias("month"), F.coalesce(F.col("share") * expected, F.lit(0.0)).alias("expected_items"))
