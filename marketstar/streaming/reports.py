"""Running reports over streams of raw rows.

Each report keeps its keyed state in Spark's state store and emits changed
keys per micro-batch; the final figures are read from the sink as the
latest row per key, so they equal the batch report on all rows seen.
Distinct counts, which streaming aggregation cannot keep directly, are
kept as one state row per (group, id) pair and counted when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.operators import models, orders as order_reports
from marketstar.schemas import RAW_ORDER_ITEMS, RAW_ORDERS
from marketstar.sources import fs
from marketstar.streaming.sinks import BatchLog, run_available


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` stored in ``folder`` as they arrive.

    The table is either a folder ``<name>.parquet/`` of part files, to which
    new files are added, or a single file of that name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


# --- order status counts -------------------------------------------------------

STATUS_PAIRS = T.StructType([T.StructField("order_status", T.StringType()),
                             T.StructField("order_id", T.StringType()),
                             T.StructField("rows", T.LongType())])


def status_pairs(order_stream: DataFrame) -> DataFrame:
    """Rows seen per (status, order id): the state behind the status counts."""
    return (order_stream.groupBy("order_status", "order_id")
            .agg(F.count(F.lit(1)).alias("rows")))


def status_counts(pairs: DataFrame) -> DataFrame:
    """Rows and distinct orders per exact status from the (status, order) state."""
    return (pairs.groupBy("order_status")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.count("order_id").cast("bigint").alias("orders")))


def stream_order_status_counts(order_stream: DataFrame, work: str) -> DataFrame:
    log = BatchLog(f"{work}/out", STATUS_PAIRS, ["order_status", "order_id"])
    run_available(status_pairs(order_stream), log, f"{work}/checkpoint")
    spark = order_stream.sparkSession
    return status_counts(log.latest(spark))


# --- seller revenue ----------------------------------------------------------------

SELLER_REVENUE = T.StructType([T.StructField("seller_id", T.StringType()),
                               T.StructField("items", T.LongType()),
                               T.StructField("revenue", T.DecimalType(28, 2))])


def seller_revenue(item_stream: DataFrame) -> DataFrame:
    return (item_stream.filter(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")))


def stream_seller_revenue(item_stream: DataFrame, work: str) -> DataFrame:
    log = BatchLog(f"{work}/out", SELLER_REVENUE, ["seller_id"])
    run_available(seller_revenue(item_stream), log, f"{work}/checkpoint")
    latest = log.latest(item_stream.sparkSession)
    return latest.select("seller_id", F.col("items").cast("bigint"),
                         F.col("revenue").cast("double").alias("revenue"))


# --- first row per order id -------------------------------------------------------


def stream_dedupe_orders(order_stream: DataFrame, work: str) -> DataFrame:
    """Keep the first row seen for each non-NULL order id (state keeps the ids)."""
    firsts = order_stream.filter(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    log = BatchLog(f"{work}/out", RAW_ORDERS)
    run_available(firsts, log, f"{work}/checkpoint", output_mode="append")
    return log.read(order_stream.sparkSession).drop("batch_id")


# --- orders per purchase hour with a watermark ----------------------------------

HOURLY = T.StructType([T.StructField("hour_start", T.TimestampType()),
                       T.StructField("orders", T.LongType())])
LATENESS = "2 days"


def hourly_orders(order_stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Orders per purchase hour; rows later than the watermark are dropped."""
    return (order_stream.filter(F.col("order_purchase_timestamp").isNotNull())
            .withWatermark("order_purchase_timestamp", lateness)
            .groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .select(F.col("w.start").alias("hour_start"), "orders"))


def stream_hourly_orders(order_stream: DataFrame, work: str,
                         lateness: str = LATENESS) -> DataFrame:
    log = BatchLog(f"{work}/out", HOURLY, ["hour_start"])
    run_available(hourly_orders(order_stream, lateness), log, f"{work}/checkpoint")
    return log.latest(order_stream.sparkSession)


# --- monthly revenue from two streams ---------------------------------------------

ORDER_ROW_COUNTS = T.StructType([
    *[T.StructField(c, RAW_ORDERS[c].dataType) for c in
      ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
       "order_delivered_customer_date", "order_estimated_delivery_date")],
    T.StructField("copies", T.LongType())])
ITEM_TOTALS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("num_items", T.LongType()),
    T.StructField("total_order_revenue", T.DecimalType(28, 2)),
    T.StructField("total_freight_cost", T.DecimalType(28, 2)),
    T.StructField("_priced_items", T.LongType())])


def stream_monthly_revenue(order_stream: DataFrame, item_stream: DataFrame, work: str) -> DataFrame:
    """Monthly revenue maintained from order and item streams, with no time limit on the join.

    The join key is the order id, and items may arrive long after their
    order, so both sides are kept as keyed state: order rows (with how many
    copies of each arrived) and mergeable per-order item totals.  The report
    joins the two states when it is read.
    """
    order_keys = [f.name for f in ORDER_ROW_COUNTS.fields if f.name != "copies"]
    order_rows = (order_stream.groupBy(*order_keys).agg(F.count(F.lit(1)).alias("copies")))
    item_totals = models.order_item_totals(item_stream.filter(F.col("order_id").isNotNull()))
    order_log = BatchLog(f"{work}/orders", ORDER_ROW_COUNTS, order_keys)
    item_log = BatchLog(f"{work}/items", ITEM_TOTALS, ["order_id"])
    run_available(order_rows, order_log, f"{work}/orders_checkpoint")
    run_available(item_totals, item_log, f"{work}/items_checkpoint")
    spark = order_stream.sparkSession
    orders_now = order_log.latest(spark)
    # Repeated order rows stay repeated, as in the batch fact.
    repeated = orders_now.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    fact = models.fact_orders_from_totals(repeated.drop("copies", "_copy"),
                                          item_log.latest(spark), exact=True)
    return order_reports.monthly_revenue(fact)


def stream_sources(spark: SparkSession, folder: str, files_per_trigger: int | None = None):
    """Order and item streams over the raw tables stored in ``folder``."""
    return (read_table_stream(spark, folder, "raw_orders", RAW_ORDERS, files_per_trigger),
            read_table_stream(spark, folder, "raw_order_items", RAW_ORDER_ITEMS, files_per_trigger))
