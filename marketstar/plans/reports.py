"""Written reports: sorted CSV files with a header, one file per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators.customers import MEASURES
from marketstar.sources import fs
from marketstar.sources.store import new_version

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_single_csv(df: DataFrame, path: str, order) -> str:
    """Write ``df`` sorted by ``order`` as exactly one CSV file at ``path``.

    Reports are small (one row per state, or a top-k), so the sorted rows
    are gathered into one partition; the file is written beside the target
    and moved into place when complete.
    """
    spark = df.sparkSession
    staging = f"{path}.parts-{new_version()}"
    df.orderBy(*order).coalesce(1).write.options(**CSV_OPTIONS).mode("overwrite").csv(staging)
    parts = fs.files_under(spark, staging, ".csv")
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    if fs.exists(spark, path):
        fs.delete(spark, path)
    fs.move(spark, parts[0], path)
    fs.delete(spark, staging)
    return path


def export_customer_reports(by_state: DataFrame, top_cities: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the state report (all states) and the top-city report as CSV files."""
    def order(place):
        return [F.col("total_revenue").desc_nulls_last(), F.col(place).asc_nulls_last()]

    state_path = write_single_csv(by_state.select("customer_state", *MEASURES),
                                  f"{out_dir}/orders_by_customer_state.csv", order("customer_state"))
    city_path = write_single_csv(top_cities.select("customer_city", *MEASURES),
                                 f"{out_dir}/orders_by_customer_city.csv", order("customer_city"))
    return {"state": state_path, "city": city_path}


def read_customer_reports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The written reports read back: report, place and the five measures."""
    frames = []
    for report, path in paths.items():
        place = "customer_state" if report == "state" else "customer_city"
        schema = (f"{place} string, num_orders bigint, num_customers bigint, total_items bigint, "
                  "total_revenue double, total_freight_cost double")
        df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
        frames.append(df.select(F.lit(report).alias("report"), F.col(place).alias("place"), *MEASURES))
    return frames[0].unionByName(frames[1])
