"""Per-order item lists and table previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREVIEW_ROWS = 5


def order_item_lists(items: DataFrame) -> DataFrame:
    """Each order's product and seller ids, sorted, as arrays and a comma-joined string."""
    lists = (items.filter(F.col("order_id").isNotNull())
             .groupBy("order_id")
             .agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"),
                  F.sort_array(F.collect_list("seller_id")).alias("seller_ids")))
    return lists.withColumn("product_id_list", F.array_join("product_ids", ","))


def table_preview(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows the scan produces (no ordering implied)."""
    return df.limit(n)


ORDER_ITEM_LISTS_SQL = """
SELECT order_id,
       coalesce(list_sort(list(product_id) FILTER (WHERE product_id IS NOT NULL)), []::VARCHAR[]) AS product_ids,
       coalesce(list_sort(list(seller_id) FILTER (WHERE seller_id IS NOT NULL)), []::VARCHAR[]) AS seller_ids,
       coalesce(array_to_string(list_sort(list(product_id) FILTER (WHERE product_id IS NOT NULL)), ','), '')
         AS product_id_list
FROM raw_order_items WHERE order_id IS NOT NULL GROUP BY order_id"""
