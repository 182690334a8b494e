"""Keep ``fact_orders`` current as raw order and item rows arrive in batches.

A batch adds one part to the state: its order rows, and the item totals per
order it brings (count, exact price and freight sums, priced-item count; all
mergeable).  So merging costs what the batch costs, whatever was received
before.  Every ``FAN`` parts of one level are merged into one of the next, so
a row is rewritten once per level and few parts are read.  The fact table is
the join of all current parts.

A batch becomes visible with its commit marker, which lists the current parts.
A batch that stopped part-way is simply merged again, and merging a committed
batch again does nothing (no double counting after a restart).  Batch ids grow.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.operators import models
from marketstar.plans.concurrent import run_all
from marketstar.sources import fs

#: Parts of one level that are merged into one of the next.
FAN = 8
ORDERS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
          "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp")
TOTALS = ("order_id string, num_items bigint, total_order_revenue decimal(38,2), "
          "total_freight_cost decimal(38,2), _priced_items bigint")


class IncrementalFactOrders:
    """Batch-committed state that yields ``fact_orders`` at any time."""

    def __init__(self, spark: SparkSession, root: str, fan: int = FAN):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fan = fan

    def _commits(self) -> list[str]:
        return [n for n in fs.list_names(self.spark, f"{self.root}/_commits") if n[:1].isdigit() and n.endswith(".json")]

    def committed(self, batch_id: int) -> bool:
        return f"{batch_id:010d}.json" in self._commits()

    def _parts(self) -> list[dict]:
        """Name and level of the current parts, oldest first."""
        commits = self._commits()
        return json.loads(fs.read_text(self.spark, f"{self.root}/_commits/{max(commits)}")) if commits else []

    def _read(self, table: str, schema: str, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{table}/{p['name']}" for p in parts))

    def _write(self, name: str, orders: DataFrame, totals: DataFrame) -> None:
        empty = {"orders": self._read("orders", ORDERS, []), "totals": self._read("totals", TOTALS, [])}

        def write(item) -> None:
            table, df = item
            columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in empty[table].schema]
            df.select(columns).write.mode("overwrite").parquet(f"{self.root}/{table}/{name}")

        run_all(write, [("orders", orders), ("totals", totals)])

    def merge(self, batch_id: int, orders: DataFrame, items: DataFrame) -> bool:
        """Merge one batch of raw rows; returns False if it was already committed."""
        if self.committed(batch_id):
            return False
        parts = [*self._parts(), {"name": f"batch={batch_id}", "level": 0}]
        self._write(parts[-1]["name"], orders, models.order_item_totals(items.filter(F.col("order_id").isNotNull())))
        while len(parts) >= self.fan and len({p["level"] for p in parts[-self.fan:]}) == 1:
            last, parts = parts[-self.fan:], parts[:-self.fan]
            level = last[0]["level"] + 1
            parts.append({"name": f"batch={batch_id}-level={level}", "level": level})
            self._write(parts[-1]["name"], self._read("orders", ORDERS, last),
                        models.merge_item_totals(self._read("totals", TOTALS, last)))
        return fs.write_new_text(self.spark, f"{self.root}/_commits/{batch_id:010d}.json", json.dumps(parts))

    def fact_orders(self) -> DataFrame:
        """The current fact table (empty until a batch with rows is committed)."""
        parts = self._parts()
        return models.fact_orders_from_totals(self._read("orders", ORDERS, parts),
                                              models.merge_item_totals(self._read("totals", TOTALS, parts)))


def row_order_batches(df: DataFrame, batches: int) -> list[DataFrame]:
    """Split a table into consecutive batches in its stored row order.

    Rows are numbered by a monotonically increasing id (file and row order);
    batch boundaries come from approximate quantiles of that id, so no step
    ranks all rows in one place.
    """
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    if batches <= 1:
        return [numbered.drop("_row")]
    qs = [i / batches for i in range(1, batches)]
    cuts = numbered.agg(F.percentile_approx("_row", qs, 10_000).alias("c")).first()["c"] or []
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_row") > lo)
        if hi is not None:
            cond = cond & (F.col("_row") <= hi)
        parts.append(numbered.filter(cond).drop("_row"))
    return parts
