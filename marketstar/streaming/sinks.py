"""Exactly-once micro-batch sinks and helpers to run a stream to the end of its input.

``BatchLog`` is a ``foreachBatch`` sink that writes micro-batch ``n`` to its
own folder ``batch_id=n`` in overwrite mode.  After a failure Spark replays
an uncommitted batch with the same id, which then replaces its own earlier
output instead of adding to it.  Keyed running state written in update mode
is read back as the latest row per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketstar.session import DEFAULT_CONF
from marketstar.sources import fs

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
MERGE_EVERY = 10  # micro-batches between merges of a log


class BatchLog:
    """A folder of micro-batch outputs, one sub-folder per batch id.

    ``keys`` name the running state of a log written in update mode, of which
    only the latest row per key counts.  Every ``merge_every`` batches the
    earlier ones are merged into one table, so that reading a long-lived log
    costs its state and a few batches instead of its whole history.  The
    merged batches stay where they are for readers that have already begun.
    """

    def __init__(self, root: str, schema: T.StructType, keys: Sequence[str] = (), merge_every: int = MERGE_EVERY):
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.merge_every = merge_every

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")
        if batch_id and batch_id % self.merge_every == 0:
            self._merge(df.sparkSession, batch_id)

    def _merge(self, spark: SparkSession, before: int) -> None:
        """Merge all batches before this one.  They are committed, so a restart writes none of them again."""
        rows = self.read(spark).where(F.col("batch_id") < before)
        table = f"{before}-{uuid.uuid4().hex}"
        (self._newest(rows) if self.keys else rows).write.parquet(f"{self.root}/_merged/{table}")
        fs.write_new_text(spark, f"{self.root}/_merged/{before:012d}.done", table)

    def _newest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged rows and those of every later batch, with their ``batch_id``."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        done = [n for n in fs.list_names(spark, f"{self.root}/_merged") if n.endswith(".done")]
        merged = int(max(done).split(".")[0]) if done else 0
        later = [n for n in fs.list_names(spark, self.root) if n.startswith("batch_id=") and int(n.split("=")[1]) >= merged]
        rows = spark.createDataFrame([], schema)
        if later:
            rows = spark.read.schema(schema).option("basePath", self.root).parquet(*(f"{self.root}/{n}" for n in later))
        if done:
            table = fs.read_text(spark, f"{self.root}/_merged/{max(done)}")
            rows = spark.read.schema(schema).parquet(f"{self.root}/_merged/{table}").unionByName(rows)
        return rows

    def latest(self, spark: SparkSession) -> DataFrame:
        """The most recent row of every key."""
        return self._newest(self.read(spark)).drop("batch_id")


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "update",
                  name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; state and progress go to ``checkpoint``.

    State is kept in RocksDB, however the session was made: it holds every key seen.
    """
    conf = stream.sparkSession.conf
    conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query
