"""Column profiles: each column's position, type and non-NULL count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per column: column_name, position, data_type, non_null, rows.

    Types come from the schema; all counts come from one aggregation, so the
    table is scanned once however many columns it has.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)])
    entries = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.lit(i + 1).cast("bigint").alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").cast("bigint").alias("non_null"))
        for i, f in enumerate(fields)]))
    long = counts.select(F.col("_rows").cast("bigint").alias("rows"), entries.alias("_e"))
    cols = []
    if table_name is not None:
        cols.append(F.lit(table_name).alias("table_name"))
    cols += [F.col("_e.column_name").alias("column_name"), F.col("_e.position").alias("position"),
             F.col("_e.data_type").alias("data_type"), F.col("_e.non_null").alias("non_null"),
             F.col("rows")]
    return long.select(*cols)
