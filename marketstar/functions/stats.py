"""Descriptive statistics with exact, linearly interpolated quantiles.

``describe`` gives count, mean, sample standard deviation, min, quartiles and
max of numeric columns, optionally per group.  Quantile q is the value at
0-based position ``(count - 1) * q`` of the ascending values, interpolated
between neighbours (the usual ``describe`` definition, not Spark's
``summary()``, which does not interpolate).

Quantiles never gather a group's rows in one place: values are first
compressed to (group, value, count) pairs by a shuffle on the pair, then
ranked with a running sum.  Work per group grows with its distinct values,
not its rows, and the window sort spills to disk when it must.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)
STAT_COLUMNS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def _qname(q: float) -> str:
    return "p" + (f"{q * 100:.10g}").replace(".", "_")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL keys match each other (NULL is a group).

    The right side's keys are renamed first, so joining a frame with one
    derived from it stays unambiguous.
    """
    renamed = right.select(*[F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_rk{i}"))
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk{i}" for i in range(len(keys))])


def range_cuts(value: Column, buckets: int) -> Column:
    """Aggregate: ``buckets - 1`` approximate quantiles of ``value``, used as range bounds."""
    splits = [i / buckets for i in range(1, buckets)]
    return F.percentile_approx(value, splits, 10 * buckets)


def exact_quantiles(df: DataFrame, value: str, keys: Sequence[str] = (),
                    quantiles: Sequence[float] = QUARTILES, buckets: int = 64,
                    group_stats: DataFrame | None = None) -> DataFrame:
    """Interpolated quantiles of non-NULL ``value`` per ``keys``.

    Returns one row per key combination with a column per quantile, named
    ``p25``, ``p50``... (``p90``, ``p99`` and so on).  The result is exact.

    No group is ranked in one place: values are compressed to distinct
    (group, value, count) pairs, each group's values are cut into
    ``buckets`` ranges at approximate quantiles, ranges are counted, and only
    the few ranges holding a wanted rank are ranked exactly, each in its own
    window partition.  ``group_stats`` may supply the per-group ``_cuts``
    (see :func:`range_cuts`) from an aggregation the caller runs anyway.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    pairs = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    if keys:
        if group_stats is None:
            group_stats = values.groupBy(*keys).agg(range_cuts(F.col("_v"), buckets).alias("_cuts"))
        bucketed = null_safe_join(pairs, group_stats.select(*keys, "_cuts"), keys).select(
            *keys, "_v", "_c", F.size(F.filter("_cuts", lambda x: x < F.col("_v"))).alias("_b"))
    else:
        # One group: its cut points are a bounded list (buckets - 1 values),
        # used as a literal instead of being joined to every pair.
        if group_stats is None:
            group_stats = values.agg(range_cuts(F.col("_v"), buckets).alias("_cuts"))
        row = group_stats.select("_cuts").first()
        cuts = list(row["_cuts"] or []) if row is not None else []
        value_type = values.schema["_v"].dataType.simpleString()
        bounds = F.array(*[F.lit(c) for c in cuts]).cast(f"array<{value_type}>")
        bucketed = pairs.select("_v", "_c", F.size(F.filter(bounds, lambda x: x < F.col("_v"))).alias("_b"))

    # Ranks covered by each range: [_blo, _blo + _bc - 1]; n values per group.
    per_range = bucketed.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    running = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_range = (per_range
                 .withColumn("_blo", F.coalesce(F.sum("_bc").over(running), F.lit(0)))
                 .withColumn("_n", F.sum("_bc").over(Window.partitionBy(*keys))))
    wanted = F.lit(False)
    for q in quantiles:
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        for k in (F.floor(pos), F.least(F.floor(pos) + 1, F.col("_n") - 1)):
            wanted = wanted | ((F.col("_blo") <= k) & (k < F.col("_blo") + F.col("_bc")))
    targets = per_range.filter(wanted).select(*keys, "_b", "_blo", "_n")

    candidates = null_safe_join(bucketed, targets, keys + ["_b"])
    within = (Window.partitionBy(*keys, "_b").orderBy("_v")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = candidates.withColumn("_hi", F.col("_blo") + F.sum("_c").over(within))
    lo = F.col("_hi") - F.col("_c")
    hi = F.col("_hi") - 1
    aggs: list[Column] = []
    for i, q in enumerate(quantiles):
        pos = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        k = F.floor(pos)
        k1 = F.least(k + 1, F.col("_n") - 1)
        aggs.append(F.max(F.when((lo <= k) & (k <= hi), F.col("_v"))).alias(f"_a{i}"))
        aggs.append(F.max(F.when((lo <= k1) & (k1 <= hi), F.col("_v"))).alias(f"_b{i}"))
        aggs.append(F.max(pos - k).alias(f"_f{i}"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for i, q in enumerate(quantiles):
        a = F.col(f"_a{i}").cast("double")
        b = F.col(f"_b{i}").cast("double")
        f = F.col(f"_f{i}")
        out.append(F.when(f == 0, a).otherwise(a + (b - a) * f).alias(_qname(q)))
    return picked.select(*out)


def _common_type(df: DataFrame, columns: Sequence[str]) -> str:
    """Exact decimal for integer and decimal columns (sums stay exact), else double."""
    scale = 0
    for c in columns:
        t = df.schema[c].dataType
        if isinstance(t, T.DecimalType):
            scale = max(scale, t.scale)
        elif not isinstance(t, T.IntegralType):
            return "double"
    return f"decimal(38,{scale})"


def describe(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (),
             name_column: str | None = "column_name") -> DataFrame:
    """Eight statistics per numeric column (and per group of ``keys``).

    With several columns the result is long: one row per key combination and
    column, the column's name in ``name_column``.  Pass ``name_column=None``
    with a single column to omit it.
    """
    keys = list(keys)
    common = _common_type(df, columns)
    if name_column is None:
        if len(columns) != 1:
            raise ValueError("name_column=None needs exactly one column")
        long = df.select(*keys, F.col(columns[0]).cast(common).alias("_value"))
        group = keys
    else:
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("name"), F.col(c).cast(common).alias("value"))
            for c in columns]))
        long = (df.select(*keys, stacked.alias("_s"))
                .select(*keys, F.col("_s.name").alias(name_column),
                        F.col("_s.value").alias("_value")))
        group = keys + [name_column]
    moments = long.groupBy(*group).agg(
        F.count("_value").alias("count"),
        F.sum("_value").alias("_sum"),
        F.stddev_samp(F.col("_value").cast("double")).alias("std"),
        F.min("_value").cast("double").alias("min"),
        F.max("_value").cast("double").alias("max"),
        range_cuts(F.col("_value"), 64).alias("_cuts"))
    quant = exact_quantiles(long, "_value", group, QUARTILES, group_stats=moments)
    moments = moments.select(
        *group, "count",
        F.when(F.col("count") > 0, F.col("_sum").cast("double") / F.col("count")).alias("mean"),
        F.when(F.col("count") > 1, F.col("std")).alias("std"),
        "min", "max")
    if not group:
        # Two one-row results: stack them and keep each column's value.
        stacked = moments.unionByName(quant, allowMissingColumns=True)
        return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in STAT_COLUMNS])
    # A column or group of NULLs alone has a count of 0 and no quartiles.
    joined = null_safe_join(moments, quant, group, "left")
    return joined.select(*group, *STAT_COLUMNS)
