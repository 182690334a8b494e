"""Top-k helpers with deterministic tie-breaking, and scores by rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.stats import range_cuts


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_column``.

    ``orderBy`` next to ``limit`` plans as a single take-ordered step (each
    partition keeps its own best ``k``), and the numbering window then runs
    over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_column,
                               F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.select(rank_column, *df.columns).orderBy(rank_column)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    k: int, rank_column: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial per-group
    limit before the shuffle, so even a group holding most rows sends at most
    ``k`` rows per input partition to its final task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_column, F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col(rank_column) <= k)


def score(df: DataFrame, value: str, groups: int = 5, ranges: int = 256) -> Column:
    """1 to ``groups`` by rank: 1 + the whole part of ``groups`` × (rows with a smaller value) / (all rows).

    ``value`` holds whole numbers without NULLs.  The smallest value of every
    score is found first, so rows are compared with these few bounds and never
    sorted in one task: distinct values are ranked inside ``ranges`` ranges of
    about equal size, whose row counts tell how many values lie below each.
    """
    v = F.col(value)
    total, cuts = df.agg(F.count("*"), range_cuts(v, ranges)).first()
    cuts = F.lit(cuts or []).cast("array<bigint>")
    counted = (df.groupBy(value).agg(F.count("*").alias("_n"))
               .withColumn("_range", F.size(F.filter(cuts, lambda cut: cut < v))))
    in_order = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    below = (counted.groupBy("_range").agg(F.sum("_n").alias("_in"))
             .select("_range", F.coalesce(F.sum("_in").over(in_order), F.lit(0)).alias("_below")))
    inside = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counted.join(below, "_range").withColumn("_smaller", F.col("_below") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    bounds = ranked.agg(*(F.min(F.when(F.col("_smaller") * groups >= total * k, v)) for k in range(1, groups))).first()
    # A score that no value reaches has no bound.
    return sum((F.when(v >= bound, 1).otherwise(0) for bound in bounds if bound is not None), F.lit(1)).cast("bigint")
