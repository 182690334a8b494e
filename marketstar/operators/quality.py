"""Declarative data checks, the quality gate and the failure report.

A check names a table, a column and a rule.  Row rules (not NULL, ranges,
accepted values, text length) become violation predicates; all row rules of
one table are counted in a single aggregation, so each table is scanned once
for them.  ``unique`` groups the column, ``relationships`` anti-joins to the
parent, and ``of_type`` reads the schema only.  NULL fails only ``not_null``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.operators.models import STAR_CTES_SQL
from marketstar.schemas import ACCEPTED_ORDER_STATUSES

ROW_RULES = ("not_null", "between", "accepted_range", "accepted_values", "length_between")


@dataclass(frozen=True)
class Check:
    """One declarative check of ``table.column``.

    ``rule`` is one of not_null, unique, between, accepted_range,
    accepted_values, length_between, of_type, relationships.  Bounds may be
    numbers, timestamps or Columns; ``None`` leaves that side open.
    """

    table: str
    column: str
    rule: str
    min: object = None
    max: object = None
    strictly: bool = False
    values: tuple = ()
    type_name: str | None = None
    parent: str | None = None
    parent_column: str | None = None
    severity: str = "error"
    as_of_max: bool = field(default=False, compare=False)
    bound_type: str | None = None

    def violation(self, as_of: Column | None = None) -> Column:
        """Predicate that is true on a failing row (row rules only)."""
        c = F.col(f"`{self.column}`")
        if self.rule == "not_null":
            return c.isNull()
        if self.rule in ("between", "accepted_range"):
            lo = None if self.min is None else _lit(self.min, self.bound_type)
            return c.isNotNull() & ~_in_range(c, lo, self._max(as_of), self.strictly)
        if self.rule == "accepted_values":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.rule == "length_between":
            return c.isNotNull() & ~_in_range(F.char_length(c), self.min, self.max, False)
        raise ValueError(f"{self.rule} is not a row rule")

    def _max(self, as_of: Column | None):
        if self.as_of_max:
            return as_of if as_of is not None else F.current_timestamp()
        return self.max


def _lit(v, cast: str | None = None) -> Column:
    col = v if isinstance(v, Column) else F.lit(v)
    return col.cast(cast) if cast else col


def _in_range(c: Column, lo, hi, strictly: bool) -> Column:
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c > _lit(lo)) if strictly else (c >= _lit(lo)))
    if hi is not None:
        ok = ok & ((c < _lit(hi)) if strictly else (c <= _lit(hi)))
    return ok


def not_null(table, column):
    return Check(table, column, "not_null")


def unique(table, column):
    return Check(table, column, "unique")


def between(table, column, min=None, max=None, strictly=False):
    return Check(table, column, "between", min=min, max=max, strictly=strictly)


def accepted_range(table, column, min=None, max=None):
    return Check(table, column, "accepted_range", min=min, max=max)


def accepted_values(table, column, values):
    return Check(table, column, "accepted_values", values=tuple(values))


def length_between(table, column, min=None, max=None):
    return Check(table, column, "length_between", min=min, max=max)


def of_type(table, column, type_name):
    return Check(table, column, "of_type", type_name=type_name)


def relationships(table, column, parent, parent_column):
    return Check(table, column, "relationships", parent=parent, parent_column=parent_column)


# Earliest purchase time the fact accepts (UTC); the latest is the run time.
EARLIEST_PURCHASE = "2015-01-01 00:00:00"


def default_suite() -> list[Check]:
    """The 37 checks on the raw sources and the star tables."""
    purchase = Check("fact_orders", "order_purchase_timestamp", "between",
                     min=EARLIEST_PURCHASE, bound_type="timestamp", as_of_max=True)
    return [
        unique("raw_orders", "order_id"), not_null("raw_orders", "order_id"),
        not_null("raw_orders", "customer_id"), not_null("raw_orders", "order_purchase_timestamp"),
        not_null("raw_order_items", "order_id"), not_null("raw_order_items", "order_item_id"),
        not_null("raw_order_items", "product_id"), not_null("raw_order_items", "price"),
        unique("dim_products", "product_id"), not_null("dim_products", "product_id"),
        not_null("dim_products", "product_category_name"),
        between("dim_products", "product_name_length", 0, 100),
        between("dim_products", "product_description_length", 0, 5000),
        between("dim_products", "product_photos_qty", 0, 30),
        between("dim_products", "product_weight_g", min=0, strictly=True),
        between("dim_products", "product_volume_cm3", min=0, strictly=True),
        of_type("dim_customers", "customer_id", "string"),
        of_type("dim_customers", "customer_unique_id", "string"),
        between("dim_customers", "customer_zip_code_prefix", 0, 99999),
        length_between("dim_customers", "customer_city", 1, 256),
        length_between("dim_customers", "customer_state", 1, 2),
        unique("dim_sellers", "seller_id"), not_null("dim_sellers", "seller_id"),
        not_null("dim_sellers", "seller_zip_code_prefix"),
        accepted_range("dim_sellers", "seller_zip_code_prefix", 0, 99999),
        not_null("dim_sellers", "seller_city"), not_null("dim_sellers", "seller_state"),
        accepted_range("dim_sellers", "seller_total_order_revenue", min=0),
        not_null("dim_sellers", "seller_total_order_revenue"),
        of_type("fact_orders", "order_id", "string"),
        accepted_values("fact_orders", "order_status", ACCEPTED_ORDER_STATUSES),
        purchase,
        between("fact_orders", "num_items", 1, 1000),
        between("fact_orders", "total_order_revenue", 0.01, 1_000_000),
        between("fact_orders", "avg_item_price_per_order", 0, 1_000_000),
        relationships("fact_orders", "customer_id", "dim_customers", "customer_id"),
        relationships("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
    ]


RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
])


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def as_of_column(as_of) -> Column | None:
    if as_of is None:
        return None
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def _label(check: Check) -> list[Column]:
    return [F.lit(check.table).alias("table_name"), F.lit(check.column).alias("column_name"),
            F.lit(check.rule).alias("check_name"), F.lit(check.severity).alias("severity")]


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame],
               suite: Sequence[Check] | None = None, as_of=None) -> DataFrame:
    """One result row per check: failures and whether it passed.

    Failing checks never stop the run; the gate decides what happens next.
    """
    suite = list(default_suite() if suite is None else suite)
    as_of_col = as_of_column(as_of)
    frames: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for chk in suite:
        by_table.setdefault(chk.table, []).append(chk)
    for table, checks in by_table.items():
        df = tables[table]
        row_checks = [c for c in checks if c.rule in ROW_RULES]
        if row_checks:
            counts = df.agg(*[F.count_if(c.violation(as_of_col)).cast("bigint").alias(f"_f{i}")
                              for i, c in enumerate(row_checks)])
            entries = F.explode(F.array(*[
                F.struct(*_label(c), F.col(f"_f{i}").alias("failures"))
                for i, c in enumerate(row_checks)]))
            frames.append(counts.select(entries.alias("_e")).select("_e.*"))
        for c in checks:
            if c.rule == "unique":
                dupes = (df.select(F.col(f"`{c.column}`").alias("_v"))
                         .filter(F.col("_v").isNotNull())
                         .groupBy("_v").count().filter(F.col("count") > 1))
                frames.append(dupes.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                              .select(*_label(c), "failures"))
            elif c.rule == "relationships":
                parent = tables[c.parent].select(F.col(f"`{c.parent_column}`").alias("_p"))
                # Rows are counted per key before they are exchanged, however many a key has.
                child = (df.select(F.col(f"`{c.column}`").alias("_p")).filter(F.col("_p").isNotNull())
                         .groupBy("_p").agg(F.count(F.lit(1)).alias("_n")))
                orphans = child.join(parent, "_p", "left_anti")
                frames.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures"))
                              .select(*_label(c), "failures"))
            elif c.rule == "of_type":
                actual = df.schema[c.column].dataType.simpleString()
                failures = 0 if actual == c.type_name else 1
                frames.append(spark.createDataFrame(
                    [(c.table, c.column, c.rule, c.severity, failures)], RESULT_SCHEMA))
            elif c.rule not in ROW_RULES:
                raise ValueError(f"unknown rule {c.rule}")
    results = _union(frames)
    return results.withColumn("passed", F.col("failures") == 0)


def quality_gate(results: DataFrame) -> DataFrame:
    """One row: passed, failed error checks and their failing rows."""
    failed = (F.col("severity") == "error") & (F.col("failures") > 0)
    return results.agg(
        (F.count_if(failed) == 0).alias("passed"),
        F.count_if(failed).cast("bigint").alias("failed_checks"),
        F.coalesce(F.sum(F.when(failed, F.col("failures"))), F.lit(0)).cast("bigint")
        .alias("failed_rows"))


class QualityGateError(RuntimeError):
    """Raised when an error-level check fails and the caller asked to stop."""


def enforce_gate(gate_row, raise_on_error: bool = True) -> bool:
    """Return the verdict of a collected gate row; raise on failure if asked."""
    if not gate_row["passed"] and raise_on_error:
        raise QualityGateError(
            f"{gate_row['failed_checks']} checks failed on {gate_row['failed_rows']} rows")
    return bool(gate_row["passed"])


def failed_suite(results: DataFrame, suite: Sequence[Check] | None = None) -> list[Check]:
    """The checks of ``suite`` that have failures in ``results``."""
    failed = {(r.table_name, r.column_name, r.check_name) for r in results.filter("failures > 0").collect()}
    return [c for c in (default_suite() if suite is None else suite) if (c.table, c.column, c.rule) in failed]


REPORT_COLUMNS = ("table_name", "column_name", "check_name", "offending_key", "row_json")


def failure_report(spark: SparkSession, tables: Mapping[str, DataFrame],
                   suite: Sequence[Check] | None = None, limit: int = 100,
                   as_of=None) -> DataFrame:
    """Up to ``limit`` offending rows per failing check, smallest keys first.

    Row rules of a table are evaluated in one pass: each row carries the
    names of the checks it fails, exploded into one offence per check, and a
    per-check ``row_number() <= limit`` keeps the smallest keys (Spark limits
    each partition before the shuffle).
    """
    suite = list(default_suite() if suite is None else suite)
    as_of_col = as_of_column(as_of)
    frames: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for chk in suite:
        by_table.setdefault(chk.table, []).append(chk)
    for table, checks in by_table.items():
        df = tables[table]
        first = F.col(f"`{df.columns[0]}`").cast("string")
        row_checks = [c for c in checks if c.rule in ROW_RULES]
        if row_checks:
            tags = F.array(*[F.when(c.violation(as_of_col), F.lit(i)) for i, c in enumerate(row_checks)])
            flagged = (df.select(first.alias("offending_key"),
                                 F.to_json(F.struct(*[F.col(f"`{x}`") for x in df.columns]), {"ignoreNullFields": "false"}).alias("row_json"),
                                 F.filter(tags, lambda x: x.isNotNull()).alias("_tags"))
                       .filter(F.size("_tags") > 0))
            names = F.array(*[F.struct(*_label(c)) for c in row_checks])
            offences = (flagged.select("offending_key", "row_json", F.explode("_tags").alias("_i"))
                        .select(F.element_at(names, F.col("_i") + 1).alias("_c"),
                                "offending_key", "row_json")
                        .select("_c.table_name", "_c.column_name", "_c.check_name",
                                "offending_key", "row_json"))
            frames.append(offences)
        for c in checks:
            if c.rule == "unique":
                dupes = (df.select(F.col(f"`{c.column}`").cast("string").alias("offending_key"))
                         .filter(F.col("offending_key").isNotNull())
                         .groupBy("offending_key").agg(F.count(F.lit(1)).alias("rows"))
                         .filter(F.col("rows") > 1))
                frames.append(dupes.select(
                    F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                    F.lit(c.rule).alias("check_name"), "offending_key",
                    F.to_json(F.struct(F.col("offending_key").alias(c.column), "rows")).alias("row_json")))
            elif c.rule == "relationships":
                parent = tables[c.parent].select(F.col(f"`{c.parent_column}`").alias("_p"))
                child = df.filter(F.col(f"`{c.column}`").isNotNull())
                orphans = child.join(parent, child[f"`{c.column}`"] == parent["_p"], "left_anti")
                frames.append(orphans.select(
                    F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                    F.lit(c.rule).alias("check_name"), first.alias("offending_key"),
                    F.to_json(F.struct(*[F.col(f"`{x}`") for x in df.columns]), {"ignoreNullFields": "false"}).alias("row_json")))
            elif c.rule == "of_type":
                actual = df.schema[c.column].dataType.simpleString()
                if actual != c.type_name:
                    frames.append(spark.createDataFrame(
                        [(c.table, c.column, c.rule, actual,
                          f'{{"column": "{c.column}", "expected": "{c.type_name}", "actual": "{actual}"}}')],
                        "table_name string, column_name string, check_name string, "
                        "offending_key string, row_json string"))
    if not frames:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in REPORT_COLUMNS))
    offences = _union(frames)
    w = Window.partitionBy("table_name", "column_name", "check_name").orderBy(
        F.col("offending_key").asc_nulls_first(), F.col("row_json").asc_nulls_first())
    kept = offences.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= limit)
    return kept.select(*REPORT_COLUMNS)


def _sql_count(table: str, predicate: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE {predicate})"


def _violation_sql(c: Check) -> str:
    """SQL predicate that is true on a failing row (row rules only)."""
    col = c.column
    if c.rule == "not_null":
        return f"{col} IS NULL"
    if c.rule in ("between", "accepted_range"):
        lo = f"TIMESTAMPTZ '{c.min}+00'" if c.bound_type == "timestamp" else c.min
        hi = "now()" if c.as_of_max else c.max
        ok = []
        if lo is not None:
            ok.append(f"{col} {'>' if c.strictly else '>='} {lo}")
        if hi is not None:
            ok.append(f"{col} {'<' if c.strictly else '<='} {hi}")
        return f"{col} IS NOT NULL AND NOT ({' AND '.join(ok)})"
    if c.rule == "accepted_values":
        values = ", ".join(f"'{v}'" for v in c.values)
        return f"{col} IS NOT NULL AND {col} NOT IN ({values})"
    if c.rule == "length_between":
        return f"{col} IS NOT NULL AND NOT (length({col}) BETWEEN {c.min} AND {c.max})"
    raise ValueError(f"{c.rule} is not a row rule")


def row_checks_sql(table: str, *columns: str) -> str:
    """SQL predicate for rows that fail a default row check of ``table`` (on ``columns``, if given)."""
    return " OR ".join(f"({_violation_sql(c)})" for c in default_suite()
                       if c.table == table and c.rule in ROW_RULES and (not columns or c.column in columns))


def _check_sql(c: Check) -> str:
    col = c.column
    if c.rule in ROW_RULES:
        failures = _sql_count(c.table, _violation_sql(c))
    elif c.rule == "unique":
        failures = (f"(SELECT count(*) FROM (SELECT {col} FROM {c.table} WHERE {col} IS NOT NULL "
                    f"GROUP BY {col} HAVING count(*) > 1))")
    elif c.rule == "of_type":
        failures = (f"(SELECT CASE WHEN max(typeof({col})) = 'VARCHAR' OR count(*) = 0 "
                    f"THEN 0 ELSE 1 END FROM {c.table})")
    elif c.rule == "relationships":
        failures = (f"(SELECT count(*) FROM {c.table} t WHERE t.{col} IS NOT NULL AND NOT EXISTS "
                    f"(SELECT 1 FROM {c.parent} p WHERE p.{c.parent_column} = t.{col}))")
    else:
        raise ValueError(c.rule)
    return (f"SELECT '{c.table}' AS table_name, '{col}' AS column_name, '{c.rule}' AS check_name, "
            f"'{c.severity}' AS severity, CAST({failures} AS BIGINT) AS failures")


def suite_sql(tables_sql: str, suite: Sequence[Check] | None = None,
              final: str = "SELECT *, failures = 0 AS passed FROM results") -> str:
    """SQL computing the check results, given common table expressions for the star tables."""
    suite = list(default_suite() if suite is None else suite)
    body = "\nUNION ALL\n".join(_check_sql(c) for c in suite)
    return f"{tables_sql}, results AS ({body})\n{final}"


# SQL twins of the default suite over the raw tables (purchase times bounded by now()).
RUN_QUALITY_CHECKS_SQL = suite_sql(STAR_CTES_SQL.rstrip())

QUALITY_GATE_SQL = (
    "SELECT count(*) FILTER (WHERE severity = 'error' AND failures > 0) = 0 AS passed, "
    "CAST(count(*) FILTER (WHERE severity = 'error' AND failures > 0) AS BIGINT) AS failed_checks, "
    "CAST(coalesce(sum(failures) FILTER (WHERE severity = 'error' AND failures > 0), 0) AS BIGINT) "
    f"AS failed_rows FROM ({RUN_QUALITY_CHECKS_SQL})")
