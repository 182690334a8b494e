"""Build the star schema, check what was written, then publish.

The five tables are staged as new versions, the 37-check suite runs on the
staged Parquet (not on the lazy plans, so every check reads exactly what
would be published), the check results and the failure report are written
beside them, and the tables are published only when the gate passes.  With
``publish_first=True`` the older order (publish, then check) is kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketstar.operators import models, quality
from marketstar.plans.concurrent import run_all
from marketstar.schemas import STAR_TABLES
from marketstar.sources.raw import RawTables
from marketstar.sources.store import TableStore, new_version

STAR_RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("published", T.BooleanType()),
])


@dataclass
class StarBuild:
    """What one build wrote and decided."""

    version: str
    row_counts: dict[str, int]
    gate_passed: bool
    published: bool
    failed_checks: int
    failed_rows: int

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = [(name, self.row_counts[name], self.published) for name in STAR_TABLES]
        return spark.createDataFrame(rows, STAR_RESULT_SCHEMA)


class StopRequested(RuntimeError):
    """Raised by a step hook to stop a build part-way (used to rehearse restarts)."""


def build_star_schema(raw: RawTables, store: TableStore, *, as_of=None,
                      publish_first: bool = False, raise_on_error: bool = False,
                      version: str | None = None,
                      on_step: Callable[[str], None] | None = None) -> StarBuild:
    """Stage the five tables, run the checks on them, publish on a passing gate.

    ``on_step`` is called with a step name before each step; raising from it
    stops the build at that point.
    """
    spark = raw.spark
    version = version or new_version()
    step = on_step or (lambda _: None)
    built = models.star_schema(raw)

    def stage(name: str) -> int:
        step(f"stage:{name}")
        store.stage(name, built[name], version)
        return store.read_version(name, version).count()

    def publish() -> None:
        for name in STAR_TABLES:
            step(f"publish:{name}")
        store.publish(STAR_TABLES, version)  # readers never see tables of two builds

    # The five builds are independent: stage them side by side.
    counts = dict(zip(STAR_TABLES, run_all(stage, STAR_TABLES)))
    written = {name: store.read_version(name, version) for name in STAR_TABLES}
    if publish_first:
        publish()
    step("check")
    tables = {"raw_orders": raw.orders, "raw_order_items": raw.items, **written}
    results = quality.run_checks(spark, tables, as_of=as_of)
    store.stage("quality_results", results, version)
    results = store.read_version("quality_results", version)
    # A check that passed has no rows to report, so the tables are not searched for them.
    failed = quality.failed_suite(results)
    store.stage("quality_failures", quality.failure_report(spark, tables, failed, as_of=as_of), version)
    gate = quality.quality_gate(results).first()
    store.publish(["quality_results", "quality_failures"], version)
    published = publish_first
    if gate["passed"] and not publish_first:
        publish()
        published = True
    build = StarBuild(version, counts, bool(gate["passed"]), published,
                      int(gate["failed_checks"]), int(gate["failed_rows"]))
    quality.enforce_gate(gate, raise_on_error)
    return build


def rerun_after_stop(raw: RawTables, store: TableStore, stop_at: str, **options) -> StarBuild:
    """Start a build, stop it at step ``stop_at``, then run it again from scratch.

    The second run needs no cleanup: the stopped run's staged versions were
    never published, and every publication replaces a table atomically.
    """
    def stop(step_name: str) -> None:
        if step_name == stop_at:
            raise StopRequested(step_name)

    try:
        build_star_schema(raw, store, on_step=stop, **options)
    except StopRequested:
        pass
    return build_star_schema(raw, store, **options)
