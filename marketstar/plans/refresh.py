"""The whole refresh from one entry point.

1. expand archives and land their members beside the drop folders;
2. load every landed export copy into its raw table, quarantining
   malformed records and enforcing the per-file budget;
3. build the star schema, check what was written, publish on a passing gate;
4. write the reports (customer CSV files and the monthly revenue table).

It is a straight sequence of Spark jobs, not a scheduler; every write
replaces its target, so running it again after a stop gives the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.operators import customers, orders
from marketstar.plans import reports, star
from marketstar.plans.concurrent import run_all
from marketstar.sources import landing, loaders
from marketstar.sources.raw import RawTables
from marketstar.sources.store import TableStore, new_version


def full_refresh(spark: SparkSession, landed: DataFrame, store: TableStore,
                 raw: RawTables | None = None, as_of=None,
                 publish_first: bool = False, raise_on_error: bool = True) -> DataFrame:
    """Run every step and return one summary row per step and item.

    ``raw`` supplies the raw tables the star schema is built from; when it
    is None the tables just loaded from the landing area are used; it must
    then hold the product and seller exports, too.  A failed gate publishes
    neither star tables nor reports: it raises, or with ``raise_on_error``
    off ends the summary.
    """
    version = new_version()
    summary: list[tuple[str, str, int, bool]] = []

    landed_members = landing.land_archives(landed, f"{store.root}/_landing", f"{store.root}/_landed/{version}")
    summary.append(("extract_archives", "members", landed_members.count(), True))
    summary += [("extract_archives", r.path, 0, False) for r in landing.broken_archives(landed).collect()]

    def load(export) -> tuple[str, list, DataFrame]:
        parsed = loaders.load_export(landed, export.table, members=landed_members,
                                     stage_path=f"{store.root}/_parsed/{version}/{export.table}")
        store.stage(export.table, parsed.rows, version)
        store.publish(export.table, version)
        return export.table, parsed.files.collect(), parsed.quarantine

    # The exports load into separate tables: run their jobs side by side.
    loaded: dict[str, DataFrame] = {}
    quarantined = None
    exports = loaders.EXPORTS if raw is not None else (*loaders.EXPORTS, *loaders.CATALOG_EXPORTS)
    for table, files, bad in run_all(load, exports):
        loaded[table] = store.read(table).drop("source")
        for f in files:
            summary.append(("load_csv", f.source, int(f.good_rows), bool(f.loaded)))
        quarantined = bad if quarantined is None else quarantined.unionByName(bad)
    store.write("quarantine", quarantined, version)
    summary.append(("quarantine", "records", store.read("quarantine").count(), True))

    if raw is None:
        raw = RawTables(spark, tables={**loaded})
    build = star.build_star_schema(raw, store, as_of=as_of, publish_first=publish_first,
                                   version=version,
                                   raise_on_error=raise_on_error)
    for name, count in build.row_counts.items():
        summary.append(("build_star_schema", name, count, build.published))
    summary.append(("quality_gate", "failed_checks", build.failed_checks, build.gate_passed))

    summary_schema = "step string, item string, rows bigint, ok boolean"
    if not build.published:
        return spark.createDataFrame(summary, summary_schema)

    fact = store.read_version("fact_orders", version)
    dim = store.read_version("dim_customers", version)
    by_state = customers.orders_by_customer_state(fact, dim)
    top_cities = customers.top_customer_cities(customers.orders_by_customer_city(fact, dim))
    paths = reports.export_customer_reports(by_state, top_cities, f"{store.root}/_reports")
    summary.append(("export_customer_reports", paths["state"], by_state.count(), True))
    monthly = store.write("monthly_revenue", orders.monthly_revenue(fact), version)
    summary.append(("monthly_revenue", "months", monthly.count(), True))
    return spark.createDataFrame(summary, summary_schema)
