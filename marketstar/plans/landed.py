"""A star schema from the landed export files and archives alone.

Archive members land as files and are read from there in splits, together
with the exports of the drop folders.  Drops overlap, so exact repeats of a row
count once; different rows with one id all stay and the checks report them.
The star tables are published before they are checked, and the checks'
results are kept beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.exact import money
from marketstar.plans import star
from marketstar.plans.concurrent import run_all
from marketstar.schemas import STAR_TABLES
from marketstar.sources import fs, landing, loaders
from marketstar.sources.csv_text import content_lines, parse_export, stored_lines
from marketstar.sources.raw import RawTables
from marketstar.sources.store import Snapshot, TableStore, new_version

# The column of each table that adds up to its revenue.
REVENUE = {"raw_order_items": "price", "fact_order_items": "price", "fact_orders": "total_order_revenue",
           "dim_sellers": "seller_total_order_revenue"}


def load_raw_tables(landed: DataFrame, catalog: DataFrame, store: TableStore, version: str) -> list[str]:
    """Publish the six raw tables from the landed exports and catalogue exports, all at once."""
    work = f"{store.root}/_landing/{version}"

    def land(listing: DataFrame, exports: tuple[loaders.Export, ...], area: str) -> list[str]:
        names = [e.file_name for e in exports]
        landing.land_archives(listing, f"{work}/{area}", f"{work}/{area}_members", names=names)

        def load(export: loaders.Export) -> str:
            files = content_lines(landing.drop_files(listing, export.file_name))
            if fs.exists(store.spark, f"{work}/{area}"):  # not without archives
                files = files.union(stored_lines(store.spark, f"{work}/{area}", export.file_name))
            parsed = parse_export(files, export.schema, stage_path=f"{work}/parsed/{export.table}")
            store.stage(export.table, parsed.rows.drop("source").distinct(), version)
            return export.table

        return run_all(load, exports)

    tables = [*land(landed, loaders.EXPORTS, "exports"), *land(catalog, loaders.CATALOG_EXPORTS, "catalog")]
    store.publish(tables, version)
    return tables


def star_schema_from_landed_files(landed: DataFrame, catalog: DataFrame, store: TableStore, as_of=None) -> DataFrame:
    """Load, build, publish and check; returns rows and revenue of each raw and star table."""
    version = new_version()
    raw_tables = load_raw_tables(landed, catalog, store, version)
    tables = Snapshot(store, dict.fromkeys((*raw_tables, *STAR_TABLES), version))
    raw = RawTables(store.spark, tables={name: tables.read(name) for name in raw_tables})
    star.build_star_schema(raw, store, as_of=as_of, publish_first=True, version=version)

    def totals(name: str) -> tuple:
        revenue = F.sum(money(REVENUE[name])).cast("double") if name in REVENUE else F.lit(None)
        return ("raw" if name in raw_tables else "star", name, *tables.read(name).agg(F.count("*"), revenue).first())

    return store.spark.createDataFrame(run_all(totals, tables.versions),
                                       "layer string, table_name string, row_count bigint, revenue double")
