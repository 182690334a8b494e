"""Runnable jobs: each takes a session and a raw-data folder and returns a DataFrame.

A raw folder holds the six raw tables (and the landing listing) as Parquet
datasets named after them.  Report jobs build the star schema lazily from
those tables and hand back the report; callers decide whether to collect,
show or write it.  Money stays exact inside the plan (``exact=True`` models).

Jobs whose purpose is to write (``build_*``, the loads, the refreshes, the
incremental merge, the streams and the CSV export) write under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from marketstar.operators import (approx, audits, baskets, customers, forecasts, listing, models, orders,
                                  payments, persons, places, products, quality, sellers, transport)
from marketstar.plans import clean, incremental, landed as landed_plan, published, refresh, reports, star
from marketstar.plans.concurrent import run_all
from marketstar.schemas import STAR_TABLES
from marketstar.session import checkpoint_root
from marketstar.sources import landing, loaders
from marketstar.sources.raw import RawTables
from marketstar.sources.store import Snapshot, TableStore, new_version
from marketstar.streaming import landing as stream_landing
from marketstar.streaming import reports as stream_reports


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def _fact_orders(raw: RawTables) -> DataFrame:
    return models.fact_orders(raw.orders, raw.items, exact=True)


# --- order reports -----------------------------------------------------------

def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per purchase month with change and growth vs the previous month."""
    return orders.monthly_revenue(_fact_orders(_raw(spark, folder)))


def order_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, share, revenue and mean revenue per order status."""
    return orders.order_status_breakdown(_fact_orders(_raw(spark, folder)))


def delivery_time_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders per delivery-time bucket with revenue and freight."""
    return orders.delivery_time_revenue(_fact_orders(_raw(spark, folder)))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and freight per UTC purchase day."""
    return orders.daily_revenue(_fact_orders(_raw(spark, folder)))


def order_revenue_stats_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution statistics of order revenue per status."""
    return orders.order_revenue_stats_by_status(_fact_orders(_raw(spark, folder)))


def monthly_delivery_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Median, p90, mean and negative counts of delivery minutes per month."""
    return orders.monthly_delivery_time_stats(_fact_orders(_raw(spark, folder)))


def _customers(raw: RawTables) -> DataFrame:
    return models.dim_customers(raw.customers)


def _dim_sellers(raw: RawTables) -> DataFrame:
    return models.dim_sellers(raw.sellers, raw.items, exact=True)


def _fact_order_items(raw: RawTables) -> DataFrame:
    return models.fact_order_items(raw.orders, raw.items, exact=True)


def _dim_products(raw: RawTables) -> DataFrame:
    return models.dim_products(raw.products, raw.translation)


# --- customer reports --------------------------------------------------------

def orders_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers, items, revenue and freight per customer state."""
    raw = _raw(spark, folder)
    return customers.orders_by_customer_state(_fact_orders(raw), _customers(raw))


def orders_by_customer_city(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers, items, revenue and freight per customer city."""
    raw = _raw(spark, folder)
    return customers.orders_by_customer_city(_fact_orders(raw), _customers(raw))


def top_customer_states(spark: SparkSession, folder: str) -> DataFrame:
    """The five customer states with the most revenue."""
    return customers.top_customer_states(orders_by_customer_state(spark, folder))


def top_customer_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The thirty customer cities with the most revenue."""
    return customers.top_customer_cities(orders_by_customer_city(spark, folder))


def customer_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customer states and cities have orders."""
    raw = _raw(spark, folder)
    return customers.customer_location_counts(_fact_orders(raw), _customers(raw))


def monthly_revenue_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and items per customer state and month."""
    raw = _raw(spark, folder)
    return customers.monthly_revenue_by_customer_state(_fact_orders(raw), _customers(raw))


def late_delivery_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders delivered after their estimate per customer state."""
    raw = _raw(spark, folder)
    return customers.late_delivery_by_state(_fact_orders(raw), _customers(raw))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with two or more orders."""
    raw = _raw(spark, folder)
    return customers.repeat_buyers(_fact_orders(raw), _customers(raw))


def customer_city_revenue_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per folded customer city name."""
    raw = _raw(spark, folder)
    return customers.customer_city_revenue_normalized(_fact_orders(raw), _customers(raw))


# --- seller reports ----------------------------------------------------------

def seller_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and non-NULL count of every seller dimension column."""
    raw = _raw(spark, folder)
    return sellers.seller_profile(models.dim_sellers(raw.sellers, raw.items))


def seller_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Eight statistics of seller zip prefix and lifetime revenue."""
    return sellers.seller_summary_stats(_dim_sellers(_raw(spark, folder)))


def seller_revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Seller revenue per stored city name."""
    return sellers.seller_revenue_by_city(_dim_sellers(_raw(spark, folder)))


def seller_revenue_by_clean_city(spark: SparkSession, folder: str) -> DataFrame:
    """Seller revenue per corrected city name."""
    return sellers.seller_revenue_by_clean_city(_dim_sellers(_raw(spark, folder)))


def seller_city_revenue_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Eight statistics over corrected per-city seller revenue."""
    return sellers.seller_city_revenue_stats(_dim_sellers(_raw(spark, folder)))


def seller_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Seller revenue per state, smallest first."""
    return sellers.seller_revenue_by_state(_dim_sellers(_raw(spark, folder)))


def seller_state_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Seller revenue per state with its percentage of the total."""
    return sellers.seller_state_revenue_share(seller_revenue_by_state(spark, folder))


def seller_capped_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """At most 5,000 seller dimension rows."""
    raw = _raw(spark, folder)
    return sellers.seller_capped_fetch(models.dim_sellers(raw.sellers, raw.items))


def top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The thirty sellers with the most lifetime revenue."""
    raw = _raw(spark, folder)
    return sellers.top_sellers_by_revenue(models.dim_sellers(raw.sellers, raw.items))


def seller_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Items, orders and revenue per seller and month."""
    return sellers.seller_monthly_revenue(_fact_order_items(_raw(spark, folder)))


def state_to_state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue between seller states and customer states."""
    raw = _raw(spark, folder)
    return sellers.state_to_state_revenue(_fact_order_items(raw), _customers(raw),
                                          _dim_sellers(raw))


# --- product reports ---------------------------------------------------------

def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Items, orders, revenue and mean price per English category."""
    raw = _raw(spark, folder)
    return products.category_revenue(_fact_order_items(raw), _dim_products(raw))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue products per English category."""
    raw = _raw(spark, folder)
    return products.top_products_per_category(_fact_order_items(raw), _dim_products(raw))


def product_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Eight statistics per numeric raw product column."""
    return products.product_numeric_summary(_raw(spark, folder).products)


def category_translation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, untranslated and ambiguous raw categories with product counts."""
    raw = _raw(spark, folder)
    return products.category_translation_coverage(raw.products, raw.translation)


# --- audits ------------------------------------------------------------------

def status_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows per exact status value, flagged when not accepted."""
    return audits.status_value_audit(_raw(spark, folder).orders)


def orders_without_items(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders that no item references."""
    raw = _raw(spark, folder)
    return audits.orders_without_items(raw.orders, raw.items)


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key values without a parent for every raw reference."""
    return audits.orphan_key_report(_raw(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by several rows, exact repeats told from conflicting versions."""
    return audits.duplicate_key_report(_raw(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type and non-NULL count of every raw column, as stored."""
    return audits.raw_column_profile(RawTables(spark, folder, declared=False))


def audit_raw_load(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, stored-schema match, NULL keys and repeated rows per raw table."""
    return audits.audit_raw_load(RawTables(spark, folder, declared=False))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Both sides of the fact and seller revenue invariants."""
    raw = _raw(spark, folder)
    star = models.star_schema(raw)
    return audits.fact_reconciliation(star["fact_orders"], star["fact_order_items"],
                                      star["dim_sellers"], raw.sellers, raw.items)


# --- data quality ------------------------------------------------------------

def _checked_tables(spark: SparkSession, raw: RawTables) -> dict[str, DataFrame]:
    """Raw sources and star tables for the checks.

    Several checks read the facts and the seller dimension, which take joins
    and aggregations to build; they are written once and read back.
    """
    built = models.star_schema(raw)
    store, version = TableStore.in_checkpoint_area(spark, "checked"), new_version()

    def stage(name: str) -> DataFrame:
        store.stage(name, built[name], version)
        return store.read_version(name, version)

    names = ("dim_sellers", "fact_order_items", "fact_orders")
    return {"raw_orders": raw.orders, "raw_order_items": raw.items, **built, **dict(zip(names, run_all(stage, names)))}


def run_quality_checks(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The 37 checks on raw sources and star tables, one row per check."""
    return quality.run_checks(spark, _checked_tables(spark, _raw(spark, folder)), as_of=as_of)


def quality_gate(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One pass/fail row over the check results."""
    return quality.quality_gate(run_quality_checks(spark, folder, as_of))


def quality_failure_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Up to 100 offending rows per failing check, written to the quality_failures table."""
    report = quality.failure_report(spark, _checked_tables(spark, _raw(spark, folder)), as_of=as_of)
    return TableStore.in_checkpoint_area(spark, "quality").write("quality_failures", report)


# --- baskets and payments ------------------------------------------------------

def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share an order, with how strongly they go together."""
    return baskets.products_bought_together(_raw(spark, folder).items)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What was paid for each order against its items and freight."""
    raw = _raw(spark, folder)
    return payments.payment_reconciliation(raw.payments, raw.items)


# --- estimates ---------------------------------------------------------------

def approx_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct persons with orders per customer state."""
    raw = _raw(spark, folder)
    return approx.approx_customers_by_state(_fact_orders(raw), _customers(raw))


def approx_monthly_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct persons with orders per purchase month."""
    raw = _raw(spark, folder)
    return approx.approx_monthly_distinct_buyers(_fact_orders(raw), _customers(raw))


def approx_seller_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of seller lifetime revenue."""
    return approx.approx_seller_revenue_quantiles(_dim_sellers(_raw(spark, folder)))


def approx_top_cities_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customer cities holding at least 1% of joined order rows."""
    raw = _raw(spark, folder)
    return approx.approx_top_cities_by_orders(_fact_orders(raw), _customers(raw))


# --- published star tables -----------------------------------------------------

def _store(spark: SparkSession) -> TableStore:
    return TableStore.in_checkpoint_area(spark)


def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension and publish it, replacing the previous one."""
    raw = _raw(spark, folder)
    return _store(spark).write("dim_customers", models.dim_customers(raw.customers))


def build_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension and publish it."""
    raw = _raw(spark, folder)
    return _store(spark).write("dim_products", models.dim_products(raw.products, raw.translation))


def build_dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seller dimension and publish it."""
    raw = _raw(spark, folder)
    return _store(spark).write("dim_sellers", models.dim_sellers(raw.sellers, raw.items))


def build_fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Build the item-grain fact and publish it."""
    raw = _raw(spark, folder)
    return _store(spark).write("fact_order_items", models.fact_order_items(raw.orders, raw.items))


def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order-grain fact and publish it."""
    raw = _raw(spark, folder)
    return _store(spark).write("fact_orders", models.fact_orders(raw.orders, raw.items))


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the five tables, check them, publish only on a passing gate."""
    build = star.build_star_schema(_raw(spark, folder), _store(spark))
    return build.summary(spark)


def publish_clean_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside the raw rows that fail the checks; build, check and publish the star tables from the rest."""
    return clean.publish_clean_star_schema(_raw(spark, folder), _store(spark)).summary(spark)


def published_star_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star tables, then answer the revenue reports from one snapshot of them.

    The tables are published before they are checked, so that reports come out of flawed data, too.
    """
    store = TableStore.in_checkpoint_area(spark, "reported")
    build = star.build_star_schema(_raw(spark, folder), store, publish_first=True)
    tables = Snapshot(store, dict.fromkeys(STAR_TABLES, build.version))
    return published.publish_reports(store, tables)


def refresh_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh after staging three tables, rerun it, report published row counts.

    The refresh runs in publish-then-check order so that the rerun's tables
    are published whatever the checks find; the counts are read back from
    the published tables.
    """
    store = _store(spark)
    star.rerun_after_stop(_raw(spark, folder), store, stop_at="stage:fact_order_items",
                          publish_first=True)
    rows = [(name, store.read(name).count()) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# --- ingest --------------------------------------------------------------------

EXPORT_FILES = [e.file_name for e in loaders.EXPORTS]


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return _raw(spark, folder).landed_files


def _ingest_run(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/ingest/{new_version()}"


def _land_archives(spark: SparkSession, folder: str, landed: DataFrame, run: str, *names: str) -> DataFrame:
    """Land the archives' members, or those of some names, in the one landing folder of this raw folder."""
    area = f"{checkpoint_root(spark)}/landing/{re.sub('[^A-Za-z0-9.]+', '_', folder.strip('/'))}"
    return landing.land_archives(landed, area, f"{run}/landed", names=names or None)


def extract_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Expand every zip of the landing area and land its top-level CSV members as files."""
    members = _land_archives(spark, folder, _landed(spark, folder), _ingest_run(spark))
    return members.select("archive", "member", "bytes", "content")


def discover_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files directly inside every export drop folder, with their table names."""
    landed = _landed(spark, folder)
    return landing.discover_landed_csv(landed, landing.drop_folders(landed))


def _load(spark: SparkSession, folder: str, table: str, landed: DataFrame | None = None) -> DataFrame:
    run = _ingest_run(spark)
    landed = _landed(spark, folder) if landed is None else landed
    members = _land_archives(spark, folder, landed, run, loaders.EXPORTS_BY_TABLE[table].file_name)
    parsed = loaders.load_export(landed, table, members=members, stage_path=f"{run}/parsed/{table}")
    store = TableStore.in_checkpoint_area(spark, "raw")
    return store.write(table, parsed.rows)


def load_raw_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed product exports into raw product rows and publish raw_products."""
    return _load(spark, folder, "raw_products", _raw(spark, folder)["landed_catalog_files"])


def load_raw_sellers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed seller exports into raw seller rows and publish raw_sellers."""
    return _load(spark, folder, "raw_sellers", _raw(spark, folder)["landed_catalog_files"])


def load_raw_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed order exports into raw order rows and publish raw_orders."""
    return _load(spark, folder, "raw_orders")


def load_raw_order_items_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed item exports into raw item rows and publish raw_order_items."""
    return _load(spark, folder, "raw_order_items")


def load_raw_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed customer exports into raw customer rows and publish raw_customers."""
    return _load(spark, folder, "raw_customers")


def load_category_translation_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed translation files by position and publish raw_category_translation."""
    return _load(spark, folder, "raw_category_translation")


def quarantine_bad_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed record of the landed exports, written to the quarantine table."""
    run = _ingest_run(spark)
    landed = _landed(spark, folder)
    members = _land_archives(spark, folder, landed, run, *EXPORT_FILES)
    bad = loaders.quarantine(landed, members, stage_root=f"{run}/parsed")
    return TableStore.in_checkpoint_area(spark, "raw").write("quarantine", bad)


def load_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load each drop folder's CSVs into their own tables; one result row per file."""
    landed = _landed(spark, folder)
    store = TableStore.in_checkpoint_area(spark, "landing_tables")
    run = _ingest_run(spark)
    reports = [loaders.load_folder(landed, drop, store, stage_root=f"{run}/{i}")
               for i, drop in enumerate(landing.drop_folders(landed))]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed export as a file of unknown layout; one row per file and column with its inferred type."""
    landed, run = _landed(spark, folder), _ingest_run(spark)
    files = landing.export_files(landed, *EXPORT_FILES, members=_land_archives(spark, folder, landed, run, *EXPORT_FILES))
    return loaders.load_inferred(files, TableStore.in_checkpoint_area(spark, "inferred"), f"{run}/records")


# --- listings and written reports ------------------------------------------------

def order_item_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's product and seller ids as arrays and a joined string."""
    return listing.order_item_lists(_raw(spark, folder).items)


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """A five-row preview of the raw seller table."""
    return listing.table_preview(_raw(spark, folder).sellers)


def export_customer_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the state and top-30 city reports as CSV files and read them back."""
    out_dir = f"{checkpoint_root(spark)}/reports"
    paths = reports.export_customer_reports(orders_by_customer_state(spark, folder),
                                            top_customer_cities(spark, folder), out_dir)
    return reports.read_customer_reports(spark, paths)


def incremental_fact_orders(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Merge the raw tables in row-order batches into fact_orders; re-merging is a no-op."""
    raw = _raw(spark, folder)
    state = incremental.IncrementalFactOrders(
        spark, f"{checkpoint_root(spark)}/incremental/{new_version()}")
    order_batches = incremental.row_order_batches(raw.orders, batches)
    item_batches = incremental.row_order_batches(raw.items, batches)
    for batch_id, (o, i) in enumerate(zip(order_batches, item_batches), start=1):
        state.merge(batch_id, o, i)
    # A restart that replays the last batch must not count it twice.
    state.merge(batches, order_batches[-1], item_batches[-1])
    return state.fact_orders()


# --- streams ---------------------------------------------------------------------

def _stream_work(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/streams/{name}/{new_version()}"


def _twice(run):
    """Run a stream to the end of its input, then start it again as after a restart."""
    run()
    return run()


def stream_order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running rows and distinct orders per status over the raw order stream."""
    work = _stream_work(spark, "order_status_counts")
    return _twice(lambda: stream_reports.stream_order_status_counts(
        stream_reports.stream_sources(spark, folder)[0], work))


def stream_seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running item count and revenue per seller over the raw item stream."""
    work = _stream_work(spark, "seller_revenue")
    return _twice(lambda: stream_reports.stream_seller_revenue(
        stream_reports.stream_sources(spark, folder)[1], work))


def stream_dedupe_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The first raw order row seen for each order id."""
    work = _stream_work(spark, "dedupe_orders")
    return _twice(lambda: stream_reports.stream_dedupe_orders(
        stream_reports.stream_sources(spark, folder)[0], work))


def stream_hourly_orders_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per purchase hour, dropping rows more than two days late."""
    work = _stream_work(spark, "hourly_orders")
    return _twice(lambda: stream_reports.stream_hourly_orders(
        stream_reports.stream_sources(spark, folder)[0], work))


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue maintained from the order and item streams."""
    work = _stream_work(spark, "monthly_revenue")
    return _twice(lambda: stream_reports.stream_monthly_revenue(
        *stream_reports.stream_sources(spark, folder), work))


def stream_load_landed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed files as a stream into raw tables; one result row per file."""
    work = _stream_work(spark, "load_landed")
    landed = (spark.readStream.schema(_landed(spark, folder).schema)
              .option("pathGlobFilter", "landed_files.parquet").parquet(folder))
    stream_landing.stream_load_landed(landed, work)
    loader = stream_landing.stream_load_landed(landed, work)
    return loader.results(spark)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Expand, load, build, check, publish and report in one run; one row per step."""
    store = TableStore.in_checkpoint_area(spark, f"refresh/{new_version()}")
    return refresh.full_refresh(spark, _landed(spark, folder), store, raw=_raw(spark, folder), raise_on_error=False)


def star_schema_from_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Turn landed exports and archives into a published, checked star schema; rows and revenue per table."""
    raw = _raw(spark, folder)
    return landed_plan.star_schema_from_landed_files(
        raw.landed_files, raw["landed_catalog_files"], TableStore.in_checkpoint_area(spark, "from_landed"))


# --- further reports -------------------------------------------------------------

def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, late share and median delivery minutes per seller."""
    raw = _raw(spark, folder)
    return sellers.seller_delivery_performance(_fact_orders(raw), raw.items)


def freight_share_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, freight and freight share per customer state."""
    raw = _raw(spark, folder)
    return customers.freight_share_by_customer_state(_fact_orders(raw), _customers(raw))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Persons per first-purchase month cohort still buying N months later."""
    raw = _raw(spark, folder)
    return customers.customer_cohort_retention(_fact_orders(raw), _customers(raw))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Items, orders and revenue per English category and purchase month."""
    raw = _raw(spark, folder)
    return products.category_monthly_revenue(_fact_order_items(raw), _dim_products(raw))


def seller_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers per first-sale month cohort still selling N months later."""
    return sellers.seller_cohort_activity(_fact_order_items(_raw(spark, folder)))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every person's last purchase, orders and revenue, each with a score from 1 to 5."""
    raw = _raw(spark, folder)
    return persons.customer_rfm_scores(_fact_orders(raw), _customers(raw))


def places_by_zip_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """The city and state that most customers and sellers of a zip prefix name."""
    raw = _raw(spark, folder)
    return places.places_by_zip_prefix(raw.customers, raw.sellers)


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Late orders per customer state and the stage that made them late."""
    raw = _raw(spark, folder)
    return transport.late_delivery_causes(raw.orders, raw.customers)


def seller_freight_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Freight per item for each pair of seller state and customer state."""
    raw = _raw(spark, folder)
    return transport.seller_freight_by_distance(raw.orders, raw.items, raw.customers, raw.sellers)


def estimate_delivery_dates(spark: SparkSession, folder: str) -> DataFrame:
    """When orders handed to the carrier will arrive, from earlier deliveries to the same state."""
    raw = _raw(spark, folder)
    return transport.estimate_delivery_dates(raw.orders, raw.customers)


def forecast_category_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of each product category expected in the next three months."""
    raw = _raw(spark, folder)
    return forecasts.forecast_category_items(_fact_order_items(raw), _dim_products(raw))
