"""Access to the six raw tables (and the landing listing) stored as Parquet.

A raw folder holds one Parquet dataset per table, named after the table
(``<folder>/raw_orders.parquet`` and so on).  Reads are lazy: nothing is
scanned until a plan runs, and Catalyst prunes columns and pushes filters
into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketstar.schemas import LANDED_FILES, RAW_ORDER_PAYMENTS, RAW_SCHEMAS
from marketstar.session import use_utc

# Known tables are read with their declared schema, which skips reading
# Parquet footers to discover it; audits read the stored schema instead.
DECLARED_SCHEMAS = {**RAW_SCHEMAS, "raw_order_payments": RAW_ORDER_PAYMENTS,
                    "landed_files": LANDED_FILES, "landed_catalog_files": LANDED_FILES}

RAW_TABLE_NAMES = ("raw_orders", "raw_order_items", "raw_products",
                   "raw_category_translation", "raw_customers", "raw_sellers")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Scan one table of a folder by its logical name.

    With ``declared`` a known table is read with its declared schema; a file
    whose columns do not convert to it fails the scan loudly.
    """
    reader = spark.read
    if declared and name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class RawTables:
    """Named, lazily read raw tables of one folder.

    Attribute access (``raw.orders``) and item access (``raw["raw_orders"]``)
    return DataFrames.  Tables can also be supplied directly, which lets the
    same operators run on DataFrames built in memory or by an ingest job.
    """

    _ALIASES = {
        "orders": "raw_orders",
        "items": "raw_order_items",
        "products": "raw_products",
        "translation": "raw_category_translation",
        "customers": "raw_customers",
        "sellers": "raw_sellers",
        "payments": "raw_order_payments",
        "landed_files": "landed_files",
    }

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 tables: dict[str, DataFrame] | None = None, declared: bool = True):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self.declared = declared
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getitem__(self, name: str) -> DataFrame:
        name = self._ALIASES.get(name, name)
        if name not in self._tables:
            if self.folder is None:
                raise KeyError(f"table {name} was not supplied")
            self._tables[name] = read_table(self.spark, self.folder, name, self.declared)
        return self._tables[name]

    def __getattr__(self, alias: str) -> DataFrame:
        if alias.startswith("_") or alias not in self._ALIASES:
            raise AttributeError(alias)
        return self[alias]

    def with_tables(self, **tables: DataFrame) -> "RawTables":
        """Return a copy where some tables are replaced by the given frames."""
        merged = dict(self._tables)
        for alias, df in tables.items():
            merged[self._ALIASES.get(alias, alias)] = df
        return RawTables(self.spark, self.folder, merged, self.declared)
