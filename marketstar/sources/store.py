"""A folder of Parquet tables whose publication is atomic and restart-safe.

Each table lives in ``<root>/<name>/``: every write goes to a fresh version
folder ``v=<version>``, and publishing appends a small numbered entry to
``<root>/_published/`` that names the current version of every table.
Readers follow the highest entry, so they see either the previous versions
or the new ones, never a half-written folder, nor some of several tables
that are published together.  A run that stops part-way leaves only
unpublished version folders behind; running again writes new versions and
publishes them, without cleanup and without duplicate rows.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketstar.sources import fs
from marketstar.session import checkpoint_root

LOG_DIGITS = 10


def new_version() -> str:
    """A sortable, unique version id for one run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Snapshot:
    """One entry of a store's log.  What is published later changes none of its reads."""

    store: TableStore
    versions: dict[str, str]

    def read(self, name: str) -> DataFrame:
        if name not in self.versions:
            raise FileNotFoundError(f"table {name} has not been published under {self.store.root}")
        return self.store.read_version(name, self.versions[name])


class TableStore:
    """Versioned Parquet tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_checkpoint_area(cls, spark: SparkSession, name: str = "warehouse") -> "TableStore":
        """A store under the session's shared checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/{name}")

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def _published(self) -> tuple[int, dict[str, str]]:
        """Number of the highest log entry, and the version of each table in it."""
        log = f"{self.root}/_published"
        entries = [e for e in fs.list_names(self.spark, log) if e[:1].isdigit() and e.endswith(".json")]
        if not entries:
            return 0, {}
        latest = max(entries)
        return int(latest.split(".")[0]), json.loads(fs.read_text(self.spark, f"{log}/{latest}"))

    def stage(self, name: str, df: DataFrame, version: str, partition_by=None) -> str:
        """Write ``df`` as version ``version`` of ``name`` (not yet visible).

        Overwrite mode makes a retried stage of the same version replace any
        partial output of an earlier attempt.  Zstandard stores the
        hexadecimal ids, most of each table, in little more than half the space
        that they take in Spark's default compression.
        """
        path = self.version_path(name, version)
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, names: str | Iterable[str], version: str) -> None:
        """Make ``version`` the visible content of one or more tables, all at once."""
        names = [names] if isinstance(names, str) else list(names)
        for name in names:
            if not fs.exists(self.spark, f"{self.version_path(name, version)}/_SUCCESS"):
                raise FileNotFoundError(f"version {version} of {name} was not completely written")
        while True:  # again if another writer took the number
            number, versions = self._published()
            record = json.dumps(versions | dict.fromkeys(names, version))
            if fs.write_new_text(self.spark, f"{self.root}/_published/{number + 1:0{LOG_DIGITS}d}.json", record):
                return

    def current_version(self, name: str) -> str | None:
        return self._published()[1].get(name)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def snapshot(self) -> Snapshot:
        """The tables as published now, for several reads that must agree with each other."""
        return Snapshot(self, self._published()[1])

    def read(self, name: str) -> DataFrame:
        """The published content of ``name``."""
        return self.snapshot().read(name)

    def read_version(self, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.version_path(name, version))

    def write(self, name: str, df: DataFrame, version: str | None = None,
              partition_by=None) -> DataFrame:
        """Stage and publish in one step; returns the published table."""
        version = version or new_version()
        self.stage(name, df, version, partition_by)
        self.publish(name, version)
        return self.read_version(name, version)

    def register_views(self, names) -> list[str]:
        """Expose published tables as temporary views, so ``spark.sql`` can query them by name."""
        registered = []
        for name in names:
            if self.exists(name):
                self.read(name).createOrReplaceTempView(name)
                registered.append(name)
        return registered
