"""A refresh from landed files alone, and what a failed gate holds back."""

import pytest

from marketstar.plans.refresh import full_refresh
from marketstar.sources.store import TableStore


def test_failed_gate_publishes_no_report_and_landed_files_suffice(spark, sf001, tmp_path):
    landed = spark.read.parquet(f"{sf001}/landed_files.parquet").unionByName(
        spark.read.parquet(f"{sf001}/landed_catalog_files.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    steps = full_refresh(spark, landed, store, raise_on_error=False).collect()
    assert {r.item: r.rows for r in steps if r.step == "build_star_schema"}["dim_products"] > 0
    gate = next(r for r in steps if r.step == "quality_gate")
    assert not gate.ok and not any(r.step in ("monthly_revenue", "export_customer_reports") for r in steps)
    for table in ("fact_orders", "monthly_revenue"):
        with pytest.raises(Exception):
            store.read(table)
    assert not (tmp_path / "store" / "_reports").exists()
