"""Every check kind counts seeded defects and lets the allowed edge values pass."""

import datetime as dt

import pytest

from marketstar.operators import quality


def _failures(spark, tables, suite, as_of=dt.datetime(2020, 1, 1)):
    rows = quality.run_checks(spark, tables, suite, as_of=as_of).collect()
    return {(r.column_name, r.check_name): r.failures for r in rows}


def test_not_null_counts_nulls_only(spark):
    df = spark.createDataFrame([("o1", None), ("o2", ""), ("o3", "c3")], "order_id string, customer_id string")
    got = _failures(spark, {"t": df}, [quality.not_null("t", "customer_id")])
    assert got == {("customer_id", "not_null"): 1}


def test_unique_counts_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "order_id string")
    got = _failures(spark, {"t": df}, [quality.unique("t", "order_id")])
    assert got == {("order_id", "unique"): 1}


def test_between_bounds_strictness_and_as_of(spark):
    df = spark.createDataFrame([(101, 0, "2014-12-31 23:59:59"), (0, 1, "2015-01-01 00:00:00"),
                                (100, None, "2021-01-01 00:00:00"), (None, 5, None)],
                               "name_length bigint, weight bigint, purchased string")
    df = df.selectExpr("name_length", "weight", "cast(purchased as timestamp) as purchased")
    suite = [quality.between("t", "name_length", 0, 100),
             quality.between("t", "weight", min=0, strictly=True),
             quality.Check("t", "purchased", "between", min="2015-01-01 00:00:00",
                           bound_type="timestamp", as_of_max=True)]
    got = _failures(spark, {"t": df}, suite)
    assert got == {("name_length", "between"): 1, ("weight", "between"): 1,
                   ("purchased", "between"): 2}


def test_accepted_range(spark):
    df = spark.createDataFrame([(100000, -0.01), (0, 0.0), (99999, 5.0), (None, None)],
                               "zip bigint, revenue double")
    got = _failures(spark, {"t": df}, [quality.accepted_range("t", "zip", 0, 99999),
                                       quality.accepted_range("t", "revenue", min=0)])
    assert got == {("zip", "accepted_range"): 1, ("revenue", "accepted_range"): 1}


def test_accepted_values_is_exact(spark):
    df = spark.createDataFrame([("created",), ("Delivered",), ("delivered",), (None,)], "status string")
    got = _failures(spark, {"t": df}, [quality.accepted_values("t", "status", ["delivered", "shipped"])])
    assert got == {("status", "accepted_values"): 2}


def test_length_between_counts_characters(spark):
    df = spark.createDataFrame([("ABC", ""), ("SÃ", "são paulo"), (None, None)], "state string, city string")
    got = _failures(spark, {"t": df}, [quality.length_between("t", "state", 1, 2),
                                       quality.length_between("t", "city", 1, 256)])
    assert got == {("state", "length_between"): 1, ("city", "length_between"): 1}


def test_of_type_reads_the_schema(spark):
    wrong = spark.createDataFrame([(1,)], "customer_id bigint")
    empty = spark.createDataFrame([], "customer_id string")
    assert _failures(spark, {"t": wrong}, [quality.of_type("t", "customer_id", "string")]) == {
        ("customer_id", "of_type"): 1}
    assert _failures(spark, {"t": empty}, [quality.of_type("t", "customer_id", "string")]) == {
        ("customer_id", "of_type"): 0}


def test_relationships_ignore_null_keys(spark):
    child = spark.createDataFrame([("o1", "c1"), ("o2", "c9"), ("o3", None)], "order_id string, customer_id string")
    parent = spark.createDataFrame([("c1",)], "customer_id string")
    suite = [quality.relationships("f", "customer_id", "d", "customer_id")]
    assert _failures(spark, {"f": child, "d": parent}, suite) == {("customer_id", "relationships"): 1}
    report = quality.failure_report(spark, {"f": child, "d": parent}, suite).collect()
    assert [(r.offending_key, r.check_name) for r in report] == [("o2", "relationships")]


def test_failure_report_keeps_smallest_keys(spark):
    df = spark.createDataFrame([(f"k{i:03d}", None) for i in range(150)] + [(None, None)],
                               "order_id string, customer_id string")
    report = quality.failure_report(spark, {"t": df}, [quality.not_null("t", "customer_id")], limit=100)
    keys = [r.offending_key for r in report.collect()]
    assert len(keys) == 100
    assert sorted(keys, key=lambda k: (k is not None, k))[:3] == [None, "k000", "k001"]
    assert "k099" not in keys and "k098" in keys


def test_gate_verdict(spark):
    results = spark.createDataFrame(
        [("t", "a", "not_null", "error", 2, False), ("t", "b", "unique", "error", 0, True),
         ("t", "c", "between", "warn", 5, False)],
        "table_name string, column_name string, check_name string, severity string, failures bigint, passed boolean")
    gate = quality.quality_gate(results).first()
    assert (gate.passed, gate.failed_checks, gate.failed_rows) == (False, 1, 2)
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(gate, raise_on_error=True)
    assert quality.enforce_gate(gate, raise_on_error=False) is False
