"""Exact quantiles and describe equal a brute-force computation."""

import random

import numpy as np
import pytest

from marketstar.functions.stats import describe, exact_quantiles


def _brute(values, q):
    return float(np.quantile(np.array(sorted(values), dtype=float), q, method="linear"))


@pytest.mark.parametrize("buckets", [1, 3, 64])
@pytest.mark.parametrize("seed", [1, 2])
def test_grouped_quantiles_match_numpy(spark, buckets, seed):
    rng = random.Random(seed)
    rows = []
    for group in ["a", "b", None, "single"]:
        n = 1 if group == "single" else rng.randint(5, 300)
        for _ in range(n):
            # Few distinct values, so ties span range boundaries.
            rows.append((group, rng.choice([None, rng.randint(-20, 40)])))
    df = spark.createDataFrame(rows, "g string, v bigint")
    qs = (0.0, 0.25, 0.5, 0.9, 0.99, 1.0)
    got = {r["g"]: r for r in exact_quantiles(df, "v", ["g"], qs, buckets=buckets).collect()}
    for group in {g for g, _ in rows}:
        values = [v for g, v in rows if g == group and v is not None]
        if not values:
            assert group not in got
            continue
        for q in qs:
            name = "p" + f"{q * 100:.10g}".replace(".", "_")
            assert got[group][name] == pytest.approx(_brute(values, q)), (group, q)


def test_describe_matches_pandas(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1.5, 2.25, 10.0, None, rng.random() * 100]),) for _ in range(500)]
    df = spark.createDataFrame(rows, "x double")
    got = describe(df, ["x"]).first()
    import pandas as pd
    expected = pd.Series([r[0] for r in rows], dtype="float64").describe()
    assert got["column_name"] == "x"
    assert got["count"] == expected["count"]
    for ours, theirs in [("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"),
                         ("p50", "50%"), ("p75", "75%"), ("max", "max")]:
        assert got[ours] == pytest.approx(expected[theirs], rel=1e-9), ours


def test_describe_of_empty_and_single_values(spark):
    df = spark.createDataFrame([(None,), (5,)], "x bigint")
    row = describe(df, ["x"]).first()
    assert (row["count"], row["mean"], row["std"], row["p50"]) == (1, 5.0, None, 5.0)
