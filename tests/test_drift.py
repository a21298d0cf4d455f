"""Feature drift on a small made-up matrix against a pandas computation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cardpulse.config import EPS
from cardpulse.operators.drift import feature_drift


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(120):
        split = ["train", "train", "val", "test"][i % 4]
        shift = 2.0 if split == "test" else 0.0
        a = float(rng.normal(shift, 1.0))
        b = 0.0 if i % 3 == 0 else float(rng.integers(-5, 5))
        c = None if i % 5 == 0 else float(i % 7)
        rows.append((i, split, a, b, c))
    # A customer whose features are all missing, and one that repeats another's values.
    rows.append((500, "val", None, None, None))
    rows.append((501, "train", rows[0][2], rows[0][3], rows[0][4]))
    return spark.createDataFrame(rows, "customer_id long, split string, a double, b double, c double")


def expected(pdf: pd.DataFrame) -> dict[tuple[str, str], dict]:
    out = {}
    for f in ("a", "b", "c"):
        train = pdf.loc[pdf.split == "train", f].dropna()
        for split, g in pdf.groupby("split"):
            x = g[f].dropna().to_numpy()
            row = {"n": len(x), "mean": x.mean(), "std": x.std(ddof=1), "zero_share": float((x == 0).mean()),
                   "q25": np.quantile(x, 0.25), "median": np.quantile(x, 0.5), "q75": np.quantile(x, 0.75),
                   "mean_shift": (x.mean() - train.mean()) / (train.std(ddof=1) + EPS)}
            out[(f, split)] = row
    return out


def test_matches_pandas(matrix):
    got = {(r["feature"], r["split"]): r.asDict() for r in feature_drift(matrix, ["a", "b", "c"]).collect()}
    want = expected(matrix.toPandas())
    assert set(got) == set(want)
    for k, w in want.items():
        for col, v in w.items():
            assert math.isclose(got[k][col], v, rel_tol=1e-9, abs_tol=1e-9), (k, col, got[k][col], v)


def test_train_has_no_shift(matrix):
    rows = feature_drift(matrix, ["a", "b", "c"]).where("split = 'train'").collect()
    assert all(r["mean_shift"] == 0.0 for r in rows)


def test_shifted_split_stands_out(matrix):
    r = {x["split"]: x["mean_shift"] for x in feature_drift(matrix, ["a"]).collect()}
    assert r["test"] > 1.0 > abs(r["val"])


def test_only_values_near_a_quartile_are_counted_one_by_one(spark, matrix):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = feature_drift(matrix, ["a", "b"])._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    by_value = [i for i, line in enumerate(plan) if "Aggregate(keys=" in line and "_v#" in line.split("functions=")[0]]
    depth = [len(line) - len(line.lstrip(" :+-*()0123456789")) for line in plan]
    assert by_value
    for i in by_value:
        end = next((j for j in range(i + 1, len(plan)) if depth[j] < depth[i] - 3), len(plan))
        assert any("BroadcastHashJoin" in line for line in plan[i:end])
