"""The bucketed exact quantiles against a brute-force computation and against
Spark's own ``percentile``, on small made-up groups with odd values."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from cardpulse.operators.quantiles import exact_quantiles, log_bucket, quantiles_of

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def brute_force(values: list[float], p: float) -> float:
    """Linear interpolation between the order statistics at floor and ceiling of p*(n-1)."""
    xs = sorted(values)
    pos = p * (len(xs) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi or xs[lo] == xs[hi]:
        return xs[lo]
    return (hi - pos) * xs[lo] + (pos - lo) * xs[hi]


@pytest.fixture(scope="module")
def groups(spark):
    rng = random.Random(7)
    rows = []
    odd = [0.0, -0.0, 1000.0, -1000.0, 10000.0, 1e300, -1e-300, 5e-324, float("nan"), None]
    for k in range(30):
        n = rng.choice([1, 2, 3, 4, 9, 60])
        for _ in range(n):
            if rng.random() < 0.4:
                v = rng.choice(odd)
            else:
                v = round(rng.uniform(-3000, 3000), 2)
            rows.append((k, v))
    # One key holds most rows, with long runs of equal values.
    rows += [(100, float(rng.randint(-20, 20))) for _ in range(3000)]
    rows += [(101, None), (102, float("nan")), (103, 42.0)]
    return rows, spark.createDataFrame(rows, "k long, v double")


def test_matches_brute_force(groups):
    rows, df = groups
    got = {r["k"]: r["q"] for r in exact_quantiles(df, ["k"], "v", PROBS).collect()}
    by_key: dict[int, list[float]] = {}
    for k, v in rows:
        if v is not None and not math.isnan(v):
            by_key.setdefault(k, []).append(v)
    assert set(got) == set(by_key)
    for k, values in by_key.items():
        assert got[k] == [brute_force(values, p) for p in PROBS], k


def test_matches_spark_percentile(groups):
    _, df = groups
    mine = exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75])
    ref = (df.where(~F.isnan("v")).groupBy("k")
           .agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("r"))
           .where(F.col("r").isNotNull()))
    both = mine.join(ref, "k", "full")
    assert both.where(~F.col("q").eqNullSafe(F.col("r"))).count() == 0
    assert both.count() == ref.count()


def test_several_specs_in_one_pass(groups):
    _, df = groups
    v = F.col("v")
    got = quantiles_of(df, ["k"], {"all": (v, [0.25, 0.75]), "pos": (F.when(v > 0, v), [0.5])})
    ref = (df.where(~F.isnan("v")).groupBy("k").agg(
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.75))).alias("all_r"),
        F.percentile(F.when(v > 0, v), F.array(F.lit(0.5))).alias("pos_r")))
    both = got.join(ref, "k", "right")
    bad = both.where(~(F.col("all").eqNullSafe(F.col("all_r")) & F.col("pos").eqNullSafe(F.col("pos_r"))))
    assert bad.count() == 0


def test_bucket_preserves_order(spark):
    values = sorted({-1e308, -1e5, -1000.5, -1000.0, -1.0, -5e-324, 0.0, 5e-324, 1e-10, 0.5, 1.0,
                     1.0000001, 999.99, 1000.0, 1e5, 1e308})
    df = spark.createDataFrame([(x,) for x in values], "v double")
    buckets = [r["b"] for r in df.select("v", log_bucket(F.col("v")).alias("b")).orderBy("v").collect()]
    assert buckets == sorted(buckets)
    assert len(set(buckets)) > len(values) // 2


def test_rejects_bad_probability(groups):
    _, df = groups
    with pytest.raises(ValueError):
        exact_quantiles(df, ["k"], "v", [1.5])


def test_random_groups_match_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64),
                       st.sampled_from([0.0, -0.0, 1000.0, -10000.0, 0.01]))
    groups = st.lists(st.tuples(st.integers(0, 3), values), min_size=1, max_size=40)

    @settings(max_examples=8, deadline=None)
    @given(groups)
    def check(rows):
        df = spark.createDataFrame(rows, "k long, v double")
        got = {r["k"]: r["q"] for r in exact_quantiles(df, ["k"], "v", PROBS).collect()}
        by_key: dict[int, list[float]] = {}
        for k, v in rows:
            if v is not None and not math.isnan(v):
                by_key.setdefault(k, []).append(v)
        assert set(got) == set(by_key)
        for k, vs in by_key.items():
            want = [brute_force(vs, p) for p in PROBS]
            assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=0.0) or a == b for a, b in zip(got[k], want)), k

    check()
