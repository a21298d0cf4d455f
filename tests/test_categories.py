"""Category, spine and input-validation queries against their reference SQL."""

from __future__ import annotations

import pytest

from cardpulse.operators import categories
from cardpulse.plans import jobs
from cardpulse.sqlref import reference_sql
from tests.frames import to_pandas

CASES = [
    ("top_codes", ["list", "rank"]),
    ("mcc_pivot", ["customer_id", "mcc_code"]),
    ("type_pivot", ["customer_id", "tr_type"]),
    ("mcc_time_profile", ["customer_id", "mcc_code"]),
    ("mcc_depth", ["customer_id", "mcc_code"]),
    ("category_entropy", ["customer_id"]),
    ("unseen_codes", ["split", "dict", "code"]),
    ("code_dictionary", ["dict", "code"]),
    ("customer_labels", ["customer_id"]),
    ("input_quality_report", ["split"]),
]


VALIDATING = {"customer_labels", "input_quality_report"}


def test_load_transactions_round_trip(spark, sf001, duck001, tmp_path):
    out = str(tmp_path / "tx")
    actual = to_pandas(jobs.load_transactions(spark, sf001, out=out))
    expected = duck001.execute(reference_sql("load_transactions")).df()
    assert len(actual) == len(expected)
    assert list(actual.columns) == list(expected.columns)
    def rows(df):
        return sorted(tuple("null" if v is None or v != v else str(v) for v in r)
                      for r in df.astype(object).itertuples(index=False))

    assert rows(actual) == rows(expected)
    assert sorted(p.name for p in (tmp_path / "tx").iterdir() if p.is_dir()) == [
        "split=test", "split=train", "split=val"]


def test_conflicting_label_fails(spark):
    from pyspark.sql import functions as F

    from cardpulse.operators.quality import customer_labels
    rows = [(1, 0, "train"), (1, 1, "train"), (2, 1, "test")]
    tx = spark.createDataFrame(rows, "customer_id bigint, gender int, split string")
    with pytest.raises(Exception, match="conflicting"):
        customer_labels(tx.withColumn("amount", F.lit(1.0))).collect()


@pytest.mark.parametrize("name", sorted(VALIDATING | {"load_transactions"}))
def test_validating_jobs_fail_on_conflicting_customers(spark, odd_dir, name):
    # The odd table gives some customers two labels or two splits.
    with pytest.raises(Exception, match="conflicting"):
        getattr(jobs, name)(spark, odd_dir).collect()


def test_entropy_adds_up_the_counts_once(spark):
    grain = spark.createDataFrame([(1, 10, 3), (1, 11, 1), (2, 10, 5)], "customer_id bigint, mcc_code int, n_rows bigint")
    found = categories.entropy_from_grain(grain, "entropy")
    assert {r.customer_id: r.entropy for r in found.collect()} == pytest.approx({1: 0.8112781, 2: 0.0}, abs=1e-6)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" aggregate(") + plan.count("-aggregate(") + plan.count("(aggregate(") == 1
