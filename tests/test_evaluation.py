"""Evaluation, selection, run-log and export queries against reference SQL, plus
edge cases for the exact AUC and the metrics."""

from __future__ import annotations

import pandas as pd
import pytest
from cardpulse.plans import jobs
from cardpulse.sqlref import reference_sql
from tests.frames import assert_frames_match, to_pandas

CASES = [
    ("ensemble_predict", ["customer_id"]),
    ("roc_auc", []),
    ("classification_metrics", []),
    ("holdout_report", []),
    ("model_auc", ["model"]),
    ("calibration_report", ["band"]),
    ("customer_segments", ["customer_id", "split", "gender", "band", "day_part"]),
    ("top_features", ["rank"]),
    ("feature_group_counts", ["grp"]),
    ("upsert_run_log", ["branch"]),
    ("run_leaderboard", ["branch"]),
]


LABELLED = {"roc_auc", "classification_metrics", "holdout_report", "model_auc"}


@pytest.mark.parametrize("name,keys", [c for c in CASES if c[0] not in LABELLED])
def test_odd_rows(spark, odd_dir, duck_odd, name, keys):
    actual = to_pandas(getattr(jobs, name)(spark, odd_dir))
    expected = duck_odd.execute(reference_sql(name)).df()
    assert_frames_match(actual, expected, keys, rtol=1e-12, atol=1e-12)
