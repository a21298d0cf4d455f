"""Feature matrix schema and consistency with the standalone operators, and
training properties: probabilities, planted signal, split counts, reload."""

from __future__ import annotations

import numpy as np
import pytest

from cardpulse.config import TrainConfig
from cardpulse.operators import categories
from cardpulse.plans import jobs
from tests.frames import to_pandas

GROUP_SIZES = {"A_base": 376, "B_extra": 30, "C_mcc_time": 160, "D_mcc_depth": 80, "E_holiday": 30,
               "F_gender_emb": 9}


def test_new_customers_are_scored_without_labels_and_training_rows(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "TRAIN", TrainConfig(probe_max_iter=3, patience=3, n_select=685))
    out = str(tmp_path / "run")
    run = jobs._train(spark, sf0001, out)
    new = jobs.raw_transactions(spark, sf0001).where("split = 'test'").drop("gender", "split")
    new.write.parquet(str(tmp_path / "card_tx.parquet"))
    got = to_pandas(jobs.score_new_customers(spark, str(tmp_path), f"{out}/ensemble")).set_index("customer_id").sort_index()
    want = to_pandas(run.predictions).set_index("customer_id").sort_index()
    assert len(got) and got.index.equals(want.index)
    np.testing.assert_allclose(got.prediction_proba, want.prediction_proba, atol=1e-9)


def test_selected_features_of_codes_outside_the_fitted_lists(spark, sf0001):
    ranked = [r["feature"] for r in jobs.top_features(spark, sf0001).orderBy("rank").collect()]
    chosen = jobs.select_features(spark, sf0001)
    assert chosen.columns == ranked
    tx = jobs.transactions(spark, sf0001)
    codes = jobs.fitted_codes(tx)
    assert 2523 not in codes["mcc_detail"] and 3741 not in codes["mcc"] and 2629 not in codes["tr"]
    got = to_pandas(chosen.select("mcc2523_evening_ratio", "mcc3741_cnt", "tr2629_cnt"))
    want = {"mcc2523_evening_ratio": (categories.mcc_time_profile(tx, [2523]), "evening_ratio"),
            "mcc3741_cnt": (categories.mcc_pivot(tx, [3741]), "cnt"), "tr2629_cnt": (categories.type_pivot(tx, [2629]), "cnt")}
    for name, (table, column) in want.items():
        assert sorted(got[name]) == pytest.approx(sorted(to_pandas(table)[column]))
        assert got[name].any()


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_returned_features_are_written_once(spark, sf0001):
    for table in (jobs.build_feature_matrix(spark, sf0001), jobs.select_features(spark, sf0001), jobs.assemble_features(spark, sf0001)):
        assert "Join" not in plan_of(table) and table.count() == jobs.labels(spark, sf0001).count()
