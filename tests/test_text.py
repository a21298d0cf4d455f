"""Text affinity against reference SQL, plus unknown-token and zero-vector cases."""

from __future__ import annotations

import numpy as np
import pytest

from cardpulse.operators import text
from cardpulse.plans import jobs
from tests.frames import to_pandas

CASES = [
    ("anchor_centroids", ["anchor"], 1e-9),
    ("description_vectors", ["dict", "code"], 1e-9),
    ("build_code_scores", ["dict", "code"], 2e-6),
    ("affinity_profile", ["customer_id"], 2e-6),
    ("weighted_affinity", ["customer_id"], 2e-6),
]


def test_scores_are_reused(spark, sf001, tmp_path):
    path = str(tmp_path / "scores")
    first = to_pandas(jobs.build_code_scores(spark, sf001, path=path))
    marker = tmp_path / "scores" / "mcc_scores" / "_SUCCESS"
    stamp = marker.stat().st_mtime_ns
    second = to_pandas(jobs.build_code_scores(spark, sf001, path=path))
    assert marker.stat().st_mtime_ns == stamp
    assert len(first) == len(second)


def test_unknown_tokens_and_zero_vectors(spark):
    vectors = spark.createDataFrame(
        [("gear", [3.0, 4.0]), ("bolt", [0.0, 0.0]), ("ring", [0.0, 2.0])],
        "token string, vector array<float>")
    anchors = spark.createDataFrame(
        [("male", "gear"), ("male", "bolt"), ("female", "nothing"), ("female", "ring"), ("female", "ring")],
        "anchor string, token string")
    cents = {r["anchor"]: (list(r["vector"]), r["used"])
             for r in text.anchor_centroids(anchors, vectors, 2).collect()}
    assert cents["male"][1] == 1 and np.allclose(cents["male"][0], [0.6, 0.8])
    assert cents["female"][1] == 1 and np.allclose(cents["female"][0], [0.0, 1.0])
    d = spark.createDataFrame(
        [("mcc", 1, "Gear GEAR bolt!"), ("mcc", 2, "  NaN "), ("mcc", 3, None), ("mcc", 4, "zzz 123"),
         ("tr", 1, "н/д"), ("tr", 2, "ring-gear")],
        "dict string, code int, description string")
    emb = {(r["dict"], r["code"]): (list(r["vector"]), r["known"])
           for r in text.description_vectors(d, vectors, 2).collect()}
    u = np.array([0.6, 0.8]) * 5 / (5 + 1e-9)
    assert emb[("mcc", 1)][1] == 3 and np.allclose(emb[("mcc", 1)][0], 2 * u / 3)
    for key in [("mcc", 2), ("mcc", 3), ("mcc", 4), ("tr", 1)]:
        assert emb[key] == ([0.0, 0.0], 0)
    assert emb[("tr", 2)][1] == 2
    scores = {r["code"]: r for r in text.code_scores(
        d, text.description_vectors(d, vectors, 2),
        {"male": cents["male"][0], "female": cents["female"][0]}).where("dict = 'mcc'").collect()}
    assert scores[1]["male_sim"] == pytest.approx(1.0)
    assert scores[3]["male_sim"] == 0.0 and scores[3]["gender_diff"] == 0.0
