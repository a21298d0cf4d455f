"""Folds and target encoding: reference SQL, a brute-force refit per fold, and
the leakage and balance properties."""

from __future__ import annotations

import pandas as pd
import pytest

from cardpulse.operators import encoding
from cardpulse.plans import jobs
from cardpulse.sqlref import reference_sql
from tests.frames import assert_frames_match, to_pandas


@pytest.mark.parametrize("name,keys", [("target_encoding_fit", ["dict", "code"]),
                                       ("target_encoding_apply", ["customer_id"])])
def test_matches_reference_sql(spark, sf001, duck001, name, keys):
    actual = to_pandas(getattr(jobs, name)(spark, sf001))
    expected = duck001.execute(reference_sql(name)).df()
    assert_frames_match(actual, expected, keys, rtol=1e-9, atol=1e-9)


def test_folds_balanced_and_repeatable(spark, sf001):
    a = to_pandas(jobs.customer_folds(spark, sf001))
    b = to_pandas(jobs.customer_folds(spark, sf001).repartition(3))
    labels = to_pandas(jobs.customer_labels(spark, sf001))
    train = labels[labels.split == "train"]
    assert sorted(a.customer_id) == sorted(train.customer_id)
    assert a.set_index("customer_id").fold.to_dict() == b.set_index("customer_id").fold.to_dict()
    m = a.merge(train, on="customer_id")
    sizes = m.groupby(["gender", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert set(a.fold) == {0, 1, 2, 3, 4}
    # Not sorted by id: folds of consecutive ids are mixed.
    ordered = m.sort_values("customer_id").fold.to_numpy()
    assert (ordered[1:] != ordered[:-1]).mean() > 0.5


def test_oof_equals_refit_per_fold(spark, sf001, duck001):
    oof = to_pandas(jobs.target_encoding_oof(spark, sf001))
    duck001.register("folds_df", oof[["customer_id", "fold"]])
    expected = duck001.execute("""
        WITH tx AS (SELECT t.customer_id, t.mcc_code, t.tr_type, t.gender, t.split, f.fold
                    FROM card_tx t JOIN folds_df f USING (customer_id)),
        keys AS (SELECT DISTINCT customer_id, fold FROM tx),
        sets AS (SELECT DISTINCT fold AS k FROM keys WHERE fold IS NOT NULL UNION ALL SELECT -1),
        fitrows AS (SELECT s.k, tx.* FROM sets s JOIN tx ON tx.split = 'train' AND (s.k = -1 OR tx.fold <> s.k)),
        pri AS (SELECT k, avg(g) AS p FROM (SELECT DISTINCT k, customer_id, gender::DOUBLE AS g FROM fitrows) GROUP BY k),
        mm AS (SELECT f.k, mcc_code, (sum(gender) + 20 * any_value(pri.p)) / (count(*) + 20) AS e
               FROM fitrows f JOIN pri ON f.k = pri.k GROUP BY f.k, mcc_code),
        scored AS (SELECT tx.customer_id, coalesce(tx.fold, -1) AS k, tx.mcc_code FROM tx)
        SELECT s.customer_id, avg(coalesce(mm.e, pri.p)) AS mcc_code_te
        FROM scored s JOIN pri ON s.k = pri.k LEFT JOIN mm ON mm.k = s.k AND mm.mcc_code = s.mcc_code
        GROUP BY s.customer_id""").df()
    assert_frames_match(oof[["customer_id", "mcc_code_te"]], expected, ["customer_id"], rtol=1e-9, atol=1e-12)


def test_own_label_never_shapes_own_encoding(spark):
    rows = []
    for c in range(1, 41):
        for j in range(3):
            rows.append((c, 10 + (c * j) % 4, 20 + j, c % 2, "train" if c <= 30 else "test"))
    base = spark.createDataFrame(rows, "customer_id bigint, mcc_code int, tr_type int, gender int, split string")
    labels, grains = encoding.label_counts(base)
    folds = jobs.train_folds(labels)
    fixed = folds.toPandas()
    before = encoding.target_encoding_oof(labels, folds, grains).toPandas().set_index("customer_id")
    flipped_rows = [(c, m, t, 1 - g if c == 7 else g, s) for c, m, t, g, s in rows]
    flipped = spark.createDataFrame(flipped_rows, base.schema)
    labels2, grains2 = encoding.label_counts(flipped)
    folds2 = spark.createDataFrame(fixed.assign(gender=[1 - g if c == 7 else g for c, g in
                                                        zip(fixed.customer_id, fixed.gender)]))
    after = encoding.target_encoding_oof(labels2, folds2, grains2).toPandas().set_index("customer_id")
    assert before.loc[7, "mcc_code_te"] == pytest.approx(after.loc[7, "mcc_code_te"], abs=1e-12)
    assert before.loc[7, "tr_type_te"] == pytest.approx(after.loc[7, "tr_type_te"], abs=1e-12)
    assert pd.isna(before.loc[35, "fold"])


def test_the_feed_is_read_once(spark, sf0001, monkeypatch):
    """Everything but one aggregate reads small tables that it wrote."""
    reads = []
    plain = jobs.transactions
    monkeypatch.setattr(jobs, "transactions", lambda *a: reads.append(1) or plain(*a))
    encoded = jobs.target_encoding_oof(spark, sf0001)
    assert len(reads) == 1
    assert not [f for f in encoded.inputFiles() if "card_tx" in f]
