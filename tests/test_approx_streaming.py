"""Approximate statistics against exact ones, and the streaming jobs against
their batch equivalents, including a restart from the checkpoint."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from cardpulse.operators.approx import approx_code_diversity
from cardpulse.plans import jobs
from cardpulse.sqlref import reference_sql
from cardpulse.streaming import feed
from tests.frames import assert_frames_match, to_pandas


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_quantiles_rank_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = to_pandas(jobs.approx_amount_quantiles(spark, d)).set_index("customer_id")
    tx = to_pandas(jobs.transactions(spark, d).select("customer_id", "amount"))
    assert set(got.index) == set(tx.customer_id)
    for cid, g in tx.groupby("customer_id"):
        a = np.sort(g.amount.dropna().to_numpy())
        row = got.loc[cid]
        if len(a) == 0:
            assert (row == 0).all()
            continue
        n = len(a)
        for q, col in ((0.25, "approx_q25"), (0.5, "approx_median"), (0.75, "approx_q75")):
            v = row[col]
            lo = np.searchsorted(a, v, "left") + 1
            hi = np.searchsorted(a, v, "right")
            assert hi >= lo, f"{v} is not an amount of customer {cid}"
            assert lo - (0.01 * n + 1) <= q * n <= hi + (0.01 * n + 1)
        assert row.approx_q25 <= row.approx_median <= row.approx_q75


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_diversity_close_to_exact(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = to_pandas(jobs.approx_code_diversity(spark, d)).set_index("customer_id")
    raw = to_pandas(jobs.raw_transactions(spark, d).select("customer_id", "mcc_code", "tr_type", "term_id"))
    exact = raw.groupby("customer_id").nunique()
    for col, ex in (("mcc_approx", "mcc_code"), ("tr_type_approx", "tr_type"), ("term_approx", "term_id")):
        e = exact[ex].reindex(got.index)
        small = e <= 10
        assert (got.loc[small, col] == e[small]).all()
        assert ((got[col] - e).abs() <= 0.05 * e).all()


def test_streaming_a_folder_of_part_files(spark, sf0001, tmp_path):
    table = f"{tmp_path}/feed/card_tx.parquet"
    source = spark.read.parquet(f"{sf0001}/card_tx.parquet")
    source.repartition(3).write.parquet(table)
    n = source.count()
    out = str(tmp_path / "out")
    assert jobs.streaming_load_transactions(spark, f"{tmp_path}/feed", out=out).count() == n
    source.limit(10).write.mode("append").parquet(table)
    assert jobs.streaming_load_transactions(spark, f"{tmp_path}/feed", out=out).count() == n + 10


def test_later_calls_go_on_where_the_last_stopped(spark, sf0001, tmp_path):
    table = f"{tmp_path}/card_tx.parquet"
    source = spark.read.parquet(f"{sf0001}/card_tx.parquet")
    source.repartition(2).write.parquet(table)
    n = source.count()
    assert jobs.streaming_load_transactions(spark, str(tmp_path)).count() == n
    first = len(jobs.streaming_load_transactions(spark, str(tmp_path)).inputFiles())
    source.limit(10).coalesce(1).write.mode("append").parquet(table)
    grown = jobs.streaming_load_transactions(spark, str(tmp_path))
    assert grown.count() == n + 10
    assert first < len(grown.inputFiles()) <= first + 3
    assert jobs.streaming_activity_profile(spark, str(tmp_path)).agg({"rows": "sum"}).first()[0] == n + 10
    source.limit(5).write.mode("append").parquet(table)
    assert jobs.streaming_activity_profile(spark, str(tmp_path)).agg({"rows": "sum"}).first()[0] == n + 15


def test_a_replaced_file_is_another_feed(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/card_tx.parquet").toArrow()
    pq.write_table(rows.slice(0, 20), tmp_path / "card_tx.parquet")
    assert jobs.streaming_load_transactions(spark, str(tmp_path)).count() == 20
    pq.write_table(rows.slice(0, 7), tmp_path / "card_tx.parquet")
    assert jobs.streaming_load_transactions(spark, str(tmp_path)).count() == 7


def test_readers_of_the_profile_need_no_old_batches(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/card_tx.parquet")
    source.repartition(8).write.parquet(f"{tmp_path}/in/card_tx.parquet")
    profile = f"{tmp_path}/profile"
    stream = feed.stream_raw(spark, f"{tmp_path}/in/card_tx.parquet", files_per_batch=1)
    feed.track_activity(stream, profile, f"{tmp_path}/checkpoint", whole_every=3).awaitTermination()
    got = feed.read_activity(spark, profile)
    expected = source.groupBy("customer_id").count()
    assert {tuple(r) for r in got.select("customer_id", "rows").collect()} == {tuple(r) for r in expected.collect()}
    whole = spark.read.parquet(f"{profile}/batch_id=6")
    assert whole.count() == whole.select("customer_id").distinct().count()
    read = feed._updates(spark, profile).select("batch_id").distinct().collect()
    assert {r[0] for r in read} == {6, 7}


def test_empty_text_counts_as_a_terminal(spark):
    rows = spark.createDataFrame([(1, 5, 7, ""), (1, 5, 8, "x"), (1, None, 8, None)],
                                 "customer_id int, mcc_code int, tr_type int, term_id string")
    assert tuple(approx_code_diversity(rows).first()) == (1, 1, 2, 2)


def test_streaming_activity_matches_batch(spark, sf001, duck001, tmp_path):
    out = str(tmp_path / "activity")
    got = to_pandas(jobs.streaming_activity_profile(spark, sf001, out=out))
    restarted = to_pandas(jobs.streaming_activity_profile(spark, sf001, out=out))
    expected = duck001.execute(reference_sql("streaming_activity_profile")).df()
    assert_frames_match(got, expected, ["customer_id"], rtol=1e-9, atol=1e-6)
    assert_frames_match(restarted, expected, ["customer_id"], rtol=1e-9, atol=1e-6)
