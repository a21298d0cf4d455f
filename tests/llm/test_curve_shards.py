from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.llm.curve_shards import curve_shards, hilbert_index, write_shards
from cardpulse.session import run_dir
from tests.llm.texts import table


@pytest.mark.parametrize(("bits", "axes"), [(1, 2), (4, 2), (3, 3), (2, 4), (5, 1)])
def test_curve_visits_each_cell_once_and_moves_one_step_at_a_time(bits, axes):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    walk = cells[np.argsort(index)]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_narrow(spark):
    docs = table(spark, ["x" * (i * 37 % 501) for i in range(997)]).withColumn("source", F.coalesce("source", F.lit("src0")))
    rows = curve_shards(docs, ["lang", "source", "n_chars"], 40, "doc_id").collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len({r.doc_id for r in rows}) == 997
    assert set(sizes) == set(range(40)) and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(n))
    hit = [len({r.shard for r in rows if r.source == "src3"}), len({r.shard for r in rows if r.n_chars < 60})]
    assert max(hit) < 25


def test_odd_tables(spark):
    docs = table(spark, [None] * 5)
    same = docs.union(docs).withColumn("doc_id", F.lit(None).cast("bigint")).withColumn("rank", F.lit("kept"))
    got = curve_shards(same, ["lang", "source", "n_chars"], 3, "doc_id")
    assert sorted(Counter(r.shard for r in got.collect()).values()) == [3, 3, 4]
    assert got.columns == [c for c in same.columns if c != "shard"] + ["shard", "slot"]
    assert {r.rank for r in got.collect()} == {"kept"}
    assert curve_shards(docs.limit(0), ["lang", "source", "n_chars"], 3, "doc_id").count() == 0


def test_written_shards_hold_all_rows(spark):
    path = run_dir(spark, "test-shards")
    write_shards(curve_shards(table(spark, ["a"] * 50), ["source", "n_chars"], 4, "doc_id"), path)
    assert spark.read.parquet(path).groupBy("shard").count().count() == 4
