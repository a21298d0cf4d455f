from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.llm.quality import KEEP, REJECT, SILENT, estimate, fit
from tests.conftest import scale_dir
from tests.llm.texts import ODD, prose, table


def test_accuracies_are_recovered_from_votes_alone():
    r = np.random.default_rng(1)
    bad = r.random(50_000) < 0.2
    finds = [0.9, 0.6, 0.3]
    votes = np.stack([np.where(r.random(len(bad)) < np.where(bad, f, 0.002), REJECT, SILENT) for f in finds] + [np.full(len(bad), SILENT)], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    likelihood, shares = estimate(patterns, counts)
    assert shares[1, :3, REJECT] == pytest.approx(finds, abs=0.03)
    assert likelihood[(patterns[:, 0] == REJECT)].min() > 0.9 > 0.2 > likelihood[(patterns == SILENT).all(1)][0]


def test_held_out_documents(spark):
    docs = spark.read.parquet(f"{scale_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{scale_dir('sf0.1')}/labels.parquet").withColumn("reject", (F.col("quality") == 0) | (F.col("toxic") == 1))
    held_out = F.col("doc_id") % 5 == 1
    bad = fit(docs, labels.where(~held_out)).likelihood("text") > 0.5
    rows = docs.join(labels.where(held_out), "doc_id").select("reject", "quality", "lang", bad.alias("bad")).collect()
    good = [x.bad for x in rows if not x.reject]
    assert len(good) > 500 and sum(good) <= 0.01 * len(good)
    assert np.mean([x.bad for x in rows if x.quality == 0]) > 0.95
    assert np.mean([x.bad for x in rows if x.reject and x.lang == "en"]) > 0.95
    abuse = {lang: [x.bad for x in rows if x.reject and x.quality == 1 and x.lang == lang] for lang in ("de", "es", "fr")}
    assert np.mean(sum(abuse.values(), [])) > 0.5
    assert all(np.mean(found) > 1 / 3 for found in abuse.values())  # some languages have few labelled cases to learn from


def test_abuse_is_learnt_from_labels_and_odd_texts_stay(spark):
    # The abusive words are made up for the test.
    r = random.Random(3)
    texts = ODD + [prose(r, 40) for _ in range(300)] + [f"{prose(r, 20)} grumbok {prose(r, 20)} fnarfel" for _ in range(100)]
    docs = table(spark, texts)
    labels = docs.where("doc_id % 2 = 0").select("doc_id", F.coalesce(F.col("text").contains("grumbok"), F.lit(False)).alias("reject"))
    judged = docs.select("doc_id", "text", (fit(docs, labels).likelihood("text") > 0.5).alias("bad")).collect()
    assert len(judged) == len(texts)
    assert all(x.bad == ("grumbok" in (x.text or "")) for x in judged)
    assert {KEEP, SILENT, REJECT} == {0, 1, 2}


def test_few_labels_in_a_large_corpus_all_teach(spark):
    # The abusive word is made up for the test.
    r = random.Random(5)
    texts = [prose(r, 40) for _ in range(2400)] + [f"{prose(r, 20)} grumbok {prose(r, 20)}" for _ in range(80)]
    docs = table(spark, texts)
    labels = docs.where("doc_id < 100 or doc_id >= 2440").select("doc_id", F.col("text").contains("grumbok").alias("reject"))
    judged = docs.select("text", (fit(docs, labels, sample=150).likelihood("text") > 0.5).alias("bad")).collect()
    assert [x.bad for x in judged] == ["grumbok" in x.text for x in judged]


def test_stems_that_long_clean_texts_hold_by_chance(spark):
    # The abusive stem is made up for the test. Each clean text has it once.
    r = random.Random(7)

    def compound() -> str:
        return "grumbok" + "".join(r.choices("abcdefgh", k=5))

    texts = [f"{prose(r, 150)} {compound()} {prose(r, 150)}" for _ in range(400)]
    texts += [" ".join(f"{prose(r, 25)} {compound()}" for _ in range(5)) for _ in range(100)]
    docs = table(spark, texts)
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") >= 400).alias("reject"))
    judged = docs.select("doc_id", (fit(docs, labels).likelihood("text") > 0.5).alias("bad")).collect()
    assert all(x.bad == (x.doc_id >= 400) for x in judged)


def test_odd_tables(spark):
    docs = table(spark, ["one two", None])
    for known in (docs, docs.limit(0), docs.union(docs)):
        assert [x[0] <= 0.5 for x in docs.select(fit(known).likelihood("text")).collect()] == [True, True]
