from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardpulse.llm.language_model import document_scores, train, vocabulary, word_scores
from cardpulse.llm.words import fingerprints
from tests.conftest import scale_dir
from tests.llm.texts import ODD, prose, table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def spelled(word, logs):
    """The sum over all segmentations, one by one."""
    known = vocabulary(PATH)

    def ways(rest):
        if not rest:
            return 1.0
        total = 0.0
        for n in range(1, len(rest) + 1):
            code = fingerprints(np.frombuffer(rest, np.uint8), np.array([0]), np.array([n]))[0]
            at = np.searchsorted(known.code, code)
            if at < len(known.code) and known.code[at] == code:
                total += math.exp(logs[at]) * ways(rest[n:])
        return total
    return math.log(ways(b" " + word.encode()))


def test_words_sum_over_all_segmentations():
    weight = vocabulary(PATH).weight
    logs = np.log(weight / weight.sum())
    words = ["a", "the", "other", "straße", "中", "🙂x", "\0", "thereon"]
    got = word_scores(pa.array([*words, "x" * 70_000]), PATH, logs)
    assert got[:-1] == pytest.approx([spelled(w, logs) for w in words])
    assert np.isfinite(got[-1])


def test_training_raises_the_likelihood(spark):
    counts = Counter(prose(random.Random(1), 3000).split())
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    words, n = pa.array(list(counts)), np.array(list(counts.values()))
    totals = [float(word_scores(words, PATH, train(df, PATH, rounds=k)) @ n) for k in (0, 1, 2, 3)]
    assert totals == sorted(totals) and totals[1] > totals[0] + 1000


@pytest.mark.parametrize("frequent", [0, 5, 1 << 17])
def test_base_scores_match_plain_counts(spark, frequent):
    r = random.Random(2)
    docs = table(spark, ODD + [prose(r, r.randint(1, 80)) for _ in range(50)])
    got = {x.doc_id: x for x in document_scores(docs, F.col("doc_id") % 5 == 2, PATH, frequent=frequent).collect()}
    tokens = {x.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), x.text or "")), None] for x in docs.collect()}
    count = Counter(t for i, ts in tokens.items() if i % 5 != 2 for t in ts)
    size = count.total() + len(count) + 1
    for i, ts in tokens.items():
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (i % 5 == 2, len(ts), count.total())
        assert got[i].n_known == sum(count[t] > 0 for t in ts)
        assert got[i].base_score == pytest.approx(sum(math.log10((count[t] + 1) / size) for t in ts))
        assert got[i].score < 0


def test_held_out_texts_are_likelier_than_under_smoothed_whole_words(spark):
    docs = spark.read.parquet(f"{scale_dir('sf0.01')}/documents.parquet")
    rows = document_scores(docs, F.col("doc_id") % 7 == 2, PATH).where("held_out").collect()
    unknown = sum(x.n_tokens - x.n_known for x in rows)
    # Counts of whole words give every unknown word a full share of its own; spread over some 10**8 possible words it is 8 digits less.
    assert sum(x.score for x in rows) > sum(x.base_score for x in rows) - 8 * unknown
    assert sum(x.score for x in rows) > 1.2 * sum(x.base_score for x in rows)


def test_odd_tables(spark):
    docs = table(spark, ["a b", None])
    assert document_scores(docs.limit(0), F.lit(False), PATH).count() == 0
    assert {(x.n_known, x.train_tokens) for x in document_scores(docs.union(docs), F.lit(True), PATH).collect()} == {(0, 0)}
