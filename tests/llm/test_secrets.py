from __future__ import annotations

import random
import re

import pytest

from cardpulse.llm.secrets import ACCESS_KEY, ASSIGNED, CHAT_TOKEN, HEXADECIMAL, PRIVATE_KEY, RULES, Rule, secrets, trigrams
from tests.conftest import scale_dir
from tests.llm.texts import ODD, prose, table


def expected(text):
    found = []
    for rank, r in enumerate(RULES):
        pattern = "[0-9a-f]+" if r is HEXADECIMAL else r.pattern
        least = 32 if r is HEXADECIMAL else r.least
        found += [(m.start(), rank, r.kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[r.group]) >= least]
    return sorted(found)


def compare(docs):
    got = sorted((str(x.doc_id), [tuple(s) for s in x.spans]) for x in secrets(docs).collect())
    assert got == sorted((str(x.doc_id), expected(x.text)) for x in docs.collect())
    return {s[2] for _, spans in got for s in spans}


def test_trigram_queries():
    assert trigrams("AKIA[A-Z]+") == [{"aki", "kia"}]
    assert trigrams("(?i)(pass|word?)x") == [{"pas", "ass", "ssx"}, {"wor"}]
    assert trigrams("(abc)+d") == [{"abc"}]
    assert trigrams("(abc)*de") == trigrams("[0-9a-f]{32,}") == trigrams("abc|d") == []
    assert frozenset({"api", "key"}) in trigrams(ASSIGNED.pattern)


def test_spans_match_a_plain_search(spark):
    # All credentials here are made up for the test.
    r = random.Random(9)
    parts = ["password", "PassWd", "token", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", "abc", "abcdefgh12", "AKIA", "AKIAABCDEFGH1234",
             "0123456789abcdef" * 2, "deadbeef", "é", "🙂", "\n", "K", "-----BEGIN RSA PRIVATE KEY-----", "xoxb-1234567890-abc", "secret"]
    texts = ODD + [prose(r, 20) for _ in range(20)] + ["".join(r.choice(parts) for _ in range(r.randint(1, 25))) for _ in range(400)]
    assert compare(table(spark, [*texts, "token=secret: abcdefgh12", "ab" * 16 + " x" * 9000 + " password = hunter2hunter2"])) == {r.kind for r in RULES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents(spark, folder):
    assert compare(spark.read.parquet(f"{scale_dir(folder)}/documents.parquet"))


def test_odd_tables(spark):
    docs = table(spark, ["token: abcdefghij"]).selectExpr("cast(null as bigint) doc_id", "text", "text spans")
    assert [len(x.spans) for x in secrets(docs.union(docs)).collect()] == [1, 1]
    assert secrets(docs.limit(0)).count() == 0
    assert [len(x.spans) for x in secrets(docs, [Rule("letters", "[a-z]+")]).collect()] == [2]
    assert {PRIVATE_KEY, CHAT_TOKEN, ACCESS_KEY} < set(RULES)
