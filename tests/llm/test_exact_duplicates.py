from __future__ import annotations

import hashlib
import random

from cardpulse.llm.exact_duplicates import SPACE, exact_duplicates
from tests.llm.texts import ODD, prose, table


def expected(rows):
    bare = {i: (t or "").translate(dict.fromkeys(map(ord, SPACE))) for i, t in rows}
    text = {i: t or "" for i, t in rows}
    out = {}
    for i, _ in rows:
        group = [j for j in bare if bare[j] == bare[i]]
        keep = min(group, key=lambda j: (-len(text[j]), j))
        out[i] = (keep, len(group), keep == i, hashlib.sha256(bare[i].encode()).hexdigest())
    return out


def test_groups_match_brute_force(spark):
    r = random.Random(1)
    base = [prose(r, 12) for _ in range(30)]
    texts = ODD + base + [t.replace(" ", r.choice(["  ", "\n", ""])) for t in base for _ in range(3)] + [base[0]] * 90
    docs = table(spark, texts)
    want = expected([(x.doc_id, x.text) for x in docs.collect()])
    for counters in (2, 1024):
        got = {x.doc_id: tuple(x)[1:] for x in exact_duplicates(docs, counters=counters).collect()}
        assert got == want


def test_repeated_rows_keep_one_and_no_rows_give_none(spark):
    docs = table(spark, ["same"]).union(table(spark, ["same"])).union(table(spark, ["same"]).selectExpr("null", *SCHEMA_REST))
    got = exact_duplicates(docs).collect()
    assert [x.group_size for x in got] == [3, 3, 3]
    assert sum(x.kept for x in got) == 1
    assert {x.keep_id for x in got} == {0}
    assert exact_duplicates(docs.limit(0)).count() == 0


SCHEMA_REST = ["text", "lang", "source", "n_chars", "kept", "component_id", "shard"]
