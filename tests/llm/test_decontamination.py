from __future__ import annotations

import random
import re

import pytest

from cardpulse.llm.decontamination import contamination
from tests.conftest import scale_dir
from tests.llm.texts import ODD, prose, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def expected(docs, items, length=13):
    windows = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - length + 1)) if w else ():
            windows.setdefault(tuple(w[i:i + length]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words_of(text), set(), set()
        for i in range(len(w)):
            for n in sizes:
                if items_here := windows.get(tuple(w[i:i + n])) if i + n <= len(w) else None:
                    hit.update(range(i, i + n))
                    found |= items_here
        out.append((doc, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def compare(docs, benchmark):
    got = [(x[0], x.n_words, x.n_hit, list(x["items"]), x.contaminated) for x in contamination(docs, benchmark).collect()]
    assert sorted(got, key=str) == expected([(x.doc_id, x.text) for x in docs.collect()], [(x.item_id, x.text) for x in benchmark.collect()])
    return got


def test_matches_brute_force(spark):
    r = random.Random(8)
    items = [prose(r, n) for n in (1, 2, 3, 4, 12, 13, 14, 30, 60)]
    items += [items[-1], f"{prose(r, 5)} {items[-1]}", "a a a a a a a a a a a a a a a", "", None, "!!"]
    texts = ODD + [prose(r, 300) for _ in range(20)] + ["a " * 40, "a\x00a-A_a" * 5]
    for item in items[:12]:
        for cut in (0, 1, 3):
            body = item.split()[cut:]
            texts += [" ".join(body).upper() if r.random() < 0.2 else ",\n".join(body), f"{prose(r, 30)} {' '.join(body)}! {prose(r, 400)}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = compare(table(spark, texts), benchmark)
    assert {True, False} == {x[-1] for x in got if x[2]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents_match_brute_force(spark, folder):
    got = compare(*(spark.read.parquet(f"{scale_dir(folder)}/{t}.parquet") for t in ("documents", "benchmark")))
    assert any(x[-1] for x in got)


def test_odd_tables(spark):
    docs, items = table(spark, ["one two three", None]), spark.createDataFrame([(1, "one two")], "item_id int, text string")
    twice = contamination(docs.union(docs), items.union(items)).collect()
    assert sorted(x.n_hit for x in twice) == [0, 0, 2, 2]
    assert contamination(docs.limit(0), items).count() == 0
    assert {x.n_hit for x in contamination(docs, items.limit(0)).collect()} == {0}
    assert [x["items"] for x in contamination(docs, items.selectExpr("cast(null as int) item_id", "text")).where("n_hit > 0").collect()] == [[]]
