from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from cardpulse.llm.components import components
from cardpulse.llm.near_duplicates import near_duplicates
from tests.conftest import scale_dir
from tests.llm.texts import ODD, prose, table


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def root_of(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def expected(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    shared, holders = defaultdict(int), defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    for h in holders.values():
        for pair in combinations(sorted(h), 2):
            shared[pair] += 1
    links = [p for p, n in shared.items() if 100 * n >= 75 * (len(sets[p[0]]) + len(sets[p[1]]) - n)]
    root = root_of(links, sets)
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def edited(r, text, n):
    words = text.split()
    for _ in range(n):
        words[r.randrange(len(words))] = "new" + str(r.randrange(10**6))
    return " ".join(words)


def test_families_of_copies_match_brute_force(spark):
    r = random.Random(5)
    texts = list(ODD)
    for _ in range(12):  # each copy is close to the original, and many are not close to one another
        base = prose(r, 150)
        texts += [edited(r, base, r.randint(1, 8)) for _ in range(12)] + [base, base.upper() if base.isascii() else base]
    chain = prose(r, 100).split()  # each text is close to the next only
    texts += [" ".join(chain[k * 8:] + prose(r, k * 8).split()) for k in range(8)]
    docs = table(spark, texts, first=50)
    got = {x.doc_id: tuple(x)[1:] for x in near_duplicates(docs).collect()}
    assert got == expected([(x.doc_id, x.text) for x in docs.collect()])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents_match_brute_force(spark, folder):
    docs = spark.read.parquet(f"{scale_dir(folder)}/documents.parquet").dropDuplicates(["doc_id"]).where("doc_id is not null")
    got = {x.doc_id: tuple(x)[1:] for x in near_duplicates(docs).collect()}
    assert got == expected([(x.doc_id, x.text) for x in docs.collect()])


def test_repeated_rows_and_no_rows(spark):
    docs = table(spark, ["one two three four five six"])
    got = near_duplicates(docs.union(docs)).collect()
    assert sorted(tuple(x) for x in got) == [(0, 2, 0, False), (0, 2, 0, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert [tuple(x) for x in near_duplicates(docs.selectExpr("doc_id", "cast(null as string) text")).collect()] == [(0, 0, 0, True)]


@pytest.mark.parametrize("shape", ["path", "star", "random"])
def test_components(spark, shape):
    r = random.Random(6)
    edges = {"path": [(i, i + 1) for i in range(60)], "star": [(i, 99) for i in range(60)],
             "random": [(r.randrange(200), r.randrange(200)) for _ in range(110)]}[shape] + [(7, 7), (None, 3)]
    nodes = {n for e in edges[:-2] for n in e}
    got = {x.node: x.root for x in components(spark.createDataFrame(edges, "x bigint, y bigint")).collect()}
    assert {n: got.get(n, n) for n in nodes} == root_of(edges[:-2], nodes)
