from __future__ import annotations

import random
import re

from cardpulse.llm.repetition import LINE_LIMIT, RUN_LIMITS, repetition
from tests.llm.texts import ODD, prose, table

SPACE = " \t\n\x0b\x0c\r"


def inside_runs(words, size):
    runs = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    return {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(size)}


def expected(text):
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    lines, seen, repeated = text.split("\n"), set(), []
    for line in lines:
        if line.strip(SPACE):
            if line in seen:
                repeated.append(line)
            seen.add(line)
    chars = sum(map(len, words))
    run_chars = [sum(len(words[i]) for i in inside_runs(words, n)) for n in RUN_LIMITS]
    line_chars = sum(len(w) for line in repeated for w in re.findall(f"[^{SPACE}]+", line))
    eight = len(inside_runs(words, 8))
    failed = len(words) < 20 or 100 * eight > 30 * len(words)
    clean = line_chars <= LINE_LIMIT * chars and all(c <= m * chars for c, m in zip(run_chars, RUN_LIMITS.values(), strict=True))
    return (len(words), chars, len(re.findall(r"[#*$%&|<>]", text)), len(repeated), eight, line_chars, run_chars, failed, not failed and clean)


def test_measures_match_brute_force(spark):
    r = random.Random(5)
    texts = [*ODD, "same words " * 60, "# one *\n\n# one *\r\n# one *\n" * 3, "Word word " * 4, "last line\nlast line", "\n\nx\n\n", "x\n"]
    for _ in range(40):
        part = prose(r, r.randint(3, 12))
        texts.append(r.choice([" ", "\n"]).join([prose(r, r.randint(5, 60)), part, prose(r, r.randint(5, 40)), part, prose(r, 9)]))
    docs = table(spark, texts)
    got = {x.doc_id: tuple(x)[1:] for x in repetition(docs).collect()}
    assert got == {x.doc_id: expected(x.text) for x in docs.collect()}
    assert {row[-1] for row in got.values()} == {True, False}


def test_long_text_and_repeated_and_missing_rows(spark):
    r = random.Random(6)
    text = prose(r, 60_000)
    docs = table(spark, [text, text]).selectExpr("cast(null as bigint) AS doc_id", "text", "1 AS n_words", "2 AS id")
    got = repetition(docs).collect()
    assert [x.doc_id for x in got] == [None, None]
    assert got[0] == got[1]
    assert got[0].n_words == 60_000
    assert repetition(docs.limit(0)).count() == 0
