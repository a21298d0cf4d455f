from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

from cardpulse.llm import turn_repair
from cardpulse.llm.turn_repair import conversation_digests, repair

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id bigint, turn bigint, role string, text string, row string, first string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def cheapest(turns, insert=5):
    """The least (cost, audit) by trying every edit at every turn."""
    @lru_cache(None)
    def rest(i, place, added):
        out = [(0, "")] if i == len(turns) and place in ("", "a") else []
        if i < len(turns):
            role, fault = turns[i]
            out.append(add(2, "D", rest(i + 1, place, 0)))
            if fault in "-t":
                for new in "sua":
                    if (place, new) in NEXT and (new == role or new != "s"):
                        edit = ("K", 0) if new == role else ("R", 1)
                        out.append(add(edit[1] + 5 * (fault == "t"), edit[0], rest(i + 1, new, 0)))
        if added < 2:
            out.extend(add(insert, "I", rest(i, new, added + 1)) for new in "ua" if (place, new) in NEXT)
        return min(out, default=(10 ** 9, ""))

    def add(cost, edit, tail):
        return cost + tail[0], edit + tail[1]

    return rest(0, "", 0)


def expected(rows):
    rows = sorted(rows, key=lambda x: (x.turn is not None, x.turn or 0, x.role or ""))
    marks, seen = [], set()
    for x in rows:
        role, text = x.role or "", x.text or ""
        bare = text.rstrip(SPACE)
        fault = "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "-"
        seen.add((role, text))
        marks.append((role[:1] or " ", fault))
    cost, audit = cheapest(tuple(marks))
    lines, place, i = [], "", 0
    for edit in audit:
        if edit in "IR":
            place = "a" if place == "u" else "u"
        elif edit == "K":
            place = marks[i][0]
        if edit != "D":
            role = rows[i].role if edit == "K" else {"u": "user", "a": "assistant"}[place]
            lines.append(f"{role}:{'' if edit == 'I' else rows[i].text}")
        i += edit != "I"
    numbers = {x.turn for x in rows} - {None}
    faults = [f for _, f in marks]
    roles = [r for r, _ in marks]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in "bdt"],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)), cost, audit), "\n".join(lines)


def check(spark, rows):
    turns = spark.createDataFrame([(*r, "r", "f") for r in rows], SCHEMA).repartition(5)
    by_conv = {}
    for x in turns.collect():
        by_conv.setdefault(x.conv_id, []).append(x)
    want = {c: expected(v) for c, v in by_conv.items()}
    found = repair(turns)
    got = {x.conv_id: tuple(x)[1:] for x in found.conversations.collect()}
    assert got == {c: w for c, (w, _) in want.items()}
    digests = {x.conv_id: x.sha256 for x in conversation_digests(found.turns).collect()}
    assert digests == {c: sha256(text.encode()).hexdigest() for c, (_, text) in want.items() if text}
    return got


def made_up(r, conv, n):
    """Chat turns made up for the test, with every kind of fault. Turns of one number have different roles or are equal."""
    out = []
    for t in range(n):
        role = r.choice(["system", "user", "user", "assistant", "assistant", "tool", None]) if r.random() < 0.3 else ("user", "assistant")[t % 2]
        text = r.choice(["Yes.", "Why?", "cut off", f"No {t}! \n", f"Text {t}.", f"Text {t}.", f"Text {t}.", "", " \n", None])
        out.append((conv, t + r.choice([0, 0, 0, 1000]), role, text))
        out.extend([out[-1]] * (r.random() < 0.1))
    return out


def test_repairs_match_trying_every_edit(spark):
    r = random.Random(2)
    rows = [x for c in range(300) for x in made_up(r, c, r.randint(1, 9))]
    rows += [(None, None, "user", "Hello?"), (None, None, "assistant", "Hello.")]
    rows += [(1000, t, "system", "x.") for t in range(3)] + [(1001, 0, "assistant", "é.")]
    got = check(spark, rows)
    assert {e for x in got.values() for e in x[-1]} == set("KRD")


def test_long_conversations_are_joined_from_pieces(spark):
    r = random.Random(3)
    check(spark, [x for c, n in enumerate([700, 64, 65, 128, 300]) for x in made_up(r, c, n)])


def test_clean_conversation_and_no_rows(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    turns = spark.createDataFrame([(7, t, role, f"Text {t}.", "", "") for t, role in enumerate(roles)], SCHEMA)
    found = repair(turns)
    assert tuple(found.conversations.first()) == (7, 0, 0, 0, 0, 0, 0, "KKKKK")
    assert [x.role for x in found.turns.orderBy("first", "at").collect()] == roles
    none = repair(turns.limit(0))
    assert none.conversations.count() == none.turns.count() == conversation_digests(none.turns).count() == 0


def test_new_turns_where_they_are_cheap(monkeypatch):
    monkeypatch.setattr(turn_repair, "INSERT", 1)
    r, added = random.Random(4), 0
    for _ in range(500):
        turns = tuple((r.choice("suau "), r.choice("----bdt")) for _ in range(r.randint(1, 7)))
        found = turn_repair.ways.__wrapped__("".join(a for a, _ in turns), "".join(b for _, b in turns), "B")
        best = min(found[w] for w in (("B", "B"), ("B", "E")) if w in found)
        assert best == cheapest(turns, insert=1)
        left = list(turn_repair._follow("B", "".join(a for a, _ in turns), best[1]))
        assert "".join(role for *_, role in left).removeprefix("s") == "ua" * (len(left) // 2)
        assert all((turn is None) == (edit == "I") for turn, edit, _ in left)
        added += "I" in best[1]
    assert added
