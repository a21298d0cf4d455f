"""Repair of conversations that lost their order of speakers: the cheapest edits
that leave an optional system turn and then pairs of user and assistant turns.

Turns are put in order once, over all conversations, and cut into pieces of at
most ``PIECE`` turns, so a conversation of any length is aligned by many tasks.
A piece is aligned with each length of the alternating sequence that could still
be cheapest, from each place in the sequence at which it may begin. The pieces'
results are then joined, which gives the edits of the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.staging import numbered, small_batches, stage

#: Most turns aligned at once; a power of two.
PIECE = 16
#: What edits cost. A turn that breaks off and stays costs MEND more.
REROLE, DELETE, INSERT, MEND = 1, 2, 5, 5

# Places in the sequence: nothing yet, after the system turn, after a user turn, after a full pair.
BEGIN, SYSTEM, OPEN, PAIR = "BSUE"
_AFTER = {"s": SYSTEM, "u": OPEN, "a": PAIR}
_LEGAL = {"su", "ua", "au"}
_SPACE = " \t\n\x0b\x0c\r"

Ways = dict[tuple[str, str], tuple[int, str]]


def _align(roles: str, faults: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that turn ``roles`` into ``target``, of equal ones the first in ASCII order, or None beyond ``limit``.

    Costs are filled from the end, and only in the band of cells that a path within the limit can cross."""
    n, m, never = len(roles), len(target), limit + 1

    def least(more: int) -> int:
        return INSERT * more if more > 0 else -DELETE * more

    band = [k for k in range(-n, m + 1) if least(k) + least(m - n - k) <= limit]
    if not band:
        return None
    stay = [never if f in "bd" else MEND if f == "t" else 0 for f in faults]
    change = {c: [0 if r == c else never if c == "s" else REROLE for r in roles] for c in set(target)}
    add = [never if c == "s" else INSERT for c in target]
    cost = [[never] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0
    for i in range(n, -1, -1):
        here, below = cost[i], cost[i + 1]
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            best = min(here[j], below[j] + DELETE)
            if j < m:
                best = min(best, here[j + 1] + add[j])
                if i < n:
                    best = min(best, below[j + 1] + stay[i] + change[target[j]][i])
            here[j] = best
    if cost[0][0] > limit:
        return None
    i, j, audit = 0, 0, []
    while i < n or j < m:
        now = cost[i][j]
        if i < n and cost[i + 1][j] + DELETE == now:
            i, edit = i + 1, "D"
        elif j < m and cost[i][j + 1] + add[j] == now:
            j, edit = j + 1, "I"
        else:
            edit = "K" if roles[i] == target[j] else "R"
            i, j = i + 1, j + 1
        audit.append(edit)
    return cost[0][0], "".join(audit)


@lru_cache(100_000)
def ways(roles: str, faults: str, starts: str) -> Ways:
    """The cheapest edits of a piece from each place in ``starts`` to each place where it can end."""
    stay = sum(f not in "bd" for f in faults)
    gone, nothing = DELETE * (len(roles) - stay), (DELETE * len(roles), "D" * len(roles))
    best: Ways = {(start, start): nothing for start in starts}
    if BEGIN in starts and (found := _align(roles, faults, "s", nothing[0])):
        best[BEGIN, SYSTEM] = found
    for start in starts:
        for head in ("", "s") if (BEGIN, SYSTEM) in best and start == BEGIN else ("",):
            hopeless = 0  # lengths in a row that cost too much; odd and even ones end at different places
            for off in range(len(roles) + 3):
                hopeless += 1
                for size in {stay - off, stay + off}:
                    if size <= len(head):
                        continue
                    target = (head + ("au" if start == OPEN else "ua") * size)[:size]
                    end = _AFTER[target[-1]]
                    low = gone + (INSERT * (size - stay) if size > stay else DELETE * (stay - size))
                    limit = best[start, end][0] if (start, end) in best else DELETE * len(roles) + (INSERT + MEND) * size
                    if low <= limit:
                        hopeless = 0
                        found = _align(roles, faults, target, limit)
                        if found and ((start, end) not in best or found < best[start, end]):
                            best[start, end] = found
                if hopeless > 1 and off > 1:
                    break
    return best


def _joined(parts: list[Ways]) -> Ways:
    """The cheapest edits of adjoining pieces. Two ways of one cost between the same places never begin one another,
    so the first of the joined audits in ASCII order consists of the first ones of the parts."""
    while len(parts) > 1:
        pairs = []
        for left, right in zip(parts[::2], parts[1::2], strict=False):
            both: Ways = {}
            for (start, middle), (cost, audit) in left.items():
                for (begin, end), (more, rest) in right.items():
                    if begin == middle:
                        way = cost + more, audit + rest
                        both[start, end] = min(way, both.get((start, end), way))
            pairs.append(both)
        parts = pairs + parts[len(pairs) * 2:]
    return parts[0]


def _cut(audit: str, sizes: list[int]) -> Iterator[str]:
    """The audit of each piece of so many turns. New turns belong to the piece of the turn after them, the last ones to the last piece."""
    at = 0
    for k, size in enumerate(sizes):
        begin = at
        while size:
            size -= audit[at] != "I"
            at += 1
        if k == len(sizes) - 1:
            at = len(audit)
        yield audit[begin:at]


_PART = "struct<first: bigint, place: string, roles: string, audit: string>"
_REPAIR = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
           f"parts array<{_PART}>")


def _follow(place: str, roles: str, audit: str) -> Iterator[tuple[int | None, str, str]]:
    """What an audit leaves: the number of each turn that stays, or None for a new one, its edit, and its role's initial."""
    turn = 0
    for edit in audit:
        if edit != "D":
            role = roles[turn] if edit == "K" else "a" if place == OPEN else "u"
            place = _AFTER[role]
            yield (None if edit == "I" else turn), edit, role
        turn += edit != "I"


def _repair(pieces: list) -> dict:
    """The edits and counts of one conversation from its pieces in order."""
    found = _joined([{(w["start"], w["end"]): (w["cost"], w["audit"]) for w in p["ways"]} for p in pieces])
    cost, audit = min(found[BEGIN, end] for end in (BEGIN, PAIR) if (BEGIN, end) in found)
    roles, faults = "".join(p["roles"] for p in pieces), "".join(p["faults"] for p in pieces)
    known = [p for p in pieces if p["low"] is not None]
    turns = sum(p["turns"] for p in known) - sum(a["high"] == b["low"] for a, b in zip(known, known[1:], strict=False))
    place, parts = BEGIN, []
    for p, own in zip(pieces, _cut(audit, [len(p["roles"]) for p in pieces]), strict=True):
        parts.append({"first": p["first"], "place": place, "roles": p["roles"], "audit": own})
        for *_, role in _follow(place, p["roles"], own):
            place = _AFTER[role]
    return {"gaps": known[-1]["high"] - known[0]["low"] + 1 - turns if known else 0,
            "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:], strict=False)),
            "cost": cost, "audit": audit, "parts": parts}


class Repairs(NamedTuple):
    """``conversations``: a row for each, with its faults and edits. ``turns``: the repaired turns, in the order of ``first`` and ``at``."""

    conversations: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repairs:
    """Find the cheapest edits that make every conversation of ``turns`` follow the order of speakers.

    Turns are taken by number, those without one first, and those of one number by role and then in an order that
    hangs on their text alone. Roles count by their first letter: s, u or a. A turn is blank without a character other
    than white space; else a duplicate if an earlier turn has its role and text; else truncated if it doesn't end in
    ``.``, ``!`` or ``?``. Blank and duplicate turns have to go (D); others may stay (K), change to user or assistant
    (R) or go, and new ones without text may be put in (I). Truncated turns that stay cost as much as a new one. Of
    the cheapest audits the first in ASCII order counts. Null roles and texts count as empty; rows without ``key`` are
    one conversation; whole numbers of turns missing between the first and the last are gaps. Other columns are ignored."""
    small_batches(turns.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = turns.select(F.col(key).alias("conv"), F.col(turn).cast("bigint").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                        body.alias("text"), F.md5(body.cast("binary")).alias("same"))
    order = ["conv", "turn", "role", "same", "copy"]  # copies may part, so that many of them don't meet in one task
    rows = numbered(rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order).drop("copy"),
                    "ordered-turns")

    firsts = rows.groupBy("conv", "role", "same").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1)).alias("last")
    marked = rows.select("row", "conv", "turn", F.rpad(F.substring("role", 1, 1), 1, " ").alias("role"), last).join(firsts, "row", "left")
    fault = (F.when(F.col("last") == "", "b").when(F.col("new").isNull(), "d")
             .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-"))
    marks = F.array_sort(F.collect_list(F.struct("row", "role", "fault")))
    pieces = (marked.select("row", "conv", "turn", "role", fault.alias("fault"))
              .groupBy("conv", F.shiftright("row", PIECE.bit_length() - 1).alias("piece"))
              .agg(F.min("row").alias("first"), F.min("turn").alias("low"), F.max("turn").alias("high"),
                   F.size(F.collect_set("turn")).alias("turns"), marks.alias("marks"))
              .select("conv", "first", "low", "high", "turns", F.array_join("marks.role", "").alias("roles"), F.array_join("marks.fault", "").alias("faults")))

    @F.udf("array<struct<start: string, end: string, cost: bigint, audit: string>>", useArrow=True)
    def piece_ways(first: int, roles: str, faults: str) -> list[dict]:
        # Only a piece at the start of a block of rows can continue a conversation.
        found = ways(roles, faults, BEGIN if first % PIECE else BEGIN + SYSTEM + OPEN + PAIR)
        return [{"start": s, "end": e, "cost": c, "audit": a} for (s, e), (c, a) in found.items()]

    whole = F.udf(_repair, "struct<" + _REPAIR + ">", useArrow=True)
    columns = ["first", "low", "high", "turns", "roles", "faults", "ways"]
    found = stage(pieces.withColumn("ways", piece_ways("first", "roles", "faults"))
                  .groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("pieces"))
                  .select("conv", whole("pieces").alias("r")).select("conv", "r.*"), "conversation-repairs")

    @F.udf("array<struct<at: int, turn: int, edit: string, initial: string>>", useArrow=True)
    def left(place: str, roles: str, audit: str) -> list[dict]:
        return [{"at": k, "turn": t, "edit": e, "initial": r} for k, (t, e, r) in enumerate(_follow(place, roles, audit))]

    kept = (found.select("conv", F.inline("parts")).select("conv", "first", F.inline(left("place", "roles", "audit")))
            .withColumn("new_role", F.when(F.col("edit") != "K", F.when(F.col("initial") == "u", "user").otherwise("assistant"))))
    old = (kept.where("edit != 'I'").withColumn("row", F.col("first") + F.col("turn")).join(rows.select("row", "role", "text"), "row")
           .select("conv", "first", "at", "edit", F.coalesce("new_role", "role").alias("role"), "text"))
    new = kept.where("edit = 'I'").select("conv", "first", "at", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repairs(found.drop("parts").withColumnRenamed("conv", key), old.unionByName(new).withColumnRenamed("conv", key))


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's turns, written ``role:text`` and joined by line breaks, in lowercase hex.

    ``turns`` are those of ``repair``. They pass in order, so a long conversation takes time but no memory."""
    small_batches(turns.sparkSession)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist(), strict=True):
                if running is None or conv != now:
                    if running is not None:
                        done.append({"conv": now, "sha256": running.hexdigest()})
                    now, running = conv, sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if running is not None:
            yield pa.RecordBatch.from_pylist([{"conv": now, "sha256": running.hexdigest()}], schema)

    kind = turns.schema[key].dataType
    schema = pa.schema([("conv", pa.string() if kind.simpleString() == "string" else pa.int64()), ("sha256", pa.string())])
    lines = turns.select(F.col(key).alias("conv"), "first", "at", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv").sortWithinPartitions("conv", "first", "at").select("conv", "line")
            .mapInArrow(digests, f"conv {kind.simpleString()}, sha256 string").withColumnRenamed("conv", key))
