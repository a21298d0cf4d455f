"""Secrets in texts, found through a trigram index.

From each rule's pattern follows which three-letter sequences any match must
contain, as alternatives of sets. An inverted index over all documents lists where
these sequences occur, whatever their case; postings are intersected within a set
and united over alternatives, and only the documents left are searched with the
pattern. A pattern without such sequences, like one of hexadecimal digits, is tried
on every document. All steps are SQL functions, so no text leaves Spark's engine.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from re import _parser as regex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.staging import numbered, stage


class Rule(NamedTuple):
    """``pattern`` is read alike by Python and Java and never matches nothing. A match counts if its ``group`` has
    ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", 0, 16)
HEXADECIMAL = Rule("hex", r"[0-9a-f]{32,}")
#: The first line of a private key file, and a chat service's tokens.
PRIVATE_KEY = Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
CHAT_TOKEN = Rule("chat", r"xox[abprs]-[0-9A-Za-z-]{10,}")
RULES = (ASSIGNED, ACCESS_KEY, HEXADECIMAL, PRIVATE_KEY, CHAT_TOKEN)


def trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match holds all of one of them. Empty if some matches need none."""
    def cut(ways):
        return [(have | {run[i:i + 3] for i in range(len(run) - 2)}, "") for have, run in ways]

    def follow(items, ways):
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                ways = [(have, run + chr(value).lower()) for have, run in ways]
            elif name == "SUBPATTERN":
                ways = follow(value[-1], ways)
            elif name == "BRANCH":
                ways = [w for branch in value[1] for w in follow(branch, ways)]
            elif name == "MAX_REPEAT" and value[0]:
                ways = cut(follow(value[2], ways))
            else:
                ways = cut(ways)
        return ways

    found = {frozenset(have) for have, _ in cut(follow(regex.parse(pattern), [(frozenset(), "")]))}
    return [] if frozenset() in found else sorted(found, key=sorted)


def trigram_index(docs: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """``gram`` and ``id`` for each of the ``wanted`` trigrams that occurs in a document."""
    lower = docs.select("id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(g)), F.lit(g)) for g in wanted)))
    return lower.select("id", F.explode(held).alias("gram"))


def _matches(rule: Rule) -> Column:
    """Lengths of the gaps before each match, of the matches, and whether they count."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def lengths(parts: Column) -> Column:
        return F.transform(parts, lambda part: F.length(part))

    whole = lengths(F.regexp_extract_all(text, pattern, F.lit(0)))
    own = whole if rule.group == 0 else lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group)))
    return F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"), whole.alias("size"),
                        F.transform(own, lambda n: n >= rule.least).alias("counts"))


def secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key`` and spans, an array of start, rank, kind and end.

    Matches of one rule do not overlap, those of different rules may. Places count code points, and ends are
    exclusive. Spans are ordered by start, then by the rules' order, which is ``rank``. Null texts have none. Rows
    that repeat a key are searched each by itself, and other columns are ignored."""
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    queries = {r.kind: trigrams(r.pattern) for r in rules}
    wanted = sorted({g for sets in queries.values() for s in sets for g in s})
    if wanted:
        postings = stage(trigram_index(docs, wanted), "trigram-postings")
        has = {g: F.bool_or(F.col("gram") == g) for g in wanted}
        asked = [F.when(reduce(or_, (reduce(and_, (has[g] for g in sorted(s))) for s in sets)), F.lit(kind))
                 for kind, sets in queries.items() if sets]
        candidates = postings.groupBy("id").agg(F.array_compact(F.array(*asked)).alias("kinds")).where("size(kinds) > 0")
        candidates = stage(candidates.withColumnRenamed("id", "found"), "secret-candidates")
        docs = docs.join(candidates, F.col("id").eqNullSafe(F.col("found")), "left").drop("found")
    else:
        docs = docs.withColumn("kinds", F.lit(None).cast("array<string>"))
    tried = [F.when((F.array_contains("kinds", r.kind) if queries[r.kind] else F.lit(True)) & F.rlike("text", F.lit(r.pattern)), _matches(r)).alias(f"m{i}")
             for i, r in enumerate(rules)]
    rows = numbered(docs.select("id", "text", "kinds").select("id", *tried), "secret-matches")

    order = Window.partitionBy("row", "rank").orderBy("pos")
    spans = None
    for i, r in enumerate(rules):
        part = rows.where(f"m{i} is not null").select("row", F.lit(i).alias("rank"), F.lit(r.kind).alias("kind"), F.posexplode(f"m{i}").alias("pos", "m"))
        spans = part if spans is None else spans.unionByName(part)
    end = F.sum(F.col("m.gap") + F.col("m.size")).over(order)
    spans = (spans.where("m.size is not null").withColumn("end", end).where("m.counts")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct((F.col("end") - F.col("m.size")).alias("start"), "rank", "kind", "end"))).alias("spans")))
    return rows.select("row", "id").join(spans, "row", "left").select(
        F.col("id").alias(key), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
