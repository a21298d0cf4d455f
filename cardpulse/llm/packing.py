"""Packs documents into windows of fixed length that all hold the same mixture of sources.

Each source is a queue of tokens. A window owes every source its share of all
tokens; what a source got less (or more) than that is its deficit, which the
following windows carry on. Tokens are served one at a time to the source that is
owed most, which is deficit round-robin with a quantum of one token. Token i of a
source with n tokens is then served at the point (i + 1/2) / n of the whole, and
so the state before any window follows from the sources' totals alone: tasks cut
their documents at the right places without waiting for one another, no window is
put together by one task, and a source with most of the rows is as evenly spread as any.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.staging import numbered, stage, with_rank
from cardpulse.llm.subwords import encoder
from cardpulse.llm.words import pieces


def served(position: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Tokens that each source has put among the first ``position`` tokens of all (positions by sources)."""
    done = np.floor(position[:, None] / totals.sum() * totals + 0.5).astype(np.int64)
    done = np.clip(done, 0, totals)
    while len(off := np.flatnonzero(missing := position - done.sum(1))):
        now = done[off]
        due = np.where(now < totals, (now + 0.5) / totals, np.inf)
        past = np.where(now > 0, (now - 0.5) / totals, -np.inf)
        short = missing[off] > 0
        who = np.where(short, due.argmin(1), past.shape[1] - 1 - past[:, ::-1].argmax(1))
        done[off, who] += np.where(short, 1, -1)
    return done


def place(token: np.ndarray, queue: int, totals: np.ndarray) -> np.ndarray:
    """Position among all tokens at which a source's tokens are served, the inverse of ``served``."""
    due = ((token + 0.5) / totals[queue])[:, None]
    earlier = np.arange(len(totals)) < queue
    ahead = np.clip(np.floor(due * totals + 0.5), 0, totals).astype(np.int64)
    while True:
        last, following = (ahead - 0.5) / totals, (ahead + 0.5) / totals
        more = (ahead < totals) & ((following < due) | (following == due) & earlier)
        less = (ahead > 0) & ((last > due) | (last == due) & ~earlier)
        if not (more | less).any():
            return ahead.sum(1)
        ahead += more.astype(np.int64) - less


def groups(totals: np.ndarray, width: int) -> list[np.ndarray]:
    """Totals of at most ``width`` groups, of the up to ``width`` groups in each, and so on down to the sources."""
    levels = [totals]
    while len(levels[0]) > width:
        levels.insert(0, np.add.reduceat(levels[0], np.arange(0, len(levels[0]), width)))
    return levels


def way(source: int, levels: list[np.ndarray], width: int) -> list[tuple[np.ndarray, int]]:
    """For each level, the totals of the queues that take turns there, and which of them leads to the source."""
    at = [source // width ** k for k in reversed(range(len(levels)))]
    return [(totals[i - i % width:i - i % width + width], i % width) for totals, i in zip(levels, at, strict=True)]


def cuts(a: int, b: int, turns: list[tuple[np.ndarray, int]], window: int, step: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that hold tokens a to b of a source: their numbers, the source's first token in each, and its place there."""
    if b - a > step:
        parts = [np.stack(cuts(x, min(x + step, b), turns, window)) for x in range(a, b, step)]
        return tuple(np.unique(np.concatenate(parts, axis=1), axis=1))
    total = int(turns[0][0].sum())

    def number(token: np.ndarray) -> np.ndarray:
        for totals, queue in reversed(turns):
            token = place(token, queue, totals)
        return token // window

    low, high = number(np.array([a, b - 1]))
    near = np.arange(low - 1, high + 2) if high - low < b - a else np.unique(number(np.arange(a, b))[:, None] + [-1, 0, 1])
    near = near[(near >= 0) & (near * window < total)]
    edges = np.union1d(near, near + 1)
    own, ahead = np.minimum(edges * window, total), np.zeros(len(edges) - 1, np.int64)
    for totals, queue in turns:
        state = served(own, totals)
        ahead += np.diff(state, axis=0)[:, :queue].sum(1)
        own = state[:, queue]
    keep = (own[1:] > a) & (own[:-1] < b) & (own[1:] > own[:-1]) & (np.diff(edges) == 1)
    return edges[:-1][keep], own[:-1][keep], ahead[keep]


def _tokenise(tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part = encoder(tokenizer), TaskContext.get().partitionId()
        tail, served_here = np.array([end], codes.dtype).tobytes(), Counter()
        for batch in batches:
            for rows in pieces(batch, "text"):
                ids = [x + tail for x in codes.encode(rows["text"])]
                starts = []
                for s, x in zip(rows["source"].to_pylist(), ids, strict=True):
                    starts.append(served_here[s])
                    served_here[s] += len(x) // codes.dtype.itemsize
                yield pa.RecordBatch.from_arrays([
                    rows["id"], pa.array([part] * len(ids), pa.int32()), rows["source"], pa.array(starts, pa.int64()),
                    pa.array([len(x) // codes.dtype.itemsize for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "part", "source", "start", "n", "ids"])
    return run


def _cut(totals: np.ndarray, window: int, width: int):
    levels = groups(totals, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch, "ids"):
                yield from cut(rows)

    def cut(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        queue, start, n = (rows[c].to_numpy(zero_copy_only=False) for c in ("queue", "start", "n"))
        ids = rows["ids"].to_pylist()
        out = []
        for q in np.unique(queue):
            mine, turns = np.flatnonzero(queue == q), way(int(q), levels, width)
            mine = mine[np.argsort(start[mine], kind="stable")]
            for run in np.split(mine, np.flatnonzero(start[mine][1:] != (start[mine] + n[mine])[:-1]) + 1):
                lo, hi = start[run[0]], start[run[-1]] + n[run[-1]]
                number, first, ahead = cuts(lo, hi, turns, window)
                edges = np.union1d(start[run], np.maximum(first, lo))
                doc, at = np.searchsorted(start[run], edges, "right") - 1, np.searchsorted(first, edges, "right") - 1
                out.append(np.stack([run[doc], edges - start[run][doc], np.diff(edges, append=hi), number[at],
                                     ahead[at] + edges - first[at]]))
        doc, begin, length, number, offset = np.concatenate(out, axis=1)
        size = np.array([len(x) for x in ids]) // n
        tokens = [np.frombuffer(x, f"<u{size[i]}").astype("<u4").tobytes() for i, x in enumerate(ids)]
        yield pa.RecordBatch.from_arrays([
            rows["id"].take(pa.array(doc)), pa.array(begin), pa.array(length), pa.array(n[doc]), pa.array(number), pa.array(offset),
            pa.array([tokens[d][4 * a:4 * b] for d, a, b in zip(doc.tolist(), begin.tolist(), (begin + length).tolist(), strict=True)], pa.binary())],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"])
    return run


def pack(docs: DataFrame, tokenizer: str, end: int = 1, window: int = 2048, key: str = "doc_id", text: str = "text",
         source: str = "source", queues: int = 64) -> DataFrame:
    """One row per piece: ``key``, start and length in its document, doc_tokens, sequence_id, offset, token_ids.

    Every text is encoded, and ``end`` follows it; a null text is empty. Each token lies in one piece, every
    window but the last is full, and each holds its share of every source, to a few tokens. Null is a source too.
    Up to ``queues`` sources take turns with each other; more form groups that take turns, and share their group's
    turns in the same way. Rows that repeat a key are documents of their own, and other columns are ignored. No rows
    give no rows. token_ids are little-endian unsigned 32-bit integers."""
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), name.alias("source"))
    kind = docs.schema["id"].dataType.simpleString()
    tokens = stage(docs.mapInArrow(_tokenise(tokenizer, end), f"id {kind}, part int, source string, start bigint, n bigint, ids binary"), "packing-tokens")
    order = Window.partitionBy("source").orderBy("part")
    sums = stage(tokens.groupBy("part", "source").agg(F.sum("n").alias("n")).withColumn("before", F.sum("n").over(order) - F.col("n")), "packing-offsets")
    sources = with_rank(numbered(sums.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "source"), "packing-sources"))
    totals = sources.select("rank", "n").toArrow().sort_by("rank")["n"].to_numpy()
    offsets = sums.drop("n").join(sources.select("source", F.col("rank").alias("queue")), "source")
    placed = (tokens.join(offsets, ["part", "source"])
              .select("id", "queue", (F.col("start") + F.col("before")).alias("start"), "n", "ids"))
    return placed.mapInArrow(_cut(totals, window, queues), f"id {kind}, start bigint, length bigint, doc_tokens bigint, "
                             "sequence_id bigint, offset bigint, token_ids binary").withColumnRenamed("id", key)
