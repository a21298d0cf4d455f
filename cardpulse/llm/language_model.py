"""Likelihood of documents under a subword lattice.

A word is spelled by pieces of an existing vocabulary in many ways. The model's
probability of a word is the sum over all of them, found by a forward recursion in
log space, and a document's is the product over its words and its end. The
vocabulary's own scores say how the pieces rank; by Zipf's law that gives first
weights. Expected piece counts over the distinct words of all training documents
then replace them. Every byte is a piece too, so no text is impossible. A word of
the training documents is also one piece as a whole, with its count less a fixed
discount; the discounts of all words are what the spellings by smaller pieces share.

Words are counted over all documents. The most frequent ones, a fixed number, are
looked up where the documents are read; only the others are shuffled, and none of
these can be frequent enough to overload a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.staging import numbered, stage
from cardpulse.llm.words import NOT_SPACE, Words, fingerprints, pieces, scan

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CHUNK = 1 << 16


class Vocabulary(NamedTuple):
    """Sorted fingerprints of the pieces, whose word mark is a space, and weights from their scores."""

    code: np.ndarray
    weight: np.ndarray
    longest: int


@lru_cache
def vocabulary(path: str) -> Vocabulary:
    """The pieces of a sentencepiece model that lower-case words can hold, and all single bytes."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    weight = {bytes([b]): 1 / model.get_piece_size() for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if b" " not in piece[1:] and not any(65 <= b <= 90 for b in piece):
                weight[piece] = max(weight.get(piece, 0), 1 / (1 - model.get_score(i)))
    data = np.frombuffer(b"".join(weight), np.uint8)
    end = np.cumsum([len(p) for p in weight])
    code = fingerprints(data, np.concatenate([[0], end[:-1]]), end)
    order = np.argsort(code)
    return Vocabulary(code[order], np.array(list(weight.values()))[order], max(map(len, weight)))


def _edges(data: np.ndarray, first: np.ndarray, words: Vocabulary) -> np.ndarray:
    """For each length and start, the number of the piece that lies there, or -1."""
    limit = np.repeat(first[1:], np.diff(first))
    found = np.full((min(words.longest, int(np.diff(first).max())), len(data)), -1, np.int32)
    for size in range(1, len(found) + 1):
        start = np.flatnonzero(np.arange(len(data)) + size <= limit)
        code = fingerprints(data, start, start + size)
        at = np.minimum(np.searchsorted(words.code, code), len(words.code) - 1)
        found[size - 1, start] = np.where(words.code[at] == code, at, -1)
    return found


def _sum(x: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of exponentials of each column."""
    top = x.max(0)
    return top + np.log(np.exp(x - top).sum(0))


def _forward(first: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Log weight of all ways to spell each word up to each place; words are sorted by length, longest first."""
    length, begin = np.diff(first), first[:-1] + np.arange(len(first) - 1)
    ahead = np.zeros(first[-1] + len(length))
    for j in range(1, int(length[0]) + 1):
        n = int(np.searchsorted(-length, -j, "right"))
        back = np.arange(1, min(j, len(edge)) + 1)[:, None]
        ahead[begin[:n] + j] = _sum(ahead[begin[:n] + j - back] + edge[back - 1, first[:n] + j - back])
    return ahead


def _backward(first: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """The same from each place to the end of its word."""
    length, last = np.diff(first), first[1:] + np.arange(len(first) - 1)
    behind = np.zeros(first[-1] + len(length))
    for j in range(1, int(length[0]) + 1):
        n = int(np.searchsorted(-length, -j, "right"))
        on = np.arange(1, min(j, len(edge)) + 1)[:, None]
        behind[last[:n] - j] = _sum(behind[last[:n] - j + on] + edge[on - 1, first[1:n + 1] - j])
    return behind


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, bytes and offsets of words, each with a space in front, by falling length."""
    raw = [b" " + w.encode() for w in texts.to_pylist()]
    length = np.array([len(w) for w in raw], np.int64)
    order = np.argsort(-length, kind="stable")
    part = np.cumsum(length[order]) // _CHUNK
    for rows in np.split(order, np.flatnonzero(np.diff(part)) + 1) if len(raw) else ():
        yield rows, np.frombuffer(b"".join([raw[i] for i in rows]), np.uint8), np.concatenate([[0], np.cumsum(length[rows])])


def word_scores(texts: pa.Array, path: str, logs: np.ndarray) -> np.ndarray:
    """Natural log probability of each lower-case word, over all its segmentations."""
    out, logs = np.empty(len(texts)), np.append(logs, -np.inf)
    for rows, data, first in _chunks(texts):
        ahead = _forward(first, logs[_edges(data, first, vocabulary(path))])
        out[rows] = ahead[first[1:] + np.arange(len(rows))]
    return out


def _expected(path: str, logs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, padded = np.zeros(len(logs) + 1), np.append(logs, -np.inf)
        for batch in batches:
            times = batch["n"].to_numpy(zero_copy_only=False)
            for rows, data, first in _chunks(batch["word"]):
                piece = _edges(data, first, vocabulary(path))
                ahead, behind = _forward(first, padded[piece]), _backward(first, padded[piece])
                size, start = np.nonzero(piece >= 0)
                word = np.searchsorted(first, start, "right") - 1
                own = piece[size, start]
                share = ahead[start + word] + padded[own] + behind[start + word + size + 1] - ahead[first[word + 1] + word]
                total += np.bincount(own, np.exp(share) * times[rows][word], len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])
    return run


def train(counts: DataFrame, path: str, rounds: int = 2) -> np.ndarray:
    """Natural log probabilities of the vocabulary's pieces, from ``counts`` (word, n)."""
    weight = vocabulary(path).weight
    logs = np.log(weight / weight.sum())
    for _ in range(rounds):
        found = counts.select("word", "n").mapInArrow(_expected(path, logs), "piece bigint, n double").groupBy("piece").agg(F.sum("n")).collect()
        total = np.full(len(logs), 0.01)
        for piece, n in found:
            total[piece] += n
        logs = np.log(total / total.sum())
    return logs


def _texts_of(words: Words, which: np.ndarray) -> pa.Array:
    """The chosen words in lower case (A-Z only)."""
    size = words.end[which] - words.start[which]
    bounds = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(bounds[-1]) + np.repeat(words.start[which] - bounds[:-1], size)
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(bounds), pa.py_buffer(_LOWER[words.data[at]])).cast(pa.string())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in pieces(batch, "text", 1 << 24):
            words = scan(rows["text"], NOT_SPACE)
            code, which, row = np.unique(words.code, return_index=True, return_inverse=True)
            own = np.repeat(~rows["held_out"].to_numpy(zero_copy_only=False).astype(bool), np.diff(words.first))
            yield pa.RecordBatch.from_arrays([
                pa.array(code.view(np.int64)), _texts_of(words, which), pa.array(np.bincount(row, own, len(code)).astype(np.int64)),
                pa.array(np.bincount(row, minlength=len(code)))], ["code", "word", "n", "everywhere"])


def _look_up(code: np.ndarray, values: np.ndarray):
    """Sums of ``values`` (known, base, score) over the frequent words of each document; the codes of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch, "text"):
                words = scan(rows["text"], NOT_SPACE)
                doc = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
                at = np.minimum(np.searchsorted(code, words.code), max(0, len(code) - 1))
                hit = code[at] == words.code if len(code) else np.zeros(len(at), bool)
                sums = [np.bincount(doc[hit], v[at[hit]], rows.num_rows).astype(float) for v in values]
                rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[~hit], np.arange(rows.num_rows + 1)), pa.int32()),
                                                pa.array(words.code[~hit].view(np.int64)))
                yield pa.RecordBatch.from_arrays([rows["id"], rows["held_out"], pa.array(np.diff(words.first)), *map(pa.array, sums), rare],
                                                 ["id", "held_out", "n_words", "known", "base", "score", "rare"])
    return run


def _most_frequent(table: DataFrame, most: int) -> DataFrame:
    """The rows of the words that occur most often ``everywhere``, at most ``most`` of them.

    Words are counted by steps of their frequency, so no task and not Spark's driver ever holds more rows than that."""
    step = F.floor(8 * F.log2("everywhere"))
    total, least = 0, None
    for r in table.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += r["count"]
        if total > most:
            break
        least = r["step"]
    return table.where(F.lit(False) if least is None else step >= least)


def document_scores(docs: DataFrame, held_out: Column, path: str, key: str = "doc_id", text: str = "text", frequent: int = 1 << 17) -> DataFrame:
    """One row per row of ``docs``: ``key``, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The models learn from rows whose ``held_out`` is not true, and score all. Tokens are the words in lower case
    (A-Z only) and one end. base_score is the log10 probability under counts of whole words with one added to each,
    and score that under the lattice, whose probabilities over all texts sum to one. A null or empty text has the end alone; without training rows every word is
    unknown. Rows that repeat a key count and are scored each; other columns are ignored."""
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stage(texts.mapInArrow(_count, "code bigint, word string, n bigint, everywhere bigint").groupBy("code", "word")
                   .agg(F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere")), "word-counts")
    documents = texts.where("not held_out").count()
    seen = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))).first()
    tokens, distinct = seen[0] + documents, seen[1] + (documents > 0)
    logs = train(counts.where("n > 0").select("word", F.lit(1).alias("n")), path)
    discount = (seen[2] + 1) / (seen[2] + 2 * seen[3] + 2)
    spare = (discount * seen[1] + 1) / (tokens + 2)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                batch["code"], batch["everywhere"], pa.array((n > 0).astype(float)), pa.array(np.log10((n + 1) / (tokens + distinct + 1))),
                pa.array(np.logaddexp(np.log(np.maximum(n - discount, 1e-300) / (tokens + 2)), np.log(spare) + word_scores(batch["word"], path, logs)) / np.log(10))],
                ["code", "everywhere", "known", "base", "score"])

    table = stage(counts.mapInArrow(score, "code bigint, everywhere bigint, known double, base double, score double"), "word-scores")
    top = _most_frequent(table, frequent).drop("everywhere").toPandas()
    code = top["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(code)
    values = top[["known", "base", "score"]].to_numpy(float)[order].T.copy()
    rows = numbered(texts.mapInArrow(_look_up(code[order], values), f"id {docs.schema[key].dataType.simpleString()}, held_out boolean, n_words bigint, "
                                     "known double, base double, score double, rare array<bigint>"), "document-scores")
    rest = (rows.select("row", F.explode("rare").alias("code")).join(table, "code").groupBy("row")
            .agg(*(F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "score"))))

    def total(name: str, of_end: float) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0)) + F.lit(float(of_end))

    return rows.join(rest, "row", "left").select(
        F.col("id").alias(key), "held_out", (F.col("n_words") + 1).alias("n_tokens"), total("known", documents > 0).cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), total("base", np.log10((documents + 1) / (tokens + distinct + 1))).alias("base_score"),
        total("score", np.log10((documents + 1) / (tokens + 2))).alias("score"))
