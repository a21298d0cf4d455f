"""A document filter learnt from weak labels.

Several rough labellers look for one fault each and vote to reject a document or
stay silent. Hand-made labels, where there are any, vote as one more, also to keep.
Expectation-maximisation over the counts of all documents' vote patterns estimates
how often each labeller is right, and from that how likely each pattern means a bad
document. These likelihoods train a linear scorer over hashed words, word
beginnings and the labellers' votes, which then judges every document by its text.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.staging import small_batches, stage
from cardpulse.llm.words import ALPHANUMERIC, Words, fingerprints, pieces, scan

#: Abuse in English. Labelled documents teach the scorer that of other languages.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*+<=>@[\\]^_`{|}~!"))
CAPITALS = np.isin(np.arange(256), range(65, 91))
SMALL = np.isin(np.arange(256), range(97, 123))
BITS = 20
#: Lengths in bytes of the beginnings of words that are features where one in OFTEN words has them. Inflected and compound
#: words share them, and in a long text nearly all occur once.
HEADS = (4, 5, 6, 7)
OFTEN = 64
#: Votes.
KEEP, SILENT, REJECT = 0, 1, 2
#: Texts without a hand-made label that a labeller rejects.
VOTED = 3
#: The labellers look for clear faults: of good documents they reject this share at most.
FALSE_ALARMS = 0.005
LABELLERS = ("symbols", "capitals", "repeats", "variety", "insults")


def _votes(words: Words, texts: pa.Array) -> np.ndarray:
    """Whether each labeller (a column) rejects each text. Style is not judged below five words."""
    n = np.diff(words.first)
    doc = np.repeat(np.arange(len(n)), n)
    size = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts.cast(pa.large_string())], np.int64)
    bounds = np.concatenate([[0], np.cumsum(size)])

    def bytes_in(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[words.data])])[bounds])

    again = np.zeros(len(doc), bool)
    again[1:] = (words.code[1:] == words.code[:-1]) & (doc[1:] == doc[:-1])
    order = np.lexsort((words.code, doc))
    new = np.ones(len(doc), bool)
    new[1:] = (words.code[order][1:] != words.code[order][:-1]) | (doc[1:] != doc[:-1])
    count = np.maximum(n, 1)
    capitals = bytes_in(CAPITALS)
    abuse = np.bincount(doc[np.isin(words.code, _codes(INSULTS))], minlength=len(n))
    style = np.stack([
        bytes_in(SYMBOLS) >= 0.5 * count, capitals >= 0.5 * np.maximum(1, capitals + bytes_in(SMALL)),
        np.bincount(doc[again], minlength=len(n)) >= 0.2 * count,
        np.bincount(doc[new], minlength=len(n)) <= 1.5 * np.sqrt(count)], axis=1)
    return np.column_stack([style & (n >= 5)[:, None], abuse > 0])


def _codes(words: tuple[str, ...]) -> np.ndarray:
    return scan(pa.array(words), ALPHANUMERIC).code


def _features(words: Words, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, frequent beginnings of words, and rejecting labellers of each text, and where each text's begin."""
    n = np.diff(words.first)
    doc = np.repeat(np.arange(len(n)), n).astype(np.int64)

    def of(text: np.ndarray, code: np.ndarray) -> np.ndarray:
        return text << BITS | (code >> np.uint64(64 - BITS)).astype(np.int64)

    text, labeller = np.nonzero(_votes(words, texts))
    found = [of(doc, words.code), of(text, _codes(LABELLERS)[labeller] ^ np.uint64(1 << 63))]
    for size in HEADS:
        head, times = np.unique(of(doc, fingerprints(words.data, words.start, np.minimum(words.end, words.start + size)) ^ np.uint64(1 << 62)), return_counts=True)
        found.append(head[times * OFTEN >= n[head >> BITS]])
    both = np.unique(np.concatenate(found))
    return (both & (1 << BITS) - 1).astype(np.int32), np.searchsorted(both >> BITS, np.arange(len(words.first)))


def _runs(texts: pa.Array, size: int = 1 << 20):
    """Slices of ``texts`` of bounded length where single texts allow it."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    for part in pieces(batch, "text", size):
        yield part["text"]


def vote_pattern(texts: pa.Array) -> pa.Array:
    """The labellers' votes on each text as one number."""
    places = 1 << np.arange(len(LABELLERS))
    found = [_votes(scan(t, ALPHANUMERIC), t) @ places for t in _runs(texts)]
    return pa.array(np.concatenate([*found, np.empty(0, int)]).astype(np.int32))


def text_features(texts: pa.Array) -> pa.Array:
    """The hashed features of each text."""
    parts = [pa.array([], pa.list_(pa.int32()))]
    for t in _runs(texts):
        codes, first = _features(scan(t, ALPHANUMERIC), t)
        parts.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(codes)))
    return pa.concat_arrays(parts)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Likelihood that each vote pattern means reject, and each labeller's votes (class by labeller by vote).

    ``patterns`` has a row of votes for each pattern that occurs ``counts`` times. The first guess is that any
    vote to reject is right, unless there is one to keep."""
    labellers = patterns.shape[1]
    bad = np.where((patterns == REJECT).any(1) & ~(patterns == KEEP).any(1), 0.9, 0.05)
    votes = np.zeros((2, labellers, 3))
    for _ in range(rounds):
        weight = np.stack([(1 - bad) * counts, bad * counts])
        for v in (KEEP, SILENT, REJECT):
            votes[:, :, v] = weight @ (patterns == v) + 0.5
        votes /= votes.sum(2, keepdims=True)
        excess = np.maximum(0, votes[0, :, REJECT] - FALSE_ALARMS)
        votes[0, :, REJECT] -= excess
        votes[0, :, SILENT] += excess
        log = np.log((weight.sum(1) + 1) / (counts.sum() + 2))[:, None] + sum(np.log(votes[:, k, patterns[:, k]]) for k in range(labellers))
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
        if np.abs(new - bad).max() < 1e-6:
            break
        bad = new
    return bad, votes


def fit_scorer(features: list[np.ndarray], bad: np.ndarray, times: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    """The features that count, their weights, and the bias, by logistic regression on likelihoods.

    Each document counts ``times`` times. Only features that differ between good and bad documents by four standard errors get a weight, so the many
    others of a long text cannot add up. The errors follow from the documents at hand, however many others these stand for."""
    of_bad, of_all, found = np.zeros((3, 1 << BITS))
    blocks = [slice(i, i + 1000) for i in range(0, len(features), 1000)]
    for block in blocks:
        column, size = np.concatenate(features[block]), [len(f) for f in features[block]]
        of_bad += np.bincount(column, np.repeat((bad * times)[block], size), 1 << BITS)
        of_all += np.bincount(column, np.repeat(times[block], size), 1 << BITS)
        found += np.bincount(column, minlength=1 << BITS)
    weights = np.stack([(1 - bad) * times, bad * times])
    n = weights.sum(1) + 0.5
    real = n ** 2 / ((weights ** 2).sum(1) + 0.5)
    of_good, of_bad = (of_all - of_bad) / n[0], of_bad / n[1]
    share = np.clip((of_good * real[0] + of_bad * real[1]) / real.sum(), 0, 1)
    error = np.sqrt(share * (1 - share) * (1 / real).sum()) + 1e-12
    chosen = (np.abs(of_bad - of_good) > 4 * error) & (found >= 5)
    used = np.flatnonzero(chosen)
    kept = [f[chosen[f]] for f in features]
    row = np.repeat(np.arange(len(kept)), [len(f) for f in kept])
    column = np.searchsorted(used, np.concatenate([*kept, np.empty(0, np.int32)]))
    weight = np.append(np.zeros(len(used)), np.log(n[1] / n[0]))
    momentum, scale = np.zeros(len(weight)), np.zeros(len(weight))
    for step in range(1, rounds + 1):  # Adam over the whole sample
        score = weight[-1] + np.bincount(row, weight[column], len(bad))
        gap = (1 / (1 + np.exp(-np.clip(score, -500, 500))) - bad) * times
        slope = np.append(np.bincount(column, gap[row], len(used)), gap.sum()) / max(1, times.sum())
        slope[:-1] += 1e-4 * weight[:-1]
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
        weight -= 0.05 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return used, weight[:-1], float(weight[-1])


class Filter(NamedTuple):
    """A fitted scorer: the features that count, in order, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def likelihood(self, text: Column | str) -> Column:
        """How likely the text is bad, from 0 to 1."""
        used, values, bias = self.features, self.weights, self.bias

        @F.arrow_udf("double")
        def judge(texts: pa.Array) -> pa.Array:
            weight, out = np.zeros(1 << BITS), [np.empty(0)]
            weight[used] = values
            for t in _runs(texts):
                codes, first = _features(scan(t, ALPHANUMERIC), t)
                doc = np.repeat(np.arange(len(t)), np.diff(first))
                out.append(1 / (1 + np.exp(-np.clip(bias + np.bincount(doc, weight[codes], len(t)), -500, 500))))
            return pa.array(np.concatenate(out))

        return judge(text)


def fit(docs: DataFrame, labels: DataFrame | None = None, sample: int = 10_000, key: str = "doc_id", text: str = "text") -> Filter:
    """Fit a filter on ``docs``. ``labels`` has ``key`` and a boolean ``reject`` for some of them.

    Vote patterns are counted over all documents. The scorer learns from distinct texts: about ``sample`` each of those rejected by hand, those kept
    by hand, and the others with votes, or all where there are fewer. Copies count once, as rejected if any of them is. Null and empty texts get
    votes without opinion. Without documents the filter keeps all."""
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    vote, features = F.arrow_udf(vote_pattern, "int"), F.arrow_udf(text_features, "array<int>")
    judged, hand = rows.select("id", F.xxhash64("text").alias("same"), vote("text").alias("pattern")), F.lit(SILENT)
    if labels is not None:
        judged = judged.join(labels.groupBy(F.col(key).alias("id")).agg(F.bool_or("reject").alias("reject")), "id", "left")
        hand = F.when(F.col("reject"), REJECT).when(~F.col("reject"), KEEP).otherwise(SILENT)
    judged = stage(judged.select("same", "pattern", hand.alias("hand")), "quality-votes")

    counted = judged.groupBy("pattern", "hand").count().toPandas()
    if not len(counted):
        return Filter(np.empty(0, np.int64), np.empty(0), -10.0)
    rejects = counted["pattern"].to_numpy(np.int64)[:, None] >> np.arange(len(LABELLERS)) & 1
    bad, _ = estimate(np.column_stack([np.where(rejects, REJECT, SILENT), counted["hand"]]), counted["count"].to_numpy(float))
    likelihood = dict(zip(zip(counted["pattern"], counted["hand"], strict=True), bad, strict=True))

    texts = (judged.groupBy("same").agg(F.first("pattern").alias("pattern"), F.coalesce(F.max(F.when(F.col("hand") != SILENT, F.col("hand"))), F.lit(SILENT)).alias("hand"))
             .withColumn("kind", F.when((F.col("hand") == SILENT) & (F.col("pattern") != 0), VOTED).otherwise(F.col("hand"))))
    sizes = {r["kind"]: r["count"] for r in texts.groupBy("kind").count().collect()}
    stands_for = dict(sizes)
    if KEEP in sizes:  # documents nobody has judged may hide faults that only hand-made labels know; those kept by hand stand in for them
        stands_for[KEEP] += stands_for.pop(SILENT, 0)
    part = F.pmod("same", F.lit(1 << 30))
    wanted = [(F.col("kind") == k) & (part < int(min(1.0, sample / sizes[k]) * (1 << 30))) for k in stands_for]
    chosen = texts.where(reduce(Column.__or__, wanted))
    learnt = (rows.select(F.xxhash64("text").alias("same"), "text").join(F.broadcast(chosen), "same")
              .groupBy("same", "pattern", "hand", "kind").agg(F.first("text").alias("text"))
              .select("same", "pattern", "hand", "kind", features("text").alias("features")).toArrow().sort_by("same"))
    lists = learnt["features"].combine_chunks()
    codes = np.split(lists.values.to_numpy(), lists.offsets.to_numpy()[1:-1])
    learnt = learnt.drop_columns(["features"]).to_pandas()
    taken = learnt["kind"].value_counts()
    times = np.array([stands_for[k] / taken[k] for k in learnt["kind"]], float)
    bad = np.array([likelihood.get((p, h), float(h == REJECT)) for p, h in zip(learnt["pattern"], learnt["hand"], strict=True)])
    return Filter(*fit_scorer(codes, bad, times))
