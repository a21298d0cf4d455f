"""Finds passages of benchmark items in documents by a prefix-filtered set join.

A window is ``length`` consecutive words of an item; an item with fewer words is
one window. A document can only hold a window if it holds all of the window's
short shingles, so the rarest of them is a sufficient prefix to join on. How rare
a shingle is, is counted over all documents; windows with a shingle that no
document has are out. Where a document has the prefix of a window, the prefix's
place in the window and the document's length tell whether and where the window
would fit, and exactly that run of words is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.bit_table import BitTable
from cardpulse.llm.staging import numbered, stage
from cardpulse.llm.words import ALPHANUMERIC, pieces, scan, shingles

_SHINGLE = 3


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("item", pa.string()), ("window", pa.string()), ("length", pa.int32()), ("size", pa.int32()), ("keys", pa.list_(pa.int64()))])
        for batch in batches:
            for rows in pieces(batch, "text"):
                words, out = scan(rows["text"], ALPHANUMERIC), []
                for item, a, b in zip(rows["item"].to_pylist(), words.first, words.first[1:], strict=False):
                    n, size = min(length, b - a), min(_SHINGLE, b - a)
                    keys = shingles(words.code[a:b], np.array([0, b - a]), size)[0].view(np.int64) if n else []
                    out += [{"item": item, "window": words.text(i, i + n), "length": n, "size": size, "keys": keys[i - a:i - a + n - size + 1]}
                            for i in range(a, b - n + 1) if n]
                yield pa.RecordBatch.from_pylist(out, schema=kind)
    return run


def _count(table: BitTable, sizes: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch, "text"):
                words = scan(rows["text"], ALPHANUMERIC)
                for size in sizes:
                    codes = shingles(words.code, words.first, size)[0]
                    keys, n = np.unique(codes[table.find(codes)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])
    return run


def _candidates(table: BitTable, sizes: list[int], length: int):
    place = pa.list_(pa.struct([("key", pa.int64()), ("at", pa.int32()), ("lead", pa.int32()), ("context", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch, "text"):
                words = scan(rows["text"], ALPHANUMERIC)
                found: list[list[dict]] = [[] for _ in range(rows.num_rows)]
                for size in sizes:
                    codes, at = shingles(words.code, words.first, size)
                    hit = table.find(codes)
                    docs = np.searchsorted(words.first, at[hit], "right") - 1
                    wide = length if size == _SHINGLE else size  # shorter items are compared as they are
                    low = np.maximum(at[hit] - wide + size, words.first[docs])
                    high = np.minimum(at[hit] + wide, words.first[docs + 1])
                    for key, i, d, a, b in zip(codes[hit].view(np.int64).tolist(), at[hit].tolist(), docs.tolist(), low.tolist(), high.tolist(), strict=True):
                        found[d].append({"key": key, "at": i - int(words.first[d]), "lead": i - a, "context": words.text(a, b)})
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(np.diff(words.first)), pa.array(found, place)], ["id", "n_words", "found"])
    return run


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13, one_in: int = 20,
                  key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per row of ``docs``: ``key``, n_words, n_hit, items, spans, contaminated.

    A word is hit if it lies in any occurrence of a window; ``spans`` are the windows' word ranges, end
    exclusive, and ``items`` the sorted ids, as strings, of the items they come from. A document is
    contaminated if at least one in ``one_in`` of its words is hit. Null and empty texts have no words and are
    clean; so is everything if the benchmark has no words. Items without an id hit words but are not listed.
    Rows that repeat a key are judged each by itself; other columns are ignored."""
    windows = stage(benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
                    .mapInArrow(_windows(length), "item string, window string, length int, size int, keys array<bigint>")
                    .groupBy("window", "length", "size", "keys").agg(F.collect_set("item").alias("items")), "benchmark-windows")
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    keys = windows.select("window", "length", "items", F.posexplode("keys").alias("pos", "key"))
    counts = stage(docs.select(F.col(text).alias("text")).mapInArrow(_count(BitTable.of(keys, "key"), sizes), "key bigint, n bigint")
                   .groupBy("key").agg(F.sum("n").alias("n")), "shingle-counts")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "pos", "length", "items")).alias("r")
    prefixes = stage(keys.join(counts, "key", "left").groupBy("window").agg(rarest).where("r.n > 0").select("window", "r.*"),
                     "window-prefixes")
    scanned = numbered(
        docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
            _candidates(BitTable.of(prefixes, "key"), sizes, length),
            f"id {docs.schema[key].dataType.simpleString()}, n_words bigint, "
            "found array<struct<key: bigint, at: int, lead: int, context: string>>"), "candidates")
    fits = F.expr("lead >= pos and array_join(slice(split(context, ' '), lead - pos + 1, length), ' ') = window")
    hits = (scanned.select("row", F.inline("found")).join(prefixes, "key").where(fits)
            .groupBy("row").agg(
                F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("pos")).alias("start"),
                                                    (F.col("at") - F.col("pos") + F.col("length")).alias("end")))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.expr("aggregate(spans, named_struct('n', 0L, 'end', 0), (a, s) -> named_struct("
                     "'n', a.n + greatest(0, s.end - greatest(s.start, a.end)), 'end', greatest(a.end, s.end)), a -> a.n)")
    return (scanned.drop("found").join(hits, "row", "left")
            .select(F.col("id").alias(key), "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))))
