"""Exact duplicates, with the most frequent texts dealt with before any shuffle.

Texts are equal when they are identical after all ASCII white space is deleted.
A Misra-Gries summary of every partition finds the digests that may hold a large
share of all rows. Their groups are counted exactly, and the winners, at most
``counters`` of them, are broadcast, so that copies of a viral text never meet
in one task. All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.llm.staging import numbered

SPACE = " \t\n\x0b\x0c\r"


def _summaries(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = held.add(batch["digest"].value_counts(), fill_value=0)
            if len(held) > counters:
                held = held - held.nlargest(counters + 1).iloc[-1]
                held = held[held > 0]
        yield pd.DataFrame({"digest": held.index.astype(object), "n": held.to_numpy(dtype="int64")})
    return summarise


def frequent_digests(rows: DataFrame, counters: int) -> list[bytes]:
    """At most ``counters`` digests, among them each that fills over two in ``counters`` of all rows."""
    least = max(2, rows.count() // counters + 1)
    found = (rows.select("digest").mapInPandas(_summaries(counters), "digest binary, n bigint")
             .groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return [bytes(r["digest"]) for r in found.collect()]


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = 1024) -> DataFrame:
    """One row per row of ``docs``: ``key``, keep_id, group_size, kept, text_sha256.

    In each group the row with the most code points in its original text stays; of several, the one
    with the smallest key (null last); of rows that repeat a key too, one. A null text counts as empty,
    and texts without any letter form one group. Other columns are ignored. No rows give no rows."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = numbered(docs.select(F.col(key).alias("id"), (-F.length(body)).alias("shorter"),
                                F.unhex(F.sha2(F.translate(body, SPACE, "").cast("binary"), 256)).alias("digest")),
                    "exact-duplicates")
    spark = docs.sparkSession
    best = F.min(F.struct("shorter", F.col("id").isNull().alias("unnamed"), "id", "row"))
    frequent = F.broadcast(spark.createDataFrame([(d,) for d in frequent_digests(rows, counters)], "digest binary"))
    winners = rows.join(frequent, "digest").groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
    kind = winners.schema
    winners = F.broadcast(spark.createDataFrame(winners.collect(), kind))
    split = rows.join(winners, "digest", "left")
    group = Window.partitionBy("digest")
    rare = (rows.join(frequent, "digest", "left_anti")
            .withColumn("best", best.over(group)).withColumn("group_size", F.count("*").over(group)))
    both = split.where(F.col("group_size").isNotNull()).unionByName(rare)
    return both.select(F.col("id").alias(key), F.col("best.id").alias("keep_id"), "group_size",
                       (F.col("row") == F.col("best.row")).alias("kept"),
                       F.lower(F.hex("digest")).alias("text_sha256"))
