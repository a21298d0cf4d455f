"""From a crawl to packed training sequences: the stages in order, each over all
that its predecessor kept.

An id names a document. Where rows share one, a document stays if any of them does."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm import decontamination, exact_duplicates, near_duplicates, packing, quality, queries
from cardpulse.llm.staging import stage


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one of ``ids``, null being an id like any other."""
    ids = ids.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learnt filter takes for junk or abuse."""
    return docs.where(quality.fit(docs, queries.hand_labels(spark, sf_dir)).likelihood("text") <= 0.5)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose texts differ in white space only."""
    return _only(docs, exact_duplicates.exact_duplicates(docs).where("kept")).dropDuplicates(["doc_id", "text"])


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _only(docs, near_duplicates.near_duplicates(docs).where("kept"))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more, and all others of their ids, null included."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    dirty = found.where("contaminated").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(dirty, F.col("doc_id").eqNullSafe(F.col("_id")), "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of 2,048 that each hold the same mixture of sources."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("benchmark passages", clean_of_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
