"""Materialised code-score tables: written once per input, reused afterwards."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCORE_TABLES = {"mcc": "mcc_scores", "tr": "tr_scores"}


def input_key(spark: SparkSession, *paths: str) -> str:
    """A key for the present state of the tables at ``paths``: every file's name, size and time of change."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    row = files.agg(F.count("h"), F.bit_xor("h")).first()
    return hashlib.sha1(repr((paths, *row)).encode("utf-8")).hexdigest()[:16]


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def materialize_scores(spark: SparkSession, path: str, compute) -> DataFrame:
    """The score tables under ``path``: read when both exist, else computed by
    ``compute()`` (a (dict, code, ...) frame), written as two tables and read back.
    """
    parts = {d: _try_read(spark, f"{path}/{name}") for d, name in SCORE_TABLES.items()}
    if any(p is None for p in parts.values()):
        # Computed once into a staging table, then split into the two small tables.
        compute().write.mode("overwrite").parquet(f"{path}/_staged")
        scores = spark.read.parquet(f"{path}/_staged")
        for d, name in SCORE_TABLES.items():
            (scores.where(F.col("dict") == d).coalesce(1)
             .write.mode("overwrite").parquet(f"{path}/{name}"))
        parts = {d: spark.read.parquet(f"{path}/{name}") for d, name in SCORE_TABLES.items()}
    return parts["mcc"].unionByName(parts["tr"])
