"""Lookup joins: broadcast under the measured bound, shuffle join above it."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardpulse.operators.joins import distinct_counts, lookup_side


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "a")], "code int, t string")
    assert distinct_counts(df, "code", "t") == {"code": 3, "t": 2}


def test_broadcast_only_within_limit(spark):
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(1000).select(F.col("id"), (F.col("id") % 10).alias("code"))
        table = spark.range(10).select(F.col("id").alias("code"), (F.col("id") * 2).alias("score"))
        small = rows.join(lookup_side(table, 10, limit=100), "code", "left")
        large = rows.join(lookup_side(table, 1000, limit=100), "code", "left")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large) and "SortMergeJoin" in _plan(large)
        assert sorted(small.collect()) == sorted(large.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
