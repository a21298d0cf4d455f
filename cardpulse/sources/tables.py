"""Readers for the side tables, with checks on the ones that get collected or broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side tables the library collects to the Spark driver.
MAX_HOLIDAYS = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def collect_holidays(calendar: DataFrame) -> list[tuple[str, int, int]]:
    """The calendar as (name, month, day) triples, checked for size and validity."""
    rows = calendar.select("name", "month", "day").limit(MAX_HOLIDAYS + 1).collect()
    if len(rows) > MAX_HOLIDAYS:
        raise ValueError(f"holiday calendar has more than {MAX_HOLIDAYS} entries")
    out = []
    for r in sorted(rows, key=lambda r: r["name"]):
        m, d = int(r["month"]), int(r["day"])
        if not (1 <= m <= 12 and 1 <= d <= 31):
            raise ValueError(f"invalid holiday {r['name']}: month {m}, day {d}")
        out.append((r["name"], m, d))
    if len({n for n, _, _ in out}) != len(out):
        raise ValueError("holiday names must be unique")
    return out


def calendar_in_table_order(calendar: DataFrame) -> list[tuple[str, int, int]]:
    """Holidays ordered by (month, day, name): the feature column order."""
    return sorted(collect_holidays(calendar), key=lambda h: (h[1], h[2], h[0]))


def vector_dimension(vectors: DataFrame, column: str = "vector") -> int:
    """The common length of the word vectors; mixed lengths are rejected."""
    r = vectors.agg(F.min(F.size(column)).alias("lo"), F.max(F.size(column)).alias("hi")).first()
    if r["lo"] is None:
        raise ValueError("word-vector table is empty")
    if r["lo"] != r["hi"]:
        raise ValueError(f"word vectors have mixed lengths {r['lo']}..{r['hi']}")
    return int(r["lo"])
