"""Lookup joins whose broadcast rests on a measured size.

Lookup tables (one row per code, per calendar day, per code and fold) are
small in practice, but their size comes from the data. Each is broadcast
only when a bound on its rows, measured with a cheap job on the data (a
distinct count of the key column, or the row count of a written table), is
within a limit; a larger table is joined with a shuffle join instead, which
adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def distinct_counts(df: DataFrame, *cols: str) -> dict[str, int]:
    """Exact number of distinct values of each column, in one job.

    Partial aggregates hold only distinct values, so the job is a narrow scan
    plus a shuffle of at most (tasks x distinct values) rows.
    """
    row = df.agg(*[F.count_distinct(c).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def lookup_side(table: DataFrame, bound: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``table`` hinted for broadcast when ``bound`` (its most rows) is within ``limit``."""
    return F.broadcast(table) if bound <= limit else table
