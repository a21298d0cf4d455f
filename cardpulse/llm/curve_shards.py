"""Shards along a Hilbert curve through the documents' metadata.

Each metadata column is cut into cells that hold about equal numbers of rows.
The cells' grid is walked along a Hilbert curve, which keeps neighbours in every
dimension close, and the walk is cut into runs of equal row counts. A shard then
spans a narrow range in each column, so readers that filter by any of them skip
most files.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.llm.staging import numbered, with_rank


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the curve of each row of ``cells`` (points by dimensions, values below 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):  # undo the turns and reflections of each quadrant, largest first
        low = (1 << level) - 1
        for axis in x:
            turned = (axis >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for a, b in zip(x, x[1:], strict=False):
        b ^= a
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= parity
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> level) & 1
    return index


def _positions(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Each column as a number in the column's own order; null is null.

    Of text, the six bytes behind the prefix that all values share count."""
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    ends = df.agg(*(f(c).alias(f"{k}{i}") for i, c in enumerate(texts) for k, f in (("a", F.min), ("z", F.max)))).first() if texts else None
    out = []
    for c in columns:
        if c in texts:
            i = texts.index(c)
            shared = len(os.path.commonprefix([ends[f"a{i}"] or "", ends[f"z{i}"] or ""]))
            rest = F.hex(F.substring(F.substring(F.col(c), shared + 1, 6).cast("binary"), 1, 6))
            out.append(F.conv(F.rpad(rest, 12, "0"), 16, 10).cast("double"))
        else:
            out.append(F.col(c).cast("double"))
    return out


def curve_shards(df: DataFrame, dimensions: Sequence[str], shards: int, key: str, bits: int = 4) -> DataFrame:
    """All rows and columns of ``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in it.

    Shard sizes differ by one row at most, however often a value repeats: rows of one cell follow each
    other by ``key``. Null values lie in the first cell. Columns named shard or slot are replaced.
    No rows give no rows."""
    df = df.drop("shard", "slot")
    numbers = _positions(df, dimensions)
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*(F.percentile_approx(n, steps, 2000).alias(f"c{i}") for i, n in enumerate(numbers))).first()
    cells = [sum((F.coalesce(n > c, F.lit(False)).cast("int") for c in sorted(set(cuts[i] or []))), F.lit(0))
             for i, n in enumerate(numbers)]

    @F.pandas_udf("bigint")
    def along(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(hilbert_index(np.array(part.tolist(), dtype=np.int64).reshape(len(part), -1), bits))

    placed = df.withColumn("_curve", along(F.array(*cells)))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = placed.repartitionByRange(parts, "_curve", key).sortWithinPartitions("_curve", key)
    ranked = with_rank(numbered(ordered, "curve-shards", "_row"), "_row", "_rank")
    n = max(1, ranked.count())
    return (ranked.withColumn("shard", F.expr(f"cast(_rank * {shards} div {n} as int)"))
            .withColumn("slot", F.col("_rank") - F.expr(f"(cast(shard as bigint) * {n} + {shards - 1}) div {shards}"))
            .drop("_curve", "_row", "_rank"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its files and their rows in curve order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
