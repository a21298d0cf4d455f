"""A table of fixed size that tells which 64-bit fingerprints cannot be in a set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class BitTable:
    """It finds every member; others pass rarely, so an exact join has to follow.

    Its 2 MB can be sent to all tasks whatever the size of the set. A set of many
    millions lets more others pass, which costs time but no result."""

    BITS = 24

    def __init__(self, members: np.ndarray = np.empty(0, np.uint64)):
        self.bits = np.zeros(1 << self.BITS - 3, np.uint8)
        for at in (self._high(members), self._low(members)):
            np.bitwise_or.at(self.bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BitTable:
        """The table of a bigint column. Tasks fill tables of their own, which are joined one at a time."""
        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = cls()
            for batch in batches:
                own.bits |= cls(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)).bits
            yield pa.RecordBatch.from_pylist([{"bits": own.bits.tobytes()}])

        table = cls()
        for row in df.select(column).coalesce(8).mapInArrow(fill, "bits binary").toLocalIterator():
            table.bits |= np.frombuffer(row["bits"], np.uint8)
        return table

    def _high(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(64 - self.BITS)).astype(np.int64)

    def _low(self, codes: np.ndarray) -> np.ndarray:
        return (codes & np.uint64((1 << self.BITS) - 1)).astype(np.int64)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Positions in ``codes`` of those that may be members."""
        hit = np.arange(len(codes))
        for place in (self._high, self._low):
            at = place(codes[hit])
            hit = hit[(self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
        return hit
