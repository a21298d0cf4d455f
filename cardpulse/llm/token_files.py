"""Token-id files with direct access to every token.

A file row holds a run of documents. Each id is split into bytes, lowest first.
Level 0 has the lowest byte of every id, and a bitmap beside it marks ids that
go on; level 1 has the second byte of those that do, and so on. A directory with
the number of marks before every 512th bit turns a position in one level into
the position in the next, so any token is read by a few lookups and nothing is
decoded around it.

Rows are sorted by document id. ``part`` and ``place`` order them, ``first`` is
the number of tokens before the row in its part, and ``ids`` and ``starts`` list
its documents and where each begins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.subwords import encoder
from cardpulse.llm.words import pieces

_BLOCK = 512
_FILE = ("part int, place int, first bigint, n_tokens bigint, ids array<bigint>, starts array<bigint>, "
         "levels array<binary>, marks array<binary>, ranks array<binary>")


def pack_codes(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Levels, bitmaps and rank directories of ``ids``; the last level has an empty bitmap."""
    levels, marks, ranks = [], [], []
    while True:
        levels.append((ids & 255).astype(np.uint8).tobytes())
        more = ids > 255
        if not more.any():
            return levels, [*marks, b""], [*ranks, b""]
        marks.append(np.packbits(more, bitorder="little").tobytes())
        sums = np.add.reduceat(more, np.arange(0, len(more), _BLOCK), dtype=np.int64)
        ranks.append(np.concatenate([[0], np.cumsum(sums)[:-1]]).astype("<u4").tobytes())
        ids = ids[more] >> 8


def token_at(levels: list[bytes], marks: list[bytes], ranks: list[bytes], at: int) -> int:
    """The id at position ``at``, by one lookup per level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level[at] << 8 * depth
        bits = marks[depth]
        if not bits or not bits[at >> 3] >> (at & 7) & 1:
            return value
        block = at // _BLOCK
        before = int.from_bytes(bits[block * _BLOCK // 8:at // 8] + bytes([bits[at >> 3] & (1 << (at & 7)) - 1]), "little")
        at = int.from_bytes(ranks[depth][4 * block:4 * block + 4], "little") + before.bit_count()
    return value


def unpack_codes(levels: list[bytes], marks: list[bytes]) -> np.ndarray:
    """All ids in order."""
    ids = np.frombuffer(levels[-1], np.uint8).astype("<u4")
    for level, bits in zip(levels[-2::-1], marks[-2::-1], strict=True):
        low = np.frombuffer(level, np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(bits, np.uint8), count=len(low), bitorder="little").astype(bool)
        low[more] |= ids << np.uint32(8)
        ids = low
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 0,
                      key: str = "doc_id", text: str = "text", row_tokens: int = 1 << 20) -> None:
    """Encode every text of ``docs``, append ``end`` to each, and write them to ``path`` in ascending key order.

    A null text is empty and has the end id alone. Rows that repeat a key stay documents of their own, null
    keys come first, and other columns are ignored. A file row closes at ``row_tokens`` tokens or at the end
    of the document that crosses them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part = encoder(tokenizer), TaskContext.get().partitionId()
        tail = np.array([end], codes.dtype).tobytes()
        place, first, names, starts, held, n = 0, 0, [], [], [], 0

        def row() -> pa.RecordBatch:
            levels, marks, ranks = pack_codes(np.frombuffer(b"".join(held), codes.dtype))
            return pa.RecordBatch.from_pylist([{
                "part": part, "place": place, "first": first, "n_tokens": n, "ids": names, "starts": starts,
                "levels": levels, "marks": marks, "ranks": ranks}], schema=_ARROW)

        for batch in batches:
            for run in pieces(batch, "text"):
                for name, ids in zip(run["id"].to_pylist(), codes.encode(run["text"]), strict=True):
                    names.append(name)
                    starts.append(n)
                    held += (ids, tail)
                    n += len(ids) // codes.dtype.itemsize + 1
                    if n >= row_tokens:
                        yield row()
                        place, first, names, starts, held, n = place + 1, first + n, [], [], [], 0
        if names:
            yield row()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
     .repartitionByRange(parts, "id").sortWithinPartitions("id").mapInArrow(encode, _FILE)
     .write.option("compression", "zstd").parquet(path))


_ARROW = pa.schema([("part", pa.int32()), ("place", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                    ("ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("levels", pa.list_(pa.binary())),
                    ("marks", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, start (ids of all documents before it), n_tokens and its ids as
    little-endian unsigned 32-bit integers. Only one total per written part reaches Spark's driver."""
    files = spark.read.schema(_FILE).parquet(path)
    before, offsets = 0, []
    for part, n in files.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").collect():
        offsets.append((part, before))
        before += n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                ids = unpack_codes(row["levels"], row["marks"])
                ends = [*row["starts"][1:], len(ids)]
                start = np.array(row["starts"], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()), pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array(start + row["first"]), pa.array(np.array(ends, np.int64) - start),
                    pa.array([ids[a:b].tobytes() for a, b in zip(start, ends, strict=True)], pa.binary())],
                    ["id", "part", "start", "n_tokens", "token_ids"])

    found = files.mapInArrow(decode, "id bigint, part int, start bigint, n_tokens bigint, token_ids binary")
    offsets = F.broadcast(spark.createDataFrame(offsets, "part int, before bigint"))
    return found.join(offsets, "part").select(F.col("id").alias(key), (F.col("start") + F.col("before")).alias("start"),
                                              "n_tokens", "token_ids")
