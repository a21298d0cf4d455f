"""Near duplicates: MinHash candidates, exact links, and their connected components.

A document's set is its distinct shingles of five words. Documents with equal sets
become one node first, so thousands of copies cost no more than one. A signature
holds the minima of many universal hash functions over the set; nodes that agree
on all minima of a band share a bucket. A bucket is not expanded into pairs. Its
members are compared with the one that shares most buckets with others, which
joins a family of copies to its original. Members that are then still outside
the bucket's largest component are compared with the rest in blocks of bounded
size, which put out links only, not pairs. Signatures rule out most false
candidates, and every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.bit_table import BitTable
from cardpulse.llm.components import components
from cardpulse.llm.staging import numbered, stage
from cardpulse.llm.words import NOT_SPACE, mix, pieces, scan, shingles

#: Two sets with a similarity of 0.75 miss each other in all bands with a chance of 2 in 10,000; at 0.8, 3 in a million.
BANDS, ROWS = 32, 5
_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def _sets(rows: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after the other, and where each text's begin.

    A text with fewer than ``size`` words has all of them as its only shingle."""
    words = scan(rows["text"], NOT_SPACE)
    count = np.diff(words.first)
    codes, docs = [], []
    for n in range(1, size + 1):
        few = np.repeat(count == n, count) if n < size else None
        if few is not None and not few.any():
            continue
        first = words.first if few is None else np.concatenate([[0], np.cumsum(np.where(count == n, n, 0))])
        code, at = shingles(words.code if few is None else words.code[few], first, n)
        codes.append(code)
        docs.append(np.searchsorted(first, at, "right") - 1)
    code, doc = np.concatenate(codes), np.concatenate(docs)
    order = np.lexsort((code, doc))
    code, doc = code[order], doc[order]
    new = np.ones(len(code), bool)
    new[1:] = (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])
    return code[new], np.searchsorted(doc[new], np.arange(rows.num_rows + 1))


def _nodes(code: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(code), dtype=np.uint64)])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in pieces(batch, "text", 1 << 20):
                code, first = _sets(rows, size)
                n = np.diff(first)
                full = np.flatnonzero(n)
                value = (code >> np.uint64(32)).astype(np.uint32)
                minima = np.zeros((rows.num_rows, BANDS * ROWS), np.uint32)
                if len(full):
                    for k, (a, b) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
                        minima[full, k] = np.minimum.reduceat(value * a + b, first[full])
                yield pa.RecordBatch.from_arrays([
                    rows["id"], pa.array(n), pa.array(_nodes(code, first)), pa.array([m.tobytes() for m in minima], pa.binary())],
                    ["id", "n_shingles", "node", "signature"])
    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            minima = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
            bucket = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(minima), 0)
            for k in range(ROWS):
                bucket = mix(bucket * np.uint64(31) + minima[:, :, k])
            yield pa.RecordBatch.from_arrays([pa.array(bucket.ravel().view(np.int64)), pa.array(np.repeat(batch["node"].to_numpy(), BANDS))],
                                             ["bucket", "node"])


def _alike(least: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            if len(pairs):
                a, b = (np.frombuffer(b"".join(pairs[c]), np.uint32).reshape(len(pairs), -1) for c in ("a_value", "b_value"))
                yield pairs.loc[(a == b).mean(1) >= least, ["a", "b"]]
    return run


def _linked(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            keep = []
            for x, y in zip(pairs["a_value"], pairs["b_value"], strict=True):
                both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pairs.loc[np.array(keep, bool), ["a", "b"]]
    return run


def _chosen_sets(table: BitTable, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for rows in pieces(batch, "text", 1 << 20):
                code, first = _sets(rows, size)
                node = _nodes(code, first)
                new = [i for i in table.find(node.view(np.uint64)).tolist() if first[i] < first[i + 1]]
                new = [i for i in dict(zip(node[new].tolist(), new, strict=True)).values() if int(node[i]) not in done]
                done.update(node[new].tolist())
                yield pa.RecordBatch.from_arrays([pa.array(node[new]), pa.array([code[first[i]:first[i + 1]].tobytes() for i in new], pa.binary())],
                                                 ["node", "value"])
    return run


def _with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    for end in "ab":
        pairs = pairs.join(values.select(F.col("node").alias(end), F.col("value").alias(f"{end}_value")), end)
    return pairs


def near_duplicates(docs: DataFrame, percent: int = 75, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, n_shingles, component_id, kept.

    Documents are linked if ``percent`` or more of the union of their sets is shared. component_id is the
    smallest key that links lead to, and its document is the one kept. Null, empty and blank texts have an empty
    set and no links. Of rows that repeat a key too, one is kept; null keys come last. Other columns are ignored."""
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    signed = numbered(texts.mapInArrow(_sign(size), f"id {kind}, n_shingles bigint, node bigint, signature binary"), "signatures")
    first = signed.where("n_shingles > 0").groupBy("node").agg(F.min("row").alias("row"))
    nodes = stage(signed.select("row", "signature").join(first, "row").select("node", "signature"), "near-duplicate-nodes")

    members = stage(nodes.mapInArrow(_bands, "bucket bigint, node bigint"), "bands")
    members = stage(members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"), "buckets")
    shared = members.groupBy("node").agg(F.sum("n").alias("shared"))
    centres = members.join(shared, "node").groupBy("bucket").agg(F.max(F.struct("shared", "node"))["node"].alias("centre"))
    pairs = members.join(centres, "bucket").where("node != centre").select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
    links = _confirm(pairs.distinct(), nodes, texts, percent, size)

    roots = components(links)
    more = _outside_links(members, roots, nodes, texts, percent, size)
    roots = components(roots.toDF("a", "b").union(more))

    rows = (signed.drop("signature").join(roots, "node", "left")
            .withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node"))))
    best = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("best")
    rows = rows.join(rows.where("root is not null").groupBy("root").agg(best), "root", "left")
    return rows.select(F.col("id").alias(key), "n_shingles", F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("component_id"),
                       F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"))


def _chosen(nodes: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The full sets of ``nodes``."""
    found = texts.mapInArrow(_chosen_sets(BitTable.of(nodes, "node"), size), "node bigint, value binary")
    return stage(found.dropDuplicates(["node"]), "shingle-sets")


def _confirm(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are linked."""
    signatures = nodes.select("node", F.col("signature").alias("value"))
    likely = stage(_with_values(pairs, signatures).mapInPandas(_alike(_least(percent)), "a bigint, b bigint"), "likely-pairs")
    sets = _chosen(likely.select(F.explode(F.array("a", "b")).alias("node")), texts, size)
    return stage(_with_values(likely, sets).mapInPandas(_linked(percent), "a bigint, b bigint"), "links")


def _least(percent: int) -> float:
    """The share of equal minima that linked sets exceed but for one case in 30,000."""
    return percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / (BANDS * ROWS)) ** 0.5


def _outside_links(members: DataFrame, roots: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Links between members of one bucket that lie in different components.

    A family is the largest component of such a bucket with all that share a bucket with it."""
    placed = members.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    sizes = placed.groupBy("bucket", "root").count().groupBy("bucket").agg(
        F.max(F.struct("count", "root"))["root"].alias("family"), F.count("*").alias("parts"))
    family = stage(placed.join(sizes.where("parts > 1"), "bucket").select("family", "node", "root").distinct(), "families")
    signatures = nodes.select("node", F.col("signature").alias("value"))
    near = stage(_in_blocks(family, signatures, _near(_least(percent)), "node bigint").distinct(), "near-nodes")
    return stage(_in_blocks(family.join(near, "node"), _chosen(near, texts, size), _links_of(percent), "a bigint, b bigint").distinct(), "links")


def _in_blocks(family: DataFrame, values: DataFrame, compare, result: str) -> DataFrame:
    """Run ``compare`` on each block: at most about 256 members outside a family's component, and 1,024 of all."""
    counts = family.groupBy("family").agg(
        (F.expr("count_if(root != family) div 256") + 1).cast("int").alias("rows"), (F.expr("count(*) div 1024") + 1).cast("int").alias("columns"))
    family = family.join(counts, "family").withColumn("own", F.abs(F.hash("node")))
    left = family.where("root != family").select("*", F.lit(True).alias("outside"), (F.col("own") % F.col("rows")).alias("i"),
                                                 F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"))
    right = family.select("*", F.lit(False).alias("outside"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"),
                          (F.col("own") % F.col("columns")).alias("j"))
    cells = left.unionByName(right).join(values, "node").select(F.xxhash64("family", "i", "j").alias("cell"), "outside", "node", "root", "value")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for batch in batches:
            rest = pd.concat([rest, batch], ignore_index=True)
            whole = rest["cell"] != rest["cell"].iloc[-1]
            yield from (compare(g[g["outside"]], g[~g["outside"]]) for _, g in rest[whole].groupby("cell"))
            rest = rest[~whole]
        if len(rest):
            yield compare(rest[rest["outside"]], rest[~rest["outside"]])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, result)


def _near(least: float):
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        a, b = (np.frombuffer(b"".join(x["value"]), np.uint32).reshape(len(x), -1) for x in (left, right))
        seen_a, seen_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        for i, (signature, root) in enumerate(zip(a, left["root"], strict=True)):
            hit = ((b == signature).mean(1) >= least) & (right["root"].to_numpy() != root)
            seen_a[i] = hit.any()
            seen_b |= hit
        return pd.DataFrame({"node": np.concatenate([left["node"].to_numpy()[seen_a], right["node"].to_numpy()[seen_b]])})
    return compare


def _links_of(percent: int):
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(v, np.uint64) for v in right["value"]]
        sizes, out = np.array([len(s) for s in sets], np.int64), []
        everything, owner = np.concatenate([*sets, np.empty(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
        for value, node, root in zip(left["value"], left["node"], left["root"], strict=True):
            own = np.frombuffer(value, np.uint64)
            same = own[np.minimum(np.searchsorted(own, everything), len(own) - 1)] == everything
            shared = np.bincount(owner[same], minlength=len(sets))
            hit = (100 * shared >= percent * (sizes + len(own) - shared)) & (right["root"].to_numpy() != root)
            out += [(node, other) for other in right["node"].to_numpy()[hit]]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")
    return compare
