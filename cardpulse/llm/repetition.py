"""Rules against texts that repeat themselves: how much of a text lies inside
runs of words, and in lines, that occur in it more than once.

Each text is judged alone, so the work needs no shuffle. Runs of words are
compared by rolling hashes: the hash of a run grows by one word to that of the
next longer run, and only runs found twice can be part of a longer repeated one,
so each length looks at what the length before it found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardpulse.llm.staging import small_batches
from cardpulse.llm.words import NOT_SPACE, fingerprints, mix, pieces, scan

#: Largest share of a text's word characters that may lie inside repeated runs of so many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters that may lie in lines equal to an earlier one.
LINE_LIMIT = 0.2
#: Texts with fewer words are no prose.
LEAST_WORDS = 20
#: The run length, and the largest percentage of words in repeated runs of it, of the plain rule.
BASE_RUN, BASE_PERCENT = 8, 30

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]


def _repeated(codes: np.ndarray) -> np.ndarray:
    """Which of ``codes`` occur more than once."""
    order = np.argsort(codes)
    same = codes[order[1:]] == codes[order[:-1]]
    out = np.zeros(len(codes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from first[i] to first[i + 1], for each i."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def repeated_runs(code: np.ndarray, first: np.ndarray, sizes: list[int]) -> Iterator[np.ndarray]:
    """For each of the rising ``sizes``: which words lie inside a run of so many words found twice or more in their text."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    last = first[1:][doc]  # the end of each word's text
    at, rolled, length = np.arange(len(code)), mix(doc.astype(np.uint64)), 0
    for size in sizes:
        whole = at + size <= last[at]
        at, rolled = at[whole], rolled[whole]
        for k in range(length, size):
            rolled = (rolled + code[at + k]) * _STEP
        length = size
        twice = _repeated(mix(rolled))
        at, rolled = at[twice], rolled[twice]
        edge = np.zeros(len(code) + 1, np.int64)
        edge[at] += 1
        np.subtract.at(edge, at + size, 1)
        yield np.cumsum(edge[:-1]) > 0


def repeated_lines(texts: pa.Array, data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines with a word that equal an earlier line of their text: the text of each, and which words they hold.

    ``starts``: the byte offset of each word in ``data``; ``first``: the first word of each text."""
    bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    breaks = np.flatnonzero(data == 10)
    begin = np.union1d(bounds[:-1][np.diff(bounds) > 0], breaks + 1)
    begin = begin[begin < len(data)]
    end = np.minimum(np.append(begin[1:], len(data)), np.append(breaks, len(data))[np.searchsorted(breaks, begin)])
    word = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    full = word[1] > word[0]
    begin, end, low, high = begin[full], end[full], word[0][full], word[1][full]
    doc = np.searchsorted(first, low, "right") - 1
    codes = mix(fingerprints(data, begin, end, exact=True) + mix(doc.astype(np.uint64)))
    again = np.ones(len(codes), bool)
    again[np.unique(codes, return_index=True)[1]] = False
    edge = np.zeros(len(starts) + 1, np.int64)
    edge[low[again]] += 1
    edge[high[again]] -= 1
    return doc[again], np.cumsum(edge[:-1]) > 0


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of each text: one array for each of the integer columns, and one a run length of word characters inside repeated runs."""
    words = scan(texts, NOT_SPACE, exact=True)
    first, data = words.first, words.data
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    chars = letters[words.end] - letters[words.start]
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    doc, in_line = repeated_lines(texts, data, words.start, first)
    out = {"n_words": np.diff(first), "word_chars": _sums(chars, first),
           "n_symbols": _sums(symbols[words.end] - symbols[words.start], first),
           "n_dup_lines": np.bincount(doc, minlength=len(texts)), "dup_line_chars": _sums(chars * in_line, first)}
    sizes = sorted({*RUN_LIMITS, BASE_RUN})
    inside = []
    for size, covered in zip(sizes, repeated_runs(words.code, first, sizes), strict=True):
        if size == BASE_RUN:
            out["n_repeat_words"] = _sums(covered, first)
        if size in RUN_LIMITS:
            inside.append(_sums(chars * covered, first))
    return out | {"run_chars": np.column_stack(inside)}


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in pieces(batch, "text"):
            found = measure(rows["text"])
            n, chars, runs = found["n_words"], found["word_chars"], found["run_chars"]
            failed = (n < LEAST_WORDS) | (100 * found["n_repeat_words"] > BASE_PERCENT * n)
            clean = (runs <= np.array(list(RUN_LIMITS.values())) * chars[:, None]).all(axis=1) & (found["dup_line_chars"] <= LINE_LIMIT * chars)
            lists = pa.ListArray.from_arrays(np.arange(0, runs.size + 1, len(RUN_LIMITS), dtype=np.int32), pa.array(runs.ravel()))
            yield pa.RecordBatch.from_arrays(
                [rows["id"], *[pa.array(found[f]) for f in _FIELDS], lists, pa.array(failed), pa.array(~failed & clean)],
                ["id", *_FIELDS, "run_chars", "base_failed", "kept"])


def repetition(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every row of ``docs`` by what its text repeats.

    One row per row of ``docs``: ``key``; n_words; word_chars, the code points in words; n_symbols; n_dup_lines, the
    lines with a word that equal an earlier line; n_repeat_words, the words in repeated runs of eight; dup_line_chars,
    the word characters in those lines; run_chars, the word characters inside repeated runs of each length in
    ``RUN_LIMITS``; base_failed, if the text has too few words or too many of them in repeated runs; and kept, if
    besides no share of characters exceeds its limit. A null or empty text has no words, so it fails. Words are
    compared with their case. Rows that repeat a key are judged each by itself, and other columns are ignored."""
    small_batches(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.selectExpr(f"`{key}` AS id", f"`{text}` AS text").mapInArrow(
        _measures, f"id {kind}, {', '.join(f'{f} bigint' for f in _FIELDS)}, run_chars array<bigint>, base_failed boolean, kept boolean")
    return rows.withColumnRenamed("id", key)
