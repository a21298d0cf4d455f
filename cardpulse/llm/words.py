"""Words of many texts at once: byte offsets and 64-bit fingerprints, in numpy.

A text column is scanned as one run of UTF-8 bytes. A word is a maximal run of
bytes of one class, and never crosses from one text into the next. A-Z count as
a-z in fingerprints, unless asked for exact ones. Equal words have equal fingerprints; different words share
one with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Letters, digits and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Everything but space, tab, newline, vertical tab, form feed and return.
NOT_SPACE = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_EXACT_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES = _EXACT_CODES.copy()
_CODES[65:91] = _CODES[97:123]
_STEPS = np.random.default_rng(8).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BLOCK = 1 << 19
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """``start`` and ``end`` are byte offsets in ``data``; the words of text i are
    ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    code: np.ndarray

    def text(self, a: int, b: int) -> str:
        """Words a to b in lower case (A-Z only), joined by one space."""
        return b" ".join(self.data[s:e].tobytes().lower() for s, e in zip(self.start[a:b], self.end[a:b], strict=True)).decode()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole 64-bit number, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, _BLOCK), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def fingerprints(data: np.ndarray, start: np.ndarray, end: np.ndarray, exact: bool = False) -> np.ndarray:
    """Fingerprint of each data[start:end], by running sums over blocks of bytes. ``end`` never falls."""
    codes = _EXACT_CODES if exact else _CODES
    out = np.empty(len(start), np.uint64)
    a = 0
    while a < len(start):
        lo = int(start[a])
        b = max(a + 1, int(np.searchsorted(end, lo + _BLOCK, "right")))
        n = int(end[b - 1]) - lo
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data[lo:lo + n]] * _power(_BASE, n), out=sums[1:])
        s = start[a:b] - lo
        out[a:b] = (sums[end[a:b] - lo] - sums[s]) * _power(_INVERSE, n)[s]
        a = b
    return mix(out + (end - start).astype(np.uint64))


def scan(texts: pa.Array, inside: np.ndarray, exact: bool = False) -> Words:
    """All words of ``texts``; a null text has none. ``inside``: the bytes of which words consist."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    before[edge[:-1]], after[edge[1:]] = False, False
    start = np.flatnonzero(word & ~before)
    end = np.flatnonzero(word & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, bounds), fingerprints(data, start, end, exact))


def pieces(batch: pa.RecordBatch, column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into runs of rows with about ``size`` bytes of text each.

    Afterwards, freed memory goes back to the system: Python workers outlive their tasks and would keep it."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def shingles(code: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words within one text, and the number of each run's first word."""
    n = len(code) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = code[:n] * _STEPS[0]
    for k in range(1, size):
        total += code[k:n + k] * _STEPS[k]
    whole = np.ones(len(code) + 1, bool)
    for k in range(1, size):  # a run that begins less than size words before the end of a text crosses it
        whole[np.maximum(first[1:] - k, first[:-1])[first[1:] > first[:-1]]] = False
    at = np.flatnonzero(whole[:n])
    return mix(total[at]), at
