"""Token ids of whole texts by a public tokenizer file, with common words encoded once.

Real text repeats its words, so a Python process keeps the ids of words it has met
in a table of fixed size and asks the tokenizer only for others. Texts are cut into
words, and ids looked up and put together, by whole arrays. The ids equal those of
the whole text, as texts are cut only where both kinds of tokenizer used here always
split: before white space, and between a letter and a sign with white space after it.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardpulse.llm.words import fingerprints

_ASCII = np.arange(256)
_WHITE = np.isin(_ASCII, list(b" \t\n\x0b\x0c\r"))
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_SIGN = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
#: Bytes of common letters of two bytes; the two signs among them end in 0x97 and 0xB7.
_PLAIN = _LETTER | np.isin(_ASCII, [0xC3, 0xD0, 0xD1]) | (_ASCII >= 0x80) & (_ASCII <= 0xBF) & (_ASCII != 0x97) & (_ASCII != 0xB7)
#: Separators that count as white space for some tokenizers only: texts with them are not cut.
_UNCLEAR = (_ASCII >= 0x1C) & (_ASCII <= 0x1F)


def _white(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space, that beyond ASCII included."""
    white = _WHITE[data]
    lead = np.flatnonzero((data == 0xC2) | (data >= 0xE1) & (data <= 0xE3))
    if len(lead):
        a, b, c = data[lead], data[np.minimum(lead + 1, len(data) - 1)], data[np.minimum(lead + 2, len(data) - 1)]
        two = (a == 0xC2) & ((b == 0x85) | (b == 0xA0))
        three = ((a == 0xE1) & (b == 0x9A) & (c == 0x80) | (a == 0xE3) & (b == 0x80) & (c == 0x80) | (a == 0xE2) & (b == 0x81) & (c == 0x9F)
                 | (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | np.isin(c, [0xA8, 0xA9, 0xAF])))
        white[lead[two | three]] = white[lead[two | three] + 1] = True
        white[lead[three] + 2] = True
    return white


def cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``texts``, where each word begins in them, and the first word of each text. Words take the white space before them along."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    white, begins = _white(data), np.zeros(len(data) + 1, bool)
    begins[1:-1] = white[1:] & ~white[:-1]
    ends = np.append(white[1:], True) if len(data) else white
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    begins[1:-1] |= _SIGN[data[1:]] & _LETTER[data[:-1]] & ends[1:]
    unclear = np.flatnonzero(_UNCLEAR[data])
    for i in np.unique(np.searchsorted(bounds, unclear, "right") - 1):
        begins[bounds[i]:bounds[i + 1]] = False
    begins[bounds] = True
    start = np.flatnonzero(begins[:-1])
    return data, start, np.searchsorted(start, bounds)


def _spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from begin[i] to begin[i] + size[i], for each i in turn."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


class WordEncoder:
    """Encodes texts with the tokenizer in ``path``; special tokens' names in a text are plain text."""

    #: Slots of the table as a power of two, most ids in it, and most bytes of a word kept there.
    BITS, IDS, LONGEST = 21, 1 << 23, 64

    #: Words of letters alone that the tokenizer gets as one text.
    TOGETHER = 1000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Which ids begin a word of letters, or end it where the tokenizer marks ends.
        names = self.tokenizer.get_vocab()
        self.marks_end = any(name.endswith("</w>") for name in names)
        self.edge = np.zeros(max(names.values()) + 1, bool)
        self.edge[[i for name, i in names.items() if (name.endswith("</w>") if self.marks_end else name.startswith("Ġ"))]] = True
        self.clear()

    def clear(self) -> None:
        """Forget all words. A slot has a word's fingerprint, and the place and number of its ids."""
        self.code, self.place, self.size = (np.zeros(1 << self.BITS, t) for t in (np.uint64, np.int32, np.int32))
        self.ids = np.empty(0, self.dtype)

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return sizes, np.fromiter(chain.from_iterable(lists), self.dtype, int(sizes.sum()))

    def _ask(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all ids. Words of letters after one space go to the tokenizer in one text,
        as its ids tell where they end; should their number not fit, they go one by one like the others."""
        other = np.concatenate([[0], np.cumsum(~_PLAIN[data])])
        plain = (end - start > 1) & (data[start] == 32) & (other[end] - other[start] == 1)
        sizes, order, ids = np.zeros(len(start), np.int64), [np.flatnonzero(~plain)], []
        order += np.split(at := np.flatnonzero(plain), range(self.TOGETHER, len(at), self.TOGETHER))
        for together, some in enumerate(order):
            text = data[_spread(start[some], end[some] - start[some])].tobytes()
            if together and len(some):
                found = np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, self.dtype)
                edges = np.flatnonzero(self.edge[found])
                if len(edges) == len(some):
                    sizes[some] = np.diff(edges, prepend=-1) if self.marks_end else np.diff(edges, append=len(found))
                    ids.append(found)
                    continue
            sizes[some], found = self._one_by_one([data[a:b].tobytes().decode() for a, b in zip(start[some].tolist(), end[some].tolist(), strict=True)])
            ids.append(found)
        order = np.concatenate(order)
        begin = np.empty(len(start), np.int64)
        begin[order] = np.cumsum(sizes[order]) - sizes[order]
        return sizes, np.concatenate(ids)[_spread(begin, sizes)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian integers of ``dtype``; a null text has none."""
        data, start, first = cut(texts)
        end = np.append(start[1:], len(data))[:len(start)]
        code = fingerprints(data, start, end, exact=True)
        slot = (code >> np.uint64(64 - self.BITS)).astype(np.int64)
        place, size, new = self.place[slot], self.size[slot], np.flatnonzero(self.code[slot] != code)
        _, at, which = np.unique(code[new], return_index=True, return_inverse=True)
        at = new[at]
        sizes, fresh = self._ask(data, start[at], end[at])
        places = np.cumsum(sizes) - sizes
        place[new], size[new] = (places + len(self.ids))[which], sizes[which]

        before = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        found = np.concatenate([self.ids, fresh])[_spread(place, size)]
        edges = before[first].tolist()

        short = end[at] - start[at] <= self.LONGEST
        if len(self.ids) + sizes[short].sum() > self.IDS:
            self.clear()
        kept = slot[at[short]]
        self.code[kept], self.size[kept] = code[at[short]], sizes[short]
        self.place[kept] = len(self.ids) + np.cumsum(sizes[short]) - sizes[short]
        self.ids = np.concatenate([self.ids, fresh[np.repeat(short, sizes)]])
        return [found[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for ``path``."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
