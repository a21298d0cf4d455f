"""The main text of web pages, by the density of text among tags.

Parser events cut a page into lines, one for each block of text. Navigation,
notices, forms and the like are known by their elements and names. A line's
ratio is its characters for each tag in it; the ratios are smoothed along the
page with a Gaussian, so a short paragraph shares in its neighbours' density, and
split by a threshold between the two clusters of ratios. The smallest element that
holds nearly all of the dense text tells where the article is. The result is all
lines of the article, main or content element around it, short ones and headings
included. On a page that marks none, it is all lines but those outside that smallest
element that are mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that hold no article text.
ASIDE = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "title", "button", "select",
         "textarea", "iframe", "svg", "canvas", "object", "menu", "dialog"}
#: Words in class, id or role that mark the same.
NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|menu|nav|navbar|navigation|breadcrumbs?|sidebar|"
                   r"footer|comments?|disqus|replies|respond|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|"
                   r"contentinfo|complementary|search|login|widget)(?:$|[\s_-])")
#: An id of these alone marks a discussion. Other ids of sections within an article are made from their titles.
TALK = re.compile(r"(?i)(?:comments?|disqus|disqus[_-]thread|replies|respond)")
#: Elements that hold articles, and words in class, id or role that mark the same.
HOLDERS = {"article", "main"}
CONTENT = re.compile(r"(?i)(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])")
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CELLS = {"td", "th"}
ROWS = CELLS | {"tr"}
GROUPS = ROWS | {"thead", "tbody", "tfoot", "colgroup", "caption"}
#: Elements whose end may be missing; they never hold an article.
LOOSE = GROUPS | {"p", "li", "dt", "dd", "option"}
#: Elements that a start tag ends, and those around them beyond which it ends none.
LISTS = {"ul", "ol", "menu", "dl", "table"}
ENDS = {"li": ({"li"}, LISTS | CELLS), "dt": ({"dt", "dd"}, LISTS | CELLS), "dd": ({"dt", "dd"}, LISTS | CELLS), "option": ({"option"}, {"select"}),
        "td": (CELLS, {"table"}), "th": (CELLS, {"table"}), "tr": (ROWS, {"table"}),
        "body": ({"head"}, set()), **dict.fromkeys(("thead", "tbody", "tfoot"), (GROUPS, {"table"}))}
#: Start tags that end an open paragraph.
BLOCKS = HEADINGS | HOLDERS | LISTS | (LOOSE - {"option"}) | {
    "address", "aside", "blockquote", "center", "details", "dialog", "div", "fieldset", "figcaption", "figure", "footer", "form", "header",
    "hgroup", "hr", "nav", "pre", "search", "section", "summary"}


#: Furniture that never wraps an article, whatever its name says.
HARD = ASIDE - {"form", "dialog"}


class _Open(NamedTuple):
    """An element that has not ended: its number or that of the numbered element around it (inline and loose ones have none), whether it lies
    in page furniture or in an article's holder, and the furniture around it that may be a mere wrapper, innermost first: (start tag, the rest)."""

    tag: str
    number: int
    out: bool
    held: bool
    wraps: tuple | None


class _Lines(HTMLParser):
    """Lines of text with their tags and the elements around them."""

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        """``wrappers``: numbers of start tags that are no furniture, though they look like it."""
        super().__init__(convert_charrefs=True)
        self.spared = wrappers
        self.open: list[_Open] = []
        self.now: Counter[str] = Counter()
        self.lines: list[tuple[str, int, int, bool]] = []
        self.held: list[str] = []
        self.tags = self.starts = self.linked = 0
        #: The element around each one; 0 is the page.
        self.parent = [0]
        self.link = False
        #: Elements that hold articles by their tag or role (2) or another name (1), and articles that lie in no other.
        self.holders: dict[int, int] = {}
        self.articles: set[int] = set()
        #: Whether an article begins outside furniture, and the start tags of furniture that wraps one.
        self.free = False
        self.wrappers: set[int] = set()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, whatever it holds."""
        return self.parse_bogus_comment(i)

    def flush(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            heading = any(e.tag in HEADINGS for e in self.open[-3:])
            self.lines.append((text, self.tags, self.open[-1].number if self.open else 0, 2 * self.linked > len(text) and not heading))
            self.tags = 0
        self.held, self.linked = [], 0

    def end(self, tags: set[str], around: set[str]) -> None:
        """End the outermost open element of ``tags`` that no element of ``around`` separates from here."""
        if not any(self.now[t] for t in tags):
            return
        cut = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in around:
                break
            if self.open[i].tag in tags:
                cut = i
        if cut is not None:
            self.now.subtract(e.tag for e in self.open[cut:])
            del self.open[cut:]

    def furniture(self, tag: str, names: dict[str, str], held: bool) -> bool:
        """Whether an element is no part of an article, by its tag and names."""
        if tag in ASIDE or tag == "header" and not held:
            return True
        if tag in HOLDERS or tag in ("html", "body"):
            return False
        kind, own = f"{names.get('class', '')} {names.get('role', '')}", names.get("id", "").strip()
        if tag in HEADINGS or tag in LOOSE or tag in INLINE:
            return bool(NAMES.search(kind))
        if tag == "section" or "section" in kind.split():
            return bool(NAMES.search(kind) or TALK.fullmatch(own) or not held and NAMES.fullmatch(own))
        return bool(NAMES.search(f"{kind} {own}"))

    def begin_article(self, above: _Open) -> None:
        """Note an article's start: outside furniture, or in what then turns out to be wrappers."""
        self.free = self.free or not above.out
        wraps = above.wraps
        while wraps and wraps[0] not in self.wrappers:
            self.wrappers.add(wraps[0])
            wraps = wraps[1]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        self.starts += 1
        if tag not in INLINE:
            self.flush()
        if tag in BLOCKS:
            self.end({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self.end(*ENDS[tag])
        if tag == "a":
            self.link = True
        if tag in VOID:
            return
        names = {k: v for k, v in attrs if k in ("class", "id", "role") and v}
        above = self.open[-1] if self.open else _Open("", 0, False, False, None)
        out = self.furniture(tag, names, above.held) and self.starts not in self.spared
        if tag in INLINE and not out:
            return
        number, rank, wraps = above.number, 0, above.wraps
        if out:  # nothing in hard furniture is an article
            wraps = None if tag in HARD or above.out and not wraps else (self.starts, wraps)
        if tag in HOLDERS | {"h1"} and not NAMES.search(" ".join(names.values())):
            self.begin_article(above)
        if tag not in INLINE and tag not in LOOSE:
            number = len(self.parent)
            self.parent.append(above.number)
            if not (out or above.out) and tag not in ("html", "body"):
                rank = 2 if tag in HOLDERS or names.get("role") in HOLDERS else int(bool(CONTENT.search(" ".join(names.values()))))
        self.open.append(_Open(tag, number, out or above.out, above.held or rank > 0, wraps))
        self.now[tag] += 1
        if rank:
            self.holders[number] = rank
            if tag == "article" and self.now[tag] == 1:
                self.articles.add(number)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        self.starts += 1
        if tag not in INLINE:
            self.flush()

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.flush()
        if tag == "a":
            self.link = False
        if not self.now[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                if tag in INLINE:
                    self.flush()
                self.now.subtract(e.tag for e in self.open[i:])
                del self.open[i:]
                break
            if tag in LOOSE and self.open[i].tag in LISTS:
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].out):
            self.held.append(data)
            self.linked += len(data) * self.link


def _dense(ratio: np.ndarray, spread: float) -> np.ndarray:
    """Lines above the threshold that lies midway between the means of the two clusters."""
    reach = int(3 * spread)
    weight = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    total = np.convolve(ratio, weight, "full")[reach:reach + len(ratio)]
    smooth = total / np.convolve(np.ones(len(ratio)), weight, "full")[reach:reach + len(ratio)]
    cut = smooth.mean()
    for _ in range(20):
        high = smooth >= cut
        if high.all():
            break
        cut = (smooth[high].mean() + smooth[~high].mean()) / 2
    return smooth >= cut


def _parsed(html: str) -> _Lines:
    """The lines of a page. If all its articles lie in what looks like furniture, such as a form around the whole page, those elements don't count as such."""
    page = _Lines()
    for again in (True, False):
        page.feed(html)
        page.close()
        page.flush()
        if page.free or not page.wrappers or not again:
            break
        page = _Lines(frozenset(page.wrappers))
    return page


def main_text(html: str | None, spread: float = 1.0, share: float = 0.9) -> str:
    """The article of a page: its blocks in order, white space within them and between them as one space.

    A page without text outside navigation and the like, and null, give an empty text."""
    page = _parsed(html or "")
    if not page.lines:
        return ""
    size = np.array([len(t) for t, *_ in page.lines], float)
    dense = _dense(size / np.array([max(1, n) for _, n, *_ in page.lines]), spread)
    inside = np.bincount([e for _, _, e, _ in page.lines], size * dense, len(page.parent)).tolist()
    articles = [int(e in page.articles) for e in range(len(page.parent))]
    for e in range(len(page.parent) - 1, 0, -1):  # elements have higher numbers than those around them
        inside[page.parent[e]] += inside[e]
        articles[page.parent[e]] += articles[e]
    core = max(e for e, n in enumerate(inside) if n >= share * inside[0])

    def within(element: int) -> list[bool]:
        found = [element == 0]
        for e in range(1, len(page.parent)):
            found.append(e == element or found[page.parent[e]])
        return found

    fits, e = [], core
    while e:
        if e in page.holders and articles[e] <= max(1, articles[core]):
            fits.append(e)
        e = page.parent[e]
    if fits:
        chosen = within(max(fits, key=lambda e: (page.holders[e], -e)))
        return " ".join(t for t, _, e, _ in page.lines if chosen[e])
    chosen = within(core)
    return " ".join(t for t, _, e, linked in page.lines if chosen[e] or not linked)


def page_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """All rows and columns of ``pages`` but ``html``, with ``text``. An older column ``text`` is replaced."""
    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(main_text, na_action=None)

    return pages.withColumn("text", extract(F.coalesce(F.col(html), F.lit("")))).drop(*({html} - {"text"}))
