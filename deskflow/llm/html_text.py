"""Main text of web pages by the distribution of text over lines.

Markup is stripped to one line per block; menus, footers and the like are left
out on the way.  Lengths of text are summed over a sliding window of lines: the
sum dives to nothing in lists of links, and the main text reaches from the first
to the last stretch between dives in which it surges.  If the page marks
articles and these hold most of its text, the lines outside them count as empty
and links inside them as text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
# A window with at least so many characters is a surge.
SURGE = 86

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3"
    " h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements without running text of the page.
SKIPPED = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title video".split())
# Words of which a class, id or role consists that marks an element as no part of the article, and words that may stand beside them.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies consent disqus"
    " footer menu modal nav navbar navigation newsletter notice popup promo promoted related replies respond share sharing sidebar social"
    " sponsor sponsored subscribe subscription toolbar widget".split())
BESIDE_WORDS = frozenset(
    "area article bar block bottom box buttons container content global inner left list main outer page post primary reader right secondary"
    " section site top user wrap wrapper".split())
ARTICLE = frozenset({"article", "main"})
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}


def _is_skipped(name: str) -> bool:
    """Whether a whole class, id or role says that its element is beside the article."""
    words = {w for w in re.split("[^a-z]+", name.lower()) if w}
    return bool(words & SKIPPED_WORDS) and words <= SKIPPED_WORDS | BESIDE_WORDS


class _Lines(HTMLParser):
    """Collects lines ``[text, characters outside links, inside an article]``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []
        self.counts: Counter[str] = Counter()
        self.skipped = self.articles = self.links = 0
        self.lines: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, max(0, len(text) - self.linked), self.articles > 0))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            ended = ENDS.get(tag, {"p"})
            if self.open and self.open[-1][0] in ended | {"p"} or tag == "p" and any(t == "p" for t, _ in self.open[-8:]):
                while self.open and self._close() not in ended | {"p"}:
                    pass
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        names = [name for k, v in attrs if k in ("class", "id", "role") for name in (v or "").split()]
        skip = tag in SKIPPED or tag == "header" and not self.articles or tag not in ("body", "html") and any(map(_is_skipped, names))
        self.open.append((tag, skip))
        self.counts[tag] += 1
        self.skipped += skip
        self.articles += tag in ARTICLE
        self.links += tag == "a"

    def _close(self) -> str:
        tag, skip = self.open.pop()
        self.counts[tag] -= 1
        self.skipped -= skip
        self.articles -= tag in ARTICLE
        self.links -= tag == "a"
        return tag

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if self.counts[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def main_text(html: str) -> str:
    """The main text, one line per block; empty if the page has none.  Markup
    that is still open at the end is no text."""
    parser = _Lines()
    parser.feed(html)
    if not re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    texts, lengths, inside = [list(column) for column in zip(*parser.lines)]
    inside = np.array(inside)
    whole = np.array([len(text) for text in texts])
    marked = 2 * whole[inside].sum() >= whole.sum()
    lengths = np.where(inside, whole, 0) if marked else np.array(lengths)
    window = np.ones(WINDOW, int)
    sums = np.convolve(lengths, window)[:len(texts)]  # of each line and those before it
    dives = np.convolve(sums[WINDOW - 1:] == 0, window) > 0 if len(texts) >= WINDOW else np.zeros(len(texts), bool)
    ends = np.flatnonzero(np.diff(np.concatenate([[True], dives, [True]])))
    runs = list(zip(ends[::2], ends[1::2]))
    kept = [r for r in runs if sums[r[0]:r[1]].max() >= SURGE] or runs
    if not kept:
        return ""
    first, last = (runs[0][0], runs[-1][1]) if marked else (kept[0][0], kept[-1][1])
    return "\n".join(text for text, own in zip(texts[first:last], inside[first:last]) if own or not marked)


def extract_text(html: Column) -> Column:
    """The main text of a page's ``html``; null counts as empty."""
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) if page else "" for page in pages], dtype=object)

    return F.pandas_udf(extract, "string")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; null ids
    and urls and repeated rows are kept as they come."""
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
