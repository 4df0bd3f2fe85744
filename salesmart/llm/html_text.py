"""Main text of web pages by text-to-tag ratio.

The parser's events are streamed into lines, one for each block element. Each
line has the ratio of its text to its tags. The ratios are smoothed with a
Gaussian, and lines above a threshold form the content clusters. The smallest
element that holds all clusters is taken with all its blocks, short ones
included, so a one-word paragraph inside the article stays. A page that marks
its articles gives all of them.

Forms and elements whose class names mark them as boilerplate are left out,
unless they wrap the page's articles or most of its text. Inside an article only
names that can't mean its own text count: its header, a list of related work and
single marked words stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Elements whose content is never main text.
SKIPPED = frozenset("""head title script style noscript template iframe object svg canvas nav header footer aside
button select option textarea label dialog menu""".split())
#: Elements that are left out unless they wrap the page's content.
FORMS = frozenset(("form", "fieldset"))
#: Words in a class, id or role that mark what surrounds an article.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|side-?bar|comments?|replies|respond|disqus|cookies?"
    r"|consent|notices?|alert|popup|modal|overlay|newsletter|subscri\w*|signup|login|menu|nav\w*|breadcrumbs?|footer|header"
    r"|masthead|related|recommend\w*|share|sharing|social|widget|pagination|pager|toolbar|copyright|legal|disclaimer|hidden)"
    r"(?:$|[\s_-])", re.I)
#: Words in a class, id or role that mark what intrudes on an article's own text.
INTRUDERS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsored|promo|banner|side-?bar|comments?|replies|respond|disqus|cookies?|consent"
    r"|newsletter|subscri\w*|signup|popup|breadcrumbs?|share|sharing|social|pagination|pager"
    r"|related(?=$|\s|[_-](?:posts?|articles?|stories|links|news|pages?|content)))(?:$|[\s_-])", re.I)
#: Readers' comments, which may be longer than the article.
COMMENTS = re.compile(r"comments?|replies|respond|disqus", re.I)
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike
strong sub sup time tt u var wbr img""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that set the bounds of a region.
REGIONS = frozenset("article main section div body td html".split())
SMOOTHING = 1.0


class _Lines(HTMLParser):
    """Collects (text, tags, region) for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parents = [-1]
        self.kinds = ["html"]
        self.in_article = [False]
        self.doubtful: dict[int, float] = {}  # regions left out unless they hold more than this share of the text
        self._open: list[tuple[str, bool, int]] = []  # name, skipped, region
        self._text: list[str] = []
        self._tags = 0

    def _region(self) -> int:
        return self._open[-1][2] if self._open else 0

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._region()))
            self._tags = 0
        self._text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        while self._open and self._open[-1][0] in CLOSES_ITSELF.get(tag, ()):
            self._open.pop()
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        names = {k for k, _ in attrs}
        region = self._region()
        inside = self.in_article[region]
        if inside:
            marked = tag not in INLINE and bool(INTRUDERS.search(marks))
        else:
            marked = tag not in ("html", "body", "article", "main") and bool(BOILERPLATE.search(marks))
        marked |= tag in FORMS
        skipped = (bool(self._open) and self._open[-1][1] or tag in SKIPPED and not (inside and tag == "header")
                   or "hidden" in names or marked and tag in INLINE)
        if tag in REGIONS or marked and not skipped:
            self.parents.append(region)
            self.kinds.append(tag)
            self.in_article.append(inside or tag == "article")
            region = len(self.parents) - 1
            if marked:
                self.doubtful[region] = 0.9 if COMMENTS.search(marks) else 0.5
        self._open.append((tag, skipped, region))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                break
            if tag in INLINE and self._open[k][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self._open or not self._open[-1][1]:
            self._text.append(data)


def smoothed(ratios: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """Gaussian smoothing that keeps a constant series as it is."""
    reach = int(np.ceil(3 * deviation))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    own = slice(reach, reach + len(ratios))
    return np.convolve(ratios, weights)[own] / np.convolve(np.ones(len(ratios)), weights)[own]


def _weights(parents: list[int], lines: Iterable[tuple[str, int]]) -> list[int]:
    """Characters of text in each region, its inner regions included."""
    weights = [0] * len(parents)
    for text, region in lines:
        weights[region] += len(text)
    for region in range(len(parents) - 1, 0, -1):  # a region comes after the one around it
        weights[parents[region]] += weights[region]
    return weights


def _left_out(parser: _Lines) -> list[bool]:
    """Whether each region lies in a doubtful one that doesn't wrap the page's content."""
    parents, doubtful = parser.parents, set(parser.doubtful)
    weights = _weights(parents, ((text, region) for text, _, region in parser.lines)) if doubtful else []
    while True:
        # The outermost doubtful region around each region.
        around = [-1] * len(parents)
        for region in range(len(parents)):
            outer = around[parents[region]] if region else -1
            around[region] = outer if outer >= 0 else region if region in doubtful else -1
        if not doubtful:
            break
        articles = {around[r] for r, kind in enumerate(parser.kinds) if kind in ("article", "main") and weights[r]}
        wrappers = {r for r in doubtful if around[r] == r and weights[r] > parser.doubtful[r] * weights[0]}
        if -1 not in articles:
            wrappers |= articles
        if not wrappers:
            break
        doubtful -= wrappers
    return [r >= 0 for r in around]


def main_blocks(html: str) -> list[str]:
    """The blocks of a page's main text, in page order."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    out, parents = _left_out(parser), parser.parents
    lines, passed = [], 0
    for text, tags, region in parser.lines:
        passed += tags
        if not out[region]:
            lines.append((text, passed, region))
            passed = 0
    if not lines:
        return []
    ratios = smoothed(np.array([len(text) / max(1, tags) for text, tags, _ in lines]))
    content = (ratios >= ratios.mean()) | (ratios == ratios.max())
    clusters = _weights(parents, ((text, region) for (text, _, region), good in zip(lines, content) if good))
    present = _weights(parents, ((text, region) for text, _, region in lines))
    named = [r for r, kind in enumerate(parser.kinds) if kind in ("article", "main") and present[r]]
    articles = [r for r in named if parser.kinds[r] == "article"]
    if len(articles) == 1 and clusters[articles[0]] == max(clusters[r] for r in named):
        named = articles  # what a main element has around its only article is no content
    chosen = set(named)
    if not chosen:
        # A region's number is above those around it, so the last one with all clusters is the smallest.
        chosen = {max(r for r, weight in enumerate(clusters) if weight == clusters[0])}
    taken = [False] * len(parents)
    for region in range(len(parents)):
        taken[region] = region in chosen or region > 0 and taken[parents[region]]
    return [text for text, _, region in lines if taken[region]]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page of ``pages`` (page_id, url, html).

    Returns page_id, url, blocks (the text of each block) and text (the blocks
    joined by a space). Null, empty and text-free pages have no blocks and an
    empty text. Other columns are ignored.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            blocks = [main_blocks(html or "") for html in batch["html"]]
            yield batch[["page_id", "url"]].assign(blocks=blocks, text=[" ".join(b) for b in blocks])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        extract, f"page_id {kind}, url string, blocks array<string>, text string")
