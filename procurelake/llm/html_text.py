"""Main text of web pages by the distribution of text over lines.

Markup is stripped to one line for each block (paragraph, heading, list item
and the like), which counts with the length of its text outside links. Sums
over sliding windows of lines surge where the main text begins and dive where
it ends; the text between such points is kept, lines of links included.

Tags only help to judge the lengths:

* Menus, footers and sidebars count nothing, nor do elements that a class
  word marks as comments, adverts, notices and the like, unless they hold the
  page's article or first heading.
* Forms and elements with a weaker class word count if a window surges in
  them as only running text does. How much text stands elsewhere is no matter.
* Where the highest surge lies in an article element, the text ends with it.
  Inside an article, weak class words don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.session import ship_package

WINDOW_LINES = 3
# A window surges with this many characters, or half of the fullest window's.
SURGE_CHARS = 80
# Labels of forms and links for sharing stay below this; paragraphs don't.
PROSE_CHARS = 250

HEAD = frozenset("base link meta script style noscript template title".split())
SILENT = frozenset("head script style noscript template svg math iframe object select textarea button title".split())
ASIDE = frozenset("nav footer aside dialog menu header".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark what isn't main text.
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising adverts comment comments consent cookie cookies disqus
login newsletter promo promoted replies reply respond sidebar signup sponsor sponsored subscribe""".split())
# The same outside an article. Inside, such sections belong to it.
OUTER_WORDS = frozenset("disclaimer notice notices related".split())
# Words that may also stand on a wrapper of the text.
WEAK_WORDS = frozenset("""alert banner breadcrumb breadcrumbs complementary contentinfo footer header menu modal nav navbar
navigation pager pagination popup search share sharing skip social toolbar widget widgets""".split())
_MARKS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar and no-comments tell what an element holds.
_HOLDS = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+")


class _Element(NamedTuple):
    """An article, a form or an element with a listed word. ``parent`` is the
    number of the next one around it, 0 without one."""

    parent: int
    kind: str  # article, aside, outer or weak
    inside: bool  # of an article


class _State(NamedTuple):
    """What holds from an open tag on. ``element`` is the number of the
    innermost ``_Element``."""

    tag: str = ""
    silent: bool = False
    aside: bool = False
    element: int = 0
    article: bool = False


class _Line(NamedTuple):
    text: str
    own: int  # characters outside links
    state: _State


class _Lines(HTMLParser):
    """Collects the lines of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_State] = []
        self.lines: list[_Line] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.elements = [_Element(0, "", False)]
        self.heading = 0  # element around the first main heading

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(_Line(text, max(0, len(text) - self.linked), self.state()))
        self.parts, self.linked = [], 0

    def state(self) -> _State:
        return self.open[-1] if self.open else _State()

    def end_head(self, tag: str) -> None:
        """The end tag of head may be missing: body and what can't stand in
        a head end it."""
        if tag == "body":
            self.open = [s for s in self.open if s.tag == "html"]
        elif self.state().tag == "head" and tag not in HEAD:
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if any(s.tag == "head" for s in self.open[:2]):
            self.end_head(tag)
        self.in_link |= tag == "a"
        if tag in VOID or tag in ("p", "li", "a"):
            # Their end tags may be missing; marks on a paragraph are rare.
            return
        _, silent, aside, element, article = self.state()
        aside |= tag in ASIDE and not (tag == "header" and article)
        kind = self.kind_of(tag, attrs)
        if kind:
            self.elements.append(_Element(element, kind, article))
            element = len(self.elements) - 1
        if tag == "h1" and not self.heading and not aside:
            self.heading = element
        self.open.append(_State(tag, silent or tag in SILENT, aside, element, article or kind == "article"))

    def kind_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in ("html", "body"):
            return ""
        marks = {w.lower() for k, v in attrs if k in ("class", "id", "role") for w in _MARKS.findall(_HOLDS.sub("", v or ""))}
        if tag == "main" or tag == "article" and not marks & ASIDE_WORDS:
            return "article"
        if marks & ASIDE_WORDS:
            return "aside"
        if marks & OUTER_WORDS:
            return "outer"
        return "weak" if tag == "form" or marks & WEAK_WORDS else ""

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if tag == "a":
            self.in_link = False
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if self.open[i].tag in BLOCKS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if self.state().tag == "head" and data.strip():
            self.open.pop()
        if not self.state().silent:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(" ".join(data.split()))


def _windows(lengths: Iterable[int]) -> list[int]:
    """For each line the length of the window that it begins."""
    sums = [0, *accumulate(lengths)]
    return [sums[min(len(sums) - 1, i + WINDOW_LINES)] - sums[i] for i in range(len(sums) - 1)]


def _left_out(lines: list[_Line], elements: list[_Element], heading: int) -> list[bool]:
    """For each element whether its text isn't main text."""
    size, fullest = [0] * len(elements), [0] * len(elements)
    # Lines of one element, without those of others between them.
    lengths: dict[int, list[int]] = {}
    for line in lines:
        if not line.state.aside:
            lengths.setdefault(line.state.element, []).append(line.own)
    for element, own in lengths.items():
        size[element], fullest[element] = sum(own), max(_windows(own))
    for i in range(len(elements) - 1, 0, -1):
        up = elements[i].parent
        size[up] += size[i]
        fullest[up] = max(fullest[up], fullest[i])
    articles = [i for i, e in enumerate(elements) if e.kind == "article"]
    # The innermost one with most of the largest one's text: main may hold the article.
    largest = max((size[i] for i in articles), default=0)
    within = max((i for i in articles if 2 * size[i] > largest), default=heading)
    # Teasers in article elements aren't the article of a page with more text elsewhere.
    if 2 * fullest[within] < max(_windows(lengths.get(0, [])), default=0):
        within = 0
    wrappers = set()
    while within:
        wrappers.add(within)
        within = elements[within].parent
    out = [False] * len(elements)
    for i, (parent, kind, inside) in enumerate(elements[1:], 1):
        if kind == "aside" or kind == "outer" and not inside:
            own = True
        elif kind == "article":
            own = False
        else:
            # Of sections inside an article only those without text of their own go.
            own = fullest[i] < (1 if inside and kind == "outer" else PROSE_CHARS)
        out[i] = out[parent] or own and i not in wrappers
    return out


def main_text(html: str | None) -> str:
    """Main text of a whole page: its blocks in order, joined by two line
    feeds. Empty for NULL and for pages without text of their own."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    out = _left_out(lines, parser.elements, parser.heading)
    within = [not line.state.aside and not out[line.state.element] for line in lines]
    own = [line.own if inside else 0 for line, inside in zip(lines, within, strict=True)]
    windows = _windows(own)
    highest = max(windows, default=0)
    if not highest:
        return ""
    peak = next(i for i in range(windows.index(highest), len(lines)) if own[i])
    if lines[peak].state.article:
        return "\n\n".join(line.text for line, inside in zip(lines, within, strict=True) if inside and line.state.article)
    kept: list[int] = []
    region: list[int] = []
    for i in range(len(lines) + 1):
        if i < len(lines) and windows[i]:
            region.append(i)
            continue
        # A dive: no text of its own in the whole window.
        if region and max(windows[j] for j in region) >= min(SURGE_CHARS, highest / 2):
            # Windows look ahead: of the lines before the text, only headings belong to it.
            first = next(j for j in region if own[j])
            kept += [j for j in region if within[j] and (j >= first or lines[j].state.tag in HEADINGS)]
        region = []
    return "\n\n".join(lines[j].text for j in kept)


def extracted(html: Column) -> Column:
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return texts(F.coalesce(html, F.lit("")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for
    each row of ``pages``; pages without main text have an empty one."""
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
