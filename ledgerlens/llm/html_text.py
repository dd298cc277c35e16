"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's event parser reads a page piece by piece and yields
lines: the text between two block-level tags.  Each line has a text-to-tag
ratio, its characters per tag met since the line before.  The ratios, smoothed
with a Gaussian window, are split at a threshold; runs of lines above it are
content.

The content region is made of the page's articles (else its main element) that
hold content, with a main title right before them.  What follows an article,
such as reader comments, is not part of it.  In pages without articles, or with
only short ones beside a longer text, the region is the innermost container that
holds all content.  Every line of the region is kept, so headings and short
paragraphs before, between and after long ones survive.

Lines inside elements that never hold an article's text (menus, page headers and
footers, scripts) are left out before, and so are forms and elements whose class
or id names them as adverts, comments and the like.  Such an element may also
stand around the article, as a form around the whole page or a "has-sidebar"
wrapper does: one that holds most of the text in question is kept.  Headings, and
paragraphs of an article, are never judged by their names, which often repeat
their own words.

Containers are numbered in page order and know only the one around them, so time
and memory are proportional to the page's length however deeply it is nested.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Lists and tables: an item or cell left open ends at the next one of the same list or table.
LISTS = {"table", "ul", "ol", "dl"}
CONTAINERS = {"body", "main", "article", "section", "div", "td", "blockquote", "header"} | LISTS
BLOCKS = CONTAINERS | HEADINGS | {"p", "li", "dt", "dd", "tr", "th", "thead", "tbody", "tfoot", "caption", "pre", "figure",
                                  "figcaption", "hr", "br", "html", "head", "address", "details", "summary", "form"}
ENDED_BY = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
_ITEMS = LISTS | set(ENDED_BY)
# Elements whose text is never part of an article.
ASIDE = {"head", "nav", "footer", "aside", "button", "select", "textarea", "script", "style", "noscript", "template", "iframe",
         "svg", "dialog", "object", "canvas", "menu"}
# Words in class, id or role that name such an element.
COMMENT_NAMES = {"comment", "comments", "disqus"}
ASIDE_NAMES = COMMENT_NAMES | {
    "ad", "ads", "advert", "advertisement", "banner", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
    "footer", "cookie", "cookies", "consent", "notice", "popup", "modal", "promo", "sponsored", "sponsor", "share", "sharing",
    "social", "related", "newsletter", "subscribe", "widget", "search", "login", "complementary", "contentinfo"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_NAME = re.compile(r"[a-z]+")
_PIECE = 1 << 16


class Container(NamedTuple):
    """An element that the choice of the region looks at; `parent` and `item` are numbers of containers around it."""

    tag: str
    parent: int
    left_out: bool
    named: bool  # a form, or an element with a name from ASIDE_NAMES
    of_comments: bool  # in or at an element named after comments
    article: int  # the innermost article or main element, itself included; 0 if none
    item: int  # the innermost list, table, item or cell, itself included; 0 if none


class Line(NamedTuple):
    text: str
    tags: int  # before and in it
    inside: int  # number of the innermost container
    title: bool


class LineReader(HTMLParser):
    """Collects lines and the containers around them.

    Until the whole page is read, a line is a list of pieces, each with its innermost container.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.containers = [Container("", 0, False, False, False, 0, 0)]  # number 0 is the page
        self._lines: list[tuple[list[tuple[str, int]], int, int, bool]] = []
        self._inside = 0
        self._open: Counter[str] = Counter()
        self._text: list[tuple[str, int]] = []
        self._tags = self._left_out = 0
        self._title = False

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        if tag in BLOCKS or tag in ASIDE:
            self._end_line()
            self._end_open_items(tag)
            self._title = tag == "h1" or self._title and tag == "br"
        if tag in _VOID:
            return
        around = self.containers[self._inside]
        aside = tag in ASIDE or tag == "header" and not around.article
        words = self._names(tag, attrs, bool(around.article))
        named = tag == "form" or not ASIDE_NAMES.isdisjoint(words)
        if aside or named or tag in CONTAINERS:
            number = len(self.containers)
            of_comments = around.of_comments or not COMMENT_NAMES.isdisjoint(words)
            article = number if tag in ("article", "main") and not of_comments else around.article
            self.containers.append(Container(tag, self._inside, aside, named, of_comments, article,
                                             number if tag in _ITEMS else around.item))
            self._inside = number
            self._open[tag] += 1
            self._left_out += aside

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in BLOCKS or tag in ASIDE:
            self._end_line()
            self._title = False
        if self._open[tag]:
            while self._leave() != tag:  # an end tag also ends what was left open inside
                pass

    def handle_data(self, data):
        if not self._left_out:
            self._text.append((data, self._inside))

    def finish(self) -> list[Line]:
        self.close()
        self._end_line()
        left_out = self._asides()
        lines, tags = [], 0
        for pieces, own_tags, inside, title in self._lines:
            tags += own_tags
            text = " ".join("".join(piece for piece, place in pieces if not left_out[place]).split())
            if text:
                lines.append(Line(text, max(tags, 1), inside, title))
                tags = 0
        return lines

    def _asides(self) -> list[bool]:
        """For each container, whether it is in a named one that does not hold most of the text in question.

        That is the text of all articles for an element around articles, the article's text for one in an
        article, and else the page's.  Comments in an article are never the article.
        """
        held, held_articles = [0] * len(self.containers), [0] * len(self.containers)
        for pieces, _, _, _ in self._lines:
            for piece, place in pieces:
                held[place] += len(piece.strip())
        for number in range(len(self.containers) - 1, 0, -1):  # inner containers have larger numbers
            c = self.containers[number]
            held[c.parent] += held[number]
            held_articles[c.parent] += held[number] if c.article == number else held_articles[number]
        left_out = [False]
        for number, c in enumerate(self.containers[1:], 1):
            most = False
            if c.named:
                if held_articles[0]:
                    most = held_articles[number] > held_articles[0] / 2
                    if c.article and not c.of_comments:
                        most |= held[number] > held[c.article] / 2
                else:
                    most = held[number] > held[0] / 2
            left_out.append(left_out[c.parent] or c.named and not most)
        return left_out

    @staticmethod
    def _names(tag: str, attrs, in_article: bool) -> set[str]:
        """The words that may name an element as an aside."""
        if not attrs or tag in HEADINGS or tag in ("html", "body", "main") or in_article and tag == "p":
            return set()
        words = set()
        for key, value in attrs:
            if value and key in ("class", "id", "role"):
                found = set(_NAME.findall(value.lower()))
                # A section's id often repeats its heading, as in "related-work".
                if key != "id" or tag != "section" or found <= ASIDE_NAMES:
                    words |= found
        # Classes of an article tell its topics; only those inside another one may be comments.
        return words & COMMENT_NAMES if tag == "article" and in_article else set() if tag == "article" else words

    def _leave(self) -> str:
        c = self.containers[self._inside]
        self._inside = c.parent
        self._open[c.tag] -= 1
        self._left_out -= c.left_out
        return c.tag

    def _end_open_items(self, tag: str):
        """Ends a paragraph, or an item or cell of the same list or table, that was left open."""
        if self.containers[self._inside].tag == "p" and tag != "br":
            self._leave()
        ended, last = ENDED_BY.get(tag, ()), 0
        item = self.containers[self._inside].item
        while item and self.containers[item].tag in ended:
            last = item
            item = self.containers[self.containers[item].parent].item
        while last and self._inside >= last:
            self._leave()

    def _end_line(self):
        if any(piece.strip() for piece, _ in self._text):
            self._lines.append((self._text, self._tags, self._inside, self._title))
            self._tags = 0
        self._text = []


def smoothed(values: list[float], radius: int = 2) -> list[float]:
    """Gaussian average over neighbouring values; the window is cut off at both ends."""
    weight = [math.exp(-(d * d) / (2 * max(radius / 2, 0.5) ** 2)) for d in range(radius + 1)]
    out = []
    for i in range(len(values)):
        near = range(max(0, i - radius), min(len(values), i + radius + 1))
        out.append(sum(values[j] * weight[abs(i - j)] for j in near) / sum(weight[abs(i - j)] for j in near))
    return out


def content_lines(lines: list[Line]) -> list[bool]:
    """Which lines have a smoothed text-to-tag ratio above the threshold."""
    ratios = smoothed([len(line.text) / line.tags for line in lines])
    mean = sum(ratios) / len(ratios)
    spread = math.sqrt(sum((r - mean) ** 2 for r in ratios) / len(ratios))
    return [ratio >= min(spread, mean) for ratio in ratios]


def article_region(lines: list[Line], content: list[bool], containers: list[Container], tag: str,
                   least_share: float = 0.25) -> list[Line]:
    """The lines from the first to the last `tag` element with content, after a main title right before them.

    Empty if these elements hold less than `least_share` of the page's text: they
    are teasers then.
    """
    outermost = [0]
    for number, c in enumerate(containers[1:], 1):
        outermost.append(outermost[c.parent] or (number if c.tag == tag and c.article == number else 0))
    chosen = {outermost[line.inside] for line, rich in zip(lines, content) if rich} - {0}
    places = [i for i, line in enumerate(lines) if outermost[line.inside] in chosen]
    if sum(len(lines[i].text) for i in places) < least_share * sum(len(line.text) for line in lines) or not places:
        return []
    first, last = places[0], places[-1]
    beside = containers[outermost[lines[first].inside]].parent
    start = first
    while start and lines[start - 1].inside == beside and not lines[start].title:
        start -= 1
    return lines[start if lines[start].title else first:last + 1]


def common_region(lines: list[Line], content: list[bool], containers: list[Container]) -> list[Line]:
    """The lines of the innermost container that holds all content."""
    held = [0] * len(containers)
    for line, rich in zip(lines, content):
        held[line.inside] += rich
    for number in range(len(containers) - 1, 0, -1):
        held[containers[number].parent] += held[number]
    region = max(number for number, n in enumerate(held) if n == held[0])
    inside = [region == 0]
    for number, c in enumerate(containers[1:], 1):
        inside.append(number == region or inside[c.parent])
    return [line for line in lines if inside[line.inside]]


def main_text(html: str | None) -> str:
    """The content region's lines joined by line feeds; empty if the page has no text.

    White space inside a line becomes one space.
    """
    reader = LineReader()
    for at in range(0, len(html or ""), _PIECE):
        reader.feed(html[at:at + _PIECE])
    lines = reader.finish()
    if not lines:
        return ""
    content, containers = content_lines(lines), reader.containers
    region = (article_region(lines, content, containers, "article") or article_region(lines, content, containers, "main")
              or common_region(lines, content, containers))
    return "\n".join(line.text for line in region)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page; a null or empty page has an empty text.

    An existing column named `text_col` is replaced.
    """

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return pa.array([main_text(html) for html in column.to_pylist()], pa.string())

    return pages.withColumn(text_col, text_of(html_col))
