"""Main text of web pages, by how much text stands between the tags.

A page is read as a stream of parser events and cut into lines at block elements. Lines of navigation, forms,
notices, adverts and comments are known by their elements. Of the others, the ratio of text to tags is smoothed
with a Gaussian over neighbouring lines, and lines above the page's threshold mark where the content is. The
content region is the element that holds them, and all its lines are kept, short ones too. On a page without an
article element, the sections beside the region are content as well, unless most of their text is links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style noscript template svg math object iframe canvas audio video select textarea button title".split())
ASIDE = frozenset("nav aside footer header menu form dialog".split())
ARTICLE = frozenset(["article", "main"])
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose end tag may be missing, and the start tags that end them.
ENDED_BY = {"p": BLOCK, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": {"body"}}
SIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe|comments?|replies|disqus|respond"
    r"|sidebar|widget|menu|nav\w*|breadcrumbs?|pagination|pager|related|recommended|share|sharing|social|toolbar|masthead|footer|login|signup)(?:$|[\s_-])",
    re.I,
)
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class Lines(HTMLParser):
    """Collects the lines of a page: text, number of tags, and the open elements that could hold content."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # name, element number, whether its text is left out
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.articles: set[int] = set()
        self.words: list[str] = []
        self.linked: list[int] = []  # characters of links, by line
        self.in_link = False
        self.tags = self.elements = self.link_size = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text and not (self.open and self.open[-1][2]):
            self.lines.append((text, max(1, self.tags), tuple(number for _, number, _ in self.open)))
            self.linked.append(self.link_size)
        self.words, self.tags, self.link_size = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self.open and tag in ENDED_BY.get(self.open[-1][0], ()):
            self.end_line()
            self.open.pop()
        if tag in BLOCK or tag in UNSEEN:
            self.end_line()
        elif tag == "br":
            self.words.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        self.elements += 1
        given = dict(attrs)
        if tag == "a":
            self.in_link = "href" in given
        names = f"{given.get('class') or ''} {given.get('id') or ''}"
        inside = self.open and self.open[-1][2]
        titles = tag == "header" and any(number in self.articles for _, number, _ in self.open)
        aside = tag in UNSEEN or tag in ASIDE and not titles or given.get("role") in SIDE_ROLES or "hidden" in given
        aside = aside or tag in BLOCK - ARTICLE - {"body", "html"} and bool(SIDE_NAME.search(names))
        if tag in ARTICLE:
            self.articles.add(self.elements)
        if tag in BLOCK or tag in UNSEEN:
            self.open.append((tag, self.elements, bool(inside or aside)))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.in_link = False
        if tag in BLOCK or tag in UNSEEN:
            self.end_line()
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    break

    def handle_data(self, data: str) -> None:
        self.words.append(data)
        if self.in_link:
            self.link_size += len(data.strip())


def region(lines: list[tuple[str, int, tuple[int, ...]]], articles: set[int]) -> int | None:
    """The element that holds the content: the article with most dense text, else what encloses all dense lines."""
    ratio = np.array([len(text) / tags for text, tags, _ in lines])
    edge = len(SMOOTHING) // 2
    weight = np.convolve(np.ones(len(ratio)), SMOOTHING)[edge:-edge]
    smooth = np.convolve(ratio, SMOOTHING)[edge:-edge] / weight
    dense = [(text, path) for (text, _, path), x in zip(lines, smooth, strict=True) if x >= min(smooth.std(), smooth.max())]
    size: dict[int, int] = {}
    for text, path in dense:
        for number in path:
            if number in articles:
                size[number] = size.get(number, 0) + len(text)
    if size:
        return max(size, key=lambda number: (size[number], -number))
    common = None
    for _, path in dense:
        common = path if common is None else tuple(a for a, b in zip(common, path, strict=False) if a == b)
    return common[-1] if common else None


def with_neighbours(lines: list[tuple[str, int, tuple[int, ...]]], linked: list[int], holder: int) -> list[bool]:
    """Which lines are in the region or in a section beside it, or beside an element around it, that is no list of links."""
    path = next(path for _, _, path in lines if holder in path)
    around = set(path[: path.index(holder)])
    sections = [next((number for number in path if number not in around), None) for _, _, path in lines]
    surplus: dict[int | None, int] = {}
    for section, (text, _, _), links in zip(sections, lines, linked, strict=True):
        surplus[section] = surplus.get(section, 0) + len(text) - 2 * links
    return [section == holder or surplus[section] >= 0 for section in sections]


def main_text(html: str) -> str:
    """The blocks of the content region in page order, one a line; empty if there are none."""
    parser = Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    holder = region(parser.lines, parser.articles)
    if holder is None or holder in parser.articles:
        kept = [holder is None or holder in path for _, _, path in parser.lines]
    else:
        kept = with_neighbours(parser.lines, parser.linked, holder)
    return "\n".join(text for (text, _, _), keep in zip(parser.lines, kept, strict=True) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for every page; a null page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(x.as_py() or "") for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["page_id", "url", "text"])

    kinds = ", ".join(f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url"))
    read = pages.select("page_id", "url", "html").mapInArrow(run, f"{kinds}, text string")
    return read.withColumn("n_chars", F.length("text").cast("long"))
