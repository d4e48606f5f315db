"""Main text of web pages, found by the text-to-tag ratio of their lines.

The standard library's parser streams through a page once and leaves out what
its tags or class names mark as page furniture. Each block of text is a line
with a ratio of characters to tags; the ratios are smoothed with a Gaussian, and
lines above their standard deviation are content. The content lines choose the
regions of the page that are taken, each whole and in page order, so that a
short heading or closing line inside a region isn't lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import configure

#: Elements that never hold article text.
FURNITURE = frozenset(
    "head script style noscript template nav footer aside form button select option textarea "
    "iframe object svg math canvas audio video dialog menu".split()
)
#: Names in class, id or role that mark an element as furniture, alone or with
#: one of the parts below (as in ``share-buttons`` or ``newsletter_box``).
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside widget related share sharing "
    "social cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup "
    "login search pagination comment comments disqus replies footer complementary contentinfo".split()
)
#: These mark furniture only outside the article: its own header has its title.
PAGE_HEADER_WORDS = frozenset("header masthead topbar".split())
PARTS = frozenset(
    "area articles bar block body bottom box btn button buttons column container content fixed form group "
    "icons inner item items left links list main module outer page panel popular posts right row section "
    "site slot stories strip thread top unit wrap wrapper".split()
)
ARTICLE = frozenset(("article", "main"))
CONTAINERS = frozenset("body div section td center".split()) | ARTICLE
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt "
    "s samp small span strike strong sub sup time tt u var wbr br".split()
)
#: An open element of the key ends where one of the listed elements starts.
IMPLIED_END = {"p": None, "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th", "tr"), "th": ("td", "th", "tr")}
WORD = re.compile(r"[a-z]+")
SIGMA = 1.0
KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SIGMA) ** 2)


def _marks(value: str, words: frozenset[str]) -> bool:
    """Whether one of the names in an attribute consists of ``words`` and parts."""
    for name in value.lower().split():
        found = WORD.findall(name)
        if not words.isdisjoint(found) and all(w in words or w in FURNITURE_WORDS or w in PARTS for w in found):
            return True
    return False


class _Lines(HTMLParser):
    """Collects the blocks of a page that aren't furniture, each with its number
    of tags, the container around it and whether it is a heading."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool]] = []
        self.kinds: list[str] = [""]  # of each container, by number; 0 is the page
        self.parents: list[int] = [0]
        self.open: list[tuple[str, bool, int]] = []  # tag, furniture, container or -1
        self.open_tags: Counter[str] = Counter()
        self.hidden = 0
        self.inside = 0
        self.in_article = 0
        self.parts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            heading = bool(self.open) and self.open[-1][0] in HEADINGS
            self.lines.append((text, max(self.tags, 1), self.inside, heading))
            self.tags = 0
        self.parts.clear()

    def is_furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in FURNITURE or tag == "header" and not self.in_article:
            return True
        if tag in ("html", "body") or tag in ARTICLE and not self.in_article:
            return False
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                if _marks(value, FURNITURE_WORDS) or not self.in_article and _marks(value, PAGE_HEADER_WORDS):
                    return True
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                return True
        return False

    def close_top(self) -> None:
        tag, furniture, container = self.open.pop()
        self.open_tags[tag] -= 1
        self.hidden -= furniture
        if container >= 0:
            self.inside = self.parents[container]
            self.in_article -= tag in ARTICLE

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_line()
            if self.open and self.open[-1][0] in IMPLIED_END:
                ends = IMPLIED_END[self.open[-1][0]]
                if ends is None or tag in ends:
                    self.close_top()
        if tag in VOID:
            return
        furniture = self.is_furniture(tag, attrs)
        container = -1
        if tag in CONTAINERS:
            container = len(self.kinds)
            self.kinds.append(tag)
            self.parents.append(self.inside)
            self.inside = container
            self.in_article += tag in ARTICLE
        if furniture or container >= 0 or tag not in INLINE:
            self.open.append((tag, furniture, container))
            self.open_tags[tag] += 1
            self.hidden += furniture

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.open_tags[tag]:
            while self.open[-1][0] != tag:
                self.close_top()
            self.close_top()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # any "<![...>" is a comment in HTML

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines are content: smoothed text-to-tag ratio at or above its
    standard deviation, their own at least a quarter of it, so that a link next
    to a long paragraph isn't carried along (all, if none is)."""
    ratio = lengths / tags
    weight = np.convolve(np.ones(len(ratio)), KERNEL, "full")[3:-3]
    smooth = np.convolve(ratio, KERNEL, "full")[3:-3] / weight
    chosen = np.minimum(smooth, 4 * ratio) >= smooth.std()
    return chosen if chosen.any() else np.ones(len(ratio), bool)


def _taken(parser: _Lines, chosen: np.ndarray) -> list[bool]:
    """For each line whether it stands in a region that content lines choose."""
    kinds, parents = parser.kinds, parser.parents
    weight = [0] * len(kinds)  # characters of content lines in each container
    for (text, _, container, _), is_content in zip(parser.lines, chosen):
        weight[container] += len(text) if is_content else 0
    for c in range(len(kinds) - 1, 0, -1):  # containers come after their parents
        weight[parents[c]] += weight[c]
    held = [w > 0 for w in weight]

    # The outermost article element around each container, and the main element.
    article, main = [0] * len(kinds), [0] * len(kinds)
    for c in range(1, len(kinds)):
        article[c] = article[parents[c]] or (c if kinds[c] == "article" else 0)
        main[c] = main[parents[c]] or (c if kinds[c] == "main" else 0)
    articles = {c for c in range(len(kinds)) if article[c] == c and c and held[c]}
    in_articles = sum(weight[c] for c in articles)
    mains = {c for c in range(len(kinds)) if main[c] == c and c and held[c]}
    if mains and in_articles < 0.8 * sum(weight[c] for c in mains):
        return [main[c] in mains for _, _, c, _ in parser.lines]
    if articles:
        # Articles side by side belong together, be one of them ever so short.
        beside = {parents[c] for c in articles}
        return [article[c] > 0 and parents[article[c]] in beside for _, _, c, _ in parser.lines]

    # No such element: the innermost container of all content, without the parts
    # before and after the content lines; headings right before them stay.
    region = max(c for c in range(len(kinds)) if weight[c] == weight[0])
    part = [-1] * len(kinds)
    for c in range(region, len(kinds)):
        part[c] = c if c == region or parents[c] == region else part[parents[c]]
    lines = [part[c] for _, _, c, _ in parser.lines]
    with_content = {part[c] for (_, _, c, _), is_content in zip(parser.lines, chosen) if is_content}
    taken = [i for i, p in enumerate(lines) if p in with_content and (p != region or chosen[i])]
    first, last = taken[0], taken[-1]
    while first and (parser.lines[first - 1][3] or lines[first - 1] == region):
        first -= 1
    while last + 1 < len(lines) and lines[last + 1] == region:
        last += 1
    return [first <= i <= last for i in range(len(lines))]


def main_text(html: str | None) -> str:
    """The article text of a page, blocks joined by an empty line."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    lengths = np.array([len(x[0]) for x in lines], float)
    chosen = content_lines(lengths, np.array([x[1] for x in lines], float))
    return "\n\n".join(line[0] for line, taken in zip(lines, _taken(parser, chosen)) if taken)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of ``pages`` (page_id, url, html).

    The whole page is read, whatever its length. Null, empty or text-less
    pages give an empty text; repeated rows are extracted each; other columns
    are left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                batch = whole.slice(k, 500)
                texts = [main_text(html) for html in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    configure(spark)
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
