"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser streams a page as events. They give one line per
block, with its text and the number of tags in it. Running text has many
characters per tag, menus and link lists have few. The ratios are smoothed over
neighbouring lines and split into two clusters by a threshold; the lines of the
upper cluster tell which regions of the page hold its content. Elements that
say by tag, role or class that they are something else never take part.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPREAD = 1.5  # standard deviation of the smoothing, in lines

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on inside a line. All others begin and end a line.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
             "strike strong sub sup td th time tt u var wbr".split())
# Inline elements that leave a gap in the text.
GAP = {"br", "td", "th"}
# Elements that may stand in a page's head; any other one ends it.
IN_HEAD = set("base link meta noscript script style template title".split())
# An element of the first kind ends an open one of the second, unless one of the third lies between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"})}

# Elements that are never part of an article.
OTHER = set("aside audio button canvas datalist dialog embed fieldset footer form head iframe map menu nav noscript object script select style "
            "svg template textarea title video".split())
OTHER_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words in a class or id that name such parts.
OTHER_NAMES = set("ad ads adslot advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                  "footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notification pager pagination popup promo "
                  "promotion recommendations recommended related replies reply respond search share sharing sidebar signup skip social sponsor "
                  "sponsored subscribe subscription topbar widget".split())
# Words before such a name that turn it into a property of the page.
PROPERTY = {"has", "hide", "is", "no", "show", "with", "without"}
# Names that mark a whole article element as something else.
SMALL_ARTICLES = {"ad", "advert", "advertisement", "comment", "promo", "reply", "sponsored"}
# Elements that hold regions of a page.
REGIONS = {"body", "div", "section"}


class Element(NamedTuple):
    tag: str
    other: bool  # no part of the main text
    article: int  # number of its article, or 0
    main: bool
    region: int


class Line(NamedTuple):
    text: str
    tags: int
    linked: int  # characters inside links
    place: Element


ROOT = Element("", False, 0, False, 0)


def _is_other(tag: str, attributes: dict[str, str | None], around: Element) -> bool:
    """Whether an element says that it is no part of the main text."""
    inside = around.article > 0 or around.main
    if tag in OTHER or (tag == "header" and not inside) or (tag == "article" and around.article):  # an article in an article is a comment on it
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style") or ""):
        return True
    if (attributes.get("role") or "").lower() in OTHER_ROLES:
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        parts = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-").split("-")
        if tag == "article":
            if parts[0] in SMALL_ARTICLES and (len(parts) == 1 or parts[1].isdigit()):
                return True
        elif any(part in OTHER_NAMES and before not in PROPERTY for before, part in zip(["", *parts], parts)):
            return True
        elif not inside and parts in (["header"], ["site", "header"], ["page", "header"]):
            return True
    return False


class Lines(HTMLParser):
    """Collects the lines of a page that may belong to its main text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[Element] = [ROOT]
        self.articles = self.regions = self.links = 0
        self.text: list[str] = []
        self.tags = self.linked = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.tags, self.linked, self.open[-1]))
        self.text, self.tags, self.linked = [], 0, 0

    def _close(self, tags: set[str], within: set[str] | None = None) -> None:
        """Close the innermost open element of these tags and all inside it; ``within`` elements shield it, None stands for all blocks."""
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.open[place].tag
            if tag in tags:
                if any(x.tag not in INLINE for x in self.open[place:]):
                    self._end_line()
                self.links = 0
                del self.open[place:]
                return
            if tag in within if within is not None else tag not in INLINE:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            if tag not in IN_HEAD:
                self._close({"head"})
            self._close({"p"})
            if tag in ENDS:
                self._close(*ENDS[tag])
            self._end_line()
        around = self.open[-1]
        self.tags += not around.other
        if tag in GAP:
            self.text.append(" ")
        if tag in VOID:
            return
        other = around.other or _is_other(tag, dict(attrs), around)
        self.articles += tag == "article"
        self.regions += tag in REGIONS
        self.links += tag == "a"
        self.open.append(Element(tag, other, self.articles if tag == "article" and not other else around.article,
                                 around.main or tag == "main", self.regions if tag in REGIONS else around.region))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes no element

    def handle_endtag(self, tag: str) -> None:
        self.tags += not self.open[-1].other
        self._close({tag}, None if tag in INLINE else set())

    def handle_data(self, data: str) -> None:
        if not self.open[-1].other:
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def close(self) -> None:
        # A comment or tag that the page breaks off in is no text.
        at = 0 if self.rawdata.startswith("<!--") else self.rawdata.find("<", self.rawdata.rfind(">") + 1)
        if at >= 0 and re.match(r"<[a-zA-Z/!?]", self.rawdata[at:at + 2]):
            self.rawdata = self.rawdata[:at]
        super().close()
        self._end_line()


def _content(ratios: np.ndarray) -> np.ndarray:
    """Which lines have a high ratio, by themselves and among their neighbours."""
    weights = np.exp(-(np.arange(-4, 5) / SPREAD) ** 2 / 2)
    spread = lambda x: np.convolve(x, weights)[4:4 + len(x)]
    smooth, own = np.log1p(spread(ratios) / spread(np.ones(len(ratios)))), np.log1p(ratios)
    threshold = (smooth.min() + smooth.max()) / 2
    for _ in range(20):  # halfway between the means of the two clusters, until it stays
        upper = smooth >= threshold
        if upper.all() or threshold == (moved := (smooth[upper].mean() + smooth[~upper].mean()) / 2):
            break
        threshold = moved
    upper = smooth >= threshold
    return upper & (own >= threshold) if (upper & (own >= threshold)).any() else upper


def main_text(html: str) -> str:
    """The blocks of a page's article, joined by empty lines; empty if there is none.

    Of ``article`` elements, or else the ``main`` element, each that holds a
    content line is kept whole. In a page without them the regions with content
    lines are kept, and what lies between them except for lists of links.
    """
    page = Lines()
    page.feed(html)
    page.close()
    lines = [x for x in page.lines if x.place.article] or [x for x in page.lines if x.place.main] or page.lines
    if not lines:
        return ""
    content = _content(np.array([len(x.text) / max(1, x.tags) for x in lines]))
    if lines[0].place.article:
        chosen = {x.place.article for x, good in zip(lines, content) if good}
        lines = [x for x in lines if x.place.article in chosen]
    elif not lines[0].place.main:
        chosen = {x.place.region for x, good in zip(lines, content) if good}
        inside = [i for i, x in enumerate(lines) if x.place.region in chosen]
        lines = [x for x in lines[inside[0]:inside[-1] + 1] if 2 * x.linked <= len(x.text)]
    return "\n\n".join(x.text for x in lines)


@F.arrow_udf(T.StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(page.as_py() or "") for page in pages), pa.string())


def page_text(html: Column) -> Column:
    """Main text of each whole page; empty for null and empty pages and for pages without text."""
    return _main_texts(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page with its length in characters.

    Repeated rows give repeated results, and columns other than page_id, url and html are ignored.
    """
    return (pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
