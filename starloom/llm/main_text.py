"""The article of a web page, found by tag-path ratios.

Every piece of text has a path of tags from the root.  Article paragraphs share
few paths with much text and punctuation; menus and boxes have many short
pieces.  Per path, text length and punctuation are put over the number of
pieces, smoothed along the page and compared with the page's spread.  The
element that holds the chosen pieces is the article.  Names such as "sidebar"
leave out elements beside and within the article, never one around it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from .texts import with_text_columns

# Elements without running text of the page.
SKIPPED = frozenset("head title script style noscript template button select option textarea "
                    "input iframe object svg canvas audio video nav footer aside menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Words in class, id or role that mark page furniture and reader comments.
FURNITURE = frozenset("""ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment
 comments commentlist consent cookie cookies disclaimer discussion disqus dropdown footer gdpr login masthead
 menu menubar modal nav navbar navigation newsletter notice notices notification overlay pager pagination
 popup promo promoted related recommended replies reply search share sharing sidebar signup skip social
 sponsor sponsored subscribe subscription tags toolbar widget""".split())
# Those of them that mark what readers wrote, which may be longer than the article.
READERS = frozenset("comment comments commentlist discussion disqus replies reply".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are parts of a text, not places for one.
PARTS = HEADINGS | frozenset("p pre blockquote ul ol li dl dt dd table thead tbody tr td th figure".split())
# An opening tag ends these open elements, as browsers do.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}}
_LISTS = frozenset("ul ol dl table article section div body".split())
_NAME = re.compile(r"[a-z]+")
_MARKS = re.compile(r"[.,;:!?…、。，！？]")


@dataclass
class _Element:
    """One element; those within it have the numbers up to ``last``."""

    tag: str
    number: int
    above: int
    path: int
    block: int  # the nearest element that is not inline, itself included
    skipped: bool = False
    furniture: bool = False  # by its name or a word in its attributes
    readers: bool = False  # holds what readers wrote
    inside: bool = False  # within an article or main element
    article: int = 0  # number of the outermost article element around, or 0
    last: int = 0
    size: int = 0  # of the text within


@dataclass
class _Block:
    owner: _Element
    parts: list[str] = field(default_factory=list)
    text: str = ""


class _Blocks(HTMLParser):
    """Blocks of text with the elements that hold them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", 0, 0, 0, 0)]
        self.open = [self.elements[0]]
        self.opened: dict[str, int] = {}
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[_Block] = []
        self.current: _Block | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            if tag == "hr":
                self.current = None
            return
        if tag not in INLINE:
            self.current = None
            self._close({"p"}, _LISTS)
            if tag in _CLOSES:
                self._close(_CLOSES[tag], _LISTS)
        above, named = self.open[-1], {k: v or "" for k, v in attrs}
        words = set(_NAME.findall(" ".join(named.get(k, "") for k in ("class", "id", "role")).lower()))
        hidden = "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in \
            named.get("style", "").replace(" ", "").lower()
        number = len(self.elements)
        path = above.path
        if tag not in INLINE:
            step = tag + "".join("." + w for w in named.get("class", "").split()[:1])
            path = self.paths.setdefault((above.path, step), len(self.paths) + 1)
        element = _Element(
            tag, number, above.number, path, above.block if tag in INLINE else number,
            skipped=above.skipped or tag in SKIPPED or hidden or tag == "header" and not above.inside,
            furniture=tag == "form" or tag not in ("html", "body", "article", "main") and bool(words & FURNITURE),
            readers=tag not in ("html", "body") and bool(words & READERS),
            inside=above.inside or tag in ("article", "main"),
            article=above.article or (number if tag == "article" else 0))
        self.elements.append(element)
        self.open.append(element)
        self.opened[tag] = self.opened.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path", "use"):
            self.handle_endtag(tag)

    def _close(self, tags, barrier):
        if not any(self.opened.get(tag) for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                for element in self.open[at:]:
                    self.opened[element.tag] -= 1
                del self.open[at:]
                return
            if self.open[at].tag in barrier:
                return

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.current = None
        self._close({tag}, _LISTS if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data):
        top = self.open[-1]
        if top.skipped:
            return
        if self.current is None:
            if data.isspace():
                return
            self.current = _Block(self.elements[top.block])
            self.blocks.append(self.current)
        self.current.parts.append(data)


def _measure(elements: list[_Element], blocks: list[_Block]) -> None:
    """Sets each element's ``size`` (of the text in ``blocks``) and ``last``."""
    for element in elements:
        element.size, element.last = 0, element.number
    for block in blocks:
        block.owner.size += len(block.text)
    for element in reversed(elements[1:]):
        above = elements[element.above]
        above.size += element.size
        above.last = max(above.last, element.last)


def _around(elements: list[_Element], some: list[_Element]) -> set[int]:
    """Numbers of ``some`` elements and of all that hold one of them."""
    around = {0}
    for element in some:
        while element.number not in around:
            around.add(element.number)
            element = elements[element.above]
    return around


def _without_furniture(elements: list[_Element], blocks: list[_Block]) -> list[_Block]:
    """The blocks outside furniture.

    An element around the article is none, whatever its name.  It shows by the
    longest article or main element, else by a first-level heading, else by
    more than half of the page's text.  What readers wrote does not count.
    """
    titled = _around(elements, [e for e in elements if e.tag in ("h1", "main")])
    for element in elements[1:]:
        element.readers = (elements[element.above].readers
                           or element.readers and element.number not in titled)
    _measure(elements, [b for b in blocks if not b.owner.readers])
    marks = [e for e in elements if e.tag in ("article", "main") and e.size]
    marks = [max(marks, key=lambda e: (e.size, -e.number))] if marks else [
        e for e in elements if e.tag == "h1" and e.size] or [
        e for e in elements if 2 * e.size > elements[0].size]
    around = _around(elements, marks)
    beside = [False] * len(elements)
    for element in elements[1:]:
        beside[element.number] = beside[element.above] or element.furniture and element.number not in around
    return [b for b in blocks if not beside[b.owner.number]]


def _chosen(blocks: list[_Block], spread: float) -> np.ndarray:
    """Which blocks lie on paths with much text and punctuation per piece."""
    _, path = np.unique([b.owner.path for b in blocks], return_inverse=True)
    pieces = np.bincount(path)
    length = np.bincount(path, [len(b.text) for b in blocks]) / pieces
    marks = np.bincount(path, [len(_MARKS.findall(b.text)) for b in blocks]) / pieces
    ratio = np.sqrt(length * (marks + 0.1))[path]  # both ratios in one
    near = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    smooth = np.convolve(ratio, near, "same") / np.convolve(np.ones(len(ratio)), near, "same") \
        if len(ratio) > 4 else ratio
    return smooth >= min(smooth.max(), spread * smooth.std())


def main_text(html: str, spread: float = 1.0, share: float = 0.8) -> str:
    """The article's blocks, parted by empty lines; empty if there are none.

    Pieces on paths whose smoothed ratio reaches ``spread`` standard deviations
    are chosen.  The article is the innermost element with ``share`` of their
    text, or the ``article`` element around that, with headings right before.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    for block in parser.blocks:
        block.text = " ".join("".join(block.parts).split())
    elements = parser.elements
    blocks = _without_furniture(elements, [b for b in parser.blocks if b.text])
    if not blocks:
        return ""
    _measure(elements, [b for b, good in zip(blocks, _chosen(blocks, spread)) if good])
    # Elements with most of the text lie within each other; the last one is the innermost.
    article = max((e for e in elements if e.size >= share * elements[0].size and e.tag not in INLINE | PARTS),
                  key=lambda e: e.number)
    article = elements[article.article or article.number]
    inside = [article.number <= b.owner.number <= article.last for b in blocks]
    first = inside.index(True)
    while first and blocks[first - 1].owner.tag in HEADINGS:
        first -= 1
        inside[first] = True
    return "\n\n".join(b.text for b, within in zip(blocks, inside) if within)


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the article of the whole ``html`` (NULL: empty).

    ``keep`` names the columns to return, all by default; a column ``text`` of
    ``pages`` gives way.
    """
    return with_text_columns(pages, lambda texts: [[main_text(t) for t in texts]], "text string",
                             text=html, keep=keep)
