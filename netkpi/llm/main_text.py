"""Main text of web pages, by two passes over a page's blocks.

A page is cut into blocks at its block elements.  The first pass labels each
block by itself: many links mean boilerplate, a long block with enough stop
words is text, everything else stays open.  In the second pass open blocks
inherit the label of the nearest decided blocks around them.

The markup narrows this down before any counting.  Scripts, styles, menus,
sidebars, forms, page headers and footers, reader comments and elements that
are named as such never hold main text.  If a page marks its article, only
blocks inside it take part, and the article's edges count as text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from netkpi.llm.memory import returning_memory
from netkpi.llm.words import text_blocks

LONG_BLOCK = 70
STOP_WORD_SHARE = 0.2
MOST_LINKED = 0.5
LANGUAGES = ("danish", "dutch", "english", "finnish", "french", "german", "hungarian", "italian", "norwegian", "portuguese", "russian", "spanish", "swedish", "turkish")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr input link meta param source track".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An element of these ends when the next one of its kind begins.
UNCLOSED = frozenset("li dt dd td th tr option".split())
HIDDEN = frozenset("head title script style noscript template iframe object svg math canvas audio video select textarea button".split())
BOILERPLATE = frozenset("nav aside form footer menu dialog".split())
ROLES = frozenset("navigation complementary contentinfo banner search form dialog alert alertdialog menu menubar".split())
# Class names and ids that mark boilerplate, alone or as the first word of a longer name.
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer gdpr "
    "menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion related replies respond share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
_FIRST_WORD = re.compile(r"(?<!\S)[A-Za-z]+")


class Element(NamedTuple):
    """An open block element: whether it can't hold main text, and whether it belongs to a marked article."""

    tag: str
    barred: bool
    inside: bool


class Block(NamedTuple):
    """Text between two block edges, and how many of its characters are links."""

    text: str
    linked: int
    where: Element


class BlockParser(HTMLParser):
    """Collects the blocks of a page; copes with elements that are never closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("", False, False)]
        self.count: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.link_depth = 0  # how many elements were open when the current link began

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.open[-1]))
        self.parts, self.linked = [], 0

    def leave(self) -> str:
        tag = self.open.pop().tag
        self.count[tag] -= 1
        if len(self.open) < self.link_depth:
            self.link_depth = 0
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link_depth = len(self.open)
        if tag in INLINE:
            return
        if tag in VOID:
            self.parts.append(" ")
            return
        if tag not in HIDDEN:
            self.end_block()
            if self.open[-1].tag in ("p", "head"):
                self.leave()
            if tag in UNCLOSED and self.open[-1].tag == tag:
                self.leave()
        above = self.open[-1]
        barred = above.barred or tag in BOILERPLATE or tag in HIDDEN or tag == "header" and not above.inside or names_boilerplate(tag, attrs)
        self.open.append(Element(tag, barred, above.inside or tag in ("article", "main") or ("role", "main") in attrs))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN:  # elsewhere the slash means nothing
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_depth = 0
        if tag in INLINE or not self.count[tag]:
            return
        if tag not in HIDDEN:
            self.end_block()
        while self.leave() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in HIDDEN:
            self.parts.append(data)
            if self.link_depth:
                self.linked += len(data)


def names_boilerplate(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's role, class names or id say that it holds no main text."""
    if tag in ("html", "body", "main"):
        return False
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ROLES:
            return True
        if name in ("class", "id") and value and any(word.lower() in NAMES for word in _FIRST_WORD.findall(value)):
            return True
    return False


def page_blocks(page: str) -> list[Block]:
    """All blocks of a page in order, boilerplate included."""
    parser = BlockParser()
    parser.feed(page)
    parser.close()
    parser.end_block()
    return parser.blocks


def first_label(block: Block, stop_words: frozenset[str]) -> bool | None:
    """True for text, False for boilerplate, None for a block that its neighbours decide."""
    if block.linked > MOST_LINKED * len(block.text):
        return None if block.where.tag in HEADINGS else False
    if len(block.text) < LONG_BLOCK:
        return None
    words = block.text.lower().split()
    return True if sum(word.strip(".,;:!?\"'()") in stop_words for word in words) >= STOP_WORD_SHARE * len(words) else None


def main_text(page: str, stop_words: frozenset[str]) -> str:
    """The main text of a page, its blocks joined by single spaces."""
    blocks = [block for block in page_blocks(page) if not block.where.barred]
    marked = [block for block in blocks if block.where.inside]
    blocks, edge = (marked, True) if marked else (blocks, False)
    labels = [first_label(block, stop_words) for block in blocks]
    after, follows = [edge] * len(labels), edge
    for i in range(len(labels) - 1, -1, -1):
        after[i] = follows
        follows = follows if labels[i] is None else labels[i]
    before, kept = edge, []
    for block, label, following in zip(blocks, labels, after):
        if label if label is not None else inherited(block, before, following):
            kept.append(block.text)
        before = before if label is None else label
    return " ".join(kept)


def inherited(block: Block, before: bool, after: bool) -> bool:
    """The label of an open block between two decided ones.

    Between text and boilerplate, a marked article keeps the block; elsewhere
    only a heading right before text or a block of some length stays.
    """
    if before == after:
        return before
    return block.where.inside or (after if block.where.tag in HEADINGS else len(block.text) >= LONG_BLOCK)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (html) with ``text`` and ``n_chars``, its length in code points, in place of ``html``.

    A null, empty or text-free page has an empty text.  Repeated rows each get
    their result.  Other columns are returned as they are, except that input
    columns named ``text`` or ``n_chars`` are replaced.
    """
    stop_words = frozenset(word for language in LANGUAGES for word in StopWordsRemover.loadDefaultStopWords(language))
    rows = pages.drop("text", "n_chars")
    kept = [f for f in rows.schema.fields if f.name != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in text_blocks(batch, "html"):
                texts = [main_text(page or "", stop_words) for page in part.column("html").to_pylist()]
                columns = [*(part.column(f.name) for f in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in kept), "text", "n_chars"])

    return rows.mapInArrow(returning_memory(run), T.StructType([*kept, *T.StructType.fromDDL("text string, n_chars long").fields]))
