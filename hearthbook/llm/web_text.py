"""The main text of web pages, by two passes over their blocks of text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from .common import pick, text_blocks

#: A block of fewer characters is too short to judge by its own words.
SHORT_CHARS = 70
#: Share of stop words that running text has at least, and of link text that it has at most.
STOP_SHARE = 0.1
LINK_SHARE = 0.4
#: A page with a lower share of stop words is in a language that the list lacks.
KNOWN_SHARE = 0.02

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his i in is it its of on or she that the their there
they this to was we were which who will with you
aber als am auch auf aus bei das dass dem den der des die ein eine einen einer es für hat ich im ist mit nicht nur
oder sich sie sind so und von war wie wir zu zum zur
au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour qu que
qui sa se ses son sont sur un une vous
al como con cual del el ella en era es esta fue ha hay las lo los más me mi muy no o para pero por se sin su sus
también una uno y ya
""".split())

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr""".split())
SPACES = frozenset("br td th img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(["article", "main"])
# Elements that never hold the article's text.
ASIDE = frozenset("""aside button dialog footer head iframe menu nav noscript object script select style svg
template textarea title""".split())
# Words in class, id and role that name such parts of a page, unless the page's text is in there.
ASIDE_NAMES = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice popup
promo related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
_NAME = re.compile(r"[^\s_-]+(?:[_-]+[^\s_-]+)*")


class Block(NamedTuple):
    text: str
    link_chars: int
    main: bool
    aside: bool
    part: int  # the innermost part of the page that is named like an aside, 0 if none


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with ``text``, their main text, in place of the html column.

    The first pass judges each block of text by its share of stop words, its length
    and its share of link text; menus, footers, forms, adverts, comments and the
    like, known by their elements and names, are out at once, but not a form or a part
    with such a name that most of the page's text is in.  A page with an article or main
    element has its text in there alone, where links are no sign against a block.  A page
    with hardly any stop word is judged by length and links.  In the second pass, blocks
    too short or too odd to judge take the label of the nearest judged block.

    White space inside a block is one space; blocks are joined by line breaks.  A
    null or empty page, and one without main text, has an empty text.  Other columns
    are kept, but a column named ``text`` is replaced.
    """
    rest = [c for c in pages.columns if c.lower() not in ("text", html_col.lower())]
    rows = pick(pages, **{c: c for c in rest}, text=html_col)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            text = pa.array([main_text(html or "") for html in batch.column("text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), text], batch.schema.names)

    return rows.withColumn("text", rows["text"].cast("string")).mapInArrow(per_batch, rows.schema)


def main_text(html: str) -> str:
    parser = _Parser.read(html)
    aside = _aside_parts(parser)
    blocks = [b for b in parser.blocks if not b.aside and not aside[b.part]]
    if any(b.main for b in blocks):
        blocks = [b for b in blocks if b.main]
    words = [w for b in blocks for w in b.text.lower().split()]
    known = sum(w in STOP_WORDS for w in words) >= KNOWN_SHARE * len(words)
    labels = [_judge(b, known) for b in blocks]
    return "\n".join(b.text for b, good in zip(blocks, _filled(labels)) if good)


def _aside_parts(parser: _Parser) -> list[bool]:
    """Which of the parts named like asides are some: all but those that hold most of the text.

    A part is one all the same if an article or main element has text outside of it.
    """
    held = [[0, 0] for _ in parser.parents]  # characters outside links: all, and those of articles
    for block in parser.blocks:
        if not block.aside:
            size = len(block.text) - min(block.link_chars, len(block.text))
            held[block.part][0] += size
            held[block.part][1] += size * block.main
    for part in range(len(held) - 1, 0, -1):  # inner parts come after outer ones
        for n in (0, 1):
            held[parser.parents[part]][n] += held[part][n]
    total, article = held[0]
    aside = [False]
    for part in range(1, len(held)):
        whole = 2 * held[part][0] > total and held[part][1] == article
        aside.append(aside[parser.parents[part]] or not whole)
    return aside


def _judge(block: Block, known: bool) -> bool | None:
    """Whether a block is main text; None if it doesn't show by itself."""
    if block.link_chars > LINK_SHARE * len(block.text):
        return None if block.main else False
    if len(block.text) < SHORT_CHARS:
        return None
    words = block.text.lower().split()
    if not known or sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return True
    return None if block.main else False


def _filled(labels: list[bool | None]) -> list[bool]:
    """Labels with None replaced by the nearest other one; good wins ties and where there is none."""
    before, after = _distances(labels), _distances(labels[::-1])[::-1]
    return [label if label is not None else min(b, a, key=lambda x: (x[0], not x[1]))[1]
            for label, b, a in zip(labels, before, after)]


def _distances(labels: list[bool | None]) -> list[tuple[float, bool]]:
    """Distance to the last judged block and its label, for every block."""
    out, last = [], (float("inf"), True)
    for label in labels:
        last = (last[0] + 1, last[1]) if label is None else (0, label)
        out.append(last)
    return out


class _Open(NamedTuple):
    tag: str
    main: bool
    aside: bool
    link: bool
    part: int


class _Parser(HTMLParser):
    """Collects blocks of text; elements that are never closed end with their parent."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [_Open("", False, False, False, 0)]
        self.parents = [0]  # of each part that is named like an aside, the one around it
        self.open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.link_chars = 0

    @classmethod
    def read(cls, html: str) -> _Parser:
        cut = html.rfind("<")
        if cut > html.rfind(">") and re.match(r"</?[a-zA-Z!]", html[cut:cut + 3]):
            html = html[:cut]  # a tag that the page breaks off in
        parser = cls()
        parser.feed(html)
        parser.close()
        parser.end_block()
        return parser

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SPACES:
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
            if self.stack[-1].tag == "p":
                self.pop()
        if tag in VOID:
            return
        top = self.stack[-1]
        aside = top.aside or tag in ASIDE or tag == "header" and not top.main or bool(attrs) and _is_hidden(attrs)
        part = top.part
        if not aside and (tag == "form" or attrs and _is_named_aside(tag, attrs)):
            part = len(self.parents)
            self.parents.append(top.part)
        self.stack.append(_Open(tag, top.main or tag in MAIN, aside, top.link or tag == "a", part))
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in SPACES:
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if self.open[tag]:
            while self.pop() != tag:
                pass

    def pop(self) -> str:
        tag = self.stack.pop().tag
        self.open[tag] -= 1
        return tag

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.stack[-1].link:
            self.link_chars += len(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            top = self.stack[-1]
            self.blocks.append(Block(text, self.link_chars, top.main, top.aside, top.part))
        self.parts, self.link_chars = [], 0


def _is_hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any(key == "hidden" or key == "aria-hidden" and value == "true" for key, value in attrs)


def _is_named_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether class, id or role name a part of the page that is not the article."""
    for key, value in attrs:
        if key in ("class", "id", "role") and value and tag not in ("html", "body", "main"):
            for name in _NAME.findall(value.lower()):
                words = re.split("[_-]+", name)
                if words[0] not in ("has", "no", "with", "without") and not ASIDE_NAMES.isdisjoint((words[0], words[-1])):
                    return True
    return False
