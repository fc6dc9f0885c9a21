"""Extract the main text of web pages by two passes over their blocks.

The first pass decides blocks by length, by how many of their words are stop words, and by how
much of them is link text. Blocks too short to tell are then labelled like their nearest decided
neighbours. Where the page marks its article, only blocks inside it are looked at, and links there don't
speak against a block. Pages in other languages have hardly any of the stop words; there, length and links
decide. Elements that never hold an article (menus, forms, scripts, comments and so on) are
left out before, by element name or, for block elements, by the words of their class, id and role.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from newslens.sources.tables import read_table

#: Characters from which a block is long enough to be judged, and to count as prose.
SHORT, LONG = 70, 200
#: Share of stop words in prose, and of link text in menus.
STOP_DENSITY, LINK_DENSITY = 0.15, 0.5

#: Common words of English, German, French and Spanish prose.
STOP_WORDS = frozenset(
    "a all and are as at be been but by can for from had has have he her his if in is it its not of on or she so that the their "
    "there they this to was we were which who will with would you aber als am an auch auf aus bei bis das dass dem den der des die "
    "durch ein eine einem einen einer er es für hat ich im ist mit nach nicht noch nur oder sein sich sie sind über um und von vor "
    "war wie wir zu zum zur au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous ont ou où par "
    "pas plus pour qu que qui sa se ses son sont sur un une vous al como con cuando del desde donde el ella entre era esta este "
    "fue ha hasta la las lo los más me muy no nos o para pero por porque que se sin sobre su sus también tiene todo una y ya".split()
)
NEVER_TEXT = frozenset("script style template noscript svg annotation canvas iframe object audio video head title select option textarea button".split())
LEFT_OUT = frozenset("nav footer aside form menu dialog fieldset".split()) | NEVER_TEXT
CONTAINERS = frozenset("div section article main header body html ul ol dl table tbody thead tfoot tr figure details".split()) | LEFT_OUT
#: Elements that the start of another one ends, if no element of SCOPES stands between.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
SCOPES = frozenset("ul ol dl menu table".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img "
    "math semantics mfrac mi mn mo mover mrow msqrt mroot mspace mstyle msub msubsup msup mtext munder munderover".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that name a part of the page beside its article.
ROLES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notification alert "
    "popup modal overlay newsletter subscribe subscription signup login comment comments commentlist disqus reply replies respond sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead share sharing social related recommended recommendations widget toolbar pagination pager search "
    "copyright disclaimer complementary contentinfo hidden".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe|annotation)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")


class Block(NamedTuple):
    text: str
    #: Share of link text.
    links: float
    #: Whether it stands in an article or main element, and in an article element.
    inside: bool
    article: bool
    #: The elements around it, from the outermost, whose class, id or role names a part beside the article.
    marks: tuple[int, ...]


class Element(NamedTuple):
    name: str
    left_out: bool = False
    inside: bool = False
    article: bool = False
    marks: tuple[int, ...] = ()


def _never_article(name: str, attributes: str, inside: bool) -> bool:
    return name in LEFT_OUT or name == "header" and not inside or name not in ("html", "body", "main") and bool(_HIDDEN.search(attributes))


def _named_beside(attributes: str) -> bool:
    words = {w.lower() for m in _NAMED.finditer(attributes) for w in _PART.findall(m[1] or m[2] or m[3] or "")}
    return not words.isdisjoint(ROLES)


class Open:
    """The elements around a place in the page, from the outermost, with the depths at which each name is open."""

    def __init__(self) -> None:
        self.elements = [Element("")]
        self.depths: dict[str, list[int]] = {}

    def add(self, element: Element) -> None:
        self.depths.setdefault(element.name, []).append(len(self.elements))
        self.elements.append(element)

    def innermost(self, names: Iterable[str]) -> int:
        return max((self.depths[name][-1] for name in names if self.depths.get(name)), default=0)

    def close(self, depth: int) -> None:
        """Close the element at ``depth``, if that isn't the page, and all in it."""
        while 0 < depth < len(self.elements):
            self.depths[self.elements.pop().name].pop()

    def close_implied(self, name: str) -> None:
        """Close the paragraph, list item or table cell that the start of the block element ``name`` ends."""
        for closed, scope in ((("p",), CONTAINERS), (ENDED_BY.get(name, ()), SCOPES)):
            depth = self.innermost(closed)
            if depth and depth > self.innermost(scope):
                self.close(depth)


def blocks(html: str) -> tuple[list[Block], set[int]]:
    """The blocks of a page in order, and which of their marks hold an article or main element."""
    found: list[Block] = []
    holders: set[int] = set()
    text: list[str] = []
    linked = 0
    in_link = False
    open_ = Open()
    at = 0

    def close() -> None:
        nonlocal linked
        block = " ".join(unescape("".join(text)).split())
        if block:
            around = open_.elements[-1]
            found.append(Block(block, linked / max(1, len("".join(text))), around.inside, around.article, around.marks))
        text.clear()
        linked = 0

    for match in _MARKUP.finditer(html + "<end>"):
        if match.start() > at and not open_.elements[-1].left_out:
            text.append(html[at : match.start()])
            linked += in_link * (match.start() - at)
        at = match.end()
        name = (match[3] or match[6] or "").lower()
        attributes = match[4] or match[7] or ""
        ends = bool(match[2] or match[5])
        starts = bool(name) and not ends
        if name == "a":
            in_link = not ends
        if name == "br":
            text.append(" ")
        inside_line = not name or name == "br" or name in INLINE
        if starts and not inside_line:
            close()
            open_.close_implied(name)
        around = open_.elements[-1]
        never = starts and _never_article(name, attributes, around.inside)
        # An article in another one is a comment or a teaser, if its class says so.
        named = starts and not inside_line and name not in ("html", "body", "main") and (name != "article" or around.article) and _named_beside(attributes)
        if inside_line and not never and not named and not (ends and open_.depths.get(name)):
            continue
        close()
        if ends:
            open_.close(open_.innermost((name,)))
        elif name not in VOID and (name in CONTAINERS or never or named) and not attributes.endswith("/"):
            if name in ("article", "main"):
                holders.update(around.marks)
            marks = (*around.marks, at) if named else around.marks
            open_.add(Element(name, around.left_out or never, around.inside or name in ("article", "main"), around.article or name == "article", marks))
    close()
    return found, holders


def _prose(page: list[Block]) -> set[Block]:
    """Blocks that are long enough, hold few links and read like prose.

    Where the long blocks together have too few stop words, the page is in another language, and all of them
    are prose. Their length is then taken in bytes, as scripts with more bytes a letter say more with each.
    """
    known, long = set(), set()
    stops = total = 0
    for block in page:
        if block.links > LINK_DENSITY or len(block.text.encode()) < SHORT:
            continue
        words = _WORD.findall(block.text.lower())
        common = sum(w in STOP_WORDS for w in words)
        if len(block.text) >= SHORT and common >= STOP_DENSITY * max(1, len(words)):
            known.add(block)
        if len(block.text.encode()) >= LONG:
            long.add(block)
            stops, total = stops + common, total + len(words)
    return known | long if stops < STOP_DENSITY * total else known


def _without_marked(page: list[Block], holders: set[int], prose: set[Block]) -> list[Block]:
    """The blocks outside marked elements, of which those that turn out to hold the article don't count."""
    has_article = any(b.inside for b in page)
    wrappers: set[int] = set()
    while True:
        left = [b for b in page if wrappers.issuperset(b.marks)]
        if any(b.article or (b.inside or not has_article) and b in prose for b in left):
            return left
        size: Counter[int] = Counter()
        for block in page:
            outer = next((m for m in block.marks if m not in wrappers), None)
            if outer is not None and (outer in holders and block.inside or not has_article and block in prose):
                size[outer] += len(block.text)
        if not size:
            return left
        wrappers.add(size.most_common(1)[0][0])


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one to a line.

    White space inside a block becomes one space and character references are decoded. Where the page
    marks an article, only blocks inside it count.
    An element that holds the article is never left out for the words of its class, id or role.
    """
    page, holders = blocks(html or "")
    prose = _prose(page)
    page = _without_marked(page, holders, prose)
    page = [b for b in page if b.inside] or page
    labels = [False if b.links > LINK_DENSITY and not b.inside else b in prose or None for b in page]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept = []
    before, after = None, 0
    for i, block in enumerate(page):
        while after < len(decided) and decided[after] < i:
            before, after = decided[after], after + 1
        label = labels[i]
        if label is None:
            near = [d for d in (before, decided[after] if after < len(decided) else None) if d is not None]
            least = min((abs(d - i) for d in near), default=0)
            label = any(labels[d] for d in near if abs(d - i) == least) or not near
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_text(pages: DataFrame) -> DataFrame:
    """All columns of ``pages`` but ``html``, with the main ``text`` of the page.

    A null or empty page has an empty text; rows are judged each on their own; a column ``text``
    that was there before is replaced.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    return pages.select(*others, F.pandas_udf(_main_texts, StringType())("html").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
