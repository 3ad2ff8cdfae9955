"""Extract the main text of web pages with block rules in two passes.

A page falls into blocks at its block-level tags.  The first pass decides a
block by its link density, its length and its share of stop words, or by the
part of the page it lies in.  Short blocks often stay undecided; the second
pass gives them the label of the nearest decided ones.

Tags, classes and ids mark parts that aren't the article, but some of them
belong to a wrapper around it, such as a form around the whole page or a class
like "with-sidebar".  The text inside tells the two apart.
"""

from __future__ import annotations

import bisect
import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stratus.llm.tables import text_column

LINKS = 0.4  # share of characters inside links that makes a block navigation
STOP_WORDS = 0.15  # share of stop words from which a block reads as prose
LONG = 25  # words from which a block without many links is content in any language
SHORT = 5  # words below which a share of stop words says little

COMMON = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they
this to was we were which will with you
au aux avec ce ces dans de des du elle en est et il la le les leur mais ne nous par pas pour que qui se son sur un une
auf aus bei das dem den der die ein eine er es für ich im ist mit nicht sich sie sind so und von war wie wir zu zum
al como con del el ella las lo los más no para pero por sin su sus y
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is never text of the page.
HIDDEN_TAGS = frozenset("head script style template noscript iframe object svg math canvas audio video".split())
RAW_TAGS = frozenset("script style textarea title xmp".split())
# Parts that are not the article.  A header inside an article may hold its title.
OTHER_TAGS = frozenset("nav footer aside form menu button select textarea dialog fieldset".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
OTHER_NAMES = frozenset("""
ad ads adsbox advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies discussion disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice
notices notification pager pagination popup promo promotion recommended related replies reply responses search share
sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
""".split())
# Names that leave no doubt within a line of text, where others may stand for a highlighted word or a link.
ADVERT_NAMES = frozenset("""
ad ads adsbox advert advertisement advertising adverts banner promo promotion sponsor sponsored
""".split())
# Reader comments are often longer than the article.
COMMENT_NAMES = frozenset("comment comments discussion disqus replies reply responses".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
_NAMES = re.compile(r"""(?:^|[\s"'])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_PARTS = re.compile(r"[^a-z]+")
_WORDS = re.compile(r"\w+")
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")  # scripts without blanks between words


@dataclass(eq=False)
class Part:
    """An element marked as not the article."""

    kind: str  # "hidden", "comments" or "other"
    around: Part | None  # the next marked element outside
    in_article: bool
    in_line: bool = False  # an inline element whose mark may stand for words of the text around it
    wrapper: bool = False  # the mark doesn't hold for what is inside


@dataclass
class Block:
    """The text of a line that lies in one marked element, or in none."""

    line: int  # lines end at block-level tags
    runs: list[tuple[int, str]]  # pieces of text between tags, and their places in the line
    text: str
    linked: int  # characters inside links
    part: Part | None  # the innermost marked element around it
    article: int  # which article or main part it lies in, 0 for none

    @property
    def other(self) -> bool:
        """Whether it lies in a part of the page that isn't the article."""
        return self.part is not None and not self.part.wrapper


def _mark(tag: str, attributes: str, in_article: bool) -> str | None:
    """The kind of part that an element is marked as, if any."""
    kind = "other" if tag in OTHER_TAGS or tag == "header" and not in_article else None
    if tag in ("body", "html", "article", "main") or not attributes:
        return kind
    for name, *values in _NAMES.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden":
            return "hidden"
        if name == "role" and value in OTHER_ROLES or name == "aria-hidden" and value == "true":
            kind = kind or "other"
        if name in ("class", "id") and (tag != "header" or not in_article):
            parts = OTHER_NAMES.intersection(_PARTS.split(value))
            if parts:
                kind = "comments" if parts & COMMENT_NAMES else kind or "other"
    return kind


def plain(runs: list[str]) -> str:
    """Text between tags with character references decoded and white space collapsed."""
    return " ".join(html.unescape("".join(runs)).split())


class Open:
    """The elements around the current place of a page.

    Places of tags are kept by name, so that the depth of a page doesn't slow
    down finding what an end tag closes.
    """

    def __init__(self) -> None:
        self.elements: list[tuple[str, tuple]] = []  # tag, and the state outside
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[int] = []

    def enter(self, tag: str, outside: tuple) -> None:
        self.places[tag].append(len(self.elements))
        if tag in BLOCK_TAGS:
            self.blocks.append(len(self.elements))
        self.elements.append((tag, outside))

    def leave(self, tag: str) -> tuple | None:
        """Close the innermost element with this tag and all inside; returns the state outside, None if nothing closes."""
        depth = self.places[tag][-1] if self.places[tag] else None
        # An inline end tag doesn't close blocks.
        if depth is None or tag not in BLOCK_TAGS | HIDDEN_TAGS and self.blocks and self.blocks[-1] > depth:
            return None
        while len(self.elements) > depth:
            inner, outside = self.elements.pop()
            self.places[inner].pop()
            if inner in BLOCK_TAGS:
                self.blocks.pop()
        return outside


def blocks(page: str) -> tuple[list[Block], list[Part]]:
    """The page's text by line and marked element, and its marked elements.  Takes time in proportion to the page."""
    out: list[Block] = []
    parts: list[Part] = []
    runs: list[tuple[Part | None, bool, str]] = []
    opened, line = Open(), 0
    hidden, inside, article, articles, links = False, None, 0, 0, 0

    def close() -> None:
        nonlocal line
        own: dict[Part | None, list[tuple[int, str]]] = {}
        linked = Counter()
        present = {part for part, _, text in runs if text.strip()}
        for place, (part, link, text) in enumerate(runs):
            while part and part.in_line and part.around in present:
                part = part.around
            own.setdefault(part, []).append((place, text))
            linked[part] += len(text) if link else 0
        for part, pieces in own.items():
            if text := plain([piece for _, piece in pieces]):
                out.append(Block(line, pieces, text, linked[part], part, article))
        runs.clear()
        line += 1

    at, end = 0, page.rfind(">") + 1  # no tag ends after it
    while found := _TAG.search(page, at, end):
        if found.start() > at and not hidden:
            runs.append((inside, links > 0, page[at:found.start()]))
        at = found.end()
        slash, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if tag is None:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(page)  # the comment never ends
            continue
        tag = tag.lower()
        if tag == "br":
            runs.append((inside, False, " "))
            continue
        if tag in BLOCK_TAGS:
            close()
        if slash:
            hidden, inside, article, links = opened.leave(tag) or (hidden, inside, article, links)
        elif tag not in VOID_TAGS:
            if tag == "p" and opened.elements and opened.elements[-1][0] == "p":
                hidden, inside, article, links = opened.leave("p")
            opened.enter(tag, (hidden, inside, article, links))
            hidden = hidden or tag in HIDDEN_TAGS or tag in RAW_TAGS
            if tag in ("article", "main") and not article:
                articles += 1
                article = articles
            if kind := _mark(tag, attributes, article > 0):
                sure = kind == "hidden" or tag in OTHER_TAGS or ADVERT_NAMES.intersection(_PARTS.split(attributes.lower()))
                inside = Part(kind, inside, article > 0, tag not in BLOCK_TAGS and not sure)
                parts.append(inside)
            links += tag == "a"
            if tag in RAW_TAGS:
                stop = re.compile(f"</{tag}", re.I).search(page, at)
                at = stop.start() if stop else len(page)
    if at < len(page) and not hidden:
        runs.append((inside, links > 0, page[at:].partition("<!--")[0]))
    close()
    return out, parts


def by_density(own: Block) -> tuple[bool | None, int]:
    """Whether a block reads as content, None if that is open; and its number of words."""
    words = _WORDS.findall(own.text.lower())
    if own.linked > LINKS * len(own.text):
        return None if own.article else False, len(words)
    common = sum(w in COMMON for w in words)
    if len(words) >= LONG or len(words) >= SHORT and common >= STOP_WORDS * len(words):
        return True, len(words)
    return None, len(words)


def _unspaced_words(text: str) -> int:
    """About how many words a text has in scripts without blanks; 0 if it is too short to be prose."""
    n = 0 if text.isascii() else len(_UNSPACED.findall(text)) // 2
    return n if n >= SHORT else 0


def find_wrappers(own: list[Block], parts: list[Part], prose: list[int]) -> None:
    """Tell wrappers around the article from marked parts that aren't the article.

    ``prose`` has the number of words of each block that reads as content, 0 for
    the others.  A marked part is a wrapper if it holds most of the page's prose,
    or an article longer than all prose outside marked parts.  On a page without
    prose every block counts the same, and a wrapper without an article must hold
    all of them.  Reader comments count only on a page that has hardly any other
    prose; hidden parts never do.
    """
    most = 0.5 if any(prose) else 1 - 0.5 / max(len(own), 1)
    prose = prose if any(prose) else [1] * len(own)
    direct, articles = Counter(), Counter()
    for block, n in zip(own, prose, strict=True):
        direct[block.part] += n
        articles[block.part] += n if block.article else 0
    free = direct[None]
    for comments in (False, True):
        if comments and free >= LONG:
            break
        total, in_articles = direct.copy(), articles.copy()
        for part in reversed(parts):  # inner ones first
            if part.kind == "other" or comments and part.kind == "comments":
                total[part.around] += total[part]
                in_articles[part.around] += in_articles[part]
        for part in sorted(parts, key=lambda p: -total[p]):  # of equal ones, the outer first
            if part.wrapper or part.kind == "hidden" or part.around and not part.around.wrapper:
                continue
            if part.kind == "comments" and (not comments or free >= LONG):
                continue
            if total[part] > most * total[None] or not part.in_article and in_articles[part] > free:
                part.wrapper = True
                free += direct[part]


def main_text(page: str | None) -> str:
    """The article's blocks, joined by line ends; empty for a page without any."""
    own, parts = blocks(page or "")
    dense = [by_density(b) for b in own]
    if parts:
        find_wrappers(own, parts, [n if label else _unspaced_words(b.text) if label is None else 0
                                   for b, (label, n) in zip(own, dense, strict=True)])
    has_article = any(b.article and not b.other for b in own)
    labels = [False if b.other or has_article and not b.article else label for b, (label, _) in zip(own, dense, strict=True)]
    # Menus and the like, known by their tags, say nothing about the text between them.
    decided = defaultdict(list)
    for i, (block, label) in enumerate(zip(own, labels, strict=True)):
        if label is not None and not block.other:
            decided[block.article].append(i)
    lines = defaultdict(list)
    for i, (block, label) in enumerate(zip(own, labels, strict=True)):
        if label is None:
            place = bisect.bisect(decided[block.article], i)
            near = decided[block.article][max(place - 1, 0):place + 1]  # the next one on each side
            label = not near or any(labels[j] for j in near if abs(i - j) == min(abs(i - k) for k in near))
        if label:
            lines[block.line] += block.runs
    return "\n".join(plain([text for _, text in sorted(runs)]) for runs in lines.values())


def with_main_text(pages: DataFrame, name: str = "text", page: str = "html") -> DataFrame:
    """Add each page's main text: its article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles, markup and reader comments.

    White space inside a block becomes one space, and blocks are joined by one
    line end, in page order.  A null or empty page has an empty text.  An input
    column called ``name`` is replaced.
    """
    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([main_text(t) for t in texts.to_pylist()], pa.string())

    return pages.withColumn(name, text_column(extract, "string", F.col(page)))
