"""Main text of web pages: block rules in two passes.

A page becomes a list of text blocks. The first pass decides the clear cases:
elements such as ``nav`` and ``footer``, many links, and the length of a block
and its share of stop words. Weaker signs (``article``, ``class="ad"``) decide
where these don't.
The second pass gives each short, undecided block the label of its nearest
decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwise.llm.mapping import with_text_columns

_NAME = re.compile(r"</?([a-z][^\s/>]*)", re.IGNORECASE)
_RAW_ENDS = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "textarea")}
_CUT_OFF = re.compile(r"<(?:!--|(?:script|style|textarea)(?=[\s/]))", re.IGNORECASE)
_QUOTE_OR_END = re.compile("[>\"']")
#: Elements without text of the page. What stands in a head besides these has no text.
_SKIPPED = frozenset("noscript template svg math iframe object select button title".split())
_ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*"
    r"|subscribe|toolbar|widget)"
)
_PLAIN = r"(?:area|bar|bottom|box|container|inner|left|links|list|main|outer|page|posts|right|section|site|top|wrap|wrapper)"
#: Whole names made of such words, as in ``site-footer``, but not ``no-sidebar`` or ``widget-text-editor``.
_AWAY = re.compile(rf"(?:{_PLAIN}[_-]+)*{_WORD}(?:[_-]+(?:{_WORD}|{_PLAIN}))*", re.IGNORECASE)
_LONGEST_NAME = 100
_OUTSIDE = frozenset("nav footer aside menu dialog".split())
_CONTAINERS = frozenset("article aside body details dialog div footer form header html main menu nav ol section table ul".split())
_BLOCKS = _CONTAINERS | frozenset(
    "address blockquote caption center dd dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr legend li option p pre"
    " summary tbody td tfoot th thead tr".split()
)

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it its not of on or she that the they this to was were what"
    " which with you au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui se son"
    " sur un une aber als auch auf aus bei das dem den der die ein eine er ich ihr im ist mit nicht oder sich sie sind"
    " um und von wie zu zum zur al como con del el ella las lo los mas no para pero por si su una y".split()
)


@dataclass
class Block:
    """``label``: True for main text, False for the rest, None while undecided.

    ``named`` numbers the innermost element around the block that speaks against
    main text, as a form or by its class, id or role; it is 0 if there is none.
    """

    text: str
    linked: int
    inside: bool
    named: int = 0
    label: bool | None = None


@dataclass
class Tag:
    """A tag from ``start`` to ``end``; comments, scripts and the like have no name."""

    start: int
    end: int
    name: str = ""
    closing: bool = False
    rest: str = ""


def tags_of(html: str) -> Iterator[Tag]:
    """The page's tags in order, in time that grows with its length whatever it holds.

    A quote that is never closed doesn't count, so its tag ends at the next ``>``.
    """
    at, first, unclosed = 0, -1, set()  # the next ">", and quotes from which no end of a tag can be reached
    while (start := html.find("<", at)) >= 0:
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            yield Tag(start, at := end + 3 if end >= 0 else len(html))
            continue
        if first < start:
            first = html.find(">", start)
        if first < 0:
            if cut := _CUT_OFF.search(html, start):
                yield Tag(cut.start(), len(html))
            return
        if not (name := _NAME.match(html, start)):
            at = start + 1
            if html[at] in "!?":
                yield Tag(start, at := first + 1)
            continue
        place, passed = name.end(), []
        while (mark := _QUOTE_OR_END.search(html, place)) and mark[0] != ">":
            passed.append(mark.start())
            place = html.find(mark[0], mark.end()) + 1
            if mark.start() in unclosed or not place:
                mark = None
                break
        if not mark:
            unclosed.update(passed)
        at = (mark.start() if mark else first) + 1
        tag = Tag(start, at, name[1].lower(), html[start + 1] == "/", html[name.end() : at - 1])
        if tag.name in _RAW_ENDS and not tag.closing:
            end = _RAW_ENDS[tag.name].search(html, name.end())
            tag = Tag(start, at := end.end() if end else len(html))
        yield tag


def skipped_ends(tags: list[Tag]) -> dict[int, int]:
    """Where each skipped element ends, by its start; those that are never closed are left out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {name: [] for name in _SKIPPED}
    for tag in tags:
        if tag.name not in _SKIPPED:
            continue
        if not tag.closing:
            if not (tag.name in ("svg", "math") and tag.rest.endswith("/")):
                opened[tag.name].append(tag.start)
        elif opened[tag.name]:
            ends[opened[tag.name].pop()] = tag.end
    return ends


def _speaks_against(tag: Tag) -> bool:
    """Whether a form, or an element whose class, id or role has a telling name."""
    names = (n for m in _ROLE.finditer(tag.rest) for n in m[1].strip("\"'").split())
    return tag.name == "form" or any(len(n) <= _LONGEST_NAME and _AWAY.fullmatch(n) for n in names)


def blocks_of(html: str) -> list[Block]:
    """The page's text blocks; ``label`` is False where the markup says that they are no main text."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    open_tags: list[tuple[str, bool, bool, int]] = []  # name, away from the main text, inside of it, named
    away = inside = in_link = False
    named = own = names = 0

    def close_block() -> None:
        nonlocal own
        if text := " ".join(unescape("".join(parts)).split()):
            links = " ".join(unescape("".join(linked)).split())
            blocks.append(Block(text, len(links), inside, own or named, False if away else None))
        parts.clear()
        linked.clear()
        own = 0

    tags = list(tags_of(html))
    at, ends, unended = 0, skipped_ends(tags), Counter()
    for found in tags:
        if found.start < at:
            continue
        if at < found.start:
            parts.append(html[at : found.start])
            if in_link:
                linked.append(parts[-1])
        at = ends.get(found.start, found.end)
        closing, name = found.closing, found.name
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in _BLOCKS:
            close_block()
            in_link = False
            against = not closing and _speaks_against(found)
            names += against
            if name not in _CONTAINERS:
                own = names if against else 0
            elif not closing:
                open_tags.append((name, away, inside, named))
                unended[name] += 1
                inside = inside or name in ("article", "main")
                away = away or name in _OUTSIDE
                if against and name not in ("body", "html", "article", "main"):
                    named = names
                away = away or (name == "header" and not inside)
            elif unended[name]:
                tag = ""
                while tag != name:
                    tag, away, inside, named = open_tags.pop()
                    unended[tag] -= 1
    parts.append(html[at:])
    close_block()
    return blocks


def classify(blocks: list[Block], short: int = 70, stop_share: float = 0.3, link_share: float = 0.4) -> list[Block]:
    """Decide every block's label.

    First pass: no main text where links make up ``link_share`` of a block;
    main text if a block of at least ``short`` characters has ``stop_share``
    stop words, or one of twice that length if its element's name speaks
    against it. Such a block also clears the rest of that element. Outside of
    ``article`` and ``main``, a long block with fewer than a third of that
    share is none. What is still undecided is no main text if a name speaks
    against it, and is main text inside of ``article`` and ``main``. Second
    pass: the rest follows its nearest decided neighbours; where they differ
    or are missing, it is no main text.
    """
    cleared = {0}
    for b in blocks:
        if b.label is not None:
            continue
        if b.linked >= link_share * len(b.text):
            b.label = False
        elif len(b.text) >= (2 * short if b.named else short):
            words = [w.strip(".,;:!?\"'()").lower() for w in b.text.split()]
            share = sum(w in STOP_WORDS for w in words) / len(words)
            if share >= stop_share:
                b.label = True
                cleared.add(b.named)
            elif share < stop_share / 3 and not b.inside:
                b.label = False
    for b in blocks:
        if b.label is None:
            b.label = False if b.named not in cleared else True if b.inside else None
    before: list[bool | None] = []
    last = None
    for b in blocks:
        last = b.label if b.label is not None else last
        before.append(last)
    last = None
    for b, earlier in zip(reversed(blocks), reversed(before), strict=True):
        if b.label is None:
            near = {x for x in (earlier, last) if x is not None}
            b.label = near == {True}
        else:
            last = b.label
    return blocks


def main_text(html: str | None) -> str:
    """The page's main blocks in order, one a line; empty for null and for pages without any."""
    return "\n".join(b.text for b in classify(blocks_of(html or "")) if b.label)


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` and its length in code points ``n_chars`` to the columns ``keep`` (default: all).

    Null and empty pages, and those without main text, have an empty one. Pages
    are read whole, however long. A kept column with the name of a new one is
    left out.
    """

    def compute(texts: Iterable[str | None]) -> list:
        found = [main_text(t) for t in texts]
        return [pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]

    return with_text_columns(pages, html, keep or pages.columns, "text string, n_chars long", compute)
