"""Main text of web pages by two passes of block rules."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame

from jobmarket.llm.batches import map_column

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was were which with you "
    "aber als am an auch auf aus bei das dem den der des die ein eine einen er es für im in ist mit nicht noch sich sie sind und von war wie wird zu zum zur "
    "au aux avec ce cette dans de des du elle en est et il ils la le les leur mais ne on ou par pas plus pour qui que sa se ses son sont sur un une "
    "al como con de del el ella en es esta este ha la las lo los más no o para pero por que se ser sin su sus un una y".split()
)
#: Elements whose content is never text.
SILENT = "script|style|noscript|template|svg|iframe|object|textarea|select|head|canvas"
#: Elements that hold something other than the main text.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog button fieldset".split())
#: Words in a class, id or role that name such content.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disclaimer discussion footer "
    "masthead menu nav navbar navigation newsletter notice popup promo promotion related reply replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold the main text where a page has them.
MAIN_TAGS = frozenset("article main".split())
#: Elements that end the block before them and begin another.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol "
    "option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: A block of this many characters is long enough to be decided by its stop words alone.
SHORT = 70
#: Share of stop words from which a long block is text.
STOP_DENSITY = 0.2
#: Share of characters inside links from which a block is a list of links.
LINK_DENSITY = 0.5

# Unclosed tags and quotes are given up after some thousand characters, so that a page full of them takes no longer than others.
_SILENT = re.compile(rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]{{0,20000}}+>.*?(?:</\1\s*>|\Z)|<[!?][^>]{{0,20000}}+>", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/<>]{0,100}+)((?:[^<>"']++|"[^"]{0,20000}"|'[^']{0,20000}'|["'<]){0,300}+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PART = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A run of text between block elements."""

    text: str
    linked: int  #: characters inside links
    aside: bool  #: stands in a menu, footer, advert or the like
    main: bool  #: stands in an article or main element


@dataclass
class _Element:
    """An open or closed block element; ``above`` is the place of the one around it, -1 for none."""

    tag: str
    above: int
    aside: bool  #: by its tag
    named: bool  #: named like an aside
    main: bool  #: is or stands in an article or main element
    size: int = 0  #: characters inside, without those in links


def _has_aside_name(tag: str, attributes: str) -> bool:
    if "=" not in attributes or tag in ("html", "body", "main"):
        return False
    names = ("".join(m).lower() for m in _NAMES.findall(attributes))
    if tag == "article":  # "comment-body" is a comment, "category-social" is not an aside
        return any(part and part[0] in ASIDE_NAMES for name in names for part in map(_PART.findall, name.split()))
    return any(not ASIDE_NAMES.isdisjoint(_PART.findall(name)) for name in names)


def _asides(elements: list[_Element], sizes: list[tuple[int, int]]) -> list[bool]:
    """Which elements are asides or stand in one, given the element of each block and its characters outside links.

    A name like "has-sidebar" doesn't make an aside of an element around the
    page's article or main element.  That is the first one whose wrappers with
    such names each hold more than half of the page's text outside links; articles in a list
    of comments or teasers are not.
    """
    if any(e.named and e.tag not in MAIN_TAGS for e in elements):
        for place, size in sizes:
            if place >= 0:
                elements[place].size += size
        for e in reversed(elements):
            if e.above >= 0:
                elements[e.above].size += e.size
        total = sum(size for _, size in sizes)
        apart: list[bool] = []
        for e in elements:
            apart.append(e.above >= 0 and apart[e.above] or e.aside or e.named and (e.tag in MAIN_TAGS or 2 * e.size <= total))
        for tag in MAIN_TAGS:
            place = next((i for i, e in enumerate(elements) if e.tag == tag and not apart[i]), -1)
            while place >= 0:
                elements[place].named = False
                place = elements[place].above
    found: list[bool] = []
    for e in elements:
        found.append(e.above >= 0 and found[e.above] or e.aside or e.named and e.tag not in MAIN_TAGS)
    return found


def blocks(html: str) -> list[Block]:
    """Cut a page into blocks of text, in page order.  Unclosed and stray tags are tolerated."""
    html = _SILENT.sub(" ", html)
    found: list[tuple[str, int, int]] = []  # text, characters inside links, place of the element
    elements: list[_Element] = []
    stack: list[int] = []  # places of the open elements
    parts: list[str] = []
    linked = link = 0

    def close():
        nonlocal linked
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                found.append((text, min(linked, len(text)), stack[-1] if stack else -1))
            parts.clear()
        linked = 0

    position = 0
    for match in _TAG.finditer(html):
        if match.start() > position:
            parts.append(html[position : match.start()])
            linked += link and match.start() - position
        position = match.end()
        closing, tag = match[1], match[2].lower()
        if tag == "a":
            link = int(not closing)
        elif tag == "br":
            parts.append(" ")
        elif (
            tag in BLOCK_TAGS or tag in ASIDE_TAGS or not closing and _has_aside_name(tag, match[3]) or closing and any(elements[i].tag == tag for i in stack)
        ):
            close()
            link = 0
            if closing:
                if any(elements[i].tag == tag for i in stack):
                    while elements[stack.pop()].tag != tag:
                        pass
            elif tag not in VOID_TAGS and not match[3].endswith("/"):
                if tag == "p" and stack and elements[stack[-1]].tag == "p":  # a paragraph ends where the next begins
                    stack.pop()
                above = stack[-1] if stack else -1
                in_main = above >= 0 and elements[above].main
                aside = tag in ASIDE_TAGS or tag == "header" and not in_main
                stack.append(len(elements))
                elements.append(_Element(tag, above, aside, _has_aside_name(tag, match[3]), in_main or tag in MAIN_TAGS))
    parts.append(html[position:])
    close()
    asides = _asides(elements, [(place, len(text) - size) for text, size, place in found])
    return [Block(text, size, place >= 0 and asides[place], place >= 0 and elements[place].main) for text, size, place in found]


def classify(page: list[Block]) -> list[bool]:
    """Which blocks are main text.

    Where a page has an article or main element, only blocks inside it can be.
    First pass: blocks in menus, adverts and the like and blocks made of links
    are not; long blocks with enough stop words are.  If those hold less than
    half of the text in long blocks, the page's language has no stop words
    here, and all its long blocks are text.  Second pass: every other block
    takes the label of the nearest decided block (of two at the same distance,
    the one before), or is text if no block was found to be.  Inside an article
    links decide less: a block there is left out only between two blocks of
    links, without a block of text nearer on either side.
    """
    has_main = any(b.main and not b.aside for b in page)
    labels: list[bool | None] = []
    long: list[int] = []
    for i, block in enumerate(page):
        size = len(block.text)
        if block.aside or has_main and not block.main or block.linked > LINK_DENSITY * size:
            labels.append(False)
            continue
        labels.append(None)
        if size >= SHORT and (found := _words(block.text)):
            long.append(i)
            if sum(w in STOP_WORDS for w in found) >= STOP_DENSITY * len(found):
                labels[i] = True
    if 2 * sum(len(page[i].text) for i in long if labels[i]) < sum(len(page[i].text) for i in long):
        for i in long:
            labels[i] = True
    if True not in labels:
        return [label is not False for label in labels]
    deciding = [label if not block.aside and (block.main or not has_main) else None for block, label in zip(page, labels, strict=True)]
    before, after = _decided(deciding), _decided(deciding[::-1])[::-1]
    decided = []
    for label, (far_before, text_before), (far_after, text_after) in zip(labels, before, after, strict=True):
        if label is None:
            label = text_before or text_after if has_main else text_after if far_after < far_before else text_before
        decided.append(label)
    return decided


def _decided(labels: list[bool | None]) -> list[tuple[float, bool]]:
    """For each block how far the last decided one before it is, and its label; before the first one there is text, infinitely far."""
    found, distance, last = [], float("inf"), True
    for label in labels:
        distance += 1
        found.append((distance, last))
        if label is not None:
            distance, last = 0, label
    return found


def _words(text: str) -> list[str]:
    return [w.strip(".,;:!?\"'()") for w in text.lower().split()]


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by single spaces; empty for null or a page without text."""
    page = blocks(html) if html else []
    return " ".join(b.text for b, good in zip(page, classify(page), strict=True) if good)


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to the columns ``keep`` (default: all but the html)."""

    def function(htmls):
        texts = [main_text(h) for h in htmls]
        return texts, [len(t) for t in texts]

    kept = [c for c in pages.columns if c != html_column] if keep is None else keep
    return map_column(pages, html_column, lambda: function, "text string, n_chars long", kept)
