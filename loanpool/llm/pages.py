"""Extract the main text of web pages.

A page is read as a flat list of text blocks. Each block is described by its
number of words, the share of them in links, the same of its neighbours, and the
kind of section it stands in; a decision tree grown on a small labelled table
tells main text from menus, notices and the like.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page. Without an end tag, the first kind goes on to the end of the
# page, as in a browser, and the second ends at its own tag.
SILENT = "script|style|title|noscript|template|textarea|iframe"
SILENT_IF_CLOSED = frozenset(("select", "button", "svg", "object"))
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SILENT})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?/][^>]*>""", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
SECTIONS = frozenset("article aside blockquote body details dialog div dl fieldset figure footer form header main nav "
                     "ol section table ul".split())

# Words in class and id attributes that tell what a section is for.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer discussion disqus footer form gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notification overlay pager pagination popup promo recommended related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
MAIN_NAMES = frozenset("article content entry main post story text".split())
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Of these, what holds articles of its own that are not the page's.
OTHERS_NAMES = frozenset("comment comments discussion disqus recommended related replies reply respond sponsored".split())

MAIN, OPEN, ASIDE = 1, 0, -1  # the section a block stands in: the article, nothing in particular, or something else
CLOSED = -2  # an aside in which no article is the page's
PROSE = .5  # a heading or paragraph in nothing in particular, on a page that marks no article
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())

# Labelled pages, block by block: section, words, share of words in links, and 1 for main text.
LABELLED_PAGES = (
    ((OPEN, 6, 1.0, 0), (OPEN, 12, .9, 0), (OPEN, 9, 0, 1), (OPEN, 85, .02, 1), (OPEN, 60, 0, 1), (OPEN, 8, .8, 0), (OPEN, 7, .3, 0)),
    ((OPEN, 3, 1.0, 0), (OPEN, 4, .5, 0), (OPEN, 40, 0, 1), (OPEN, 14, 0, 1), (OPEN, 33, .1, 1), (OPEN, 20, .7, 0), (OPEN, 5, 0, 0)),
    ((ASIDE, 8, 1.0, 0), (ASIDE, 15, 0, 0), (MAIN, 9, 0, 1), (MAIN, 45, 0, 1), (MAIN, 1, 0, 1), (MAIN, 2, 0, 1), (ASIDE, 11, .1, 0)),
    ((ASIDE, 60, 0, 0), (MAIN, 5, 0, 1), (MAIN, 120, .05, 1), (MAIN, 7, 1.0, 1), (MAIN, 30, 0, 1), (ASIDE, 35, 0, 0), (ASIDE, 80, 0, 0)),
    ((ASIDE, 2, 0, 0), (MAIN, 1, 0, 1), (ASIDE, 90, 0, 0), (MAIN, 3, .33, 1), (MAIN, 6, .9, 1), (ASIDE, 1, 0, 0)),
    ((OPEN, 5, 0, 0), (OPEN, 6, 1.0, 0), (OPEN, 200, .01, 1), (OPEN, 3, 1.0, 0), (OPEN, 4, 0, 0)),
    ((MAIN, 9, 0, 1), (MAIN, 50, 0, 1)),
    ((MAIN, 1, 0, 1),),
    ((OPEN, 30, 0, 1),),
    ((OPEN, 50, 0, 1), (OPEN, 20, 0, 1), (OPEN, 12, 0, 1)),
    ((OPEN, 6, 1.0, 0), (PROSE, 4, 0, 1), (PROSE, 50, .02, 1), (PROSE, 3, 0, 1), (PROSE, 1, 0, 1), (PROSE, 12, 1.0, 0), (OPEN, 4, 0, 0)),
    ((PROSE, 5, .9, 0), (PROSE, 2, .3, 1), (PROSE, 30, .3, 1), (PROSE, 25, 0, 1), (OPEN, 3, 0, 0)),
)


@dataclass
class Block:
    section: float
    text: str
    words: int
    link_share: float


def _section(tag: str, attributes: str, around: int) -> int:
    """What an opened section is, given the one around it.

    A form, and a section that only its names tell to be an aside, may be wrapped
    around the whole page, so an article in them is main text again.
    """
    names = [part for value in ATTRIBUTE.findall(attributes) for name in re.split(r"[\s\"']+", value.lower())
             if not name.startswith(("has-", "with-", "no-")) for part in re.split(r"[-_]+", name)] if attributes else []
    if around == CLOSED or tag in ("nav", "footer", "aside", "dialog") or tag == "header" and around != MAIN:
        return CLOSED
    if tag in ("article", "main"):
        return CLOSED if {"comment", "comments", "reply"} & set(names) else MAIN
    if tag == "body":
        return OPEN
    if not OTHERS_NAMES.isdisjoint(names) and not (tag == "header" and around == MAIN):
        return CLOSED
    names_main, names_aside = (not known.isdisjoint(names) for known in (MAIN_NAMES, ASIDE_NAMES))
    if around == ASIDE or tag == "form" or names_aside and not names_main and not (tag == "header" and around == MAIN):
        return ASIDE
    # A wrapper around both, as in "content-sidebar", tells nothing.
    return MAIN if around == MAIN or names_main and not names_aside else OPEN


def _tag(mark: re.Match) -> tuple[str, str, str]:
    """The slash of an end tag, the name in lower case and the attributes; no name for other markup."""
    closing, tag, attributes = (mark[2], mark[3], mark[4]) if mark[3] else (mark[5], mark[6], mark[7])
    return closing, (tag or "").lower(), attributes


def _silent_ends(tags: list[tuple[str, str, str]]) -> dict[int, int]:
    """For each start tag of a closed silent element, the place of its end tag among the page's tags."""
    opened: dict[str, list[int]] = {tag: [] for tag in SILENT_IF_CLOSED}
    ends = {}
    for i, (closing, tag, attributes) in enumerate(tags):
        if tag in SILENT_IF_CLOSED:
            if not closing and not (tag == "svg" and attributes.endswith("/")):
                opened[tag].append(i)
            elif closing and opened[tag]:
                ends[opened[tag].pop()] = i
    return ends


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single."""
    # Past the last ">" there is no tag, so "<" is text there, unless it starts a comment.
    last = page.rfind(">") + 1
    page = page[:last] + page[last:].split("<!--")[0].replace("<", "&lt;") if "<" in page[last:] else page
    blocks: list[Block] = []
    open_sections: list[tuple[str, int]] = []
    places: dict[str, list[int]] = defaultdict(list)  # where each tag stands among them
    parts: list[tuple[str, bool]] = []
    in_link, at, element = False, 0, ""

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
            if text:
                words = text.count(" ") + 1
                linked = sum(len(html.unescape(t).split()) for t, link in parts if link)
                section = max(open_sections[-1][1], ASIDE) if open_sections else OPEN
                blocks.append(Block(PROSE if section == OPEN and element in PROSE_TAGS else section, text, words, min(1.0, linked / words)))
            parts.clear()

    marks = list(MARKUP.finditer(page))
    tags = [_tag(mark) for mark in marks]
    silent_ends, silent_to = _silent_ends(tags), -1
    for i, (mark, (closing, tag, attributes)) in enumerate(zip(marks, tags)):
        if i <= silent_to:
            at = mark.end()
            continue
        if mark.start() > at:
            parts.append((page[at:mark.start()], in_link))
        at = mark.end()
        if tag in SILENT_IF_CLOSED:
            silent_to = silent_ends.get(i, i)
        if not tag or tag in SILENT_IF_CLOSED:
            continue
        if tag == "a":
            in_link = not closing
        if tag == "br":
            parts.append((" ", in_link))
        if tag in INLINE:
            continue
        end_block()
        element = "" if closing else tag
        if tag in SECTIONS and closing:
            while places[tag] and len(open_sections) > places[tag][-1]:
                name, _ = open_sections.pop()
                places[name].pop()
                if name == tag:
                    break
        elif tag in SECTIONS:
            places[tag].append(len(open_sections))
            open_sections.append((tag, _section(tag, attributes, open_sections[-1][1] if open_sections else OPEN)))
    parts.append((page[at:], in_link))
    end_block()
    if any(block.section == MAIN for block in blocks):
        for block in blocks:
            block.section = OPEN if block.section == PROSE else block.section
    return blocks


def features_of(blocks: list[tuple[int, int, float]]) -> list[tuple[float, ...]]:
    """For (section, words, link share) of each block, these and the words and link shares before and after it."""
    none = (OPEN, 0, 1.0)
    return [(*b, *before[1:], *after[1:]) for before, b, after in zip([none, *blocks], blocks, [*blocks[1:], none])]


def grow_tree(rows: list[tuple[tuple[float, ...], int]], depth: int = 5):
    """A decision tree by Gini impurity: a label, or (feature, threshold, tree up to it, tree above it)."""
    labels = [label for _, label in rows]
    majority = int(2 * sum(labels) >= len(labels))
    if depth == 0 or len(set(labels)) == 1:
        return majority
    impurity = lambda part: sum(part) * (len(part) - sum(part)) / len(part)
    best = None
    for feature in range(len(rows[0][0])):
        values = sorted({x[feature] for x, _ in rows})
        for threshold in ((a + b) / 2 for a, b in zip(values, values[1:])):
            below = [label for x, label in rows if x[feature] <= threshold]
            above = [label for x, label in rows if x[feature] > threshold]
            score = (impurity(below) + impurity(above), feature, threshold)
            best = min(best or score, score)
    if best is None:
        return majority
    _, feature, threshold = best
    return (feature, threshold, grow_tree([r for r in rows if r[0][feature] <= threshold], depth - 1),
            grow_tree([r for r in rows if r[0][feature] > threshold], depth - 1))


@lru_cache(maxsize=1)
def default_tree():
    return grow_tree([(x, b[3]) for page in LABELLED_PAGES for x, b in zip(features_of([b[:3] for b in page]), page)])


def is_main(tree, features: tuple[float, ...]) -> bool:
    while not isinstance(tree, int):
        feature, threshold, below, above = tree
        tree = below if features[feature] <= threshold else above
    return bool(tree)


def main_text(page: str | None) -> str:
    """Blocks of main text, one a line; empty for a null or empty page and for one without main text."""
    blocks = blocks_of(page or "")
    features = features_of([(b.section, b.words, b.link_share) for b in blocks])
    return "\n".join(b.text for b, x in zip(blocks, features) if is_main(default_tree(), x))


def with_main_text(pages: DataFrame, html_column: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of every whole page as a column ``into``, never null.

    A column of that name is replaced. Repeated rows are each read.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in column], pa.string())

    return pages.withColumn(into, extract(F.col(html_column)))
