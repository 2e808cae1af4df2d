"""Main text of web pages from flat text blocks.

A page is cut into a flat list of text blocks. Each is described by its word count and link
density, those of its two neighbours, and what it lies in; a decision tree trained on a
small labelled table of such blocks tells text from what surrounds it. Class names are only a
hint: themes also give whole articles a wrapper named after the sidebar or widget beside them.
"""

from __future__ import annotations

import html
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is never page text, then any other tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(script|style|title|noscript|template|textarea|select|button|iframe|object|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_BREAKING = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
#: Elements that hold one piece of a text; what encloses them holds the text.
_PIECES = set("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary td th tr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_SIDE_ELEMENTS = set("nav footer aside form menu dialog".split())
#: Words of class, id and role names that mark what surrounds an article.
_SIDE_NAMES = set("""ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs byline captcha comment
    comments complementary contentinfo consent cookie cookies copyright dialog disclaimer disqus footer form gdpr login
    menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo
    promoted promotion recommended related replies reply respond search share sharing sidebar signup social sponsor
    sponsored subscribe subscription toolbar topbar warning widget widgets""".split())
#: Of these, the ones whose parts hold articles of their own, such as comments and teasers.
_LISTING_NAMES = set("""comment comments disqus promo promoted promotion recommended related replies reply respond
    sponsor sponsored""".split())
#: These name the top of a page, but inside an article its own heading.
_HEAD_NAMES = {"header", "masthead"}
_NEGATIONS = {"has", "no", "non", "with", "without"}


class Block(NamedTuple):
    """A run of text between block-level tags. The first two say what it lies in.

    ``aside`` is 2 in elements set aside and in listings, 1 in parts that only a name sets aside. ``holder`` is
    the number of the element that holds the text which the block is a piece of.
    """

    aside: int
    article: bool
    words: int
    links: float
    text: str
    holder: int


#: Typical blocks: how far set aside, whether in an article (-1: the page has one elsewhere), own
#: words and link density, the same of the block before and the block after; last whether it is main
#: text. A neighbour that is set aside otherwise counts as none.
LABELLED_BLOCKS = [
    # Menus, footers, forms, comments and teasers, however long.
    (2, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (2, 0, 2, 1.0, 0, 0.0, 2, 1.0, 0), (2, -1, 12, 0.0, 2, 1.0, 9, 0.0, 0),
    (2, 0, 60, 0.0, 40, 0.0, 0, 0.0, 0), (2, -1, 90, 0.0, 80, 0.0, 70, 0.0, 0), (2, 1, 25, 0.0, 90, 0.0, 70, 0.0, 0),
    (2, 1, 80, 0.0, 50, 0.0, 45, 0.0, 0), (2, 1, 120, 0.0, 60, 0.0, 90, 0.0, 0), (2, 0, 150, 0.0, 70, 0.0, 60, 0.0, 0),
    (2, 1, 3, 1.0, 60, 0.0, 3, 1.0, 0), (2, 0, 6, 0.0, 70, 0.0, 80, 0.0, 0), (2, 0, 8, 0.0, 0, 0.0, 90, 0.0, 0),
    # Adverts, share buttons, cookie notices and author boxes known by name.
    (1, 0, 8, 0.0, 0, 0.0, 0, 0.0, 0), (1, -1, 9, 0.0, 0, 0.0, 0, 0.0, 0), (1, 1, 1, 0.0, 0, 0.0, 0, 0.0, 0),
    (1, 1, 25, 0.0, 0, 0.0, 0, 0.0, 0), (1, -1, 45, 0.0, 0, 0.0, 2, 0.0, 0), (1, 0, 60, 0.0, 3, 0.0, 0, 0.0, 0),
    (1, 1, 50, 0.1, 4, 0.0, 3, 1.0, 0), (1, 0, 3, 1.0, 3, 1.0, 4, 1.0, 0), (1, -1, 14, 0.0, 5, 0.0, 8, 0.0, 0),
    (1, 0, 5, 1.0, 60, 0.0, 5, 1.0, 0), (1, 1, 30, 0.9, 4, 1.0, 60, 0.0, 0), (1, 0, 4, 0.0, 12, 0.0, 10, 0.0, 0),
    (1, 0, 12, 0.0, 0, 0.0, 20, 0.0, 0), (1, -1, 15, 0.0, 12, 0.0, 20, 0.0, 0), (1, 1, 10, 0.0, 0, 0.0, 25, 0.0, 0),
    (1, 0, 25, 0.0, 20, 0.0, 20, 0.0, 0), (1, 1, 20, 0.0, 8, 0.0, 30, 0.0, 0), (1, -1, 30, 0.0, 0, 0.0, 30, 0.0, 0),
    # Whole articles in a wrapper with such a name.
    (1, 0, 90, 0.0, 6, 0.0, 70, 0.0, 1), (1, 1, 80, 0.0, 50, 0.0, 45, 0.0, 1), (1, 0, 6, 0.0, 0, 0.0, 90, 0.0, 1),
    (1, 0, 12, 0.0, 80, 0.0, 60, 0.0, 1), (1, 1, 25, 0.0, 90, 0.0, 70, 0.0, 1), (1, 0, 70, 0.1, 80, 0.0, 0, 0.0, 1),
    (1, 0, 150, 0.0, 0, 0.0, 0, 0.0, 1), (1, 1, 5, 0.0, 60, 0.0, 75, 0.0, 1), (1, 0, 20, 0.0, 65, 0.0, 0, 0.0, 1),
    (1, 0, 80, 0.0, 1, 0.0, 2, 0.0, 1), (1, 1, 80, 0.0, 0, 0.0, 2, 0.0, 1), (1, 0, 100, 0.0, 3, 0.0, 4, 0.0, 1),
    (1, 1, 2, 0.0, 80, 0.0, 80, 0.0, 1), (1, 0, 2, 0.0, 75, 0.0, 90, 0.0, 1), (1, 1, 80, 0.0, 2, 0.0, 0, 0.0, 1),
    (1, -1, 90, 0.0, 2, 0.0, 3, 0.0, 1), (1, 0, 1, 0.0, 0, 0.0, 80, 0.0, 1), (1, 1, 30, 0.0, 80, 0.0, 3, 0.0, 1),
    # All of an article.
    (0, 1, 9, 0.0, 0, 0.0, 50, 0.0, 1), (0, 1, 120, 0.0, 9, 0.0, 80, 0.0, 1), (0, 1, 1, 0.0, 70, 0.0, 60, 0.0, 1),
    (0, 1, 2, 0.0, 3, 0.0, 4, 0.0, 1), (0, 1, 40, 0.4, 60, 0.0, 30, 0.1, 1), (0, 1, 6, 1.0, 60, 0.0, 55, 0.0, 1),
    (0, 1, 1, 0.0, 0, 0.0, 0, 0.0, 1), (0, 1, 15, 0.2, 1, 0.0, 5, 1.0, 1), (0, 1, 3, 1.0, 40, 0.0, 12, 0.0, 1),
    (0, 1, 7, 0.0, 2, 0.0, 8, 0.0, 1), (0, 1, 2, 1.0, 2, 1.0, 3, 1.0, 1), (0, 1, 12, 0.0, 80, 0.0, 0, 0.0, 1),
    # Text of pages without an article element, then links and short notices on them.
    (0, 0, 90, 0.0, 8, 0.0, 70, 0.0, 1), (0, 0, 35, 0.1, 60, 0.0, 2, 1.0, 1), (0, 0, 18, 0.0, 4, 0.5, 40, 0.0, 1),
    (0, 0, 7, 0.0, 2, 1.0, 65, 0.0, 1), (0, 0, 4, 0.0, 80, 0.0, 50, 0.0, 1), (0, 0, 14, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 20, 0.0, 2, 1.0, 0, 0.0, 1), (0, 0, 3, 0.0, 0, 0.0, 0, 0.0, 1), (0, 0, 9, 0.0, 70, 0.0, 0, 0.0, 1),
    (0, 0, 2, 1.0, 2, 1.0, 3, 1.0, 0), (0, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 0, 5, 1.0, 40, 0.0, 4, 1.0, 0),
    (0, 0, 30, 0.9, 2, 1.0, 20, 0.8, 0), (0, 0, 12, 0.8, 3, 1.0, 50, 0.0, 0), (0, 0, 3, 1.0, 2, 1.0, 70, 0.0, 0),
    (0, 0, 12, 0.0, 0, 0.0, 6, 0.0, 0), (0, 0, 8, 0.0, 3, 0.0, 5, 0.0, 0), (0, 0, 10, 0.0, 2, 1.0, 7, 0.0, 0),
    (0, 0, 50, 0.0, 50, 0.0, 20, 0.0, 1), (0, 0, 40, 0.0, 30, 0.0, 15, 0.0, 1), (0, 0, 25, 0.0, 40, 0.0, 10, 0.0, 1),
    (0, 0, 30, 0.0, 0, 0.0, 12, 0.0, 1), (0, 0, 12, 0.0, 80, 0.0, 10, 0.0, 1), (0, 0, 20, 0.0, 20, 0.0, 20, 0.0, 1),
    (0, 0, 18, 0.0, 15, 0.0, 12, 0.0, 1), (0, 0, 10, 0.0, 30, 0.0, 5, 0.0, 1), (0, 0, 22, 0.1, 4, 0.0, 6, 0.0, 1),
    (0, 0, 70, 0.9, 3, 0.0, 4, 0.0, 0), (0, 0, 2, 1.0, 2, 1.0, 0, 0.0, 0), (0, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0),
    (0, 0, 100, 0.9, 3, 1.0, 0, 0.0, 0), (0, 0, 3, 1.0, 60, 0.0, 0, 0.0, 0), (0, 0, 80, 1.0, 70, 0.0, 60, 0.0, 0),
    (1, 0, 90, 0.9, 4, 0.0, 3, 0.0, 0), (1, 0, 80, 1.0, 60, 0.0, 70, 0.0, 0), (0, -1, 90, 0.9, 70, 0.0, 0, 0.0, 0),
    (0, 0, 3, 1.0, 0, 0.0, 0, 0.0, 0), (0, -1, 4, 1.0, 0, 0.0, 80, 0.0, 0), (1, 0, 3, 1.0, 0, 0.0, 80, 0.0, 0),
    (0, 0, 8, 0.0, 0, 0.0, 80, 0.0, 1), (0, 0, 10, 0.0, 0, 0.0, 40, 0.0, 1), (0, 0, 6, 0.0, 0, 0.0, 100, 0.0, 1),
    (0, 0, 9, 0.0, 5, 0.0, 60, 0.0, 1), (0, 0, 11, 0.0, 3, 0.0, 30, 0.0, 1), (0, 0, 5, 0.0, 8, 0.0, 50, 0.0, 1),
    (0, 0, 3, 0.0, 2, 0.0, 5, 0.0, 0), (0, 0, 2, 0.0, 0, 0.0, 8, 0.0, 0), (0, 0, 6, 0.0, 0, 0.0, 4, 0.0, 0),
    # Beside an article: its title and further text, then notices and adverts.
    (0, -1, 7, 0.0, 0, 0.0, 80, 0.0, 1), (0, -1, 90, 0.0, 60, 0.0, 70, 0.0, 1), (0, -1, 70, 0.0, 0, 0.0, 6, 0.0, 1),
    (0, -1, 12, 0.0, 0, 0.0, 6, 0.0, 0), (0, -1, 9, 0.0, 80, 0.0, 0, 0.0, 0), (0, -1, 14, 0.0, 60, 0.0, 5, 0.0, 0),
    (0, -1, 3, 1.0, 70, 0.0, 3, 1.0, 0), (0, -1, 20, 0.0, 12, 0.0, 0, 0.0, 0), (0, -1, 5, 0.0, 0, 0.0, 0, 0.0, 0),
]


def blocks_of(page: str | None) -> list[Block]:
    """The text blocks of a page in order, white space as one space, references decoded."""
    page, found, pieces, linked = page or "", [], [], []
    open_tags: list[tuple[str, int, bool, int]] = []  # tag, set aside, in an article, holder

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            links = len("".join(html.unescape("".join(linked)).split())) / len(text.replace(" ", ""))
            _, aside, article, holder = open_tags[-1] if open_tags else ("", 0, False, 0)
            found.append(Block(aside, article, len(text.split(" ")), min(links, 1.0), text, holder))
        pieces.clear()
        linked.clear()

    def add(text: str) -> None:
        pieces.append(text)
        if in_link:
            linked.append(text)

    at, in_link = 0, False
    for match in _MARKUP.finditer(page):
        add(page[at:match.start()])
        at, tag = match.end(), (match["tag"] or "").lower()
        if tag == "a":
            in_link = not match["end"]
        if tag == "br":
            add(" ")
        if tag in _BREAKING:
            close_block()
            in_link = in_link and tag != "li"
        if tag in _VOID or not tag or tag not in _BREAKING and tag != "span":
            continue
        if not match["end"]:
            if not match["attributes"].endswith("/"):
                _, aside, article, holder = open_tags[-1] if open_tags else ("", 0, False, 0)
                opens = tag in ("article", "main") and not article
                if opens and aside == 1:
                    aside = 0  # the name was that of a wrapper around the article
                aside = max(aside, _set_aside(tag, match["attributes"], article))
                open_tags.append((tag, aside, article or opens, holder if tag in _PIECES or tag == "span" else match.end()))
        elif any(tag == name for name, *_ in reversed(open_tags)):
            while open_tags.pop()[0] != tag:
                pass
    add(page[at:])
    close_block()
    return found


def _set_aside(tag: str, attributes: str, in_article: bool) -> int:
    """How far an element sets its content aside, as in :class:`Block`."""
    if tag in _SIDE_ELEMENTS or tag in ("head", "header") and not in_article:
        return 2
    if not attributes or tag in ("html", "body", "main", "span"):
        return 0
    aside = 0
    for match in _NAMES.finditer(attributes):
        if match[1].lower() == "hidden":
            return 2
        if in_article and match[1].lower() == "id" and (tag == "section" or tag in _PIECES):
            continue  # an anchor, named after what its text is about
        words = [word.lower() for word in _NAME_WORDS.findall(match[2] or match[3] or match[4] or "")]
        for before, word in zip(["", *words], words):
            if (word in _SIDE_NAMES or word in _HEAD_NAMES and not in_article) and before not in _NEGATIONS:
                aside = max(aside, 2 if word in _LISTING_NAMES else 1)
    return aside


def train_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A binary decision tree by Gini impurity: ``(feature, cut, below, above)`` or an answer."""
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < cut
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, cut, below
    if best is None:
        return bool(labels.mean() >= 0.5)
    _, feature, cut, below = best
    return feature, cut, train_tree(rows[below], labels[below]), train_tree(rows[~below], labels[~below])


@cache
def default_tree() -> tuple | bool:
    table = np.array(LABELLED_BLOCKS, dtype=float)
    return train_tree(table[:, :-1], table[:, -1] > 0)


def _is_text(found: list[Block], i: int, elsewhere: int) -> bool:
    """What the tree says of one block and its neighbours."""
    block = found[i]
    around = [found[j] if 0 <= j < len(found) and found[j].aside == block.aside else None for j in (i - 1, i + 1)]
    sizes = [size for one in (block, *around) for size in ((one.words, one.links) if one else (0, 0.0))]
    features, node = (block.aside, 1 if block.article else elsewhere, *sizes), default_tree()
    while isinstance(node, tuple):
        feature, cut, below, above = node
        node = below if features[feature] < cut else above
    return node


def main_text(page: str | None) -> str:
    """The main text blocks of a page, one a line; empty if it has none.

    Where the tree finds text, the other blocks of the same element belong to it, however short, unless they are
    mostly links or set aside.
    """
    found = blocks_of(page)
    elsewhere = -1 if any(block.article and not block.aside for block in found) else 0
    chosen = [_is_text(found, i, elsewhere) for i in range(len(found))]
    holders = {block.holder for block, text in zip(found, chosen) if text and not block.aside}
    return "\n".join(block.text for block, text in zip(found, chosen)
                     if text or block.holder in holders and not block.aside and block.links < 0.5)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of column ``html`` as ``text``; an old ``text`` is replaced.

    Null, empty and text-free pages give an empty text. Broken markup is read as far as it goes:
    an unclosed comment or script runs to the page's end, a ``<`` that opens no tag is text.
    """
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return pages.withColumn("text", text("html"))
