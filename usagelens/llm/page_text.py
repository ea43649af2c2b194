"""Main text of web pages: flat text blocks classified by a small decision tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from usagelens.llm.common import read_corpus

BATCH_CHARS = 16_000_000

# Elements whose text is never shown as text of the page.
HIDDEN = "script style title noscript template textarea select button iframe svg object".split()
HIDDEN_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in HIDDEN}
# Those whose content runs to the end of the page when nothing closes them.
TO_THE_END = {"script", "style", "title", "textarea"}
# Elements that stay inside a block of text.
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold the article, and those that hold what surrounds it.
ARTICLE = {"article", "main"}
AROUND = {"nav", "footer", "aside", "form", "dialog", "menu", "header"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Whole class names, ids and roles of what surrounds an article.
AROUND_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related reply replies "
    "share sharing sidebar signup social sponsor sponsored subscribe widget "
    "ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle comment-list comment-respond comments-area comments-section "
    "cookie-banner cookie-bar cookie-consent cookie-notice disqus_thread main-menu main-nav main-navigation nav-bar nav-menu "
    "newsletter-signup page-footer post-comments related-articles related-posts share-bar share-buttons share-links side-bar "
    "site-footer site-header site-nav site-navigation social-icons social-links social-media social-share widget-area".split()
)
# Words that name no content of their own beside such a name, as in "user-comments" or "cookie-notice-container".
FILLERS = set(
    "area articles bar block blocks body box buttons container content footer form group inner items links list main outer page "
    "panel policy post posts reader region section site slot stories top unit user users wrap wrapper".split()
)

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>"[^"]*"|'[^']*'|[^>"']+)*+|[^>]*)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Labelled blocks the tree learns from.  Columns: words and share of linked words of the block, of the one before and of
# the one after; place (1 inside an article element, -1 inside one that surrounds it, 0 neither); 1 for main text.
LABELLED = """
words linked words_before linked_before words_after linked_after place main
 12   0.0      9   0.0     80   0.0    1  1
  3   0.0     12   0.0      4   0.0    1  1
  1   0.0     60   0.0      2   0.0    1  1
 90   0.0     12   0.0     70   0.0    1  1
 45   0.1     90   0.0      6   0.0    1  1
  8   1.0     70   0.0     60   0.0    1  1
  5   0.0      1   1.0      0   0.0    1  1
150   0.0     45   0.0     30   0.0    1  1
  1   1.0      1   1.0      1   1.0   -1  0
  2   1.0      0   0.0      1   1.0   -1  0
  8   0.0      1   1.0     12   0.0   -1  0
 40   0.0      8   0.0     90   0.0   -1  0
 60   0.0     90   0.0     25   0.0   -1  0
 11   0.0     70   0.0      0   0.0   -1  0
120   0.0     60   0.0     20   0.0   -1  0
 25   0.2     40   0.0      3   1.0   -1  0
 80   0.0     10   0.0     60   0.0    0  1
 60   0.1     80   0.0      5   0.0    0  1
 35   0.0      2   1.0     50   0.0    0  1
 24   0.0     60   0.0      4   1.0    0  1
  9   0.0     60   0.0     70   0.0    0  1
  5   0.0     45   0.0     80   0.0    0  1
  7   0.0      2   1.0     80   0.0    0  1
  2   0.0     50   0.0     40   0.0    0  1
  4   0.0     30   0.0     30   0.0    0  1
 10   0.0      1   1.0     55   0.0    0  1
500   0.0     80   0.0      3   0.0    0  1
300   0.0      3   0.0      0   0.0    0  1
 90   0.0      4   0.0      5   0.0    0  1
 60   0.0     12   0.0     14   0.0    0  1
 40   0.0     90   0.0      0   0.0    0  1
 25   0.0      5   0.0      4   0.0    0  1
 20   0.0      4   0.0     20   0.0    0  1
 16   0.0     40   0.0      0   0.0    0  1
 14   0.1      3   0.0      3   0.0    0  1
 70   0.2      0   0.0      2   1.0    0  1
 13   0.0     14   0.0     12   0.9    0  1
  3   0.0     60   0.0     12   0.0    0  1
  4   0.0    300   0.0     20   0.0    0  1
  4   0.0      8   0.0     80   0.0    0  1
  3   0.0      6   0.0     60   0.0    0  1
  2   0.0      4   0.0     30   0.0    0  1
  8   0.0      5   0.0     40   0.1    0  1
  6   0.0      7   0.0    500   0.0    0  1
 10   0.0    500   0.0      2   0.0    0  1
  9   0.0     40   0.0      0   0.0    0  1
  5   0.0     60   0.0      3   0.0    0  1
  7   0.0     30   0.0      2   0.0    0  1
  2   1.0      3   1.0      2   1.0    0  0
  4   1.0      0   0.0      2   1.0    0  0
 30   0.9      2   1.0      4   1.0    0  0
 18   0.8     60   0.0      2   1.0    0  0
  6   0.0      2   1.0      3   1.0    0  0
  5   0.0      4   1.0      0   0.0    0  0
  8   0.0      6   0.0      0   0.0    0  0
  2   1.0      1   1.0     80   0.0    0  0
  1   1.0      0   0.0     60   0.0    0  0
  3   1.0     50   0.0     45   0.0    0  0
 14   0.9     60   0.0     70   0.0    0  0
  3   0.0      5   0.0      4   0.0    0  0
"""


@lru_cache(maxsize=4096)
def names_surroundings(name: str) -> bool:
    """Whether a class name, id or role stands for what surrounds an article.

    It does when it is listed, or made of listed words and fillers alone; "related-work" and "has-sidebar" are not."""
    parts = set(re.split("[-_]+", name)) - {""}
    return name in AROUND_NAMES or bool(parts & AROUND_NAMES) and parts <= AROUND_NAMES | FILLERS


class Block(NamedTuple):
    """A run of text between two block elements."""

    text: str
    words: int
    linked: float
    place: int


def text_blocks(html: str) -> list[Block]:
    """The page's text as flat blocks in page order."""
    blocks: list[Block] = []
    # open elements: tag, place of the innermost one that has a place, whether an article element is open
    opened: list[tuple[str, int, bool]] = [("", 0, False)]
    count: Counter[str] = Counter()
    parts: list[str] = []
    state = {"links": 0, "linked": 0}

    def close() -> None:
        words = unescape("".join(parts)).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(1.0, state["linked"] / len(words)), opened[-1][1]))
        parts.clear()
        state["linked"] = 0

    def add(text: str) -> None:
        parts.append(text)
        if state["links"]:
            state["linked"] += len(text.split())

    at = 0
    unclosed: set[str] = set()  # hidden elements that no later tag closes
    while token := TOKEN.search(html, at):
        if token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag in HIDDEN_ENDS:
            if not token["end"] and tag not in unclosed and not (tag == "svg" and token["attributes"].endswith("/")):
                if end := HIDDEN_ENDS[tag].search(html, at):
                    at = end.end()
                elif tag in TO_THE_END:
                    at = len(html)
                else:
                    unclosed.add(tag)
        elif tag == "a":
            state["links"] = 0 if token["end"] else 1
        elif tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            close()
            state["links"] = 0
            if token["end"]:
                while count[tag]:
                    closed = opened.pop()[0]
                    count[closed] -= 1
                    if closed == tag:
                        break
            elif tag not in ("p", "hr", "meta", "link", "input", "html", "body", "head"):
                _, place, inside = opened[-1]
                named = any(names_surroundings(w) for m in NAMES.findall(token["attributes"]) for w in "".join(m).lower().split())
                # A reader's comment is often an article element of its own, among the comments.
                if tag in ARTICLE and not (inside and place == -1 and named):
                    place, inside = 1, True
                elif (tag in AROUND and not (inside and tag == "header")) or (named and tag not in HEADINGS):
                    place = -1
                opened.append((tag, place, inside))
                count[tag] += 1
    add(html[at:])
    close()
    return blocks


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Word count and link share of each block and its neighbours, and its place."""
    ends = [(0, 0.0), *((b.words, b.linked) for b in blocks), (0, 0.0)]
    return [(*ends[i + 1], *ends[i], *ends[i + 2], b.place) for i, b in enumerate(blocks)]


class Split(NamedTuple):
    """A tree node: rows whose feature is at most `most` go to `low`."""

    feature: int
    most: float
    low: Split | bool
    high: Split | bool


def grow(rows: list[tuple[tuple[float, ...], bool]], depth: int = 6) -> Split | bool:
    """A decision tree that splits by the least Gini impurity."""
    positive = sum(label for _, label in rows)
    if depth == 0 or positive in (0, len(rows)):
        return 2 * positive >= len(rows)

    def impurity(part: list[tuple[tuple[float, ...], bool]]) -> float:
        share = sum(label for _, label in part) / len(part)
        return len(part) * share * (1 - share)

    splits = []
    for feature in range(len(rows[0][0])):
        values = sorted({x[feature] for x, _ in rows})
        for a, b in zip(values, values[1:]):
            low = [r for r in rows if r[0][feature] <= (a + b) / 2]
            high = [r for r in rows if r[0][feature] > (a + b) / 2]
            splits.append((impurity(low) + impurity(high), -feature, (a + b) / 2, low, high))
    if not splits:
        return 2 * positive >= len(rows)
    _, feature, most, low, high = min(splits, key=lambda s: s[:3])
    return Split(-feature, most, grow(low, depth - 1), grow(high, depth - 1))


@lru_cache(maxsize=1)
def trained_tree() -> Split | bool:
    """The tree grown from the labelled blocks."""
    table = [[float(x) for x in line.split()] for line in LABELLED.strip().splitlines()[1:]]
    return grow([(tuple(row[:-1]), bool(row[-1])) for row in table])


def is_main(tree: Split | bool, x: tuple[float, ...]) -> bool:
    """The tree's answer for one block."""
    while isinstance(tree, Split):
        tree = tree.low if x[tree.feature] <= tree.most else tree.high
    return tree


def main_text(html: str) -> str:
    """The main text of a page, its blocks joined by blank lines."""
    blocks, tree = text_blocks(html), trained_tree()
    return "\n\n".join(b.text for b, x in zip(blocks, features(blocks)) if is_main(tree, x))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page, one output row per input row.

    `pages` has page_id, url and html; other columns are ignored.  The whole
    html is read; null and empty pages, and pages without an article, give an
    empty text.  White space inside a block becomes one space and character
    references are decoded.  Returns page_id, url, text and n_chars."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "text", "n_chars"]
        for rows in batches:
            texts, held, start = [], 0, 0
            for at, html in enumerate(rows.column(2)):
                texts.append(main_text(html.as_py() or ""))
                held += len(texts[-1])
                if held >= BATCH_CHARS or at + 1 == len(rows):
                    own = [rows.column(i).slice(start, len(texts)) for i in (0, 1)]
                    yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names)
                    texts, held, start = [], 0, at + 1

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", pages["url"].cast("string"), pages["html"].cast("string")).mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every crawled page."""
    return extract_pages(read_corpus(spark, root, "pages"))
