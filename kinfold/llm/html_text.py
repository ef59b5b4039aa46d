"""Main text of web pages by tag-path ratios.

A page is read as text blocks, each with the path of block tags above it.
Blocks on one path are alike (all paragraphs of an article, all links of a
menu), so length and punctuation are summed per path: article paths hold long
punctuated text, menu paths short labels.  The two ratios are smoothed over
the page order, fused and cut at a threshold; the chosen paths mark the
content, and the ``article`` or ``main`` elements around it, or else the
lowest container that holds all of it, give the article with its headings and
short paragraphs.  Elements of another kind (``nav``, ``footer``, ...) never
count as content; those only named so (``class="ad"``) do if they hold the
article.
"""

from __future__ import annotations

import html
import os.path
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.tables import corpus_table

# Elements whose text never belongs to an article.
ASIDE_TAGS = frozenset("""
    nav footer aside button select option noscript template iframe svg canvas object menu dialog head
    label input audio video map""".split())
RAW_TAGS = frozenset("script style textarea title xmp noembed noframes".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup
    time tt u var""".split())
# Elements that hold part of an article, never the whole.
LEAF_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd td tr th blockquote pre".split())
# Whole names in class, id or role of something other than the article.
ASIDE_NAMES = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie
    cookies consent discussion disqus footer form header masthead menu modal nav navbar navigation newsletter notice
    pagination pager popup promo promoted recommended related replies respond search share sharing sidebar signup social
    sponsor sponsored subscribe subscription toolbar widget
    ad-banner ad-container ad-slot ad-wrapper comment-list comments-area comments-section cookie-banner cookie-bar
    cookie-consent cookie-notice disqus-thread footer-menu main-menu main-nav nav-menu newsletter-signup page-footer
    page-header post-comments related-articles related-posts related-stories share-buttons share-links sharing-buttons
    site-footer site-header site-nav site-navigation social-links social-share widget-area""".split())
# Names of an ``article`` element that is a reader's comment.
COMMENT_NAMES = frozenset("comment comment-body reply".split())
# A start tag on the left ends an open element on the right.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section main div nav aside footer header form body".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_UNBALANCED = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")  # a tag whose quotes do not match ends at the next bracket
_MOST_NESTED = 512  # elements nested deeper count as part of the one around them, as in browsers
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_POINTS = re.compile(r"[.,;:!?]")


def next_markup(page: str, at: int, last: int) -> re.Match | None:
    """The next tag or comment from ``at``; ``last`` is the place of the page's last closing bracket.

    Text is not read again for a tag that nothing ends.
    """
    while (at := page.find("<", at)) >= 0:
        if at > last:
            comment = page.find("<!--", at)
            return _MARKUP.match(page, comment) if comment >= 0 else None
        found = _MARKUP.match(page, at) or _UNBALANCED.match(page, at)
        if found:
            return found
        at += 1
    return None


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  # block tags from the root, with their number on the page
    aside: bool
    named: tuple[str, ...]  # members of the path that only their names set apart from the article


def _names_aside(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "main") or "=" not in attributes:
        return False
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().replace("_", "-").split()
    return not (COMMENT_NAMES if tag == "article" else ASIDE_NAMES).isdisjoint(names)


def blocks(page: str) -> Iterator[Block]:
    """Text blocks of a page in order; white space inside a block is one space."""
    stack: list[tuple[str, bool, bool, bool]] = []  # numbered tag; it or a parent is aside; named so; in an article
    opened: Counter[str] = Counter()  # elements of each tag in the stack, and those too deep for it
    too_deep: Counter[str] = Counter()
    parts: list[str] = []
    at, serial, last = 0, 0, page.rfind(">")
    path: tuple[str, ...] | None = ()  # of the stack, made when a block needs it

    def close(depth: int) -> None:
        nonlocal path
        opened.subtract(name.rpartition(".")[0] for name, *_ in stack[depth:])
        del stack[depth:]
        path = None

    def block() -> Iterator[Block]:
        nonlocal path
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            if path is None:
                path = tuple(name for name, *_ in stack)
            yield Block(text, path, bool(stack) and stack[-1][1], tuple(name for name, _, named, _ in stack if named))

    while found := next_markup(page, at, last):
        parts.append(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in INLINE_TAGS and not (found[3] and _names_aside(tag, found[3])) or tag in ("img", "wbr"):
            continue
        if tag in INLINE_TAGS and found[1]:
            continue
        yield from block()
        if found[1]:
            if too_deep[tag]:
                too_deep[tag] -= 1
            elif opened[tag]:
                close(max(i for i, (name, *_) in enumerate(stack) if name.rpartition(".")[0] == tag))
                too_deep.clear()
            continue
        if tag in RAW_TAGS:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID_TAGS:
            continue
        while stack and stack[-1][0].startswith(("p.", "h1.", "h2.", "h3.", "h4.", "h5.", "h6.")):
            close(len(stack) - 1)  # paragraphs and headings hold no further blocks
        for depth in range(len(stack) - 1, -1, -1) if tag in _CLOSES else ():
            open_tag = stack[depth][0].rpartition(".")[0]
            if open_tag in _CLOSES[tag]:
                close(depth)
            elif open_tag in _SCOPES:
                break
        serial += 1
        within = bool(stack) and stack[-1][3]
        aside = (bool(stack) and stack[-1][1]) or tag in ASIDE_TAGS or (tag == "header" and not within)
        if tag in INLINE_TAGS:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else at  # an inline advert or notice: its text goes
            continue
        if len(stack) == _MOST_NESTED:
            too_deep[tag] += 1
            continue
        stack.append((f"{tag}.{serial}", aside, tag == "form" or _names_aside(tag, found[3]), within or tag in ("article", "main")))
        opened[tag] += 1
        path = None
    rest = page[at:]
    parts.append(rest[:rest.find("<")] if re.search(r"<[a-zA-Z/!][^>]*\Z", rest) else rest)
    yield from block()


def _smooth(values: np.ndarray) -> np.ndarray:
    """Weighted mean over neighbouring blocks."""
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def content_paths(found: list[Block]) -> set[tuple[str, ...]]:
    """Tag paths (without numbers) whose text is long and punctuated for this page."""
    kinds = [tuple(name.rpartition(".")[0] for name in b.path) for b in found]
    length, marks, count = Counter(), Counter(), Counter()
    for b, kind in zip(found, kinds, strict=True):
        length[kind] += len(b.text)
        marks[kind] += sum(map(b.text.count, ".,;:!?"))
        count[kind] += 1
    texts = _smooth(np.array([length[k] / count[k] for k in kinds]))
    points = _smooth(np.array([1 + marks[k] / count[k] for k in kinds]))
    fused = np.sqrt(texts * points)
    score = defaultdict(float)
    for kind, value in zip(kinds, fused, strict=True):
        score[kind] = max(score[kind], value)
    limit = fused.std() if len(found) > 1 else 0.0
    return {kind for kind, value in score.items() if value >= limit}


def _is_article(name: str) -> bool:
    return name.startswith(("article.", "main."))


def article_blocks(page: str) -> list[Block]:
    """Blocks of a page without those set apart from the article.

    A name alone sets no element apart that holds an ``article`` or ``main``,
    or most of the punctuated text of a page with no article beside it.
    """
    found = [b for b in blocks(page) if not b.aside]
    marked, above, total, holders = Counter(), {}, 0, set()
    for b in found:
        size = len(b.text) if _POINTS.search(b.text) else 0
        total += size
        for name in b.named:
            marked[name] += size
            above[name], below = b.path[:b.path.index(name)], b.path[b.path.index(name) + 1:]
            if any(_is_article(inner) and inner not in b.named for inner in below):
                holders.add(name)
    articles = {name for b in found if holders.issuperset(b.named) and _POINTS.search(b.text) for name in b.path if _is_article(name)}
    holders.update(name for name, size in marked.items() if 2 * size > total and articles.issubset(above[name]))
    return [b for b in found if holders.issuperset(b.named)]


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by newlines; empty when there is none."""
    found = article_blocks(page or "")
    if not found:
        return ""
    kinds = content_paths(found)
    chosen = [b for b in found if tuple(name.rpartition(".")[0] for name in b.path) in kinds]
    inside = [(next(filter(_is_article, b.path), None), len(b.text)) for b in chosen]
    if 2 * sum(size for name, size in inside if name) > sum(size for _, size in inside):
        articles = {name for name, _ in inside if name}
        return "\n".join(b.text for b in found if not articles.isdisjoint(b.path))
    holder = tuple(os.path.commonprefix([b.path for b in chosen]))
    while holder and holder[-1].rpartition(".")[0] in LEAF_TAGS:
        holder = holder[:-1]  # one long paragraph: its container is the article
    return "\n".join(b.text for b in found if b.path[:len(holder)] == holder)


def main_text_column(page: Column | str) -> Column:
    """Main text of an HTML column; null counts as an empty page."""

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return F.pandas_udf(extract, "string")(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = corpus_table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text_column("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
