"""Main text of web pages by tag-path ratios.

A page is read as text nodes, each with the path of tags from the root to it. For every path the
text length and the punctuation per node are added up, smoothed over neighbouring paths and
multiplied: long, punctuated text marks content, short labels and links do not. Paths above a
threshold show where the article is; everything inside that element belongs to it, headings and
short paragraphs included, except parts that name themselves as something else (menus, adverts,
forms, comments and the like).
"""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tgraph.llm.tables import table

#: A tag that is never closed runs to the end of the page, as in browsers, so no part is read twice.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup: it runs to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby rb rp rt s samp
small span strike strong sub sup time tt u var wbr label img""".split())
#: Elements that a new block ends, as their end tags may be left out.
CLOSED_BY_ITSELF = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
NEVER_TEXT = frozenset("""head nav footer aside form button select datalist script style noscript template iframe object svg
textarea title canvas audio video dialog menu""".split()) | RAW
#: Words in class, id or role that name a part of a page beside its article.
BESIDE = frozenset("""ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion sidebar
menu nav navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice alert popup modal overlay
newsletter subscribe subscription signup login share sharing social related recommended recommendations comment comments
disqus respond replies widget toolbar search pagination pager complementary contentinfo form""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(["article", "main"])


@dataclass(slots=True, eq=False)
class Element:
    """An element of a page, or the page itself. What its nodes ask for is passed down from its parent, so that
    deeply nested pages cost no more than flat ones."""

    tag: str
    parent: Element | None
    number: int
    path: int
    article: Element | None
    linked: bool = False
    in_header: bool = False
    in_heading: bool = False
    last: float = math.inf  # number of the last element inside, once it is closed

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last


class Node(NamedTuple):
    text: str
    block: int
    element: Element


def is_beside(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in NEVER_TEXT or (attributes and HIDDEN.search(attributes)):
        return True
    if tag in ARTICLE or tag in ("html", "body") or not attributes:
        return tag == "header" and not inside_article
    words = {w.lower() for m in NAMES.finditer(attributes) for w in WORD.findall(m[1] or m[2] or m[3] or "")}
    return bool(words & BESIDE) or not inside_article and (tag == "header" or "header" in words)


def text_nodes(html: str) -> Iterator[Node]:
    """The text nodes outside of parts that are never article text, in page order. Nodes of one
    block share its number."""
    page = Element("", None, 0, 0, None)
    stack, opened, paths = [page], Counter(), {}
    skipped, block, count, at = 0, 0, 0, 0

    def close(tag: str) -> None:
        """End the innermost element of this tag and all that it holds."""
        nonlocal skipped
        while True:
            element = stack.pop()
            element.last = count
            opened[element.tag] -= 1
            if element.tag == tag:
                break
        if len(stack) <= skipped:
            skipped = 0

    while True:
        found = TAG.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text and not skipped:
            yield Node(unescape(text), block, stack[-1])
        if not found:
            return
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag != "br":
            block += 1
        if tag == "br" and not skipped:
            yield Node(" ", block, stack[-1])
        if found[1]:
            if opened[tag]:
                close(tag)
            continue
        if tag in VOID or found[3].endswith("/") and tag not in RAW:
            continue
        while tag not in INLINE and opened["p"]:
            close("p")
        ended = {tag} | next((pair for pair in ({"dt", "dd"}, {"td", "th"}) if tag in pair), set())
        if tag in CLOSED_BY_ITSELF and any(opened[t] for t in ended):
            near = next((e.tag for e in reversed(stack) if e.tag in ended or e.tag in CLOSED_BY_ITSELF[tag]), "")
            if near in ended:
                close(near)
        count += 1
        parent = stack[-1]
        element = Element(tag, parent, count, paths.setdefault((parent.path, tag), len(paths) + 1), parent.article, parent.linked or tag == "a",
                          parent.in_header or tag == "header", parent.in_heading or tag in HEADINGS)
        if tag in ARTICLE and not parent.article:
            element.article = element
        stack.append(element)
        opened[tag] += 1
        if not skipped and is_beside(tag, found[3], element.article is not None):
            skipped = len(stack) - 1
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.start() if end else len(html)


def content_paths(nodes: list[Node]) -> set[int]:
    """Paths whose smoothed text length times punctuation per node is above the threshold, the
    standard deviation over all paths."""
    sums: dict[int, list[int]] = {}
    for node in nodes:
        one = sums.setdefault(node.element.path, [0, 0, 0])
        size = len(node.text.strip())
        one[0] += bool(size)
        one[1] += 0 if node.element.linked else size
        one[2] += 0 if node.element.linked else len(PUNCTUATION.findall(node.text))
    paths = [p for p, one in sums.items() if one[0]]
    ratios = [(sums[p][1] / sums[p][0], (1 + sums[p][2]) / sums[p][0]) for p in paths]
    smooth = [[(2 * r[k] + ratios[max(i - 1, 0)][k] + ratios[min(i + 1, len(ratios) - 1)][k]) / 4 for k in (0, 1)] for i, r in enumerate(ratios)]
    fused = [a * b for a, b in smooth]
    limit = min(statistics.pstdev(fused), max(fused)) if fused else 0
    return {p for p, score in zip(paths, fused) if score >= limit}


def article_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, white space inside a block as one space,
    joined by one space. Null, empty and text-free pages give an empty text. Time and memory grow with the page's
    length alone, also if its tags, quotes or elements are never closed."""
    nodes = list(text_nodes(html or ""))
    chosen = content_paths(nodes)
    core = [n.element for n in nodes if n.element.path in chosen and n.text.strip()]
    if not core:
        return ""
    articles = {id(e.article) for e in core if e.article}
    if articles:
        kept = [n for n in nodes if n.element.article and id(n.element.article) in articles]
    else:
        root = core[0]  # the innermost element around the first and the last one holds all between them
        while not root.holds(core[-1]) or root.tag in INLINE | HEADINGS | {"p", "li", "td", "th", "blockquote", "pre"}:
            root = root.parent
        plain = {n.block for n in nodes if not n.element.linked and n.text.strip()}
        kept = [n for n in nodes if root.holds(n.element) and n.block in plain]
    blocks: dict[int, list[str]] = {}
    for n in kept:
        if not n.element.in_header or n.element.in_heading:
            blocks.setdefault(n.block, []).append(n.text)
    return " ".join(" ".join("".join(b) for b in blocks.values()).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, from its whole ``html``. ``text`` is never
    null; repeated rows are extracted each and an empty table gives no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(h.as_py()) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every stored web page."""
    return extract_text(table(spark, folder, "pages"))
