"""Extract the main text of web pages with a style tree for each site.

All pages of a host are merged into one tree: elements at the same path, by tag and class, are one node.
A node's importance is an entropy over the pages that have it. Content counts as important where it
differs from page to page, and presentation where the arrangement of child elements does; a block that
many pages repeat in the same form is furniture. Branches of low importance are cut from each page.

Markup that names its own purpose is believed: `article` and `main` hold content however often it is
repeated, while menus, footers, forms, adverts, comments and the like are cut even on a site with a
single page. A class, id or role says so only as a whole: `site-header` is furniture, but neither
`article-header` nor `has-sidebar` is. Where names contradict each other, as in a search box inside an article
or an article inside a search box, nothing is cut by name. Adverts and reader comments are the exception: from
the page's first article on they are cut wherever they stand. The tree decides about everything else.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarterlens.llm.tables import free_name
from quarterlens.session import read_table

LEAST_IMPORTANCE = 0.3
#: Pages a site must have at a node before its entropy says anything.
LEAST_PAGES = 8
#: Parts into which the pages of each host are dealt, so that a large site is not one task.
PARTS = 32

CONTENT = {"article", "main"}
FURNITURE = {"nav", "footer", "aside", "header", "menu", "dialog", "button", "select"}
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "form", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Names that are never part of an article, even inside one.
FOREIGN_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "disqus", "sponsor", "sponsored"}
#: Words that only place or shape what a name means.
PLACES = {"site", "main", "top", "bottom", "left", "right", "primary", "secondary", "wrapper", "container", "box", "bar", "block", "area", "section", "list"}
#: Elements whose content is not text of the page.
RAW = {"script", "style", "title", "template", "noscript", "iframe", "object", "svg", "math", "textarea", "canvas", "audio", "video"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins",
    "kbd", "label", "mark", "meter", "output", "progress", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "col", "embed", "head", "hr", "link", "meta", "param", "source", "track"}
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: An attribute as browsers read it: quotes count only around a value. One that never ends is read as a bare value.
_ATTRIBUTE = r"""[\s/]*+([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
#: A comment, a declaration or a tag. Nothing here is tried twice, so time grows with the length of the page only.
_TAG = re.compile(rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?|<(/?)([a-z][^\s/>]*+)((?:{_ATTRIBUTE})*+)[\s/]*+>?", re.S | re.I | re.A)
_ATTRIBUTES = re.compile(_ATTRIBUTE, re.A)
_RAW_ENDS = {tag: re.compile(rf"</{tag}\b[^>]*+>?", re.I) for tag in RAW}


def _names(attributes: str) -> str:
    """Class, id and role of an element."""
    return " ".join(value.strip("\"'").lower() for name, value in _ATTRIBUTES.findall(attributes) if name.lower() in ("class", "id", "role"))


def _is_furniture(tag: str, names: str, kinds: set[str]) -> bool:
    """Whether a whole class, id or role of the element is one of `kinds`."""
    if tag in CONTENT or tag in ("html", "body"):
        return False
    words = (set(re.findall(r"[^\W\d_]+", name)) for name in names.split())
    return any(w <= kinds | PLACES and not w <= PLACES for w in words)


@dataclass(slots=True)
class _Named:
    """An element that is furniture by name, and the next such element around it."""

    around: _Named | None
    cut: bool  # surely furniture, or inside such an element
    in_content: bool
    holds_content: bool = False


@dataclass(slots=True)
class _Element:
    tag: str
    path: str
    in_content: bool
    cut: bool
    named: _Named | None


def _is_cut(named: _Named | None) -> bool:
    """Whether an element or one around it is furniture and neither holds content markup nor lies in it."""
    chain = []
    while named and not named.cut:
        chain.append(named)
        if not (named.in_content or named.holds_content):
            named.cut = True
            break
        named = named.around
    for one in chain:  # the answer holds for all on the way, and need not be sought again
        one.cut, one.around = named is not None, None
    return named is not None


def page_blocks(html: str) -> tuple[list[tuple[str, bool, str]], dict[str, str]]:
    """Text blocks in page order as (path, surely content, text), and the child elements of each path.

    Furniture is left out, by tag or by name. Missing end tags are supplied as browsers do for
    paragraphs, list items and table cells; stray end tags are ignored. A path is a digest, since
    unclosed elements can nest without limit.
    """
    found: list[tuple[str, bool, str, _Named | None]] = []
    children: dict[str, list[str]] = {}
    stack, opened = [_Element("", "", False, False, None)], Counter()
    words: list[str] = []
    at, any_content = 0, False

    def flush() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        here = stack[-1]
        if text and not here.cut:
            found.append((here.path, here.in_content and not here.named, text, here.named))

    while match := _TAG.search(html, at):
        words.append(html[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                words.append(" ")
            continue
        flush()
        if tag in RAW:
            if not match[1]:
                end = _RAW_ENDS[tag].search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        if match[1]:
            closed = not opened[tag]
            while not closed:
                last = stack.pop().tag
                opened[last] -= 1
                closed = last == tag
            continue
        while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag in SIBLINGS.get(tag, ())):
            opened[stack.pop().tag] -= 1
        names, here = _names(match[3]), stack[-1]
        named = here.named
        if tag in CONTENT:
            any_content = True
            while named and not named.holds_content:
                named.holds_content = True
                named = named.around
            named = here.named
        foreign = any_content and _is_furniture(tag, names, FOREIGN_NAMES)
        if foreign or tag == "form" or _is_furniture(tag, names, FURNITURE_NAMES):
            named = _Named(named, foreign, here.in_content and tag != "form")
        step = tag + ("." + re.sub(r"\d+", "0", ".".join(sorted(names.split()))) if names else "")
        children.setdefault(here.path, []).append(step)
        cut = here.cut or tag in FURNITURE and not (tag == "header" and here.in_content)
        path = blake2b(f"{here.path}/{step}".encode("utf-8", "replace"), digest_size=8).hexdigest()
        stack.append(_Element(tag, path, here.in_content or tag in CONTENT, cut, named))
        opened[tag] += 1
    words.append(html[at:])
    flush()
    blocks = [(path, sure, text) for path, sure, text, named in found if not _is_cut(named)]
    return blocks, {path: " ".join(steps) for path, steps in children.items()}


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page shows at each undecided node: its texts and its arrangement."""
    for batch in batches:
        rows = []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks, children = page_blocks(html or "")
            open_paths = {path for path, sure, _ in blocks if not sure}
            seen = {(path, "text", _hash(text)) for path, sure, text in blocks if not sure}
            seen |= {(path, "form", _hash(children[path])) for path in open_paths if path in children}
            rows += [(host, *s) for s in seen]
        yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.string(), pa.int64()))],
                              ["host", "path", "kind", "feature"])


def style_trees(pages: DataFrame) -> DataFrame:
    """Branches to cut for each host: host, unimportant (a list of paths).

    For a node on m pages, a feature on n of them has the entropy log n / log m: 0 if it is on one page
    only, 1 if it is on all. The node's importance is 1 less the mean over its features, the higher of
    content and presentation.
    """
    seen = pages.select("host", "html").mapInArrow(_observed, "host string, path string, kind string, feature long")
    features = seen.groupBy("host", "path", "kind", "feature").agg(F.count("*").alias("n"))
    nodes = features.groupBy("host", "path", "kind").agg(F.sum("n").alias("m"), F.avg(F.ln("n")).alias("logs"))
    importance = nodes.where(F.col("m") >= LEAST_PAGES).select("host", "path", (1 - F.col("logs") / F.ln("m")).alias("importance"))
    low = importance.groupBy("host", "path").agg(F.max("importance").alias("importance")).where(F.col("importance") < LEAST_IMPORTANCE)
    return low.groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("unimportant"))


def main_text(html: str, unimportant: list[str]) -> str:
    """The blocks of a page outside furniture and unimportant branches, one per line."""
    cut = set(unimportant)
    return "\n".join(text for path, sure, text in page_blocks(html)[0] if sure or path not in cut)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `text` (empty if there is none) to pages with url and html.

    Null html is an empty page. Pages whose url is null or has no host form one site. Repeated rows
    all count as pages and get equal texts. All columns of `pages` stay; if one is named `text`, the result is
    named `text_`.
    """
    kept = pages.columns
    host, part, low, name = (free_name(kept, c) for c in ("host", "part", "unimportant", "text"))
    hosted = pages.withColumn(host, F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "", cut or []) for h, cut in zip(batch.column("html").to_pylist(), batch.column(low).to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, name])

    fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema), f"{name} string"])
    trees = style_trees(hosted.select(F.col(host).alias("host"), "html")).select(
        F.col("host").alias(host), F.col("unimportant").alias(low), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias(part))
    dealt = hosted.withColumn(part, F.pmod(F.xxhash64("url", "html"), F.lit(PARTS)).cast("int"))
    return dealt.join(trees, [host, part], "left").mapInArrow(run, fields)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    pages = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
