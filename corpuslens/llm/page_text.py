"""Main text of web pages by site template removal.

What a site repeats on its pages is its template, not their content.  Every
element subtree is hashed, Spark counts per host on how many different pages each
hash occurs, and subtrees that recur on many pages of their host are deleted.  The
innermost article element is never judged by recurrence, as sites publish copies.
Menus, adverts and the like that differ from page to page are known by their
tags, classes and ids.  A page is parsed once: its subtrees are kept as ranges of
text blocks, so that templates are cut from the text and not from the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from corpuslens.llm.batches import record_batch
from corpuslens.session import materialize

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# An open element that ends where one of the same kind, or an element of the set, begins.
ENDS = {"p": "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
             "section table ul".split(),
        "li": ["li"], "dt": ["dt", "dd"], "dd": ["dt", "dd"], "tr": ["tr"], "td": ["td", "th", "tr"], "th": ["td", "th", "tr"],
        "option": ["option"]}
SCOPES = frozenset("article aside div dl form main nav ol section table ul".split())
HEAD = frozenset("base link meta noscript script style template title".split())  # all that a head can hold
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NEVER_TEXT = frozenset("aside button dialog head iframe menu nav noscript object script select style svg template "
                       "textarea title".split())
FRAME = frozenset("header footer".split())  # part of the content inside an article
# A name is noise if it is one of these or starts with one and a hyphen or underscore.
NOISE_NAMES = frozenset("ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent "
                        "cookie cookies disqus menu modal nav navbar navigation newsletter notice popup promo promoted "
                        "related share sharing sidebar social sponsor sponsored subscribe widget".split())
COMMENTS = frozenset("comment comments disqus".split())  # may hold articles of their own
STATES = frozenset("closed disabled enabled off on open".split())  # such a name tells of the page, not of the element
PARTS = re.compile("[-_]+")


def _noise(names: list[str]) -> set[str]:
    """The noise words by which an element is named."""
    parts = [PARTS.split(name) for name in names]
    return {part[0] for part in parts if part[0] in NOISE_NAMES and part[-1] not in STATES}


class _Element:
    __slots__ = ("tag", "start", "parts", "noise", "frame", "has_main", "inside", "has_article", "nested", "waiting", "named", "hidden",
                 "before", "comments")

    def __init__(self, tag: str, start: int, names: list[str], parent: _Element | None, before: int):
        self.tag, self.start, self.parts, self.before = tag, start, [tag], before
        found = set() if tag in ("html", "body") else _noise(names)
        if tag in ("article", "main"):  # these need a whole name, as sites give them many
            found = found.intersection(names)
        self.inside = bool(parent and (parent.inside or parent.tag == "article"))
        self.comments = bool(parent and parent.comments or found & COMMENTS)
        self.noise = tag in NEVER_TEXT or tag == "form" or bool(found)
        self.frame = (tag in FRAME or not FRAME.isdisjoint(names)) and tag not in ("html", "body") and not self.inside
        self.named = tag not in NEVER_TEXT and tag not in FRAME  # if noise, then not by its tag alone
        self.hidden = bool(parent and parent.hidden) or tag in NEVER_TEXT
        self.has_article = tag == "article" and not self.noise
        self.nested = False  # holds an article
        self.waiting: list[tuple[int, int, int, bool]] = []  # subtrees of an article, judged if it holds another article
        self.has_main = not self.noise and not self.comments and (tag in ("article", "main") or "main" in names and tag != "body")


class PageParser(HTMLParser):
    """Collects text, the subtrees outside the innermost article, and what to leave out."""

    def __init__(self, host: str = ""):
        super().__init__(convert_charrefs=True)
        self.host = host
        self.judged: list[tuple[int, int, int, bool]] = []
        self.pieces: list[str] = []
        self.cut: list[tuple[int, int]] = []
        self.open: list[_Element] = []
        self.size = 0  # characters of text outside elements that never hold any
        self.named: list[tuple[int, int, int]] = []
        self.has_main = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD and self.open and self.open[-1].tag == "head":
            self._close(len(self.open) - 1)  # a head ends where content begins
        if tag not in INLINE:
            for at in range(len(self.open) - 1, -1, -1):
                if tag in ENDS.get(self.open[at].tag, ()):
                    self._close(at)
                    break
                if self.open[at].tag in SCOPES:
                    break
        self.pieces.append(" " if tag == "br" else "" if tag in INLINE else "\n")
        if tag not in VOID:
            names = [name for key, value in attrs if value and key in ("class", "id", "role") for name in value.lower().split()]
            self.open.append(_Element(tag, len(self.pieces), names, self.open[-1] if self.open else None, self.size))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self._close(at)
                return
            if tag in INLINE and self.open[at].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag == "head" and not data.isspace():
            self._close(len(self.open) - 1)
        self.pieces.append(data.replace("\n", " "))
        if not (self.open and self.open[-1].hidden):
            self.size += len(data.strip())
        if self.open:
            self.open[-1].parts.append(data)

    def _close(self, at: int) -> None:
        from xxhash import xxh64_intdigest

        while len(self.open) > at:
            element = self.open.pop()
            value = xxh64_intdigest("\0".join([self.host, *element.parts])) - (1 << 63)
            self.has_main |= element.has_main
            if self.open:
                self.open[-1].parts.append(str(value))
                self.open[-1].has_main |= element.has_main
                self.open[-1].has_article |= element.has_article
                self.open[-1].nested |= element.has_article
            if element.tag not in INLINE:
                self.pieces.append("\n")
                if (element.noise or element.frame) and not element.has_main:
                    self._leave_out(element)
                subtrees = element.waiting if element.tag != "article" or element.nested else []
                if not element.has_article and element.tag not in ("html", "body") and len(element.parts) > 1:
                    subtrees = [*subtrees, (value, element.start, len(self.pieces), element.tag in HEADINGS)]
                if element.inside:
                    self.open[-1].waiting += subtrees
                else:
                    self.judged += subtrees
            elif element.noise and not element.has_main:
                self._leave_out(element)

    def _leave_out(self, element: _Element) -> None:
        if element.named:
            self.named.append((self.size - element.before, element.start, len(self.pieces)))
        else:
            self.cut.append((element.start, len(self.pieces)))

    def finish(self, html: str) -> PageParser:
        self.feed(html)
        self.close()
        self._close(0)
        # Without an element that is marked as the content, names alone never take away most of a page's text.
        self.cut += [(start, end) for size, start, end in self.named if self.has_main or 2 * size <= self.size]
        return self

    def blocks(self) -> tuple[list[str], list[tuple[int, int, int, bool]]]:
        """The text, block by block, and its subtrees: hash, first block, the one after the last, whether it is a heading."""
        blocks, block, before, cuts, cut_to = [], [], [], sorted(self.cut, reverse=True), 0

        def end_block() -> None:
            if text := " ".join("".join(block).split()):
                blocks.append(text)
            block.clear()

        for at, piece in enumerate(self.pieces):
            before.append(len(blocks))
            while cuts and cuts[-1][0] <= at:
                cut_to = max(cut_to, cuts.pop()[1])
            if piece == "\n":
                end_block()
            elif at >= cut_to:
                block.append(piece)
        end_block()
        before.append(len(blocks))
        found = {}
        for value, start, end, heading in self.judged:
            if before[start] < before[end]:
                # of several elements around the same blocks, the innermost comes first and recurs most
                found.setdefault((before[start], before[end]), (value, heading))
        return blocks, [(value, first, last, heading) for (first, last), (value, heading) in found.items()]

    def text(self) -> str:
        return "\n".join(self.blocks()[0])


SUBTREES = pa.list_(pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("heading", pa.bool_())]))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, urls, hosts, pages = (batch.column(i).to_pylist() for i in range(4))
        schema = pa.schema([*(batch.schema.field(i) for i in (0, 1, 3)), ("text", pa.string()), ("subtrees", SUBTREES)])
        rows, size = [], 0
        for key, url, host, page, html in zip(keys, urls, hosts, pages, batch.column(4)):
            blocks, subtrees = PageParser(host).finish(html.as_py() or "").blocks()
            rows.append((key, url, page, "\n".join(blocks), subtrees))
            size += len(rows[-1][3]) + 32 * len(subtrees)
            if size > 8 << 20:
                yield record_batch(rows, schema)
                rows, size = [], 0
        yield record_batch(rows, schema)


def _without(text: str, templates: list[dict]) -> str:
    """A text without the blocks of its templates; a recurring heading stays if the block after it does."""
    blocks = text.split("\n")
    kept, headings = [True] * len(blocks), [False] * len(blocks)
    for t in templates:
        for at in range(t["first"], t["last"]):
            if t["heading"]:
                headings[at] = True
            else:
                kept[at] = False
    follows = False
    for at in reversed(range(len(blocks))):
        if headings[at]:
            kept[at] &= follows
        follows = kept[at]
    return "\n".join(block for block, stays in zip(blocks, kept) if stays)


def _cut_templates(texts: pd.Series, templates: pd.Series) -> pd.Series:
    return pd.Series([text if found is None else _without(text, found) for text, found in zip(texts, templates)], dtype=object)


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", least_pages: int = 10) -> DataFrame:
    """The main text of every page.

    A subtree outside the innermost article is template if it occurs on at least
    ``least_pages`` different pages of its host, however many the host has; a
    page that was stored several times counts once.  Returns ``key``, ``url`` and
    ``text``: blocks in page order, one per line, with single spaces.  A null or
    empty page gives an empty text.  Pages without a host in their URL are judged
    together.  Repeated rows are kept, other columns are ignored, and an empty
    table gives no rows.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.xxhash64(host, html).alias("page"),
                        F.col(html).alias("html"))
    kinds = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).schema
    out = StructType([*kinds, *StructType.fromDDL(
        "page long, text string, subtrees array<struct<subtree:long, first:int, last:int, heading:boolean>>")])
    texts = materialize(rows.mapInArrow(_parse, out), "page-texts")
    subtrees = texts.select("page", F.inline("subtrees"))
    repeated = (subtrees.select("subtree", "page").distinct().groupBy("subtree").count().where(F.col("count") >= least_pages)
                .select("subtree"))
    # A page carries only the templates that it contains.  They are stored first, so that Spark knows
    # how many there are and moves no texts to meet a few.
    templates = materialize(subtrees.join(repeated, "subtree").groupBy("page")
                            .agg(F.collect_set(F.struct("first", "last", "heading")).alias("templates")), "page-templates")
    cut = F.pandas_udf(_cut_templates, StringType())("text", "templates")
    return texts.drop("subtrees").join(templates, "page", "left").select(F.col("key").alias(key), F.col("url").alias(url), cut.alias("text"))
