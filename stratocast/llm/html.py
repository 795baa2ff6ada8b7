"""Main text of web pages, with site templates removed.

Menus, banners and notices repeat on many pages of a site.  Every element
subtree that could be one is hashed, the hashes are counted per host over all
pages, and subtrees that recur on many different pages of their host are
deleted, unless they stand in a marked article or hold one.  Of what is left the main text is taken: the page's article if it
marks one, without elements that declare themselves navigation, advert, form,
reader comment or the like.

Only containers can be templates: a paragraph or heading is not deleted by
itself, since sites do repeat sentences.  Copies of a page count once.

Nulls: a null page is empty and has an empty text; a null URL belongs to the
empty host.  Broken markup is read as browsers do in the main: unclosed
elements end with their parent, a paragraph ends where the next block begins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64

from ..session import checkpoint_root
from .text import utf8
from .urls import host_and_path

MIN_PAGES = 10
# Up to so many templates in all and for one host, pages meet them without being shuffled.
FEW_TEMPLATES, FEW_PER_HOST = 500_000, 1_000

# Elements without running text for a reader: their content is skipped as it stands.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|select|button|object"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>[^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+)>|<[!?][^>]*>",
    re.I | re.S,
)
ATTRIBUTES = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("div section aside nav header footer form ul ol dl table figure details".split())
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr caption figcaption address summary".split())
BLOCKS = CONTAINERS | TEXT_BLOCKS | {"article", "main", "body", "html", "hr", "head", "tbody", "thead", "fieldset"}
APART = {"td", "th", "br"}
DROPPED = set("head nav footer aside form menu dialog".split())
# Reader comments and links to other articles, which often are articles themselves.
OTHERS = "comment comments disqus reply replies respond related"
DROPPED_NAMES = (
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice popup modal "
    "overlay nav navbar navigation menu breadcrumb breadcrumbs sidebar footer share sharing social newsletter subscribe "
    f"subscription signup login search form widget contentinfo complementary dialog alert {OTHERS}"
)
# What such names are combined with; in other combinations, as "no-sidebar" or "long-form", they mean something else.
BEFORE = "site main page top bottom global primary secondary article post entry story blog"
AFTER = "area section list box block wrapper wrap container inner bar link links item items button buttons post posts icons"


def _names(words: str) -> re.Pattern:
    """Matches a whole class, id or role that is one of some words, or one combined with usual others."""
    before, own, after = ("|".join(x.split()) for x in (BEFORE, words, f"{AFTER} {DROPPED_NAMES}"))
    return re.compile(rf"[^a-z]*(?:(?:{before})[^a-z]+)*(?:{own})(?:[^a-z]+(?:{after}))*[^a-z]*")


OTHERS_NAMED, DROPPED_NAMED, HEADER_NAMED = _names(OTHERS), _names(DROPPED_NAMES), _names("header")
INVISIBLE = re.compile(r"\bvisibility\s*:\s*hidden", re.I)


class _Element:
    __slots__ = ("tag", "start", "parent", "dropped", "named", "other", "holds", "article", "hash", "digest")

    def __init__(self, tag: str, start: int, parent: _Element | None, rest: str):
        self.tag, self.start, self.parent, self.hash = tag, start, parent, None
        # What is hashed so far: a container's own, else that of the container around it.
        self.digest = xxh64() if tag in CONTAINERS else parent and parent.digest
        own = tag if tag in ("article", "main") else None
        inside = bool(parent and parent.article)
        self.dropped = tag in DROPPED or (tag == "header" and not inside)
        self.named = self.other = self.holds = False
        if rest and tag not in ("html", "body", "main"):
            self._read(rest, inside)
        self.other = self.other or bool(parent and parent.other)
        self.article = (parent and parent.article) or own
        if own == "article":
            self.article = own
            # What holds an article isn't boilerplate, whatever its name.
            holder = None if self.other else self
            while holder and not holder.holds:
                holder.holds, holder = True, holder.parent

    def _read(self, rest: str, inside: bool) -> None:
        """Take from the attributes what the element says of itself."""
        for name, *values in ATTRIBUTES.findall(rest):
            name, value = name.lower(), "".join(values)
            if name == "hidden" or (name == "style" and INVISIBLE.search(value)):
                self.dropped = True
            elif name in ("class", "id", "role"):
                for word in value.lower().split():
                    if DROPPED_NAMED.fullmatch(word):
                        self.named = True
                        self.other = self.other or bool(OTHERS_NAMED.fullmatch(word))
                    elif not inside and HEADER_NAMED.fullmatch(word):
                        self.named = True

    @property
    def boilerplate(self) -> bool:
        """Whether the element says of itself that it isn't main text."""
        return self.dropped or (self.named and not self.holds)


def outline(page: str) -> tuple[list[tuple[str, _Element | None]], list[_Element]]:
    """The page's pieces of text with the element they stand in, and its containers, hashed.

    A piece None marks the border of a block.  A container's hash is made of its
    own markup and text and the hashes of the containers in it.
    """
    pieces: list[tuple[str | None, _Element | None]] = []
    hashed: list[_Element] = []
    at, top, done = 0, None, 0

    def hash_until(element: _Element | None, end: int) -> None:
        nonlocal done
        if element and element.digest:
            element.digest.update(page[done:end].encode("utf-8", "replace"))
        done = end

    def close(element: _Element, end: int) -> None:
        if element.tag in CONTAINERS:
            hash_until(element, end)
            element.hash = element.digest.intdigest() >> 1
            hashed.append(element)
            if element.parent and element.parent.digest:
                element.parent.digest.update(element.digest.digest())

    for m in MARKUP.finditer(page):
        if m.start() > at:
            pieces.append((page[at : m.start()], top))
        at, tag = m.end(), m["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            pieces.append((None, top))
        elif tag in APART:
            pieces.append((" ", top))
        if m["end"]:
            found = top
            while found and found.tag != tag:
                found = found.parent
            while found and top is not found.parent:
                close(top, m.end() if top is found else m.start())
                top = top.parent
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS:
            ending = top  # an open paragraph, or the item before this one
            while ending and ending.tag not in CONTAINERS and ending.tag not in ("p", tag, "article", "main", "body"):
                ending = ending.parent
            if ending and (ending.tag == "p" or (ending.tag == tag and tag in TEXT_BLOCKS and tag != "blockquote")):
                while top is not ending.parent:
                    close(top, m.start())
                    top = top.parent
        if tag in CONTAINERS:
            hash_until(top, m.start())
        top = _Element(tag, m.start(), top, m["rest"])
    if at < len(page):
        pieces.append((page[at:], top))
    while top:
        close(top, len(page))
        top = top.parent
    return pieces, hashed


def main_text(page: str, templates: set[int]) -> str:
    """The page's main text: blocks in order, joined by an empty line."""
    pieces, _ = outline(page)
    gone: dict[_Element | None, bool] = {None: False}

    def deleted(element: _Element | None) -> bool:
        chain = []
        while element not in gone:
            chain.append(element)
            element = element.parent
        state = gone[element]
        for inner in reversed(chain):
            # A marked article is the page's own, whatever recurs in it or around it.
            template = inner.hash in templates and inner.article != "article" and not inner.holds
            state = gone[inner] = state or inner.boilerplate or template
        return state

    kept = [(text, e.article if e else None) for text, e in pieces if text is None or not deleted(e)]
    marked = {place for text, place in kept if text and text.strip()}
    wanted = "article" if "article" in marked else "main" if "main" in marked else None
    blocks, parts = [], []
    for text, place in [*kept, (None, None)]:
        if text is None:
            block = " ".join(unescape("".join(parts)).split())
            if block:
                blocks.append(block)
            parts = []
        elif wanted is None or place == wanted:
            parts.append(text)
    return "\n\n".join(blocks)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, pages, subtrees = [], [], []
        for host, page, html in zip(*(c.to_pylist() for c in batch.columns)):
            own = {e.hash for e in outline(html.decode())[1]}
            hosts += [host] * len(own)
            pages += [page] * len(own)
            subtrees += own
        yield pa.record_batch([pa.array(hosts, pa.int64()), pa.array(pages, pa.int64()), pa.array(subtrees, pa.int64())], ["host", "page", "subtree"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
        texts = [main_text(html.decode(), set(templates or ())) for html, templates in pages]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every page.

    A subtree is a template if it recurs on at least ``min_pages`` different
    pages of its host, however many others the host has.
    """
    checkpoint_root(pages.sparkSession)
    host = F.xxhash64(host_and_path(F.col("url"))[0])
    own = pages.select(
        F.col("page_id").cast("long"),
        "url",
        utf8(F.col("html")).alias("html"),
        host.alias("host"),
    ).withColumn("page", F.xxhash64("host", "html"))
    found = own.select("host", "page", "html").mapInArrow(_subtrees, "host long, page long, subtree long").distinct()
    found = found.checkpoint()
    many = found.groupBy("host", "subtree").agg(F.count("*").alias("n"))
    templates = many.where(F.col("n") >= min_pages).select("host", "subtree")
    templates = templates.checkpoint()
    total, most = templates.groupBy("host").count().agg(F.sum("count"), F.max("count")).first()
    if (total or 0) <= FEW_TEMPLATES and (most or 0) <= FEW_PER_HOST:
        # Few enough for every task to have them, so the pages stay where they are.
        by_host = templates.groupBy("host").agg(F.collect_set("subtree").alias("templates"))
        texts = own.join(F.broadcast(by_host), "host", "left")
    else:
        # The templates on each page, of which there are no more than the page has elements.
        on_page = found.join(templates, ["host", "subtree"]).groupBy("page")
        texts = own.join(on_page.agg(F.collect_set("subtree").alias("templates")), "page", "left")
    texts = texts.select("page_id", "url", "html", "templates")
    texts = texts.mapInArrow(_texts, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
