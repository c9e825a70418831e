"""Main text of web pages, by wrappers that are inferred for each host.

A page is read as a stream of text blocks, each named by the elements around it.  Pages of one host share a wrapper: a
regular expression over such names without alternatives.  It is inferred by aligning the streams one after another.
What stands in one page only becomes optional, neighbours that repeat become a repeated group, and every name is a
slot for text.  The wrapper then tells in which elements the host keeps its articles, or, if none are named so, which
texts stand in the same slot of many pages and so belong to no article.

Wrappers are built per task and merged per host, so no task sees all pages of a large host, yet all pages count.
"""

from __future__ import annotations

import hashlib
import html as entities
import json
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesflow.llm import tables
from salesflow.llm.textarrays import slices
from salesflow.llm.urls import split_url

#: Elements whose text runs on in the block around them.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't markup.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Elements that hold no article text.
OTHER = set("head script style title template noscript svg math canvas iframe object embed nav header footer aside form button select option textarea dialog menu noembed noframes".split())
#: Elements that an opening tag of the same kind, or of a block after a paragraph, ends.
SELF_CLOSING = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table", "tbody", "thead", "tfoot"}, "td": {"tr"}, "th": {"tr"}, "option": {"select"}}
#: Words in a class, id or role that mark what isn't the article.
MARKS = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice notification overlay pager pagination popup promo promotion recommended related replies reply "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
ARTICLE = {"article", "main"}
#: Elements that hold the article whatever their class says.
UNMARKED = ARTICLE | {"html", "body"}
#: Words that make a class tell what an element holds or lacks, as in ``no-sidebar``, not what it is.
DESCRIBING = {"has", "no", "not", "with", "without"}

#: The longest group of neighbouring blocks that is looked for as a repetition.
MAX_GROUP = 6
#: On how many different pages a slot must hold the same text for it to be no part of the article.
MANY_PAGES = 5
#: Over how many tasks the wrappers of one host are merged first.
PARTS = 256

_TOKEN = regex.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)", regex.S)
_MARK = regex.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", regex.I)


class Block(NamedTuple):
    """A text block: the names of the elements around it, and its text."""

    name: str
    text: str


class Slot(NamedTuple):
    """A place for text in a wrapper; pages without it make it optional, blocks in a row make it repeat.

    Outside article and main elements, ``same`` has the fingerprints of the texts that all pages with the slot hold there,
    and ``pages`` those of up to ``MANY_PAGES`` different pages.
    """

    name: str
    optional: bool
    repeated: bool
    chars: int
    same: frozenset[int] = frozenset()
    pages: frozenset[int] = frozenset()

    def joined(self, other: Slot, same: frozenset[int], repeated: bool) -> Slot:
        pages = frozenset(sorted(self.pages | other.pages)[:MANY_PAGES])
        return Slot(self.name, self.optional or other.optional, repeated, self.chars + other.chars, same, pages)


def _fingerprint(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest())


def _in_article(name: str) -> bool:
    return not ARTICLE.isdisjoint(name.split("/"))


def _marked(attributes: str) -> bool:
    found = (a or b or c for a, b, c in _MARK.findall(attributes)) if attributes else ()
    names = (set(regex.split(r"[^a-z]+", name)) for value in found for name in value.lower().split())
    return any(words & MARKS and not words & DESCRIBING for words in names)


def text_blocks(html: str) -> Iterator[Block]:
    """The text blocks of a page that no menu, header, footer, form, advert or the like holds, in page order."""
    stack: list[tuple[str, bool]] = []  # open elements, and whether the text inside counts
    parts: list[str] = []
    at = 0

    def name() -> str:
        return "/".join(tag for tag, _ in stack if tag not in INLINE)

    def block() -> Iterator[Block]:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            yield Block(name(), text)

    while at < len(html):
        match = _TOKEN.search(html, at)
        text = html[at:match.start() if match else len(html)]
        if text and (not stack or stack[-1][1]):
            parts.append(entities.unescape(text))
        if not match:
            break
        at = match.end()
        closing, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield from block()
        elif tag == "br":
            parts.append(" ")
        if closing:
            if any(tag == own for own, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag not in INLINE:
            _close_implied(stack, tag)
        if tag in VOID or match[3].endswith("/") and tag in ("svg", "path"):
            continue
        within = any(own in ARTICLE for own, _ in stack)
        counts = (not stack or stack[-1][1]) and (tag not in OTHER or tag == "header" and within) and (tag in UNMARKED or not _marked(match[3]))
        if tag in RAW:
            end = regex.compile(rf"</{tag}\b[^>]*>", regex.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        stack.append((tag, counts))
    yield from block()


def _close_implied(stack: list[tuple[str, bool]], tag: str) -> None:
    """Close what an opening block tag ends without a closing tag: a paragraph, or the item before."""
    bounds = SELF_CLOSING.get(tag)
    for k in range(len(stack) - 1, -1, -1):
        own = stack[k][0]
        if own == "p" or bounds and own in (tag, *({"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else ())):
            del stack[k:]
            if own != "p" or not bounds:
                return
        elif own not in INLINE and (not bounds or own in bounds):
            return


def fold(slots: list[Slot], one_page: bool = False) -> list[Slot]:
    """Join groups of neighbouring slots that repeat, shortest first.

    Slots of one page hold the texts of both; in a merged wrapper they may come from different pages.
    """
    texts = frozenset.union if one_page else frozenset.intersection
    for size in range(1, MAX_GROUP + 1):
        folded: list[Slot] = []
        for slot in slots:
            folded.append(slot)
            first, second = folded[-2 * size:-size], folded[-size:]
            if len(first) == size and all(a.name == b.name for a, b in zip(first, second, strict=True)):
                del folded[-2 * size:]
                folded += [a.joined(b, texts(a.same, b.same), True) for a, b in zip(first, second, strict=True)]
        slots = folded
    return slots


def align(one: list[Slot], other: list[Slot]) -> list[Slot]:
    """A wrapper that fits all that either of two wrappers fits."""
    if not one or not other:
        return one or other
    merged: list[Slot] = []
    matcher = SequenceMatcher(None, [x.name for x in one], [x.name for x in other], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [x.joined(y, x.same & y.same, x.repeated or y.repeated) for x, y in zip(one[a:b], other[c:d], strict=True)]
        else:
            merged += [x._replace(optional=True) for x in (*one[a:b], *other[c:d])]
    return fold(merged)


def wrapper_of(blocks: list[Block]) -> list[Slot]:
    slots = []
    page = None
    for name, text in blocks:
        if _in_article(name):
            slots.append(Slot(name, False, False, len(text)))
            continue
        if page is None:
            page = frozenset([_fingerprint("\n".join(x.text for x in blocks))])
        slots.append(Slot(name, False, False, len(text), frozenset([_fingerprint(text)]), page))
    return fold(slots, one_page=True)


class Layout(NamedTuple):
    """Where a host has its articles: in these elements, or anywhere; and texts by element that are part of none."""

    elements: list[str]
    shared: set[tuple[str, int]]


def layout_of(wrapper: list[Slot]) -> Layout:
    """The outermost article or main elements of a wrapper, and the texts that many pages have in the same slot."""
    semantic = set()
    for slot in wrapper:
        path = slot.name.split("/")
        for k, tag in enumerate(path):
            if tag in ARTICLE:
                semantic.add("/".join(path[:k + 1]))
                break
    return Layout(sorted(semantic), {(x.name, text) for x in wrapper if len(x.pages) >= MANY_PAGES for text in x.same})


def main_text(html: str | None, layout: Layout) -> str:
    """The blocks within a host's article elements; of a page that has none of them, all but what many pages share."""
    blocks = list(text_blocks(html or ""))

    def within(elements: list[str]) -> list[str]:
        return [x.text for x in blocks if any(x.name == e or x.name.startswith(e + "/") for e in elements)]

    return "\n".join(
        within(layout.elements)
        or within(layout_of(wrapper_of(blocks)).elements)
        or [x.text for x in blocks if not layout.shared or (x.name, _fingerprint(x.text)) not in layout.shared]
    )


def _dump(wrapper: list[Slot]) -> str:
    return json.dumps([(*x[:4], sorted(x.same), sorted(x.pages)) for x in wrapper])


def _load(text: str) -> list[Slot]:
    return [Slot(*x[:4], *map(frozenset, x[4:])) for x in json.loads(text)]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host over all its pages: (host, wrapper), from (host, html)."""
    schema = "host string, part int, wrapper string"

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            wrappers: dict[str, list[Slot]] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                own = wrapper_of(list(text_blocks(page or "")))
                wrappers[host] = align(wrappers.get(host, []), own)
            part = [zlib.crc32((page or "").encode()) % PARTS] * len(wrappers)  # deals a host's wrappers out before they meet
            yield pa.record_batch({"host": list(wrappers), "part": pa.array(part, pa.int32()), "wrapper": [_dump(x) for x in wrappers.values()]})

    def merge(rows: pa.Table) -> pa.Table:
        wrapper: list[Slot] = []
        for text in sorted(rows.column("wrapper").to_pylist()):
            wrapper = align(wrapper, _load(text))
        return pa.table({"host": rows.column("host")[:1], "part": rows.column("part")[:1], "wrapper": [_dump(wrapper)]})

    found = pages.select("host", "html").mapInArrow(build, schema)
    return found.groupBy("host", "part").applyInArrow(merge, schema).groupBy("host").applyInArrow(merge, schema).drop("part")


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add the main text of each page, its blocks joined by line feeds, and the number of its code points.

    A page that is null, empty or without an article has an empty text.  Pages with a null url share one wrapper.
    Repeated rows are extracted each.  Input columns named like a new one are replaced.
    """
    hosts = pages.withColumn("_host", split_url(url)[0])
    wrappers = infer_wrappers(hosts.select(F.col("_host").alias("host"), F.col(html).alias("html")))
    wrappers = tables.stored(wrappers.withColumnRenamed("host", "_host").withColumnRenamed("wrapper", "_wrapper"), "wrappers")

    def extract(batch: pa.RecordBatch) -> dict:
        known: dict[str, Layout] = {}
        texts = []
        for page, wrapper in zip(batch.column(html).to_pylist(), batch.column("_wrapper").to_pylist(), strict=True):
            if wrapper not in known:
                known[wrapper] = layout_of(_load(wrapper or "[]"))
            texts.append(main_text(page, known[wrapper]))
        return {"text": texts, "n_chars": [len(x) for x in texts]}

    return tables.annotated(hosts.join(wrappers, "_host", "left"), extract, "text string, n_chars long", html, keep or pages.columns)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(tables.read_table(spark, folder, "pages"), keep=["page_id", "url"])
