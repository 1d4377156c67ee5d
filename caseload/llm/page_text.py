"""Main text of web pages, by wrappers inferred from the pages of each host.

A page becomes a stream of tokens, one per block of text, named by the
elements around it. Paragraphs, lists and the like within one element share a
name, and equal neighbours fold into repeated groups. The streams of one host
are then aligned, a few at a time and in rounds: what both sides share stays,
and what only one side has becomes an optional group. The result is a regular
expression without unions, the host's wrapper, such as

    page/body/nav! page/body/div/h1? (page/body/div/*)+

Every page is matched to the wrapper of its host. Places whose text differs
between pages are the wrapper's slots, the others hold the template's own text.
A page's article reaches from its first slot to its last, without blocks in
navigation, headers, footers, adverts and the like. A page that marks its
article, or its main part, says better where it begins and ends.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import accumulate, pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.staging import stage
from caseload.llm.texts import strings

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|iframe|svg|object|select|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*)(?P<attributes>(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same group ends.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that never belong to the article.
ASIDE_TAGS = frozenset("aside button dialog footer form head header label legend menu nav".split())
#: Words in class, id and role that mark what is not the article.
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments contentinfo cookie cookies copyright dialog disqus footer form header login masthead menu modal
    nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted recommended
    related reply replies responses search share sharing sidebar signup skip social sponsor sponsored subscribe
    toolbar widget""".split())
#: Words that make a class tell of a page's state or subject, as in has-sidebar, comments-open and tag-ads.
STATE_NAMES = frozenset("category closed disabled enabled has is no not off on open tag topic with without".split())
#: The place of text outside all elements.
PAGE = "page"

#: Elements of running text; next to each other they count as one place, whatever their order.
FLOW = re.compile(r"(?:/(?:blockquote|dd|dl|dt|figure|h[2-6]|li|ol|p|pre|table|tbody|td|th|thead|tr|ul))+$")
HEADING = re.compile(r"/h[1-6]$")

#: Pages of a host, with different articles, that must agree on a text before it counts as part of the template.
TEMPLATE_PAGES = 5
#: Share of the text around it that a marked article must hold; smaller ones are cards that point to other pages.
ARTICLE_SHARE = 1 / 3
#: Streams of a host that one task aligns in a round, on average.
ALIGNED_AT_ONCE = 8

Item = str  # a place, or "(places)+" for a repeated group, with "?" behind an optional one


def _step(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's name within a place, and whether it is no part of an article."""
    marks: set[str] = set()
    if tag not in ("html", "body", "main"):
        for found in NAMES.findall(attributes):
            for name in "".join(found).lower().split():
                words = set(re.split(r"[^a-z]+", name))
                if not words & STATE_NAMES:
                    marks |= words & ASIDE_NAMES
    return tag + "".join(f".{m}" for m in sorted(marks)), tag in ASIDE_TAGS or bool(marks)


def blocks_of(page: str | None) -> list[tuple[str, str]]:
    """The page's blocks of text in order, as (place, text), with references decoded and white space joined.

    A place lists the elements around the block; one that is no part of an
    article has an exclamation mark. A page's main part is never within such
    an element, and an article never within a form: some sites wrap all they have in one.
    """
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []  # (tag, place)
    pieces: list[str] = []
    page = page or ""

    def finish() -> None:
        if text := " ".join("".join(pieces).split()):
            blocks.append((stack[-1][1] if stack else PAGE, text))
        pieces.clear()

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(html.unescape(page[at:found.start()]))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in VOID - {"hr"}:
            continue
        if found["end"]:
            if tag in (open_tags := [t for t, _ in stack]):
                finish()
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag):]
            elif tag in BLOCKS:
                finish()
            continue
        name, aside = _step(tag, found["attributes"])
        if tag not in BLOCKS and not aside:
            continue
        finish()
        if tag in BLOCKS and stack and stack[-1][0] == "p":
            stack.pop()
        while stack and stack[-1][0] in ENDED_BY_NEXT.get(tag, ()):
            stack.pop()
        if tag != "hr":
            above = stack[-1][1] if stack else PAGE
            if tag == "main":
                above = above.replace("!", "")
            elif tag == "article":
                above = above.replace("/form!", "/form")
            stack.append((tag, f"{above}/{name}{'!' * aside}"))
    pieces.append(html.unescape(page[at:]))
    finish()
    return blocks


def fold_counted(items: list[Item], longest: int = 6) -> list[tuple[Item, int]]:
    """Replace equal neighbours, of up to `longest` items each, by one repeated group; with the items in each."""
    counts = [1] * len(items)
    for size in range(1, longest + 1):
        folded: list[Item] = []
        sums: list[int] = []
        i = 0
        while i < len(items):
            unit, end = items[i:i + size], i + size
            while len(unit) == size and items[end:end + size] == unit:
                end += size
            if end > i + size:
                group = " ".join(unit)
                folded.append(group if size == 1 and group.endswith(")+") else f"({group})+")
            else:
                end = i + 1
                folded.append(items[i])
            sums.append(sum(counts[i:end]))
            i = end
        items, counts = folded, sums
    return list(zip(items, counts, strict=True))


def fold(items: list[Item]) -> list[Item]:
    """The items with equal neighbours replaced by repeated groups."""
    return [item for item, _ in fold_counted(items)]


@lru_cache(10_000)
def item_of(place: str) -> Item:
    """A block's token: its place up to the first element that is no part of an article, or without its running text."""
    if "!" in place:
        return place[:place.index("!") + 1]
    return place if place.endswith("/h1") else FLOW.sub("", place) + "/*"


def plain(item: Item) -> Item:
    """An item without its signs for optional and repeated."""
    item = item.removesuffix("?")
    return item[1:-2] if item.endswith(")+") else item


def align(wrapper: list[Item], sample: list[Item]) -> list[Item]:
    """The wrapper that covers both: shared items, and those of one side as optional groups.

    An item that one side repeats and the other has once counts as shared and
    stays repeated.
    """
    def optional(items: list[Item]) -> list[Item]:
        return [i if i.endswith("?") else f"{i}?" for i in items]

    merged: list[Item] = []
    matcher = SequenceMatcher(None, [plain(i) for i in wrapper], [plain(i) for i in sample], autojunk=False)
    for what, a, b, c, d in matcher.get_opcodes():
        if what == "equal":
            for own, other in zip(wrapper[a:b], sample[c:d], strict=True):
                repeated = own if ")+" in own else other
                merged.append(repeated.removesuffix("?") + "?" * (own.endswith("?") or other.endswith("?")))
        else:
            merged += optional(wrapper[a:b]) + optional(sample[c:d])
    return merged


@lru_cache(10_000)
def match(wrapper: str, stream: str) -> list[int]:
    """Where in a wrapper each item of a stream stands; a wrapper holds all items of its streams in their order."""
    known, places, at = [plain(i) for i in wrapper.split("\t")], [], -1
    for item in stream.split("\t") if stream else ():
        at = known.index(plain(item), at + 1)
        places.append(at)
    return places


def article_of(blocks: list[tuple[str, str]], wrapper: str, fixed: set[int]) -> list[str]:
    """The texts of a page's article, by its host's wrapper and the places there that hold the template's text."""
    folded = fold_counted([item_of(place) for place, _ in blocks])
    at = [p for p, (_, count) in zip(match(wrapper, "\t".join(i for i, _ in folded)), folded, strict=True)
          for _ in range(count)]
    free = [k for k, (place, _) in enumerate(blocks) if "!" not in place]
    slots = [k for k in free if at[k] not in fixed] or free

    def inside(tag: str) -> list[int]:
        return [k for k in free if f"/{tag}/" in f"{blocks[k][0]}/"]

    def chars(which: list[int]) -> int:
        return sum(len(blocks[k][1]) for k in which)

    kept = [k for k in free if slots[0] <= k <= slots[-1]]
    for tag in ("main", "article"):
        marked = inside(tag)
        if marked and chars(marked) >= ARTICLE_SHARE * chars(kept):
            kept = marked
    if kept and not any(blocks[k][0].endswith("/h1") for k in kept):
        # A headline may stand before the element that the page marks, whatever is left out between them.
        for k in reversed([k for k in slots if k < kept[0]]):
            if not HEADING.search(blocks[k][0]):
                break
            kept.insert(0, k)
    return [blocks[k][1] for k in kept]


def page_streams(pages: DataFrame) -> DataFrame:
    """Per page of (host, html): its stream, and checksums of the text at each item and of the longest such text."""
    @F.arrow_udf("struct<stream:string,longest:int,texts:array<int>>")
    def streams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for page in strings(batch):
                blocks = blocks_of(page)
                folded = fold_counted([item_of(place) for place, _ in blocks])
                parts = ["\n".join(text for _, text in blocks[a:b])
                         for a, b in pairwise(accumulate((n for _, n in folded), initial=0))]
                texts = [zlib.crc32(part.encode("utf-8", "replace")) >> 1 for part in parts]
                free = [(len(part), text) for (item, _), part, text in zip(folded, parts, texts, strict=True)
                        if "!" not in item]
                rows.append(("\t".join(item for item, _ in folded), max(free, default=(0, 0))[1], texts))
            streams, longest, texts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(streams, pa.string()), pa.array(longest, pa.int32()), pa.array(texts, pa.list_(pa.int32()))],
                ["stream", "longest", "texts"])

    return pages.select("host", streams("html").alias("page")).select("host", "page.*")


def align_streams(streams: DataFrame) -> DataFrame:
    """One row (host, stream) per host: the wrapper of all its streams.

    Each round aligns small groups of a host's streams, spread over all tasks,
    until one is left; the next round works on the results.
    """
    def wrap(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[Item] | None = None
        for stream in sorted(rows["stream"]):
            items = stream.split("\t") if stream else []
            wrapper = items if wrapper is None else align(wrapper, items)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "stream": ["\t".join(wrapper or [])]})

    left = stage(streams.select("host", "stream").distinct(), "streams")
    while (most := left.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        group = F.pmod(F.xxhash64("stream"), F.lit(-(-most // ALIGNED_AT_ONCE)))
        left = stage(left.groupBy("host", group.alias("part")).applyInPandas(wrap, "host string, stream string"), "streams")
    return left


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host of pages (host, html): its wrapper, and which of its places hold the template's own text.

    The items of a wrapper are divided by tabs. Pages with the same longest text
    count as copies of one page, which tell nothing about the template.
    """
    seen = stage(page_streams(pages), "page-streams")
    wrappers = align_streams(seen).withColumnRenamed("stream", "wrapper")

    @F.arrow_udf("array<int>")
    def places(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for known, streams in batches:
            yield pa.array(list(map(match, known.to_pylist(), streams.to_pylist())), pa.list_(pa.int32()))

    texts = (seen.join(wrappers, "host").withColumn("at", places("wrapper", "stream"))
             .select("host", "longest", F.inline(F.arrays_zip("at", "texts"))))
    fixed = (texts.groupBy("host", "at", "longest").agg(F.min("texts").alias("least"), F.max("texts").alias("most"))
             .groupBy("host", "at").agg(F.count("*").alias("pages"), (F.min("least") == F.max("most")).alias("same"))
             .where(F.col("same") & (F.col("pages") >= TEMPLATE_PAGES))
             .groupBy("host").agg(F.collect_list("at").alias("fixed")))
    return wrappers.join(fixed, "host", "left")


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The pages with a column `main_text`: the blocks of the article, joined by line ends.

    Pages without a host share one wrapper. Null, empty and text-free pages
    have an empty text. Other columns pass through; an older `main_text` is
    replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    wrappers = stage(infer_wrappers(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "wrappers")

    @F.arrow_udf("string")
    def article(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for page_batch, known, fixed in batches:
            texts = [article_of(blocks_of(page), known[k].as_py(), set(fixed[k].as_py() or ()))
                     for k, page in enumerate(strings(page_batch))]
            yield pa.array(["\n".join(t) for t in texts], pa.string())

    # The table of wrappers is broadcast while its files are small, else both sides are shuffled by host.
    page = F.struct(*(F.col(c) for c in pages.columns if c.lower() != "main_text"))
    found = pages.select(page.alias("page"), F.col(html_col).alias("html"), host.alias("host")).join(wrappers, "host")
    return found.select("page.*", article("html", "wrapper", "fixed").alias("main_text"))
