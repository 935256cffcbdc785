"""Main text of web pages, by deducing each site's template from its pages.

Pages of one host are filled-in copies of a few templates. A page is read as
elements (each named by its path of containers) and text blocks. Every element
and block has an occurrence vector: how often it occurs in each page of the
host. Things with equal vectors form an equivalence class; the classes that
occur in most pages make up the template. What lies between the template's parts
are its slots. Pages with an article element and others have a template each.

Slots within menus, headers, footers, adverts and the like are left out. If a page
has an article element, only the slots within it count, and of these the classes tell
which belong to something else: a box that always comes with the same words, such as
"Advertisement" or "Reply", is an advert or a comment whatever it is called. Its class
holds both the box and these words. A box with most of the text is the article's own.
On other pages, blocks that are part of the template are left out, and the rest is the text.

Vectors are never built: a sum of page hashes, weighted by the count, stands
for one. So Spark adds them up before the shuffle, however many pages a host has.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import run_folder

#: Share of a host's pages, with or without an article, in which a class must occur to belong to their template.
LEAST_SUPPORT = 0.5
#: Pages with the same text before it can count as template text.
LEAST_PAGES = 4

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<[!?][^>]*(?:>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)"
    r"|</?[a-zA-Z][^>]*(?:>|$)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements that hold others; the path of an element is made of these.
CONTAINERS = frozenset(
    "html head title body nav header footer aside section article main div ul ol dl menu form table h1 h2 h3 h4 h5 h6 "
    "figure details dialog button".split())
#: Elements that end the text block before them.
BLOCKS = CONTAINERS | frozenset(
    "p li dt dd tr td th caption blockquote pre hr address figcaption summary fieldset legend option".split())
ARTICLES = frozenset(["article", "main"])
#: Elements, and names of a class, id or role, that mark what isn't main text.
ASIDES = frozenset("head title nav header footer aside menu form dialog button".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo menu nav navigation navbar breadcrumb "
    "breadcrumbs header masthead footer sidebar aside notice notices alert cookie cookies consent popup modal newsletter "
    "subscribe signup login share sharing social related recommended comment comments disqus replies search toolbar "
    "pagination pager widget complementary contentinfo dialog".split())
#: Words that only say where, from whom or in what form such a part stands, as in "site-header" or "reader-comments".
PLACE_WORDS = frozenset(
    "site page main top bottom left right primary secondary global container wrapper wrap inner outer box block bar area "
    "section list item items link links button buttons slot unit form reader readers user users visitor visitors thread "
    "threads posts articles stories".split())
#: Elements that can be set into an article to hold something else; lists, tables, figures and headings are part of its text.
BOXES = ("div", "section")
#: Elements that hold the main text whatever their classes say about the page.
WHOLES = ARTICLES | frozenset(["html", "body"])


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty when it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


@lru_cache(maxsize=1 << 16)
def _is_aside(element: str) -> bool:
    name, *labels = element.split(".")
    return name not in WHOLES and (name in ASIDES or any(map(_names_aside, labels)))


def _names_aside(label: str) -> bool:
    """Whether a whole name means an aside: "main-menu" and "ad-300x250" do, "no-sidebar" doesn't."""
    words = set(re.findall("[a-z]+", label))
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


def blocks(page: str) -> Iterator[tuple[str, str | None]]:
    """The page in order: (path, None) where a container starts, (path, text) for each text block."""
    stack: list[str] = []
    parts: list[str] = []
    at = 0

    def text() -> str:
        joined = " ".join(references.unescape("".join(parts)).split())
        parts.clear()
        return joined

    for token in _TOKEN.finditer(page):
        parts.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        if found := text():
            yield ">".join(stack), found
        if name not in CONTAINERS:
            continue
        if token[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].split(".")[0] == name:
                    del stack[depth:]
                    break
        elif not (token[4] or "").rstrip().endswith("/"):
            words = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4] or "")).lower()
            labels = (re.sub("([0-9]+x[0-9]+|[^a-z])+", "-", label).strip("-") for label in words.split())  # numbers differ by page
            stack.append(".".join([name, *filter(None, labels)]))
            yield ">".join(stack), None
    parts.append(page[at:])
    if found := text():
        yield ">".join(stack), found


def _article(parts: list[tuple[str, str | None]]) -> list[tuple[str, str]]:
    """Text blocks of a page's article with their paths; none if it has no article.

    Articles within asides are teasers, unless the page has no other: what encloses its only article is no aside.
    """
    paths = [(path.split(">"), text) for path, text in parts]
    starts = sum(text is None and path[-1].split(".")[0] in ARTICLES and not any(
        e.split(".")[0] in ARTICLES for e in path[:-1]) for path, text in paths)
    kept = []
    for path, text in paths:
        first = next((k for k, e in enumerate(path) if e.split(".")[0] in ARTICLES), None)
        if text is not None and first is not None and not any(map(_is_aside, path[first if starts == 1 else 0:])):
            kept.append((">".join(path), text))
    return kept


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big")


_COUNTED = ("pages", "high", "low", "chars")


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed page hashes of every element and block of all pages, per task.

    ``chars`` is the article's text within an element, and ``versions`` has a bit for each of up to 63 different articles.
    """
    found: dict[tuple[str, bool, str, int], list[int]] = {}

    def batch_of() -> pa.RecordBatch:
        columns = list(zip(*((*key, *sums) for key, sums in found.items())))
        found.clear()
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns[:3]), *(pa.array(c, pa.int64()) for c in columns[3:])],
            ["host", "article", "path", "block", *_COUNTED, "versions"])

    for batch in batches:
        for host, url, page in zip(*(batch.column(k).to_pylist() for k in range(3))):
            parts = list(blocks(page or ""))
            article = _article(parts)
            counts = Counter((path, 0 if text is None else _digest(text) >> 1 | 1) for path, text in parts)
            counts["", 0] = 1  # stands for the page itself
            chars: Counter[str] = Counter()
            for path, text in article:
                chars[""] += len(text)
                while path:
                    chars[path] += len(text)
                    path = path.rpartition(">")[0]
            version = 1 << _digest("\n".join(text for _, text in article)) % 63
            own = _digest(f"{url}\n{page}")
            for (path, block), n in counts.items():
                mixed = (own ^ n * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & (1 << 64) - 1
                sums = found.setdefault((host, bool(article), path, block), [0, 0, 0, 0, 0])
                sums[0] += 1
                sums[1] += mixed >> 33
                sums[2] += mixed & 0x7FFFFFFF
                sums[3] += 0 if block else chars[path]
                sums[4] |= version
        if len(found) > 200_000:
            yield batch_of()
    if found:
        yield batch_of()


def templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """What each host's templates say is no main text, one row per host that has some.

    ``texts``: the text blocks that belong to the template of its pages without an article; ``boxes``: the paths of elements
    within its articles that always come with the same words.
    """
    source = pages.select(host_of(F.col(url)).alias("host"), F.col(url).alias("url"), F.col(html).alias("html"))
    stored = run_folder(pages.sparkSession, "page-parts")
    source.mapInArrow(_count_parts, "host string, article boolean, path string, block long, "
                      + ", ".join(f"{c} long" for c in (*_COUNTED, "versions"))).groupBy("host", "article", "path", "block").agg(
        *(F.sum(c).alias(c) for c in _COUNTED), F.bit_count(F.bit_or("versions")).alias("versions")).filter(
        (F.col("pages") >= LEAST_PAGES) | (F.col("path") == "")).write.parquet(stored)
    parts = pages.sparkSession.read.parquet(stored)
    whole = parts.filter((F.col("path") == "") & (F.col("block") == 0)).select(
        "host", "article", F.col("pages").alias("of"), F.col("chars").alias("of_chars"))
    frequent = parts.join(whole, ["host", "article"]).filter(
        (F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= LEAST_SUPPORT * F.col("of")))
    inner = F.col("path").rlike(f"(^|>)({'|'.join(sorted(ARTICLES))})[.>].*") & F.regexp_extract("path", "([a-z0-9]+)[^>]*$", 1).isin(*BOXES)
    # Copies of an article have all their words in common, which makes none of them part of a template.
    label = F.col("article") & (F.col("block") != 0) & (F.col("versions") >= LEAST_PAGES)
    box = F.col("article") & (F.col("block") == 0) & inner & (2.0 * F.col("chars") * F.col("of") < F.col("of_chars") * F.col("pages"))
    classes = frequent.groupBy("host", "article", "pages", "high", "low").agg(
        F.collect_list(F.when(~F.col("article") & (F.col("block") != 0), F.col("block"))).alias("texts"),
        F.array_intersect(F.collect_list(F.when(box, F.col("path"))), F.collect_list(F.when(label, F.col("path")))).alias("boxes"))
    return classes.groupBy("host").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("texts", "boxes"))).filter(
        (F.size("texts") > 0) | (F.size("boxes") > 0))


def main_text(page: str | None, template_texts: frozenset[int] = frozenset(), boxes: tuple[str, ...] = ()) -> str:
    """Text of the slots that hold the article, one block a line."""
    parts = list(blocks(page or ""))
    if article := _article(parts):
        within = tuple(f"{box}>" for box in boxes)
        return "\n".join(text for path, text in article if not f"{path}>".startswith(within))
    return "\n".join(
        text for path, text in parts if text is not None and not any(map(_is_aside, path.split(">")))
        and not (template_texts and (_digest(text) >> 1 | 1) in template_texts))


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page.

    Returns the columns of ``pages`` without ``html``, and ``text`` (empty if
    there is none, as for a NULL page) and ``n_chars``, its code points; columns
    of these names are replaced. Rows are kept one for one.
    """
    spark = pages.sparkSession
    added = ["text", "n_chars"]
    pages = pages.drop(*(c for c in added if c not in (url, html)))
    stored = run_folder(spark, "templates")
    templates(pages, url, html).write.parquet(stored)
    known = spark.read.parquet(stored)  # its size is known now: small ones are broadcast, large ones shuffled
    source = pages.select(F.struct(*(c for c in pages.columns if c != html)).alias("carried"),
                          host_of(F.col(url)).alias("host"), F.col(html).alias("html"))
    source = source.join(known, "host", "left").select("carried", "html", "texts", "boxes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)))
            found = [main_text(page, frozenset(texts or ()), tuple(boxes or ())) for page, texts, boxes in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(list(map(len, found)), pa.int64())],
                ["carried", *added])

    kept = source.schema["carried"].dataType.simpleString()
    return source.mapInArrow(run, f"carried {kept}, text string, n_chars long").select("carried.*", *added)
