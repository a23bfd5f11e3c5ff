"""Main text of web pages, by the template that the pages of a site share.

Tokens are the elements that can hold blocks, named by their paths, and the
blocks of text in them.  Tokens that occur equally often on each page of a site
have equal occurrence vectors and form an equivalence class.  A block of text in
the class of an element around it comes with that element on every page, so it
belongs to the template, like a notice or an advert, and not to an article.

The article's slot is the lowest element that comes once a page and encloses all
other text outside menus and the like, so a title and a text that have elements
of their own, or a text in several equal elements, stay together.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.llm.storage import stored
from avimap.sources.tables import read_table

# Share of a site's pages that a part of its template must be on.
TEMPLATE_SHARE = 0.5
# Share of a site's text that the slot of its articles holds at least, whatever the rest of the pages looks like.
SLOT_SHARE = 0.9
# On fewer different pages, equal texts may be chance.
LEAST_PAGES = 6

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|textarea|select|title|svg|iframe|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>
    | <[!?/][^>]*>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Such a class says what a page has or lacks, not what the element is: has-comments, no-sidebar.
_DESCRIBES = re.compile(r"\b(?:no|has|with|without)[-_][\w-]*", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements within a line of text.
_INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that part blocks but hold no others that matter.
_BLOCKS = set("p h1 h2 h3 h4 h5 h6 hr pre dt dd li tr caption summary figcaption address link meta base".split())
_ARTICLES = {"article", "main"}
# Elements, and words in class, id or role, whose text is not part of an article.
_ASIDE_ELEMENTS = {"nav", "footer", "aside", "form", "head", "menu", "dialog", "button"}
_ASIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)


def _label(name: str, rest: str) -> str:
    words: list[str] = []
    for m in _ATTRIBUTE.finditer(rest) if rest else ():
        value = _DESCRIBES.sub("", m[2] or m[3] or m[4] or "")
        words += re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
    return ".".join([name, *dict.fromkeys(words)])


@lru_cache(1 << 14)
def is_aside(path: str, around: str = "") -> bool:
    """Whether an element of the path, other than those of ``around``, marks text that is not the article's."""
    inside = False
    labels, known = path.split("/"), around.split("/")
    for i, label in enumerate(labels):
        name, *words = label.split(".")
        inside |= name in _ARTICLES
        if labels[: i + 1] == known[: i + 1]:
            continue
        if name in _ASIDE_ELEMENTS or _ASIDE_WORDS.intersection(words):
            return True
        if not inside and (name == "header" or "header" in words):  # an article's own header has its title
            return True
    return False


def blocks(html: str) -> Iterator[tuple[str, str, int]]:
    """(path, text, characters in links) of every block of text, in page order.

    Also gives a block without text for each element that may hold blocks, where
    it starts.  Unclosed elements end with the one around them.
    """
    stack: list[str] = []
    text: list[str] = []
    at, in_link, link_chars = 0, False, 0

    def block() -> Iterator[tuple[str, str, int]]:
        nonlocal link_chars
        found = " ".join(unescape("".join(text)).split())
        text.clear()
        if found:
            yield "/".join(stack), found, link_chars
        link_chars = 0

    for m in _MARKUP.finditer(html):
        text.append(html[at : m.start()])
        link_chars += (m.start() - at) * in_link
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            in_link = not m["end"] if name == "a" else in_link
        elif name == "br":
            text.append(" ")
        else:
            yield from block()
            if name in _BLOCKS:
                continue
            if not m["end"]:
                if not m["rest"].endswith("/"):
                    stack.append(_label(name, m["rest"]))
                    yield "/".join(stack), "", 0
            else:
                same = [i for i, x in enumerate(stack) if x.split(".", 1)[0] == name]
                del stack[same[-1] if same else len(stack) :]
    text.append(html[at:])
    yield from block()


def article_blocks(html: str) -> list[tuple[str, str, int]]:
    """The ``blocks`` of a page outside menus and the like.

    Where these would take all of a page's text, they enclose its article: then
    the elements around the largest article do not count, or those around all text.
    """
    every = list(blocks(html))
    kept = [x for x in every if not is_aside(x[0])]
    texts = [(path, text) for path, text, _ in every if text and not path.startswith("html/head")]
    if not texts or any(text for _, text, _ in kept):
        return kept
    sizes: dict[str, int] = {}
    for path, text in texts:
        labels = path.split("/")
        first = next((i for i, x in enumerate(labels) if x.split(".", 1)[0] in _ARTICLES), None)
        if first is not None:
            article = "/".join(labels[: first + 1])
            sizes[article] = sizes.get(article, 0) + len(text)
    around = max(sizes, key=sizes.get) if sizes else "/".join(commonprefix([path.split("/") for path, _ in texts]))
    return [x for x in every if not is_aside(x[0], around)]


def main_text(html: str | None, slot: str | None, menus: Iterable[str] = (), repeated: Collection[int] = ()) -> str:
    """The article of a page: the text in the template's slot for it, block by block.

    Text in ``menus`` and the template's ``repeated`` texts are left out, unless a
    page has no other.  A page without that slot gives the text of its own article
    or main element, and one without those gives all text that no menu or the like
    holds.
    """
    found = [(path, text) for path, text, _ in article_blocks(html or "") if text]
    found = [x for x in found if not any(_within(x[0], menu) for menu in menus)] or found
    if repeated:
        found = [x for x in found if text_key(*x) not in repeated] or found
    for inside in (
        lambda path: slot is not None and _within(path, slot),
        lambda path: any(x.split(".", 1)[0] in _ARTICLES for x in path.split("/")),
    ):
        chosen = [text for path, text in found if inside(path)]
        if chosen:
            return " ".join(chosen)
    return " ".join(text for _, text in found)


def text_key(path: str, text: str) -> int:
    """Names a text at its place in 64 bits."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _within(path: str, element: str) -> bool:
    return f"{path}/".startswith(f"{element}/")


@lru_cache(1 << 14)
def _enclosing(path: str) -> tuple[str, ...]:
    """The page itself, as an empty path, and all elements down to the path's own."""
    labels = path.split("/") if path else []
    return tuple("/".join(labels[:i]) for i in range(len(labels) + 1))


def page_tokens(html: str) -> tuple[int, dict[tuple[str, int | None], list[int]]]:
    """A key of the page's text, and its tokens: elements by (path, None), texts by (path, key).

    Each has how often it comes, the text anywhere in it, and the text not in
    elements below it, in characters, with those in links counted against it.
    The empty path stands for the page.  Menus and the like are left out.
    """
    found: dict[tuple[str, int | None], list[int]] = {("", None): [1, 0, 0]}
    page = blake2b(digest_size=8)
    for path, text, links in article_blocks(html):
        if not text:
            found.setdefault((path, None), [0, 0, 0])[0] += 1
            continue
        chars, key = len(text) - 2 * links, text_key(path, text)
        page.update(key.to_bytes(8, "big", signed=True))
        same = found.setdefault((path, key), [0, 0, 0])
        same[0] += 1
        same[1] += chars
        found[path, None][2] += chars
        for element in _enclosing(path):
            found[element, None][1] += chars
    return int.from_bytes(page.digest(), "big", signed=True), found


def choose_slot(tokens: list[dict]) -> tuple[str | None, list[str], list[int]]:
    """The slot of a site's articles, the elements that hold mostly links, and the template's texts.

    ``tokens`` are those on most pages of the site, the page itself among them.
    """
    elements = {t["path"]: dict(t) for t in tokens if t["text"] is None}
    repeated = []
    for t in tokens:
        around = [elements[path] for path in _enclosing(t["path"]) if path in elements]
        if t["text"] is None or t["pages"] < LEAST_PAGES or all(e["vector"] != t["vector"] for e in around):
            continue
        repeated.append(t["text"])
        for e in around:
            e["chars"] -= t["chars"]
        around[-1]["own"] -= t["chars"]
    return *_slot_and_menus(list(elements.values())), repeated


def _slot_and_menus(elements: list[dict]) -> tuple[str | None, list[str]]:
    page = next(e for e in elements if not e["path"])
    once = [e for e in elements if e["path"] and e["n"] == e["pages"]]
    menus = [e["path"] for e in elements if e["path"] and e["chars"] < 0]

    def text_in(element: dict) -> int:  # links no longer count against it
        return element["chars"] - sum(min(e["own"], 0) for e in elements if _within(e["path"], element["path"]))

    total = page["chars"] - sum(min(e["own"], 0) for e in elements)
    tagged = [e for e in once if e["path"].rsplit("/", 1)[-1].split(".", 1)[0] in _ARTICLES]
    best = max(tagged, key=lambda e: (e["chars"], -len(e["path"]), e["path"]), default=None)
    if best and text_in(best) * 2 >= total:
        return best["path"], menus
    # Where most pages have text of their own.
    places = [e["path"] for e in elements if e["own"] > 0 and e["with_own"] >= page["pages"] * TEMPLATE_SHARE]
    around = [
        e["path"] for e in once if text_in(e) >= total * SLOT_SHARE and all(_within(p, e["path"]) for p in places)
    ]
    return max(around, key=lambda path: (path.count("/"), path), default=None), menus


def site(url: str = "url") -> F.Column:
    """The lower-cased host of an address; null for a null address."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def article_slots(pages: DataFrame) -> DataFrame:
    """The slot of the article in each site's template: (site, slot, menus, repeated).

    Only tokens on most pages of a site are brought together, so their number is
    about that of one page, however many pages a site has.  Pages with equal text
    count once: many copies of an article do not make it a template.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["site", "page", "path", "text", "n", "chars", "own"]
        types = [pa.string(), pa.int64(), pa.string(), *[pa.int64()] * 4]
        for batch in batches:
            rows = []
            for host, html in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page, tokens = page_tokens(html)
                rows += [(host, page, *token, *counts) for token, counts in tokens.items()]
            columns = zip(*rows, strict=True) if rows else [()] * len(names)
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [choose_slot(tokens) for tokens in batch.column("tokens").to_pylist()]
            types = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
            columns = [pa.array([x[i] for x in chosen], t) for i, t in enumerate(types)]
            yield pa.record_batch([batch.column("site"), *columns], ["site", "slot", "menus", "repeated"])

    rows = pages.where("html <> ''").select(site().alias("site"), "html")
    found = rows.mapInArrow(describe, "site string, page long, path string, text long, n long, chars long, own long")
    found = found.groupBy("site", "page", "path", "text").agg(*(F.max(k).alias(k) for k in ("n", "chars", "own")))
    found = found.groupBy("site", "path", "text").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("n").alias("n"),
        F.sum("chars").alias("chars"),
        F.sum("own").alias("own"),
        F.count_if(F.col("own") > 0).alias("with_own"),
    )
    found = stored(found.where(F.col("text").isNull() | (F.col("pages") >= LEAST_PAGES)), "page-tokens")
    totals = found.where("path = '' AND text IS NULL").select(F.col("site").alias("of"), F.col("pages").alias("all_pages"))
    template = found.join(totals, F.col("site").eqNullSafe(F.col("of"))).where(F.col("pages") >= F.col("all_pages") * TEMPLATE_SHARE)
    token = F.struct("path", "text", "vector", "pages", "n", "chars", "own", "with_own")
    sites = template.groupBy("site").agg(F.collect_list(token).alias("tokens"))
    return sites.mapInArrow(choose, "site string, slot string, menus array<string>, repeated array<long>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: (page_id, url, text, n_chars).

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one.  A null or empty html gives an empty
    text.  Repeated rows and null ids are kept; further columns are ignored.
    """
    slots = stored(article_slots(pages), "article-slots").withColumnRenamed("site", "_site")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    rows = rows.withColumn("site", site()).join(slots, F.col("site").eqNullSafe(F.col("_site")), "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                inputs = (part.column(k).to_pylist() for k in ("html", "slot", "menus", "repeated"))
                texts = [
                    main_text(html, slot, menus or (), frozenset(repeated or ()))
                    for html, slot, menus, repeated in zip(*inputs, strict=True)
                ]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())]
                yield pa.record_batch([*columns, pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return rows.select("page_id", "url", "html", "slot", "menus", "repeated").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
