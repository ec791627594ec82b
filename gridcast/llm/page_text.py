"""Main text of web pages, with a style tree per site to tell content from template.

The pages of a host are merged into one tree: a node stands for all elements
with the same path of tags and classes, menus and notices included. How much
a node matters follows from the entropy of its text and of its markup across
the site's pages: a box that reads the same everywhere has next to none, a story
that is new on every page has the most. Branches below a limit are cut from
each page. Copies of a page count once: they say nothing about what a site
repeats on its other pages.

Some elements say themselves that they hold no main text (``nav``, ``footer``,
or a container named ``comments``). They go whatever the tree says, as a site
of few pages has no tree to speak of. Headings, paragraphs and list items are
never judged by their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.staging import prepare, stage

#: Importance below which a branch is cut, and how much of it text and markup make up.
LEAST_IMPORTANCE, TEXT_WEIGHT, MARKUP_WEIGHT = 0.4, 0.75, 0.25
#: Pages of a site that must hold a node before its entropy says anything.
LEAST_PAGES = 5

MARKUP = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)|[!?/])")
TAG_PART = re.compile(r"""=\s*(["'])|>""")
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split())
#: Elements whose source is not text, and those of them that go on to the end of the page if nothing ends them.
RAW, ENDLESS = frozenset("script style template textarea title svg noscript".split()), frozenset("script style textarea title".split())
#: Elements that end when one of the same kind begins.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements of running text.
PROSE = HEADINGS | frozenset("p li dt dd td th blockquote pre figcaption caption address summary".split())
#: Elements that never hold the main text, and names of containers that say the same. The names, and forms, may also
#: stand on a wrapper around the whole page ("no-sidebar").
NOISE_TAGS = frozenset("nav footer aside header button select iframe object dialog head".split())
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "complementary footer contentinfo cookie cookies consent notice popup modal newsletter subscribe share social search "
    "comment comments respond disqus".split())
#: These hold a site's header, unless they stand within an article.
HEADER_NAMES = frozenset("header masthead".split())
ARTICLE = frozenset("article main".split())
#: Elements that are never cut as a whole.
WHOLE = frozenset("html body article main".split())

#: What an element holds by its tag and names.
CONTENT, MAYBE_NOISE, NOISE = range(3)


def _tag_end(html: str, at: int, unquoted: set[str]) -> int:
    """Where the tag ends whose name ends at ``at``, or -1; ``unquoted`` collects quote marks that don't occur any more."""
    while part := TAG_PART.search(html, at):
        at = part.end()
        if part[1] is None:
            return at
        closing = -1 if part[1] in unquoted else html.find(part[1], at)
        if closing < 0:
            unquoted.add(part[1])
        else:
            at = closing + 1
    return -1


def _tokens(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Text, and the tag after it: slash, name, attributes. Every character is looked at a few times at most.

    A tag or comment that nothing ends takes the rest of the page with it, as in browsers.
    """
    begin, at, unquoted, unended = 0, 0, set(), set()
    while m := MARKUP.search(html, at):
        start = m.start()
        if m[2] is None:
            comment = html.startswith("<!--", start)
            end = html.find("-->" if comment else ">", start + 2)
            yield html[begin:start], "", "", ""
            if end < 0:
                return
            begin = at = end + (3 if comment else 1)
            continue
        tag, end = m[2].lower(), _tag_end(html, m.end(), unquoted)
        yield html[begin:start], m[1], tag if end >= 0 else "", html[m.end() : end]
        if end < 0:
            return
        begin = at = end
        if tag in RAW and not m[1] and tag not in unended:
            closing = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, end)
            if closing:
                begin = at = closing.start()
            elif tag in ENDLESS:
                return
            else:
                unended.add(tag)
    yield html[begin:], "", "", ""


@dataclass
class Page:
    """Elements in page order, the first being the page itself, and the blocks of text in them."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    #: Hash of the tags and classes down to the element.
    paths: list[int] = field(default_factory=lambda: [0])
    kinds: list[int] = field(default_factory=lambda: [CONTENT])
    in_article: list[bool] = field(default_factory=lambda: [False])
    #: Elements that mark the main content.
    marked: list[int] = field(default_factory=list)
    blocks: list[tuple[str, int]] = field(default_factory=list)


def _mix(a: int, b: int) -> int:
    return ((a ^ b) * 0x9E3779B97F4A7C15 + (a >> 29)) & 0x7FFFFFFFFFFFFFFF


def _hash(text: str) -> int:
    return crc32(text.encode("utf-8", "surrogatepass"))


def parse(html: str) -> Page:
    page, stack, text = Page(), [0], []

    def close() -> None:
        if text and (whole := " ".join(unescape("".join(text)).split())):
            page.blocks.append((whole, stack[-1]))
        text.clear()

    for before, slash, tag, attributes in _tokens(html):
        text.append(before)
        if tag in INLINE or not tag:
            if tag in ("br", "img"):
                text.append(" ")
            continue
        close()
        if slash:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if page.tags[stack[i]] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in VOID or tag in RAW:
            continue
        if tag in SIBLINGS and page.tags[stack[-1]] == tag:
            stack.pop()
        _open(page, stack, tag, attributes)
    close()
    return page


def _open(page: Page, stack: list[int], tag: str, attributes: str) -> None:
    values = {"class": "", "id": "", "role": ""}
    for m in NAMED.finditer(attributes):
        values[m[1].lower()] = (m[2] or m[3] or m[4] or "").lower()
    # Ids are often made from headings, so only a whole id counts.
    names = {*re.split(r"[\s_-]+", values["class"]), values["id"], values["role"]}
    parent, number = stack[-1], len(page.tags)
    marks = tag in ARTICLE or "main" in names
    inside = page.in_article[parent] or marks
    kind = CONTENT
    if tag in NOISE_TAGS and not (inside and tag == "header"):
        kind = NOISE
    elif tag == "form" or tag not in PROSE and tag not in ("html", "body") and not (
            NOISE_NAMES if inside else NOISE_NAMES | HEADER_NAMES).isdisjoint(names):
        kind = MAYBE_NOISE
    if marks and (kind == CONTENT or tag == "main"):
        page.marked.append(number)
    page.tags.append(tag)
    page.parents.append(parent)
    page.paths.append(_mix(page.paths[parent], _hash(f"{tag}.{re.sub('[0-9]+', '', values['class'])}")))
    page.kinds.append(kind)
    page.in_article.append(inside)
    stack.append(number)


def _without_noise(page: Page) -> list[tuple[str, int]]:
    """Blocks outside noise. What wraps the main element, the only article or all of the text is not noise."""
    def left(inner: int = 0) -> list[tuple[str, int]]:
        wrappers = set()
        while inner:
            wrappers.add(inner)
            inner = page.parents[inner]
        noise = [False] * len(page.tags)
        for i, (parent, kind) in enumerate(zip(page.parents, page.kinds)):
            noise[i] = noise[parent] or kind == NOISE or kind == MAYBE_NOISE and i not in wrappers
        return [(text, number) for text, number in page.blocks if not noise[number]]

    main = next((number for number in page.marked if page.tags[number] == "main"), 0)
    plain = left(main)
    if main or any(page.in_article[number] for _, number in plain):
        return plain
    if page.marked:
        # Comments can be articles too, so the wrapped one must outweigh what stands outside.
        wrapped = left(page.marked[0])
        if sum(len(text) for text, number in wrapped if page.in_article[number]) > sum(len(text) for text, _ in plain):
            return wrapped
    if not plain and (outer := _outermost_noise(page)):
        wrapped = left(outer)
        plain = wrapped if any(page.tags[number] in HEADINGS | {"p"} for _, number in wrapped) else []
    return plain


def _outermost_noise(page: Page) -> int:
    """The element with a noise name, outside others, that holds the most text."""
    sizes = [0] * len(page.tags)
    for text, number in page.blocks:
        sizes[number] += len(text)
    outer = [0] * len(page.tags)
    for i, parent in enumerate(page.parents):
        outer[i] = -1 if outer[parent] < 0 or page.kinds[i] == NOISE else outer[parent] or i * (page.kinds[i] == MAYBE_NOISE)
    held: dict[int, int] = {}
    for size, i in zip(sizes, outer):
        if i > 0:
            held[i] = held.get(i, 0) + size
    return max(held, key=held.get, default=0)


def main_text(html: str | None, unimportant: frozenset[int] = frozenset()) -> str:
    """Text of the article, or of the page if it marks none, without branches at ``unimportant`` paths."""
    page = parse(html or "")
    found = _without_noise(page)
    marked = any(page.in_article[number] for _, number in found)
    cut = [False] * len(page.tags)
    if unimportant:
        _, _, prose = _contents(page)
        for i, parent in enumerate(page.parents):
            cut[i] = cut[parent] or page.paths[i] in unimportant and _may_go(page, i, prose[i])
    return "\n\n".join(text for text, number in found if not cut[number] and (page.in_article[number] or not marked))


def _may_go(page: Page, element: int, prose: bool) -> bool:
    """Whether the style tree may cut an element: no heading on its own, and no single piece of an article's running text.

    "Ingredients" stands on every page of a recipe site and still belongs to each recipe.
    """
    tag = page.tags[element]
    return prose and tag not in WHOLE and not (page.in_article[element] and tag in PROSE)


def _contents(page: Page) -> tuple[list[int], list[int], list[bool]]:
    """For each element, everything in it: hash of the text, hash of the markup, and whether any text is no heading."""
    size = len(page.tags)
    text, markup, prose = [0] * size, [0] * size, [False] * size
    for block, number in page.blocks:
        text[number] = _mix(text[number], _hash(block))
        prose[number] |= page.tags[number] not in HEADINGS
    for i in range(size - 1, 0, -1):
        parent = page.parents[i]
        text[parent] = _mix(text[parent], text[i])
        markup[parent] = _mix(markup[parent], _mix(markup[i], page.paths[i]))
        prose[parent] |= prose[i]
    return text, markup, prose


def style_tree(pages: DataFrame) -> DataFrame:
    """Unimportant paths per site: rows (``host``, ``paths``) from pages with ``host`` and ``html``.

    Pages of a site with the same content count once. What a node holds is
    counted by hash, first per site, path and hash, so a site with most of
    the pages is summed up where its pages are read.
    """
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages_, rows = [], []
            for html in batch["html"].to_pylist():
                page = parse(html or "")
                held: dict[int, tuple[int, int]] = {}
                for path, text, markup in zip(page.paths, *_contents(page)[:2]):
                    if text:
                        before = held.get(path, (0, 0))
                        held[path] = _mix(before[0], text), _mix(before[1], markup)
                pages_.append(blake2b(repr((page.paths, page.blocks)).encode("utf-8", "surrogatepass"), digest_size=12).digest())
                rows.append([{"path": path, "text": text, "markup": markup} for path, (text, markup) in held.items()])
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("path", "text", "markup")]))
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(pages_, pa.binary()), pa.array(rows, kind)], ["host", "page", "nodes"])

    node = "struct<path: long, text: long, markup: long>"
    read = pages.select("host", "html").mapInArrow(nodes, f"host string, page binary, nodes array<{node}>")
    distinct = read.groupBy("host", "page").agg(F.first("nodes").alias("nodes"))
    both = F.array(*[F.struct(F.lit(w).alias("weight"), F.col(c).alias("value")) for c, w in (("text", TEXT_WEIGHT), ("markup", MARKUP_WEIGHT))])
    counted = (
        distinct.select("host", F.inline("nodes")).select("host", "path", F.inline(both))
        .groupBy("host", "path", "weight", "value").agg(F.count(F.lit(1)).alias("n")))
    entropy = 1 - F.sum(F.col("n") * F.log("n")) / (F.sum("n") * F.log(F.sum("n")))
    return (
        counted.groupBy("host", "path", "weight").agg(F.sum("n").alias("pages"), entropy.alias("entropy"))
        .where(F.col("pages") >= LEAST_PAGES)
        .groupBy("host", "path").agg(F.sum(F.col("weight") * F.col("entropy")).alias("importance"))
        .where(F.col("importance") < LEAST_IMPORTANCE)
        .groupBy("host").agg(F.collect_list("path").alias("paths"))
    )


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: one row (id, url, ``text``) per row of ``pages``.

    Blocks keep their order and are joined by an empty line; character
    references are decoded and white space within a block becomes one space.
    A null page is empty, and so is the text of a page without any. Pages
    without a URL form one site. Repeated rows and null ids keep a row each;
    other columns are not read.
    """
    prepare(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    source = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"),
        host.alias("host"))
    cuts = stage(style_tree(source), "style-tree")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, frozenset(p or ())) for h, p in zip(batch["html"].to_pylist(), batch["paths"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = source.schema["id"].dataType.simpleString()
    marked = source.join(cuts, "host", "left").select("id", "url", "html", "paths")
    return marked.mapInArrow(run, f"id {kind}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})
