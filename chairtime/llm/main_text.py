"""Main text of web pages, by removal of each site's template.

Every element's subtree is hashed and Spark counts on how many different pages of a
host it recurs; what recurs often is template and is deleted. Of what is left, elements
that say what they are (``nav``, ``class="ad"``) go by their name: adverts and comments
that change from page to page, and all boilerplate of sites of few pages. Where a page
marks its article, only that is main text, and nothing in it is ever taken for template.
An article inside an element that is left out (or one so named itself) is kept unless
the page has another.
"""

from __future__ import annotations

import html
import re
import uuid
from collections import Counter
from hashlib import blake2b
from itertools import accumulate, compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.session import run_dir

MIN_PAGES, MIN_SHARE = 8, 0.5


def _tokens(inside: str) -> re.Pattern:
    """Comments, elements without text, tags, declarations, and a ``<`` that begins none of
    them. ``inside`` lists what a tag cannot hold outside and inside quotes."""
    return re.compile(
        r"<!--.*?(?:-->|\Z)"
        rf"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^{inside}>]*+>.*?(?:</\1\s*+>|\Z)"
        rf"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^{inside}>"']|"[^{inside}"]*+"|'[^{inside}']*+')*+)>"""
        rf"|<[!?][^{inside}>]*+>|<(?=[!?/a-zA-Z])", re.S | re.I)


# Once a tag has no end on the whole page, later ones may not run past the next "<", which
# keeps the search linear on pages of broken markup.
TOKEN, BROKEN = _tokens(""), _tokens("<")
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be missing, with those that a new one closes.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
DROPPED = frozenset("head nav footer aside form button select dialog menu".split())
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
ROLES = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices"
    " popup promo promoted promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget".split())


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the element's tag or one of its names says so. All words of a name must be
    roles: ``cookie-banner`` is one, but ``no-sidebar`` and ``has-comments`` are not."""
    if tag in DROPPED or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body") or "=" not in attributes:
        return False
    names = (re.findall(r"[^\W\d_]+", name) for m in NAMES.finditer(attributes) for name in m[1].strip("\"'").lower().split())
    return any(words and ROLES.issuperset(words) for words in names)


def _mark(tag: str, out: bool, mark: str, in_main: bool, named: bool) -> str:
    """What marks the content of an element that is not left out, given its parent's state:
    ``main``, ``article``, or for an article in boilerplate ``spare``, with ``main`` around it
    ``spare in main``."""
    if tag == "main":
        return "main"
    if tag != "article":
        return mark
    if out or named or mark.startswith("spare"):
        return "spare in main" if in_main else "spare"
    return "article"


def _kept(marks: set[str]) -> tuple[str, ...]:
    """Which marks are main text on a page that has blocks with ``marks``."""
    if "article" in marks:
        return "main", "article"
    return ("main", "spare in main") if marks & {"main", "spare in main"} else ("", "spare")


class _Element(NamedTuple):
    tag: str
    out: bool  # left out by its name
    silent: bool  # so named inside a line of text, which goes on without it
    mark: str
    before: int  # blocks before it
    block: int  # place of the nearest element that is not inline, itself included
    content: list[str]  # text and tags, with hashes for the elements in it; inline ones share their parent's


class Page(NamedTuple):
    """All blocks of text, which of them may be main text by their names, and for every
    subtree that may be template its hash, the first and last (exclusive) of the blocks that
    its removal deletes, and whether one of these may be main text."""

    blocks: list[str]
    main: list[bool]
    subtrees: list[tuple[int, int, int, bool]]

    @property
    def named_main(self) -> list[str]:
        return list(compress(self.blocks, self.main))


def parse(page: str) -> Page:
    """Time and result grow with the length of the page, however deep its elements are."""
    top = _Element("", False, False, "", 0, 0, [])
    stack, open_tags = [top], Counter()
    blocks: list[tuple[str, str | None]] = []  # text, and its mark unless it is left out
    subtrees: list[tuple[int, int, int]] = []
    parts: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            home = stack[stack[-1].block]
            blocks.append((text, None if home.out else home.mark))

    def close(n: int) -> None:
        """Close the open elements from number ``n`` on."""
        while len(stack) > n:
            e = stack[-1]
            if e.tag not in INLINE:
                close_block()
                own = blake2b(f"{e.tag} {''.join(e.content).strip()}".encode("utf-8", "surrogatepass"), digest_size=8)
                if e.tag not in ("html", "body", "head") and (not e.mark or (e.tag, e.mark) == ("article", "spare")):
                    subtrees.append((int.from_bytes(own.digest(), "little", signed=True), e.before, len(blocks)))
                stack[-2].content.append(own.hexdigest())
            open_tags[e.tag] -= 1
            stack.pop()

    def text(piece: str) -> None:
        stack[-1].content.append(piece)
        if not stack[-1].silent:
            parts.append(piece)

    at, token = 0, TOKEN
    while m := token.search(page, at):
        text(page[at:m.start()])
        at = m.end()
        if m[0] == "<":
            text("<")
            token = BROKEN
            continue
        tag = (m[3] or "").lower()
        if m[2]:
            if open_tags[tag] > 0:
                close(next(n for n in range(len(stack) - 1, 0, -1) if stack[n].tag == tag))
            continue
        if not tag or tag in VOID:
            stack[-1].content.append(m[0])
            if tag in ("br", "hr"):
                parts.append(" ")
            continue
        if stack[stack[-1].block].tag in CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_P else set()):
            close(stack[-1].block)
        if tag not in INLINE:
            close_block()
        around = stack[-1]
        around.content.append(m[0])
        named = _is_boilerplate(tag, m[4], bool(around.mark))
        out = tag not in ("article", "main") and (named or around.out)
        mark = "" if out else _mark(tag, around.out, around.mark, open_tags["main"] > 0, named)
        inline = tag in INLINE
        silent = inline and (around.silent or (out and not around.out))
        stack.append(_Element(tag, out, silent, mark, len(blocks), around.block if inline else len(stack),
                              around.content if inline else []))
        open_tags[tag] += 1
    text(page[at:])
    close(1)
    close_block()
    kept = _kept({mark for _, mark in blocks if mark is not None})
    main = [mark in kept for _, mark in blocks]
    before = [0, *accumulate(main)]
    judged = {(own, first, last, before[first] < before[last]) for own, first, last in subtrees}
    if "" not in kept:  # nothing in a marked article is template
        judged = {(own, 0, 0, False) if holds_main else (own, first, last, False) for own, first, last, holds_main in judged}
    return Page([text for text, _ in blocks], main, sorted(judged))


SUBTREES = pa.list_(pa.struct([("part", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("main", pa.bool_())]))


def parsed(page: Column) -> Column:
    """The fields of ``Page`` and ``own``, a hash of what may be main text by its names."""
    @F.arrow_udf("struct<own:bigint,blocks:array<string>,main:array<boolean>,"
                 "subtrees:array<struct<part:bigint,first:int,last:int,main:boolean>>>")
    def read(column: pa.Array) -> pa.Array:
        rows = []
        for cell in column:
            found = parse(cell.as_py() or "")
            own = blake2b("\n".join(found.named_main).encode("utf-8", "surrogatepass"), digest_size=8).digest()
            rows.append({"own": int.from_bytes(own, "little", signed=True), "blocks": found.blocks, "main": found.main,
                         "subtrees": [dict(zip(("part", "first", "last", "main"), t, strict=True)) for t in found.subtrees]})
        return pa.array(rows, pa.struct([("own", pa.int64()), ("blocks", pa.list_(pa.string())), ("main", pa.list_(pa.bool_())),
                                         ("subtrees", SUBTREES)]))

    return read(page)


def without(blocks: Column, main: Column, subtrees: Column, gone: Column) -> Column:
    """``text``: the blocks that stand in no subtree of ``gone`` and may be main text by their
    names; ``template_chars`` and ``named_chars``: what the first and the second rule removed."""
    @F.arrow_udf("text string, template_chars long, named_chars long")
    def cut(texts: pa.Array, named: pa.Array, trees: pa.Array, parts: pa.Array) -> pa.Array:
        rows = []
        for page, is_main, found, template in zip(texts, named, trees, parts, strict=True):
            template, page = set(template.as_py() or ()), page.as_py()
            depth = [0] * (len(page) + 1)
            for tree in found.as_py() if template else ():
                if tree["part"] in template:
                    depth[tree["first"]] += 1
                    depth[tree["last"]] -= 1
            kept, removed = [], [0, 0]
            for block, inside, may_stay in zip(page, accumulate(depth), is_main.as_py()):
                if not inside and may_stay:
                    kept.append(block)
                else:
                    removed[not inside] += len(block)
            rows.append({"text": " ".join(kept), "template_chars": removed[0], "named_chars": removed[1]})
        return pa.array(rows, pa.struct([("text", pa.string()), ("template_chars", pa.int64()), ("named_chars", pa.int64())]))

    return cut(blocks, main, subtrees, gone)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``<id_col>, <url_col>, text`` for each row of ``pages``: the blocks of its main text
    in page order, joined by one space; empty if there are none or the page is null.
    ``template_chars`` and ``named_chars`` tell how much text was removed as the site's
    template, and how much of the rest by the names of its elements.

    A subtree is template if it stands on ``min_pages`` of a host's pages or more. One with text
    that may be main by its names must also stand on ``min_share`` of them, as a large site repeats
    real text too; menus and footers often come in many variants. Copies of one page count once. Pages without a host in their
    URL are one site. Repeated rows are kept. Other columns are not read.
    """
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "main_text")
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), parsed(F.col(html_col)).alias("p"))
    # Bucketed by what it is joined on later, so that the texts are stored once and never shuffled.
    table = f"main_text_{uuid.uuid4().hex}"
    (read.select("id", "url", "host", F.xxhash64("host", "p.own").alias("page"), "p.blocks", "p.main", "p.subtrees")
     .write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "page")
     .option("path", f"{folder}/parsed").option("compression", "zstd").format("parquet").saveAsTable(table))
    read = spark.table(table)

    seen = read.select("host", "page", F.explode("subtrees.part").alias("part")).distinct()
    often = seen.groupBy("host", "part").count().filter(F.col("count") >= min_pages)
    sizes = read.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages")).filter(F.col("pages") >= min_pages)
    template = often.join(sizes, "host").select("host", "part", (F.col("count") >= min_share * F.col("pages")).alias("wide"))
    inside = (read.select("host", "page", F.inline("subtrees")).filter("first < last")
              .groupBy("host", "page", "part").agg(F.bool_or("main").alias("main")))
    gone = inside.join(template, ["host", "part"]).filter("wide or not main").groupBy("page").agg(F.collect_set("part").alias("gone"))
    gone.write.parquet(f"{folder}/template")  # its size is then known, and decides how it is joined
    left = without(F.col("blocks"), F.col("main"), F.col("subtrees"), F.col("gone"))
    return read.join(spark.read.parquet(f"{folder}/template").hint("shuffle_hash"), "page", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), left.alias("left")).select(id_col, url_col, "left.*")
