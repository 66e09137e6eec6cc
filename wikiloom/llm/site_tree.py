"""Main text of web pages, with a style tree for every site.

A page is a tree of elements. The pages of one host are merged into a site
style tree whose branches are the element paths (tag and class of every block
element from the root). For each branch the tree knows on how many pages it
occurs, which texts it holds, how they open and how its neighbours are laid out.
All are weighed by entropy: a branch that holds the same text on every page is
worth nothing, one that differs from page to page is worth 1.

    texts        = 1 - mean over the branch's texts of log(pages with it) / log(pages of the site)
    openings     = the same for the first three words, each weighed by its pages
    content      = the smaller of texts and openings
    presentation = entropy of the layouts around the branch, to the base of its pages
    importance   = 0.9 content + 0.1 presentation

Openings tell lines that are filled in for every page, such as "(c) Example Ltd -"
and a name. A text that is a link has no words of its own, so all such texts open
alike, except in an <article> or <main> beside other text; this tells menus whose
links differ. The openings of the branch that holds most of a page's text don't count.

Copies count as one page: those whose longest text is the same in the branch
that holds most of their text. On sites of more than 100 pages, shares of the
pages count as they would on 100, so a branch with a limited set of texts does
not lose worth as its site grows. Headings recur in articles (Ingredients,
Method), so a heading of low importance stays if the text around it does.

A page's text is what it shows, without branches of low importance and without
elements whose tag, class or id names them as boilerplate (menus,
adverts, comments, ...). Names can mislead: page builders call the frame of
an article a widget. So a name counts for nothing on a page where it covers
half of the text that is important and not linked, except names of reader
comments and consent notices, which can be longer than their article. The
labels of forms always go. <article> and <main> are
hints of the same kind: blocks of links around them go, unless most of the
text stands there too. If nothing is left, because all pages of a site are
copies, the style tree is not used for that page.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from wikiloom.llm.urls import url_host
from wikiloom.session import staged

MIN_IMPORTANCE = 0.3
# Characters from which text under a whole name or tag can be an article.
ARTICLE_CHARS = 300
# Pages above which only a text's share of them counts.
FULL_SITE = 100
# Words by which a text's opening is known.
OPENING_WORDS = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|iframe|xmp)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>", re.I | re.S)
_ATTR = re.compile(r"\b(class|id|role|style)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Start tags that end an open paragraph.
_ENDS_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 "
                    "h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset("ul ol dl table menu select".split())

# Elements that are seldom part of an article.
_BOILERPLATE_TAGS = frozenset("nav header footer aside button menu dialog".split())
# Elements whose text is not shown as such.
_UNSEEN_TAGS = frozenset("select svg canvas object head label legend datalist".split())
# Words of class, id and role names that mark boilerplate.
_BOILERPLATE_NAMES = frozenset("""
ad ads advert adverts advertisement advertising adsense banner promo promotion sponsor sponsored
sidebar aside complementary menu nav navbar navigation breadcrumb breadcrumbs toolbar pagination pager
header masthead topbar footer bottombar contentinfo copyright
notice notices alert cookie cookies consent gdpr popup modal overlay newsletter subscribe subscription signup login
comment comments disqus reply replies respond discussion
share sharing social related recommended recommendations widget search
""".split())
# Those that name nothing else, however much text they cover.
_CERTAIN_NAMES = frozenset("comment comments disqus respond replies cookie cookies consent gdpr".split())
_STATE_WORDS = frozenset("has no with without is js".split())
# Elements that name what follows them.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 th dt caption legend".split())
_TITLES = frozenset("h1 h2 h3 h4 h5 h6".split())
_PAGE_TAGS = frozenset("html body main article".split())


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    return tag in _UNSEEN_TAGS or bool(re.search(r"display\s*:\s*none", attrs.get("style", ""), re.I))


def _boilerplate_names(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    """The names by which an element seems to be boilerplate: its tag, a whole
    class, id or role name, or, marked by a star, a word inside such a name.
    Certain names, marked by a bang, are whole or come first: "comments-list"."""
    found = {f"<{tag}>"} if tag in _BOILERPLATE_TAGS else {"*form"} if tag == "form" else set()
    for name in " ".join(attrs.get(a, "") for a in ("class", "id", "role")).lower().split() if attrs else ():
        words = re.split(r"[^a-z]+", name)
        if tag in _PAGE_TAGS:
            # Only the whole name counts: a page "has-sidebar", an article "with-comments".
            if tag == "article" and name in _BOILERPLATE_NAMES:
                found.add(f"!{name}" if name in _CERTAIN_NAMES else name)
        elif words[0] in _CERTAIN_NAMES:
            found.add(f"!{words[0]}")
        elif name in _BOILERPLATE_NAMES:
            found.add(name)
        elif words[0] not in _STATE_WORDS:
            found.update(f"*{w}" for w in _BOILERPLATE_NAMES.intersection(words))
    return frozenset(found)


class Piece(NamedTuple):
    """Text between two tags, the names of boilerplate that it stands under,
    and whether it is part of a link."""

    text: str
    names: frozenset[str]
    linked: bool


class Block(NamedTuple):
    """A block of text; ``outside`` if the page has an <article> with text, or
    else a <main>, and the block does not stand there."""

    path: str
    text: str
    pieces: tuple[Piece, ...]
    outside: bool = False


@dataclass(slots=True)
class _Open:
    tag: str
    path: str
    hidden: bool
    region: int
    names: frozenset[str]
    linked: bool


def _folded(pieces: Iterable[Piece]) -> str:
    return " ".join("".join(p.text for p in pieces).split())


def _is_open(token: str, raw: str | None) -> bool:
    """Whether a comment or an element without markup inside lacks its end."""
    if raw:
        return f"</{raw.lower()}" not in token[-len(raw) - 200:].lower()
    return token.startswith("<!--") and not token.endswith("-->")


def blocks(page: str | None) -> list[Block]:
    """All blocks of text that a page shows, in page order.

    References are decoded and white space is folded.
    """
    page = page or ""
    stack = [_Open("", "", False, 0, frozenset(), False)]
    out: list[tuple[int, Block]] = []
    pieces: list[Piece] = []

    def flush() -> None:
        if pieces:
            text = _folded(pieces)
            if text:
                out.append((stack[-1].region, Block(stack[-1].path, text, tuple(pieces))))
            pieces.clear()

    def text_until(end: int) -> None:
        up = stack[-1]
        if end > at and not up.hidden:
            piece = page[at:end]
            pieces.append(Piece(entities.unescape(piece) if "&" in piece else piece, up.names, up.linked))

    def close(depth: int) -> None:
        if any(e.tag not in _INLINE for e in stack[depth:]):
            flush()
        del stack[depth:]

    at, last = 0, page.rfind(">") + 1
    for m in _TOKEN.finditer(page, 0, last):
        text_until(m.start())
        at = m.end()
        tag = m["tag"]
        if not tag:
            if m.end() == last and _is_open(m[0], m["raw"]):
                # A comment or script that nothing closes runs to the page's end.
                at = len(page)
            continue
        tag = tag.lower()
        if m["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    close(depth)
                    break
                if tag in _INLINE and stack[depth].tag not in _INLINE:
                    break
            continue
        if tag in _VOID:
            if tag in ("br", "hr"):
                pieces.append(Piece(" ", frozenset(), True))
            continue
        if tag not in _INLINE:
            ended = 0
            for depth in range(len(stack) - 1, 0, -1):
                open_ = stack[depth].tag
                if open_ == "p" and tag in _ENDS_P or open_ in _SIBLINGS.get(tag, ()):
                    ended = depth
                elif open_ not in _INLINE and open_ != "p" and (tag not in _SIBLINGS or open_ in _LISTS):
                    break
            if ended:
                close(ended)
            flush()
        attrs = {a.lower(): v.strip("\"'") for a, v in _ATTR.findall(m["attrs"])} if "=" in m["attrs"] else {}
        up = stack[-1]
        path = up.path if tag in _INLINE else f"{up.path}/{tag}.{attrs.get('class', '')}"
        region = 2 if tag == "article" else max(up.region, int(tag == "main" or attrs.get("role") == "main"))
        names = up.names | _boilerplate_names(tag, attrs)
        if up.region == 2 and tag in _TITLES:
            # An article's own header holds its title.
            names -= {"<header>"}
        stack.append(_Open(tag, path, up.hidden or _is_hidden(tag, attrs), region, names, up.linked or tag == "a"))
    # What follows the last tag, up to a comment that nothing closes.
    tail = page.find("<!--", at)
    text_until(len(page) if tail < 0 else tail)
    flush()
    best = max((region for region, _ in out), default=0)
    return [block._replace(outside=True) if region < best else block for region, block in out]


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


_ROOT = _hash("")


_OUTSIDE = "outside"


def _misleading(found: list[Block], low: frozenset[int]) -> set[str]:
    """The names of boilerplate that cover half of a page's text, and
    ``outside`` if the blocks outside its article do. Links, which menus
    consist of, and branches in ``low`` are no such text."""
    total, covered = 0, dict[str, int]()
    for path, _, pieces, outside in found:
        if low and _hash(path) in low:
            continue
        for piece in pieces:
            if not piece.linked:
                size = len(piece.text.strip())
                total += size
                for name in piece.names:
                    covered[name] = covered.get(name, 0) + size
                if outside and not piece.names:
                    covered[_OUTSIDE] = covered.get(_OUTSIDE, 0) + size
    return {name for name, size in covered.items()
            if name[0] != "!" and 0 < total <= 2 * size and (name[0] == "*" or name == _OUTSIDE or size >= ARTICLE_CHARS)}


def _is_linked(pieces: list[Piece]) -> bool:
    """Whether most of a block's text is links."""
    sizes = [len(p.text.strip()) * (1 if p.linked else -1) for p in pieces]
    return sum(sizes) > 0


def _article(found: list[Block], low: frozenset[int] = frozenset()) -> list[Block]:
    """The blocks without what names and place show to be boilerplate."""
    misleading = _misleading(found, low)
    out = []
    for block in found:
        own = [p for p in block.pieces if p.names <= misleading]
        text = block.text if len(own) == len(block.pieces) else _folded(own)
        if text and not (block.outside and _OUTSIDE not in misleading and _is_linked(own)):
            out.append(block._replace(text=text))
    return out


def _body(found: list[Block]) -> tuple[str, int]:
    """The branch that holds most of a page's text, and what copies of the page
    have in common: the longest text there."""
    found = _article(found) or found
    sizes: dict[str, int] = {}
    for path, text, *_ in found:
        sizes[path] = sizes.get(path, 0) + len(text)
    main = max(sizes, key=sizes.__getitem__, default="")
    return main, _hash(max((text for path, text, *_ in found if path == main), key=len, default=""))


def _opening(block: Block, in_article: bool) -> int:
    if not in_article and all(p.linked or not p.text.strip() for p in block.pieces):
        return _hash("<a>")
    return _hash(" ".join(block.text.split(None, OPENING_WORDS)[:OPENING_WORDS]))


# What is observed of a branch.
_LAYOUT, _TEXT, _OPENING = range(3)


def _observations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per page and branch: its distinct texts, their openings, and the layout
    around it. The root branch stands for the page itself."""
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"], batch["html"]):
            seen: dict[str, set[tuple[int, int]]] = {}
            layout: dict[str, list[str]] = {}
            found = blocks(page)
            if not found:
                continue
            main, body = _body(found)
            has_article = any(block.outside for block in found)
            for block in found:
                values = seen.setdefault(block.path, set())
                values.add((_TEXT, _hash(block.text)))
                if block.path != main:
                    values.add((_OPENING, _opening(block, has_article and not block.outside)))
                up, _, own = block.path.rpartition("/")
                layout.setdefault(up, []).append(own)
            rows.append((host, body, _ROOT, _LAYOUT, 0))
            for path, values in seen.items():
                branch = _hash(path)
                rows.append((host, body, branch, _LAYOUT, _hash(" ".join(layout[path.rpartition("/")[0]]))))
                rows += [(host, body, branch, kind, value) for kind, value in values]
        yield pd.DataFrame(rows, columns=["host", "body", "branch", "kind", "value"])


def branch_importance(pages: DataFrame) -> DataFrame:
    """The style trees of all sites: (host, branch, pages, importance), with
    branch a hash of the element path and copies counted as one page.
    ``pages`` holds host and html."""
    seen = pages.select("host", "html").mapInPandas(
        _observations, "host string, body long, branch long, kind int, value long").distinct()
    values = seen.groupBy("host", "branch", "kind", "value").agg(F.count("value").alias("k"))
    layout, opening = F.col("kind") == _LAYOUT, F.col("kind") == _OPENING
    # Copies can differ in layout, so a branch's layouts sum to its pages or a few more.
    sums = staged(values.groupBy("host", "branch").agg(
        F.sum(F.when(layout, F.col("k"))).alias("pages"),
        F.sum(F.when(layout, F.col("k") * F.log("k"))).alias("layout_sum"),
        F.avg(F.when(F.col("kind") == _TEXT, F.log("k"))).alias("text_mean"),
        (F.sum(F.when(opening, F.col("k") * F.log("k"))) / F.sum(F.when(opening, F.col("k")))).alias("opening_mean")),
        "branch_sums")
    site = sums.where(F.col("branch") == _ROOT).select("host", F.col("pages").alias("site_pages"))
    n = F.col("site_pages")
    # A branch that holds most of the text wherever it occurs has no openings.
    common = F.greatest("text_mean", "opening_mean")
    content = F.least(F.lit(1.0), (F.log(n) - common) / F.log(F.least(n, F.lit(FULL_SITE))))
    presentation = F.when(F.col("pages") > 1, 1 - F.col("layout_sum") / F.col("pages") / F.log("pages")).otherwise(1.0)
    return (sums.where(F.col("branch") != _ROOT).join(site, "host")
            .select("host", "branch", "pages", F.when(n > 1, 0.9 * content + 0.1 * presentation)
                    .otherwise(1.0).alias("importance")))


def _is_heading(path: str) -> bool:
    return path.rpartition("/")[2].partition(".")[0] in _HEADINGS


def main_text(page: str | None, low: frozenset[int] = frozenset()) -> str:
    """A page's article text: its blocks joined by a space, without
    boilerplate by name and without branches in ``low`` unless no other is
    left. A heading in ``low`` stays if the next text that is no heading does,
    and either stands in the heading's own parent or follows other such text."""
    found = _article(blocks(page), low)
    stays = [_hash(b.path) not in low for b in found] if low else [True] * len(found)
    first = stays.index(True) if True in stays else len(stays)
    below: Block | None = None
    for i in range(len(found) - 1, -1, -1):
        block = found[i]
        if not _is_heading(block.path):
            below = block if stays[i] else None
        elif not stays[i] and below and below.outside == block.outside:
            stays[i] = i > first or below.path.startswith(block.path.rpartition("/")[0] + "/")
    return " ".join([b.text for b, s in zip(found, stays) if s] or [b.text for b in found])


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", column: str = "text",
                      min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """``pages`` with the main text of every page in ``column``.

    Null and empty pages give an empty text; whole pages are read. A site can
    be judged from two pages on that are no copies of each other. Pages
    without a host belong to no site, so no branch of theirs is removed.
    Repeated pages keep a row each.
    """
    host: Column = url_host(F.col(url))
    trees = branch_importance(pages.select(host.alias("host"), F.col(html).alias("html")).where("host != ''"))
    low = staged(trees.where(F.col("importance") < min_importance)
                 .groupBy("host").agg(F.collect_list("branch").alias("low")), "low_branches")

    @pandas_udf("string")
    def text(html: pd.Series, low: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(x) if isinstance(x, np.ndarray) else frozenset())
                          for h, x in zip(html, low)], dtype=object)

    rows = pages.select(F.struct(*[F.col(c) for c in pages.columns if c != column]).alias("_page"),
                        F.col(html).alias("_html"), host.alias("_host"))
    joined = rows.join(low.select(F.col("host").alias("_host"), F.col("low").alias("_low")), "_host", "left")
    return joined.select("_page.*", text("_html", "_low").alias(column))
