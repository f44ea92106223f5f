"""The main text of web pages by maximum-scoring subsequence.

A page becomes a row of tokens: words score above zero, tags below. The
contiguous run with the greatest sum is the article; one pass finds it. How
much a word or tag counts is learned from pages that mark their own main text
with one `<article>` or `<main>`: a word in a kind of block that mostly lies
inside counts fully, a tag that mostly lies outside costs most. Elements that
name themselves as menus, adverts, forms, comments and so on are left out
before scoring, also inside the article. Only if such an element holds the
page's first heading or article and most of its text, it wraps the page, as a
form or a layout "with-sidebar" may, and its name says nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A quote opens a value only after an equals sign; a tag without an end runs to the end of the page.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    rf"|<(?P<raw>script|style|title|noscript|template|textarea|iframe|svg|object)\b{_ATTRIBUTES}(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements with text of their own line; others run on inside a block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end by themselves or are often left open: they hold no state.
_LOOSE = frozenset("area base br col dd dt embed hr img input li link meta option p param source tbody td tfoot th thead tr track wbr".split())
#: Elements that are never main text.
ASIDE = frozenset("aside button dialog footer form menu nav select".split())
#: Words of a class, id or role that say the same.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form login menu modal nav navbar navigation newsletter notice pagination popup promo promotion related replies reply search share sharing "
    "sidebar signup social sponsor sponsored subscribe widget".split()
)
#: What a tag costs that always lies outside the main text, in words that always lie inside.
TAG_COST = 3.25


class Token(NamedTuple):
    kind: str  # what its weight is looked up by
    block: int
    text: str | None  # None for a tag
    inside: bool  # the page marks it as main text


def _says_aside(attributes: str) -> bool:
    return bool(attributes) and any(
        ASIDE_NAMES & set(re.split(r"[\s_-]+", "".join(m).lower())) for m in _NAMES.findall(attributes)
    )


class _Element(NamedTuple):
    tag: str
    out: bool  # left out, by its own name or that of an element around it
    main: bool
    link: bool
    start: int = -1  # where it stands in the page, if its own name leaves it out
    before: int = 0  # characters of text before it


def tokens(html: str, wrappers: frozenset[int] = frozenset()) -> tuple[list[Token], int]:
    """The page's tags and texts outside of what is left out, and how many elements mark main text.

    `wrappers`: where elements start that are kept whatever their names say.
    They are found on a first pass, which is then repeated once.
    """
    found: list[tuple[str, int, str | None, bool, bool]] = []
    open_ = [_Element("", False, False, False)]
    standing = Counter()  # open elements by tag
    block, block_tag, skip_block, marks, at, seen = 0, "", False, 0, 0, 0
    tags: dict[int, str] = {}
    anchored, suspects, wrapping = bool(wrappers), set(), {}

    def text(upto: int) -> None:
        nonlocal seen
        if upto > at:
            seen += upto - at
            if not open_[-1].out and not skip_block:
                tags.setdefault(block, block_tag)
                found.append(("", block, html[at:upto], open_[-1].main, open_[-1].link))

    def close() -> str:
        last = open_.pop()
        standing[last.tag] -= 1
        if last.start in suspects:
            wrapping[last.start] = seen - last.before
        return last.tag

    for m in _TOKEN.finditer(html):
        text(m.start())
        at = m.end()
        if not m["tag"]:
            continue
        tag, closes, attributes = m["tag"].lower(), bool(m["close"]), m["attributes"]
        inner = open_[-1]
        out, main = inner.out, inner.main
        if tag in BLOCKS:
            block, block_tag, skip_block = block + 1, "" if closes else tag, False
        if not anchored and not closes and (tag in ("h1", "main") or tag == "article" and not _says_aside(attributes)):
            anchored = not out
            if out:
                suspects.update(e.start for e in open_ if e.start >= 0)
        if tag in _LOOSE:
            skip_block = skip_block or tag in BLOCKS and not closes and _says_aside(attributes)
            if tag == "br" and not out and not skip_block:
                found.append(("", block, " ", main, inner.link))
        elif closes:
            if standing[tag]:
                while close() != tag:
                    pass
        elif not attributes.endswith("/"):
            marks += tag in ("article", "main") and not main
            site_header = not main and (tag == "header" or "header" in attributes.lower() and _NAMES.search(attributes) is not None)
            aside = tag in ASIDE or tag == "head" or site_header or tag not in ("html", "body", "article", "main") and _says_aside(attributes)
            aside = aside and m.start() not in wrappers
            open_.append(_Element(tag, out or aside, main or tag in ("article", "main"), inner.link or tag == "a", m.start() if aside else -1, seen))
            standing[tag] += 1
        if not out and not open_[-1].out:
            found.append((f"<{tag}>", block, None, main or open_[-1].main, False))
    text(len(html))
    while len(open_) > 1:
        close()
    around = frozenset(start for start, size in wrapping.items() if 2 * size > seen)
    if around:
        return tokens(html, around)
    words = Counter()
    for _, b, t, _, _ in found:
        if t:
            words[b] += len(t.split())
    kind = lambda b, link: f"{tags[b]} {'link' if link else 'text'} {min(words[b].bit_length(), 6)}"
    return [Token(k if t is None else kind(b, link) if b in tags else "", b, t, inside) for k, b, t, inside, link in found], marks


def _usual_share(kind: str) -> float:
    """For kinds that no marked page has shown: plain text mostly belongs, links mostly don't."""
    return 0.7 if kind[:1] == "<" else 0.2 if " link " in kind else 0.8


def main_text(html: str, weights: dict[str, float]) -> str:
    """The best contiguous run's blocks, one a line. `weights`: the share of each kind that lies inside."""
    page, _ = tokens(html)
    best, start, stop, total, since = 0.0, 0, 0, 0.0, 0
    for i, t in enumerate(page):
        share = weights.get(t.kind) or _usual_share(t.kind)
        total += len(t.text.split()) * max(share, 0.01) if t.text is not None else -TAG_COST * (1 - share)
        if total <= 0:
            total, since = 0.0, i + 1
        elif total > best:
            best, start, stop = total, since, i + 1
    blocks: dict[int, list[str]] = {}
    for t in page[start:stop]:
        if t.text is not None:
            blocks.setdefault(t.block, []).append(t.text)
    return "\n".join(line for parts in blocks.values() if (line := " ".join(unescape("".join(parts)).split())))


def _count_kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        inside, outside = Counter(), Counter()
        for html in batch.iloc[:, 0]:
            page, marks = tokens(html or "")
            if marks == 1:
                for t in page:
                    (inside if t.inside else outside)[t.kind] += 1 if t.text is None else len(t.text.split())
        yield pd.DataFrame([(k, inside[k], outside[k]) for k in inside.keys() | outside.keys()], columns=["kind", "inside", "outside"])


def learn_weights(pages: DataFrame, html: str = "html", least_share: float = 1e-5) -> dict[str, float]:
    """The share of each kind of token that lies inside the main text, from all pages that mark it once.

    Kinds with less than `least_share` of all tokens keep their usual share,
    so there are at most 1/least_share of them however many pages there are.
    """
    counts = pages.select(html).mapInPandas(_count_kinds, "kind string, inside long, outside long")
    kinds = counts.groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    kinds = kinds.withColumn("n", F.col("inside") + F.col("outside")).where("n > 0")
    everything = F.broadcast(kinds.agg(F.sum("n").alias("everything")))  # one row
    kept = kinds.join(everything, F.col("n") >= least_share * F.col("everything")).collect()
    return {r["kind"]: (r["inside"] + 1) / (r["n"] + 2) for r in kept}


def extract_text(pages: DataFrame, weights: dict[str, float], html: str = "html") -> DataFrame:
    """`pages` with the main text of each and its length in characters as `text` and `n_chars` (replaced if there).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by newlines. A null, empty or textless page
    gives an empty text. Whole pages are read; nothing is shuffled.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page or "", weights) for page in batch], dtype="object")

    return pages.withColumn("text", F.pandas_udf(extract, "string")(html)).withColumn("n_chars", F.length("text").cast("long"))
