"""Extract the main text of web pages: the contiguous region of tokens with the highest score.

A page is a row of tokens, words and tags.  Words score positive where labelled
pages have article text and negative where they have menus or adverts; tags
always score negative.  One linear scan finds the region with the largest sum:
the article, where text is dense and tags are rare.

Publishers label pages themselves when they mark the article as such.  All pages
with one marked article together give the weights, and these hold for every
page, marked or not.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from html import unescape
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.llm.words import text_slices

#: Elements whose content is no text of the page; the raw ones end at their end tag only.
RAW = frozenset("script style textarea title".split())
UNSEEN = RAW | frozenset("head template noscript svg math iframe object canvas audio video select datalist".split())
#: Elements around menus, page headers and footers, sidebars and forms.
AROUND = frozenset("nav header footer aside form button dialog menu".split())
#: Words in the class, id or role of elements that hold no part of an article.
AROUND_NAMES = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies disqus footer gdpr header masthead menu nav navbar navigation newsletter notice notices pagination
    popup promo promoted promotion related respond share sharing sidebar signup social sponsor sponsored subscribe widget""".split())
#: Elements that hold running text, and others that begin a block of their own.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt blockquote pre figcaption".split())
BLOCKS = PROSE | frozenset("""address article aside body caption center details dialog div dl fieldset figure footer form header hgroup
    hr html legend main menu nav ol option section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that end an open one like themselves.
ITEMS = frozenset("li dd dt td th tr option".split())
#: Elements without content or end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Share of tokens inside articles that is assumed before pages are counted, worth so many tokens of each kind.
PRIOR_SHARE = {"prose": 0.95, "text": 0.55, "link": 0.35, "tag": 0.35, "around": 0.02}
PRIOR_TOKENS = 1000
#: Bounds of a token's log-odds, and the highest score of a tag.
LOWEST, HIGHEST, TAG_HIGHEST = -1.0, 3.0, -0.05

_ATTRIBUTES = r"""((?:[^<>"']++|"[^"]*"|'[^']*')*+)"""
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*){_ATTRIBUTES}>|<[!?/a-zA-Z][^<>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ARTICLE_BODY = re.compile(r"""\bitemprop\s*=\s*["']?articleBody\b""", re.I)
_RAW_END = {name: re.compile(f"</{name}", re.I) for name in RAW}


class Token(NamedTuple):
    """A stretch of text with ``n`` words, or one tag without text."""

    kind: str  # a key of PRIOR_SHARE and the element around the text, or the tag
    n: int
    block: int
    text: str
    article: int  # number of the marked article it is in, 0 if none


class Element(NamedTuple):
    name: str
    around: bool
    unseen: bool
    article: int
    block: int  # place of the innermost block element among the open ones, this one included
    link: int  # the same for links; 0 if none


def begin(name: str, attributes: str, elements: list[Element], articles: int) -> Element:
    """The element that a start tag opens inside others, after so many marked articles."""
    outer = elements[-1]
    named = bool(attributes) and name not in ("html", "body") and any(
        not AROUND_NAMES.isdisjoint(re.split("[^a-z]+", m[1].lower())) for m in _NAMES.finditer(attributes))
    marked = not named and not outer.article and (
        name == "article" or bool(attributes) and bool(_ARTICLE_BODY.search(attributes)))
    # the header of an article has its headline, and the first article of a page is no part of what is around it
    around = named or (name in AROUND and not (name == "header" and outer.article)) or (
        outer.around and not (marked and not articles))
    return Element(name, around, outer.unseen or name in UNSEEN, articles + 1 if marked else outer.article,
                   len(elements) if name in BLOCKS else outer.block, len(elements) if name == "a" else outer.link)


def implied_end(elements: list[Element], name: str) -> int:
    """How many open elements are left when ``name`` begins: blocks end a paragraph, items and links one like themselves."""
    size, at = len(elements), elements[-1].block
    if name == "a":
        return elements[-1].link or size
    while name in BLOCKS and (elements[at].name == "p" or elements[at].name == name and name in ITEMS):
        size, at = at, elements[at - 1].block
    return size


def tokens(html: str) -> Iterator[Token]:
    """The tokens of a page in order; missing and stray end tags do no harm."""
    elements = [Element("page", False, False, 0, 0, 0)]
    n_open: dict[str, int] = defaultdict(int)
    block = articles = at = 0

    def keep(size: int) -> None:
        while len(elements) > size:
            n_open[elements.pop().name] -= 1

    def text(to: int) -> Iterator[Token]:
        here = elements[-1]
        if at < to and not here.unseen:
            words = unescape(html[at:to])
            inside = elements[here.block].name
            kind = "around" if here.around else "link" if here.link else "prose" if inside in PROSE else "text"
            yield Token(f"{kind} {inside}", len(words.split()), block, words, here.article)

    while tag := _TAG.search(html, at):
        yield from text(tag.start())
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        block += name in BLOCKS
        if tag[1]:
            if n_open[name]:
                size = len(elements) - 1
                while elements[size].name != name:
                    size -= 1
                keep(size)
        else:
            keep(1 if name == "body" else implied_end(elements, name))
            element = begin(name, tag[3], elements, articles)
            articles = max(articles, element.article)
            if name not in EMPTY:
                elements.append(element)
                n_open[name] += 1
            if name in RAW:
                end = _RAW_END[name].search(html, at)
                at = end.start() if end else len(html)
        here = elements[-1]
        if not here.unseen:
            shown = name if name in BLOCKS or name == "a" else "other"
            yield Token(f"{'around' if here.around else 'tag'} <{shown}>", 1, block, " " if name == "br" else "", here.article)
    yield from text(len(html))


def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each kind in pages with one marked article: all, and those inside it."""
    everywhere, inside = Counter(), Counter()
    for batch in batches:
        for html in batch["html"]:
            found = list(tokens(html.as_py() or ""))
            if max((t.article for t in found), default=0) == 1:
                for t in found:
                    everywhere[t.kind] += t.n
                    inside[t.kind] += t.n * t.article
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(everywhere), pa.string()), pa.array(everywhere.values(), pa.int64()), pa.array([inside[k] for k in everywhere], pa.int64())],
        ["kind", "n", "inside"])


def token_score(kind: str, n: int = 0, inside: int = 0) -> float:
    """Log-odds that a token of a kind is part of an article, within bounds."""
    share = (inside + PRIOR_SHARE[kind.split()[0]] * PRIOR_TOKENS) / (n + PRIOR_TOKENS)
    return min(max(log(share / max(1 - share, 1e-9)), LOWEST), TAG_HIGHEST if kind.endswith(">") else HIGHEST)


def learn_scores(pages: DataFrame) -> dict[str, float]:
    """The score of every kind of token, from all pages that mark one article.

    Kinds are made of a few dozen element names, so the table stays small
    however many pages there are.
    """
    counts = pages.select("html").mapInArrow(count_tokens, "kind string, n long, inside long")
    rows = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.sum("inside").alias("inside")).collect()
    return {r.kind: token_score(r.kind, r.n, r.inside) for r in rows}


def main_text(html: str, scores: dict[str, float]) -> str:
    """The text of the best region of whole blocks, without what is around articles.

    Kinds of tokens that ``scores`` lacks are added to it as :func:`token_score` has them.
    """
    totals, texts = [0.0], [[]]
    for token in tokens(html):
        if token.block >= len(totals):
            totals.append(0.0)
            texts.append([])
        if token.kind not in scores:
            scores[token.kind] = token_score(token.kind)
        totals[-1] += token.n * scores[token.kind]
        if not token.kind.startswith("around"):
            texts[-1].append(token.text)
    best = run = 0.0
    start = first = last = 0
    for i, total in enumerate(totals):
        if run <= 0:
            run, start = 0.0, i
        run += total
        if run > best:
            best, first, last = run, start, i + 1
    blocks = (" ".join("".join(own).split()) for own in texts[first:last])
    return "\n\n".join(b for b in blocks if b)


def extract_batches(batches: Iterable[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        texts = [main_text(html.as_py() or "", scores) for html in batch["html"]]
        yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))


def extract_text(pages: DataFrame, scores: dict[str, float] | None = None) -> DataFrame:
    """``page_id, url, text`` of every page; blocks of text are joined by an empty line.

    Scores are learned from ``pages`` themselves unless given.  A null or empty
    page, or one without any text, gets an empty text; an empty table gives no
    rows, and rows that repeat an id are treated like any others.
    """
    known = learn_scores(pages) if scores is None else scores
    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(partial(extract_batches, scores=known), rows.drop("html").withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of the table ``pages`` and its number of characters."""
    found = extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
