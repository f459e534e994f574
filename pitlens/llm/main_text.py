"""The main text of web pages, by boosted trees over the nodes of the page.

A page becomes a tree of its block elements. Each node is scored from
its tag, its attribute words, the density of text and links below it, its depth
and its place among its siblings. The best consistent choice is then decoded
from the root: what lies below a dropped node is dropped with it.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlens.llm.boosted_trees import BoostedTrees, fit_trees

# A "<" outside quotes ends a tag that was never closed, so broken markup is not scanned again and again.
_INSIDE = r"(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^<>]*+>|<\?[^<>]*+>"
    rf"|<svg(?=[\s/]){_INSIDE}(?<=/)>"  # has no end tag
    rf"|<(?P<raw>script|style|title|textarea|template|noscript|svg|iframe|select)\b{_INSIDE}>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>{_INSIDE})>"
    r"|(?P<text>[^<]+|<)", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = frozenset("p blockquote pre figcaption dd dt".split())
LISTS = frozenset("ul ol li dl".split())
CONTAINERS = frozenset("html body div section table thead tbody tr td th figure center details summary".split())
CENTRAL = frozenset("article main".split())
SURROUNDING = frozenset("nav footer aside header form menu dialog fieldset button label".split())
BLOCKS = HEADINGS | PROSE | LISTS | CONTAINERS | CENTRAL | SURROUNDING

#: Words in attributes that name what surrounds an article.
SURROUNDING_WORDS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disqus footer form gdpr header login menu modal nav navbar navigation
    newsletter notice popup promo promoted recommended related replies reply respond search share sharing
    sidebar signup social sponsor sponsored subscribe tags toolbar widget""".split())
#: Words in attributes that name the article itself.
CENTRAL_WORDS = frozenset("""article body content entry main post prose story text""".split())


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    surrounding: int  # words and tags naming surroundings, here
    central: int
    above: tuple[int, int] = (0, 0)  # the same, over all ancestors
    children: list[int] = field(default_factory=list)
    own: int = 0  # characters of its own text
    chars: int = 0  # with all below, as the counts that follow
    linked: int = 0
    stops: int = 0
    below: int = 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its text runs in order.

    Inline elements are part of the text around them. Paragraphs, list
    items and cells end where the next begins; unknown end tags are ignored.
    """
    nodes, runs = [Node("html", -1, 0, 0, 0)], []
    stack, words, links = [0], [], 0

    def close_run() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            runs.append((stack[-1], text))

    for token in _TOKEN.finditer(page):
        if text := token["text"]:
            words.append(text)
            node = nodes[stack[-1]]
            size = len(text.strip())
            node.own += size
            node.chars += size
            node.linked += size if links else 0
            node.stops += sum(map(text.count, ".,;!?"))
            continue
        tag = (token["tag"] or "").lower()
        if tag == "a":
            links = 0 if token["end"] else 1
        elif tag == "br":
            words.append(" ")
        if tag not in BLOCKS or tag == "html":
            continue
        close_run()
        links = 0
        if token["end"]:
            if any(nodes[i].tag == tag for i in stack):
                while nodes[stack.pop()].tag != tag:
                    pass
                stack = stack or [0]
            continue
        if nodes[stack[-1]].tag == "p" or tag == nodes[stack[-1]].tag and tag in ("li", "td", "tr", "dd", "dt"):
            stack.pop()
        parent = nodes[stack[-1]]
        named = {w.lower() for a in _ATTRIBUTE.findall(token["attributes"]) for w in _WORD.findall(a)}
        nodes.append(Node(tag, stack[-1], parent.depth + 1,
                          len(named & SURROUNDING_WORDS) + (tag in SURROUNDING),
                          len(named & CENTRAL_WORDS) + (tag in CENTRAL),
                          (parent.above[0] + parent.surrounding, parent.above[1] + parent.central)))
        parent.children.append(len(nodes) - 1)
        stack.append(len(nodes) - 1)
    close_run()
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        if i:
            up = nodes[node.parent]
            up.chars += node.chars
            up.linked += node.linked
            up.stops += node.stops
            up.below += node.below + 1
    return nodes, runs


def node_features(nodes: list[Node]) -> list[tuple[float, ...]]:
    whole = nodes[0].chars + 1
    rows = []
    for i, node in enumerate(nodes):
        siblings = nodes[node.parent].children if i else [0]
        place = (i - siblings[0]) / (siblings[-1] - siblings[0] + 1)
        rows.append((
            node.depth, len(siblings), place, len(node.children), math.log1p(node.own),
            math.log1p(node.chars), node.chars / whole, node.linked / (node.chars + 1),
            node.chars / (node.below + 1), node.stops / (node.chars + 1),
            node.tag in HEADINGS, node.tag in PROSE, node.tag in LISTS, node.tag in CENTRAL,
            node.tag in SURROUNDING, node.surrounding, node.central, *node.above))
    return rows


def decode(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes in which every kept node's parent is kept."""
    worth = log_odds.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        worth[nodes[i].parent] += max(worth[i], 0.0)
    kept = [worth[0] > 0]
    for i in range(1, len(nodes)):
        kept.append(kept[nodes[i].parent] and worth[i] > 0)
    return kept


_MARK = "\ue000"  # a private character that marks article text in training pages


def practice_page(texts: list[str], draw: random.Random) -> str:
    """A page in a random layout, its article's blocks marked, filled with ``texts``."""
    def words(most: int) -> str:
        return html.escape(" ".join(draw.choice(texts).split()[:draw.randint(1, most)]))

    def wrap(tag: str, inside: str, named: str = "") -> str:
        attribute = f' {draw.choice(["class", "id"])}="{named}"' if named else ""
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def link_list() -> str:
        return wrap("ul", "".join(wrap("li", f'<a href="/">{words(3)}</a>') for _ in range(draw.randint(2, 9))))

    def prose(mark: str = "") -> str:
        kind = draw.choices(["p", "h2", "blockquote", "ul", "pre", "div"], [12, 2, 1, 1, 1, 1])[0]
        if kind == "ul":
            return wrap("ul", "".join(wrap("li", mark + words(20)) for _ in range(draw.randint(1, 5))))
        return wrap(kind, mark + words(8 if kind == "h2" else draw.choice([3, 30, 150])))

    def surrounding(named: list[str], tags: list[str]) -> str:
        inside = draw.choice([link_list, lambda: words(25), lambda: wrap("p", words(60)),
                              lambda: wrap("h3", words(4)) + link_list()])()
        return wrap(draw.choice(tags), inside, draw.choice(named))

    def comments() -> str:
        said = "".join(wrap("div", wrap("p", words(80)), draw.choice(["comment", "reply", ""]))
                       for _ in range(draw.randint(1, 6)))
        return wrap(draw.choice(["div", "section"]), wrap("h3", words(3)) + said,
                    draw.choice(["comments", "comment-list", "disqus", "replies"]))

    aside = [lambda: surrounding(["ad", "advert banner", "sponsored", "promo"], ["div", "aside"]),
             lambda: surrounding(["cookie-notice", "newsletter signup", "popup"], ["div", "form"]),
             lambda: surrounding(["share", "related posts", "social"], ["div", "section"])]
    blocks = [wrap("h1", _MARK + words(10))] * draw.choice([0, 1, 1])
    for _ in range(draw.choice([0, 1, 3, 8, 20])):
        blocks.append(prose(_MARK) if draw.random() < 0.95 else draw.choice(aside)())
    if draw.random() < 0.3 and len(blocks) > 1:
        blocks[0] = wrap("header", blocks[0])
    tag, named = draw.choice([("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", ""),
                              ("div", "entry-content"), ("div", "post-body"), ("section", "story"), ("td", "")])
    article = wrap(tag, "".join(blocks), named)
    before = [lambda: wrap("nav", link_list()), lambda: surrounding(["header", "navbar", "menu", ""], ["header", "nav"]),
              *aside]
    after = [comments, lambda: surrounding(["sidebar", "widget", ""], ["aside"]), *aside,
             lambda: surrounding(["sidebar", "widget"], ["div"])]
    page = "".join(p() for p in before if draw.random() < 0.5) + article + "".join(
        p() for p in after if draw.random() < 0.4)
    if draw.random() < 0.4:
        page = wrap("div", page, draw.choice(["page", "wrapper", "container", "main"]))
    return f"<html><body>{page}{wrap('footer', words(12)) if draw.random() < 0.8 else ''}</body></html>"


def sampled_texts(pages: DataFrame, sample: int = 300) -> list[str]:
    """All texts of at most ``sample`` whole pages: those with the smallest hashes of their ids."""
    rows = (pages.select("page_id", "html").filter("html IS NOT NULL")
            .orderBy(F.xxhash64("page_id"), "page_id").limit(sample).toLocalIterator())
    return [text for row in rows for _, text in parse(row.html)[1]]


def train(pages: DataFrame, sample: int = 300, layouts: int = 900, seed: int = 5) -> BoostedTrees:
    """Fit the trees on ``layouts`` practice pages.

    They are filled with text of at most ``sample`` pages, so lengths and punctuation
    are the corpus's own.
    """
    texts = sampled_texts(pages, sample) or ["text"]
    draw, features, labels = random.Random(seed), [], []
    for _ in range(layouts):
        nodes, runs = parse(practice_page(texts, draw))
        central = [False] * len(nodes)
        for i, text in runs:
            while _MARK in text and not central[i]:
                central[i], i = True, max(nodes[i].parent, 0)
        features += node_features(nodes)
        labels += central
    return fit_trees(np.array(features, float), np.array(labels, float))


def main_texts(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    ``text`` holds the article's blocks in page order, separated by an empty
    line, with character references decoded and white space collapsed. It is
    empty for a page without an article, and for a NULL or empty page.
    """
    trees = model or train(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 200):
                batch = whole.slice(first, 200)
                parsed = [parse(page.as_py() or "") for page in batch.column(2)]
                odds = trees.log_odds(np.array([r for nodes, _ in parsed for r in node_features(nodes)], float))
                texts, start = [], 0
                for nodes, runs in parsed:
                    kept = decode(nodes, odds[start:start + len(nodes)])
                    texts.append("\n\n".join(text for i, text in runs if kept[i]))
                    start += len(nodes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id bigint, url string, text string")
