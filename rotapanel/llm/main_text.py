"""Extract the main text of web pages with a tree-structured graphical model.

Every element of a page's tree is either content or not. Features of the element (tag,
words in class and id, share of text in links) speak for one or the other, and
parent and child tend to agree. Messages passed from the leaves to the root and back give
each element's exact marginal probability. Text is kept where it is 0.5 or more.

The weights are trained on the labelled pages in :data:`LABELLED_PAGES`.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown or is no text of the page.
HIDDEN = set("script style noscript template title head svg math iframe object select option textarea button canvas".split())
#: Start tags that end an open element of the same group, up to the nearest element of the third column.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
PARAGRAPH = {"p"}, BLOCKS - {"p"}
WORD = re.compile(r"[a-z]+")
#: Words in class, id and role, by what they say about an element.
CLUES = {
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs pagination pager toc tabs skip",
    "frame": "header footer masthead banner copyright legal imprint bottom topbar",
    "side": "sidebar side aside related widget recommended more trending teaser promo newsletter subscribe tags",
    "notice": "cookie cookies consent notice alert popup modal overlay gdpr privacy disclaimer message",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promotion banner",
    "comment": "comment comments reply replies discussion disqus respond reader feedback",
    "share": "share social sharing follow login signup search form",
    "content": "content article post entry story main body text blog page",
}
NO_CLUES: frozenset[str] = frozenset()
CLUE_OF = {word: clue for clue, words in CLUES.items() for word in words.split()}
#: Words for an article; a longer name that starts with one speaks of a part of it, which its last word tells.
STORY = set("article post entry story".split())
#: Last words that tell nothing.
BOXES = set("container wrapper wrap inner box list block area slot unit section item items links".split())


def clues_of(name: str) -> set[str]:
    """Clues in one class name: of all its words, or of the last where it names a part of an article.

    So ``story-ad-free`` is no advert and ``post-comments`` is comments. An article's header holds its title.
    A name that says "content" along with something else, such as ``page-header``, means the latter.
    """
    words = WORD.findall(name)
    if len(words) > 1 and words[0] in STORY:
        last = next((word for word in reversed(words[1:]) if word not in BOXES), words[0])
        words = [words[0]] if last == "header" else [words[0], last]
    clues = {CLUE_OF[word] for word in words if word in CLUE_OF}
    return clues - {"content"} if len(clues) > 1 else clues

#: Made-up pages for training; data-x="1" and "0" label an element and what is in it as content or not.
LABELLED_PAGES = (
    '<body data-x="1"><nav data-x="0"><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><div class="ad" '
    'data-x="0">Buy shoes now.</div><article><h1>Rain ahead</h1><p>It will rain in the north for most of the week.</p><p>Dry '
    'days follow.</p></article><footer data-x="0">&copy; Daily. All rights.</footer></body>',
    '<body data-x="1"><header data-x="0"><p>The Example</p><form><p>Search here</p></form></header><main><h1>Bread</h1><p>Mix '
    'flour and water, then wait for an hour.</p><ul><li>500 g flour</li><li>300 g water</li></ul><blockquote>Patience.'
    '</blockquote></main><aside data-x="0"><h2>Related</h2><p>More recipes of the week for you.</p></aside></body>',
    '<body data-x="1"><div id="cookie-notice" data-x="0"><p>We use cookies to improve this site for you.</p></div><div '
    'class="content"><h2>Match report</h2><p>The home side won after a long second half with <a href="/x">two goals</a>.</p>'
    '<table><tr><td>Goals</td><td>2</td></tr></table></div><div class="comments" data-x="0"><p>Great match, I was there '
    'with my family!</p><p>Me too.</p></div></body>',
    '<body data-x="1"><div class="menu" data-x="0"><a href="/a">One</a> <a href="/b">Two</a></div><div class="page"><div '
    'class="sidebar" data-x="0"><p>Popular posts this month and last month.</p></div><div class="post"><h1>On maps</h1><p>Old '
    'maps show more than roads and rivers.</p><div><p>They show what people feared.</p></div></div></div><div class="footer" '
    'data-x="0"><p>Contact us at any time.</p></div></body>',
    '<body data-x="1"><article><header><h1>Title of it</h1></header><p>A first paragraph of some length for the reader.</p>'
    '<section><h2>Part two</h2><p>And another one.</p></section><div class="share social" data-x="0"><p>Share this story'
    '</p></div><section id="comments" data-x="0"><h3>Comments</h3><p>I do not agree with this at all, sorry.</p></section>'
    '</article><div class="advertisement" data-x="0"><p>Our sponsor sells the best chairs in town.</p></div></body>',
    '<body data-x="1"><p>Just a page with plain text and nothing else on it.</p><p>Second line.</p></body>',
    '<body data-x="1"><div><div><p>Plain boxes hold this text, as many old pages do.</p></div></div><form data-x="0"><p>Your '
    'name and address please</p></form><div class="newsletter" data-x="0"><p>Subscribe to our letter today.</p></div></body>',
)


@dataclass
class Node:
    """An element: its place in the tree, and what stands directly in it, text and child numbers in page order."""

    tag: str
    parent: int
    clues: frozenset[str]
    label: int | None = None
    parts: list[str | int] = field(default_factory=list)


class Tree(HTMLParser):
    """Reads markup, well-formed or not, into a list of nodes in page order; node 0 is the document."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("document", -1, frozenset())]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.feed(html)
        self.close()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def end_from(self, depth: int) -> None:
        """End the open element at ``depth`` and all in it."""
        self.open_tags.subtract(self.nodes[i].tag for i in self.open[depth:])
        del self.open[depth:]

    def close_until(self, tags: set[str], stop: set[str]) -> None:
        """End the outermost open element in ``tags`` that no element in ``stop`` separates from here."""
        found = None
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.nodes[self.open[depth]].tag
            if tag in stop:
                break
            if tag in tags:
                found = depth
        if found:
            self.end_from(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:  # a new block ends an open paragraph
            self.close_until(*PARAGRAPH)
        if tag in CLOSES:
            self.close_until(*CLOSES[tag])
        named, clues = dict(attrs), NO_CLUES
        if named:
            names = " ".join(named.get(key) or "" for key in ("class", "id", "role")).lower().split()
            clues = frozenset().union(*map(clues_of, names))
        parent = self.nodes[self.open[-1]]
        label = int(named["data-x"]) if named.get("data-x") in ("0", "1") else parent.label
        self.nodes.append(Node(tag, self.open[-1], clues, label))
        parent.parts.append(len(self.nodes) - 1)
        if tag not in VOID:
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag] > 0:
            self.end_from(next(d for d in range(len(self.open) - 1, 0, -1) if self.nodes[self.open[d]].tag == tag))

    def handle_data(self, data: str) -> None:
        self.nodes[self.open[-1]].parts.append(data)


TAGS = {
    "nav": "nav",
    "menu": "nav",
    "footer": "footer",
    "header": "header",
    "aside": "aside",
    "form": "form",
    "dialog": "form",
    "article": "article",
    "main": "article",
}
#: These hold the whole page and so its content; a fixed weight says so.
PAGE, PAGE_WEIGHT = {"document", "html", "body"}, 30.0
#: An element without features says nothing of its own and follows its parent, however many such children there are.
FEATURES = ["page", *sorted({f"tag {group}" for group in TAGS.values()}), *(f"clue {clue}" for clue in CLUES), "links"]
POSITION = {name: i for i, name in enumerate(FEATURES)}


def features(nodes: list[Node]) -> np.ndarray:
    """Feature rows of the nodes."""
    chars, linked = [0] * len(nodes), [0] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        chars[i] += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if node.tag == "a":
            linked[i] = chars[i]
        if i and node.tag not in HIDDEN:
            chars[node.parent] += chars[i]
            linked[node.parent] += linked[i]
    rows = np.zeros((len(nodes), len(FEATURES)))
    rows[:, 0] = [node.tag in PAGE for node in nodes]
    for i, node in enumerate(nodes):
        if node.tag in TAGS:
            rows[i, POSITION[f"tag {TAGS[node.tag]}"]] = 1
        for clue in node.clues:
            rows[i, POSITION[f"clue {clue}"]] = 1
    blocks = np.array([node.tag in BLOCKS for node in nodes])
    rows[:, POSITION["links"]] = np.maximum(2 * np.array(linked) / np.maximum(chars, 1) - 1, 0) * blocks
    return rows


def marginals(nodes: list[Node], scores: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray]:
    """Probability of content for every node, and of agreement with its parent, by sum-product messages.

    ``scores`` are the nodes' log-odds, ``agree`` the log-weight of a child having its parent's label.
    """
    e = float(np.exp(agree))
    own = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    up = [[1 - p, p] for p in own.tolist()]  # a node's evidence with all below it
    sent: list[list[float]] = [[1.0, 1.0] for _ in nodes]
    for i in range(len(nodes) - 1, 0, -1):  # children come behind their parents
        off, on = up[i]
        total = (off + on) * (1 + e)
        sent[i] = [(off * e + on) / total, (off + on * e) / total]
        above = up[nodes[i].parent]
        off, on = above[0] * sent[i][0], above[1] * sent[i][1]
        above[0], above[1] = off / (off + on), on / (off + on)
    content, same = [1.0] * len(nodes), [1.0] * len(nodes)
    content[0] = up[0][1] / (up[0][0] + up[0][1])
    for i in range(1, len(nodes)):
        whole = content[nodes[i].parent]
        off, on = up[i]
        # The parent without this child's message, and both labels of the child with each of it.
        rest_off, rest_on = (1 - whole) / sent[i][0], whole / sent[i][1]
        both_off, both_on = rest_off * off * e, rest_on * on * e
        turned_on, turned_off = rest_off * on, rest_on * off
        total = both_off + both_on + turned_on + turned_off
        content[i] = (both_on + turned_on) / total
        same[i] = (both_off + both_on) / total
    return np.array(content), np.array(same)


@lru_cache(maxsize=1)
def trained(steps: int = 600, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and agreement that make the labels of the training pages likeliest, with a small penalty on their size."""
    pages = [Tree(page).nodes[1:] for page in LABELLED_PAGES]
    for nodes in pages:
        for node in nodes:
            node.parent -= 1
            node.parts = [part - 1 if isinstance(part, int) else part for part in node.parts]
    rows = [features(nodes) for nodes in pages]
    labels = [np.array([node.label for node in nodes], dtype=float) for nodes in pages]
    same = [np.array([y[n.parent] == y[i] if i else True for i, n in enumerate(nodes)]) for nodes, y in zip(pages, labels)]
    weights, agree = np.zeros(len(FEATURES)), 1.0
    weights[0] = PAGE_WEIGHT
    for _ in range(steps):
        slope, bend = -0.003 * weights, -0.003 * agree
        for nodes, x, y, s in zip(pages, rows, labels, same):
            content, together = marginals(nodes, x @ weights, agree)
            slope += x.T @ (y - content) / len(pages)
            bend += float((s - together).sum()) / len(pages)
        weights[1:] += rate * slope[1:]
        agree += rate * bend
    return weights, agree


def main_text(html: str | None) -> str:
    """Main text of a page, an empty line between blocks; empty for a null or empty page."""
    if not html:
        return ""
    nodes = Tree(html).nodes
    weights, agree = trained()
    content = marginals(nodes, features(nodes) @ weights, agree)[0].tolist()
    blocks: list[list[str]] = [[]]
    todo: list[tuple[int, str | int]] = [(0, 0)]  # (element, its text or child), last first; a negative child ends a block
    while todo:
        owner, part = todo.pop()
        if isinstance(part, str):
            if content[owner] >= 0.5:
                blocks[-1].append(part)
            continue
        if part < 0:
            blocks.append([])
            continue
        node = nodes[part]
        if node.tag in HIDDEN:
            continue
        if node.tag == "br":
            blocks[-1].append(" ")
        if node.tag in BLOCKS:
            blocks.append([])
            todo.append((part, -1))
        todo.extend((part, own) for own in reversed(node.parts))
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(line for line in lines if line)


def extract_main_text(html: Column) -> Column:
    """:func:`main_text` of a column of pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
