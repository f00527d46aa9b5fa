"""Main text of web pages by minimum-cut labelling.

A page becomes its text blocks in page order. A linear classifier over markup and text
gives each block a cost for being kept and a cost for being dropped; these are the
capacities of its edges to the two terminals. Blocks next to each other, and neighbours
under one parent element, are joined by smoothness edges that are the stronger the
closer the blocks are in the document tree. The minimum cut is the cheapest labelling:
short paragraphs follow the article around them, and a notice between them does not.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*)>""", re.S
)
#: Elements whose content is never text of the page.
UNSEEN = set(
    "script style title noscript template textarea select button svg math iframe object audio video canvas".split()
)
#: Elements that run on within a line; every other one ends the block before it.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr input".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: What an element says about the text in it: above 0 for content.
BY_ELEMENT = {
    "article": 5.0, "main": 3.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0,
    "dialog": -12.0, "head": -20.0, "header": -6.0, "figure": -1.0,
}
#: Elements that never hold the article, whatever share of the page they have.
ALWAYS_FRAMES = {"nav", "footer", "aside", "menu", "dialog", "head"}
#: Words of class names, ids and roles that name a frame around the article.
FRAME_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disclaimer footer header login masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
#: Words that may go with them. Any other word changes the meaning: "no-sidebar" is no sidebar.
PLAIN_WORDS = set(
    "area bar block bottom box buttons container form global group inner item items left links list main page panel posts "
    "primary right secondary section site slot top unit wrap wrapper".split()
)
CONTENT_WORDS = set("article body content entry main post story text".split())
_HINTS = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass(eq=False)
class Node:
    """A block-level element, by its place in the document tree, with what it and its content hold."""

    above: Node | None = None
    depth: int = 0
    element: str = ""
    hint: float = 0.0
    letters: int = 0
    titles: int = 0
    leaning: float = 0.0


def distance(a: Node, b: Node) -> int:
    """Number of steps between two elements through the tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a, steps = a.above, steps + 1
        else:
            b, steps = b.above, steps + 1
    return steps


@dataclass
class Block:
    node: Node
    leaning: float
    element: str
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def names_frame(name: str) -> bool:
    """Whether a whole class name, id or role stands for a frame around the article."""
    words = set(re.findall("[a-z]+", name.lower()))
    return not words.isdisjoint(FRAME_WORDS) and words <= FRAME_WORDS | PLAIN_WORDS


def hint(element: str, attributes: str, in_article: bool) -> float:
    """How much an element's name and attributes speak for content."""
    score = 0.0 if element == "header" and in_article else BY_ELEMENT.get(element, 0.0)
    if attributes and len(attributes) > 3 and element not in ("body", "html"):
        names = " ".join(_HINTS.findall(attributes)).replace('"', " ").replace("'", " ").split()
        if any(map(names_frame, names)):
            score -= 12.0
        elif any(not CONTENT_WORDS.isdisjoint(re.findall("[a-z]+", name.lower())) for name in names):
            score += 2.0
        if _HIDDEN.search(attributes):
            score -= 12.0
    return score


def settle_leanings(nodes: list[Node]) -> None:
    """Give every element the sum of the hints from itself and what surrounds it.

    A frame does not hold most of the page's text together with its title. Where one does by
    its name, as a form or a "header" around the whole page, the name does not count.
    """
    for node in reversed(nodes[1:]):
        node.above.letters += node.letters
        node.above.titles += node.titles
    page = nodes[0]
    for node in nodes[1:]:
        holds_page = 2 * node.letters > page.letters and (node.titles > 0 or not page.titles)
        is_frame = node.hint < 0 and not (holds_page and node.element not in ALWAYS_FRAMES)
        node.leaning = node.above.leaning + (node.hint if is_frame or node.hint > 0 else 0.0)


def blocks(html: str) -> list[Block]:
    """The page's text blocks, character references decoded and white space joined."""
    found: list[Block] = []
    nodes = [Node()]
    #: Open elements: name, leaning of what runs on in the line, block-level element, whether in an article.
    opened: list[tuple[str, float, Node, bool]] = [("", 0.0, nodes[0], False)]
    n_opened: Counter[str] = Counter()
    never_closed: set[str] = set()
    current: Block | None = None
    at = 0
    last_end = html.rfind(">")

    def add(piece: str) -> None:
        nonlocal current
        if not piece:
            return
        if current is None:
            if piece.isspace():
                return
            home = next(x for x in reversed(opened) if x[0] not in INLINE)
            current = Block(home[2], opened[-1][1], home[0])
            found.append(current)
        current.parts.append(piece)
        if any(x[0] == "a" for x in opened[-3:]):
            current.linked += len(piece)

    def close(first: int) -> None:
        n_opened.subtract(name for name, *_ in opened[first:])
        del opened[first:]

    # A sign after the last ">" opens no tag; looking for its end again and again would take long.
    while mark := _MARKUP.search(html, at, last_end + 1):
        add(html[at : mark.start()])
        at = mark.end()
        if not mark[2]:
            if mark[0].startswith("<!--") and not mark[0].endswith("-->"):
                at = len(html)  # a comment that never ends
            continue
        name = mark[2].lower()
        if name not in INLINE:
            current = None
        elif name == "br":
            add(" ")
        if mark[1]:
            for i in range(len(opened) - 1, 0, -1) if n_opened[name] else ():
                if opened[i][0] == name:
                    close(i)
                    break
                if name in INLINE and opened[i][0] not in INLINE:
                    break
        elif name in UNSEEN:
            end = None if name in never_closed else re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            if not end:
                never_closed.add(name)
            at = end.end() if end else len(html) if name in ("script", "style") else at
        elif name not in VOID and not mark[3].endswith("/"):
            if name not in INLINE:  # a new block ends an open paragraph and what runs on in it
                while opened[-1][0] in INLINE or opened[-1][0] == "p" or (name == "li" == opened[-1][0]):
                    close(len(opened) - 1)
            _, in_line, node, inside = opened[-1]
            own = hint(name, mark[3], inside)
            if name in INLINE:
                in_line += own
            else:
                in_line, node = 0.0, Node(node, node.depth + 1, name, own, titles=int(name == "h1"))
                nodes.append(node)
            n_opened[name] += 1
            opened.append((name, in_line, node, inside or name == "article"))
    add(html[at:].partition("<!--")[0])
    for block in found:
        block.text = " ".join(unescape("".join(block.parts)).split())
        block.node.letters += len(block.text)
    settle_leanings(nodes)
    for block in found:
        block.leaning += block.node.leaning
    return [b for b in found if b.text]


def leaning(block: Block) -> float:
    """The classifier: the log odds that the block is content."""
    linked = min(block.linked / max(sum(map(len, block.parts)), 1), 1.0)
    n_words = block.text.count(" ") + 1
    score = block.leaning - 2.0 - 5.0 * linked + 0.9 * math.log(n_words)
    score += {"h1": 2.5, "h2": 1.0, "h3": 1.0, "p": 1.0, "pre": 1.0, "blockquote": 1.0, "li": -0.5}.get(block.element, 0.0)
    return max(min(score, 12.0), -12.0)


def smoothness(found: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours in page order and neighbours under one parent."""
    edges: list[tuple[int, int, float]] = []
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, 3.0 / (1 + distance(found[i - 1].node, block.node))))
        parent = id(block.node.above)
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, 1.0))
        last[parent] = i
    return edges


def minimum_cut(net: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays on the source's side of the minimum cut.

    ``net`` holds a node's capacity from the source where positive and to the sink where
    negative; flow that passes both needs no edge between nodes. Shortest augmenting
    paths are found level by level.
    """
    net = list(net)
    links: list[list[int]] = [[] for _ in net]
    ends, room = [], []
    for a, b, capacity in edges:
        links[a].append(len(ends))
        links[b].append(len(ends) + 1)
        ends += [b, a]
        room += [capacity, capacity]
    while True:
        level = [0 if x > 1e-9 else -1 for x in net]
        queue = deque(i for i, x in enumerate(level) if x == 0)
        reached = False
        while queue:
            i = queue.popleft()
            for e in links[i]:
                if room[e] > 1e-9 and level[ends[e]] < 0:
                    level[ends[e]] = level[i] + 1
                    reached |= net[ends[e]] < -1e-9
                    queue.append(ends[e])
        if not reached:
            return [x >= 0 for x in level]
        unused = [list(x) for x in links]
        for start in [i for i, x in enumerate(net) if x > 1e-9]:
            path: list[int] = []
            i = start
            while net[start] > 1e-9:
                if net[i] < -1e-9:
                    flow = min(net[start], -net[i], *(room[e] for e in path))
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    net[start] -= flow
                    net[i] += flow
                    path, i = [], start
                    continue
                while unused[i] and not (room[unused[i][-1]] > 1e-9 and level[ends[unused[i][-1]]] == level[i] + 1):
                    unused[i].pop()
                if unused[i]:
                    path.append(unused[i][-1])
                    i = ends[path[-1]]
                elif path:
                    i = ends[path.pop() ^ 1]
                    unused[i].pop()
                else:
                    break


def main_text(html: str | None) -> str:
    """The page's content blocks in page order, joined by blank lines; empty if none."""
    found = blocks(html or "")
    if not found:
        return ""
    kept = minimum_cut([leaning(b) for b in found], smoothness(found))
    return "\n\n".join(b.text for b, keep in zip(found, kept, strict=True) if keep)


def extract_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; null and empty pages give ''.

    A column of the same name is replaced.
    """

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return sources.map(main_text, na_action=None)

    return pages.withColumn(column, extract(html))
