"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks at block-level tags.  A small classifier gives each block two
costs: that of calling it content and that of calling it boilerplate.  The costs are the
capacities of its edges to the two terminals of a graph.  Edges between neighbouring
blocks, and between each block and the elements around it, make it costly to label
close blocks differently.  The minimum cut (found by maximum flow) is the labelling with the
least total cost, so a short paragraph inside an article stays and a long advert in a
sidebar goes.

Pages are independent: each is labelled within its task, and nothing is shuffled.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alignsort.llm.text import text_of

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[a-zA-Z/!?](?:[^<>\"']|\"[^\"]*\"|'[^']*')*>|[^<]+|<", re.S)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SKIPPED = frozenset("script style noscript template svg title textarea select iframe object".split())
_RAW = re.compile(r"script|style|textarea|title", re.I)

# What an element's tag or its class, id and role say about the text inside it, as a cost
# added to calling that text content (above 0) or boilerplate (below 0).
_TAG_COSTS = {
    "nav": 8.0, "footer": 8.0, "aside": 8.0, "form": 8.0, "button": 8.0, "menu": 8.0, "dialog": 8.0,
    "header": 3.0, "article": -6.0, "main": -4.0, "head": 8.0,
}
_NAME_COSTS = (
    (
        re.compile(
            r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|"
            r"nav\w*|menu|breadcrumbs?|footer|sidebar|widget|related|share|sharing|social|subscribe|"
            r"newsletter|login|signup|comments?|replies|disqus|complementary|contentinfo|search)(?:$|[\s_-])",
            re.I,
        ),
        12.0,
    ),
    (re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|body)(?:$|[\s_-])", re.I), -3.0),
)
# Names that tell the state or layout of a page, as in ``has-sidebar`` or ``comments-open``, and not what the text inside is.
_STATE = re.compile(
    r"(?:^|\s)(?:has|is|with|no|without|js)[\s_-]\S*|\S*[_-](?:open|opened|closed|enabled|disabled|active|inactive|visible|hidden)(?=\s|$)", re.I
)
# The open elements that a start tag ends without an end tag, and the elements outside which it ends none.
_ROW = ("tr", "td", "th")
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select", "datalist")),
    "tr": (_ROW, ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tbody": ((*_ROW, "thead", "tbody"), ("table",)),
    "tfoot": ((*_ROW, "thead", "tbody"), ("table",)),
}
_NEIGHBOUR = 0.4
_SAME_PARENT = 0.8
_CONTAINMENT = 0.3


@dataclass
class Block:
    """A run of text between block-level tags; ``parent`` is its innermost element."""

    text: str
    parent: int
    link_chars: int
    evidence: float


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [-1])


def _element_cost(tag: str, attributes: str) -> float:
    """What the element says about its text; each kind of name counts once.  Names on the whole page say nothing."""
    cost = _TAG_COSTS.get(tag, 0.0)
    if tag in ("html", "body"):
        return cost
    for match in _NAMES.finditer(attributes):
        names = _STATE.sub(" ", next(x for x in (*match.groups(), "") if x is not None)).split()
        found = {next((c for pattern, c in _NAME_COSTS if pattern.search(name)), 0.0) for name in names}
        cost += max(found, default=0.0) or min(found, default=0.0)
    return cost


def parse(source: str) -> Page:
    """The text blocks of a page, tolerant of unclosed and stray tags.

    A closing tag ends its element and all unclosed ones inside it; one that closes
    nothing is ignored.  A paragraph, list item or table cell also ends where the next begins.
    Scripts, styles and form choices have no text.
    """
    page, text, links = Page(), [], 0
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]
    n_open: Counter[str] = Counter()
    skipped, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal links
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            page.blocks.append(Block(words, stack[-1][1], links, stack[-1][2]))
        text.clear()
        links = 0

    def leave() -> str:
        nonlocal skipped
        left = stack.pop()[0]
        n_open[left] -= 1
        skipped -= left in _SKIPPED
        return left

    def end_before(name: str) -> None:
        """End the elements that the start tag ``name`` ends."""
        if stack[-1][0] == "p":
            leave()
        ended, outside = _ENDS.get(name, ((), ()))
        if any(n_open[x] for x in ended):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in outside:
                    break
                if stack[depth][0] in ended:
                    while len(stack) > depth:
                        leave()

    while match := _TOKEN.match(source, at):
        token, at = match[0], match.end()
        tag = _TAG.match(token)
        if not tag:
            if not skipped and not token.startswith(("<!", "<?")):
                text.append(token)
                links += len(token) if in_link else 0
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name == "a":
            in_link = not closing
        if name in _INLINE:
            continue
        if not skipped:
            close_block()
        if closing:
            if n_open[name]:
                while leave() != name:
                    pass
        elif name not in _VOID and not token.endswith("/>"):
            end_before(name)
            n_open[name] += 1
            page.parents.append(stack[-1][1])
            stack.append((name, len(page.parents) - 1, stack[-1][2] + _element_cost(name, token)))
            skipped += name in _SKIPPED
            if _RAW.fullmatch(name):
                end = re.compile(f"</{name}", re.I).search(source, at)
                at = end.start() if end else len(source)
    if not skipped:
        close_block()
    return page


def block_costs(block: Block) -> tuple[float, float]:
    """The cost of calling the block content, and of calling it boilerplate."""
    words = block.text.count(" ") + 1
    linked = min(1.0, block.link_chars / len(block.text))
    score = block.evidence + 4.0 * linked - 0.5 - min(words, 40) / 20
    return max(score, 0.0), max(-score, 0.0)


class _Graph:
    """A flow network; maximum flow by Dinic's method, without recursion."""

    def __init__(self, nodes: int):
        self.edges: list[list[int]] = [[] for _ in range(nodes)]
        self.to: list[int] = []
        self.room: list[float] = []

    def link(self, a: int, b: int, forth: float, back: float) -> None:
        for u, v, room in ((a, b, forth), (b, a, back)):
            self.edges[u].append(len(self.to))
            self.to.append(v)
            self.room.append(room)

    def _levels(self, source: int) -> list[int]:
        level = [-1] * len(self.edges)
        level[source], queue = 0, deque([source])
        while queue:
            u = queue.popleft()
            for e in self.edges[u]:
                if self.room[e] > 1e-9 and level[self.to[e]] < 0:
                    level[self.to[e]] = level[u] + 1
                    queue.append(self.to[e])
        return level

    def source_side(self, source: int, sink: int) -> list[bool]:
        """After a maximum flow, the nodes still reachable from the source."""
        while (level := self._levels(source))[sink] >= 0:
            tried, path, u = [0] * len(self.edges), [], source
            while True:
                if u == sink:
                    flow = min(self.room[e] for e in path)
                    for e in path:
                        self.room[e] -= flow
                        self.room[e ^ 1] += flow
                    path, u = [], source
                elif tried[u] < len(self.edges[u]):
                    e = self.edges[u][tried[u]]
                    if self.room[e] > 1e-9 and level[self.to[e]] == level[u] + 1:
                        path.append(e)
                        u = self.to[e]
                    else:
                        tried[u] += 1
                elif path:
                    u = self.to[path.pop() ^ 1]
                    tried[u] += 1
                else:
                    break
        return [x >= 0 for x in level]


def content_blocks(page: Page) -> list[bool]:
    """For each block, whether the minimum cut leaves it on the content side."""
    n, costs = len(page.blocks), [block_costs(b) for b in page.blocks]
    if all(a == 0 for a, _ in costs):
        return [True] * n
    if all(b == 0 for _, b in costs):
        return [False] * n
    graph = _Graph(n + len(page.parents) + 2)
    source, sink = n + len(page.parents), n + len(page.parents) + 1
    for k, (block, (as_content, as_boilerplate)) in enumerate(zip(page.blocks, costs, strict=True)):
        graph.link(source, k, as_boilerplate, 0.0)
        graph.link(k, sink, as_content, 0.0)
        graph.link(k, n + block.parent, _SAME_PARENT, _SAME_PARENT)
        if k:
            graph.link(k - 1, k, _NEIGHBOUR, _NEIGHBOUR)
    for child, parent in enumerate(page.parents):
        if parent >= 0:
            graph.link(n + child, n + parent, _CONTAINMENT, _CONTAINMENT)
    return graph.source_side(source, sink)[:n]


def main_text(source: str) -> str:
    """The page's content blocks in order, joined by one space."""
    page = parse(source)
    return " ".join(b.text for b, keep in zip(page.blocks, content_blocks(page), strict=True) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded, and white space within a block becomes one space.
    A page that is null, empty or all boilerplate has the empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column("source")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), text_of("html").alias("source"))
    return rows.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
