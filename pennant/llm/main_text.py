"""The main text of web pages by a minimum cut between content and boilerplate.

A page's text blocks are the nodes of a graph.  A small linear classifier gives
each block a cost for either label; these are the capacities of its edges to
the two terminals.  Blocks that follow each other, and blocks of the same
parent element, are joined by edges that cost something to cut.  The minimum
cut is the labelling with the least total cost, so that a short line between
two paragraphs of an article stays with them.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*)>|<[!?][^<>]*>", re.S)
_ATTRIBUTES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_SPACE = re.compile(r"\s+")

#: Elements whose content is never shown as text.
_UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "svg", "iframe", "object"}
#: Elements that stand inside a line; all others begin a new block.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

#: What speaks for (above 0) or against (below 0) content, in units of cost.
_ELEMENTS = {"article": 3.0, "main": 3.0, "h1": 1.5, "nav": -8.0, "footer": -8.0, "aside": -8.0, "form": -8.0, "button": -8.0, "menu": -8.0, "dialog": -8.0}
#: A page header holds no article; the header of an article may hold its title.
_PAGE_HEADER = -8.0
#: Words in class, id or role that name boilerplate.
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|gdpr|popup|modal|nav(?:bar|igation)?|menu|breadcrumbs?"
    r"|side-?bar|footer|header|masthead|comments?|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|login|signup|search|widget|pagination|contentinfo|complementary)(?:$|[\s_-])", re.I)
_NAMED = -8.0
_HEADING = re.compile(r"h[1-6]")
#: What such a name costs on a container that holds the page's text, as in "content-with-sidebar".
_NAMED_WRAPPER = -0.4
#: What a name costs inside the article if boilerplate is only a part of it, as in "notice-board".
_NAMED_IN_PART = -2.5
_BIAS, _WORDS, _LINKS = -0.5, 1.5, -5.0
#: What link text inside the article gets back of its cost: articles name their sources.
_LINKS_IN_ARTICLE = 3.0
#: Cost of parting neighbours, and blocks of one parent.
_NEIGHBOURS, _SIBLINGS = 0.4, 0.3
_LEAST_FLOW = 1e-9


@dataclass
class Block:
    """A line of text, how much of it is link text, its parent element and what its ancestors say.

    ``named`` has the ancestors whose names speak of boilerplate, ``article``
    the outermost article or main element; 0 is none.
    """

    text: str
    links: int
    parent: int
    evidence: float = field(default=0.0)
    named: tuple[int, ...] = ()
    article: int = 0

    def cost(self) -> float:
        """Above 0: what calling the block boilerplate costs; below 0: what calling it content does."""
        words = self.text.count(" ") + 1
        return _BIAS + _WORDS * min(words, 20) / 20 + _LINKS * min(1.0, self.links / len(self.text)) + self.evidence


def _evidence(name: str, inherited: float, in_article: bool) -> float:
    value = _ELEMENTS.get(name, 0.0) if inherited > _NAMED else 0.0
    if name == "header" and not in_article:
        value = _PAGE_HEADER
    return inherited + value


def _named(name: str, attributes: str) -> str:
    """How an element's names speak of boilerplate: 'whole' if one of them is such a word, 'part' if it has one, or ''."""
    if not attributes or name in ("html", "body", "article", "main"):
        return ""
    names = [v.strip("\"'") for _, v in _ATTRIBUTES.findall(attributes)]
    if not any(map(_NAMES.search, names)):
        return ""
    whole = any((found := _NAMES.search(word)) and found[0] == word for value in names for word in value.split())
    return "whole" if whole and not _HEADING.fullmatch(name) else "part"


def _weigh_names(blocks: list[Block], above: dict[int, tuple[int, ...]], in_part: set[int]) -> None:
    """Adds what the names of ancestors cost, and takes off what links cost inside the longest article.

    A name rules its container out, unless most of the page's text lies there.
    Where that includes the longest article, only the containers around the
    article are spared, and comments beside it are not.  Inside that article a
    name that speaks of boilerplate only in part is a cost like others.
    ``above`` has the named ancestors of each outermost article, and ``in_part``
    the elements with such names.
    """
    articles, containers = Counter(), Counter()
    for block in blocks:
        size = len(block.text) - block.links if block.evidence > _NAMED / 2 else 0
        articles[block.article] += size
        containers.update(dict.fromkeys(block.named, size))
    total = sum(articles.values())
    del articles[0]
    longest = max(articles, key=articles.__getitem__, default=0)
    if longest and (not above[longest] or 2 * containers[above[longest][0]] >= total):
        wrappers = set(above[longest])
    else:
        wrappers = {k for k, size in containers.items() if 2 * size > total}
    for block in blocks:
        inside = longest and block.article == longest
        block.evidence += sum(
            _NAMED_WRAPPER if k in wrappers else _NAMED_IN_PART if inside and k in in_part and k not in above[longest] else _NAMED for k in block.named)
        if inside:
            block.evidence += _LINKS_IN_ARTICLE * min(1.0, block.links / len(block.text))


def text_blocks(page: str) -> list[Block]:
    """The visible lines of a page, in page order."""
    blocks: list[Block] = []
    # Name, evidence, number, outermost article and named ancestors of each open element.
    stack: list[tuple[str, float, int, int, tuple[int, ...]]] = [("", 0.0, 0, 0, ())]
    above_article: dict[int, tuple[int, ...]] = {}
    in_part: set[int] = set()
    opened: Counter[str] = Counter()
    parts: list[str] = []
    links = count = anchors = 0

    def end_block() -> None:
        nonlocal links
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            holder = next(e for e in reversed(stack) if e[0] not in _INLINE)
            blocks.append(Block(text, min(links, len(text)), holder[2], stack[-1][1], stack[-1][4], stack[-1][3]))
        parts.clear()
        links = 0

    def close(depth: int) -> None:
        nonlocal anchors
        anchors -= sum(e[0] == "a" for e in stack[depth:])
        opened.subtract(e[0] for e in stack[depth:])
        del stack[depth:]

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        parts.append(text)
        links += len(text) if anchors else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            parts.append(" ")
        if name not in _INLINE:
            end_block()
        if tag[1]:
            if opened[name] > 0:
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name))
        elif name in _UNSEEN:
            closing = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = closing.end() if closing else len(page)
        elif name not in _VOID:
            if name in _CLOSES_PARAGRAPH:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] not in _INLINE), 0)
                if stack[depth][0] == "p":
                    close(depth)
            elif name == "li" and opened["li"] > 0:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] in ("li", "ul", "ol", "menu")), 0)
                if stack[depth][0] == "li":
                    close(depth)
            count += 1
            anchors += name == "a"
            above = stack[-1]
            article = above[3] or (count if name in ("article", "main") else 0)
            if article == count:
                above_article[count] = above[4]
            kind = _named(name, tag[3])
            named = (*above[4], count) if kind else above[4]
            if kind == "part":
                in_part.add(count)
            opened[name] += 1
            stack.append((name, _evidence(name, above[1], above[3] > 0), count, article, named))
    end_block()
    _weigh_names(blocks, above_article, in_part)
    return blocks


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the content side when the flow between the terminals is greatest.

    A node with a cost above 0 is joined to the content terminal with that
    capacity, one below 0 to the other; edges hold in both directions.  In each
    turn all shortest augmenting paths are filled together.  Blocks exchange
    flow with those near them, so a few turns do for a page of any length.
    """
    ends: list[list[int]] = [[] for _ in costs]
    target, room = [], []
    for a, b, capacity in edges:
        ends[a].append(len(target))
        ends[b].append(len(target) + 1)
        target += [b, a]
        room += [capacity, capacity]
    supply, drain = [max(c, 0.0) for c in costs], [max(-c, 0.0) for c in costs]
    while True:
        # Steps from the content terminal, up to the nearest nodes that can still drain.
        steps = {k: 0 for k, s in enumerate(supply) if s > _LEAST_FLOW}
        queue, nearest = deque(steps), None
        while queue:
            node = queue.popleft()
            if drain[node] > _LEAST_FLOW and nearest is None:
                nearest = steps[node]
            if nearest is not None:
                continue
            for edge in ends[node]:
                if room[edge] > _LEAST_FLOW and target[edge] not in steps:
                    steps[target[edge]] = steps[node] + 1
                    queue.append(target[edge])
        if nearest is None:
            return [k in steps for k in range(len(costs))]
        tried = dict.fromkeys(steps, 0)  # edges of a node that lead no further in this turn
        for source in [k for k, step in steps.items() if step == 0]:
            path, node = [], source
            while supply[source] > _LEAST_FLOW:
                if steps[node] == nearest and drain[node] > _LEAST_FLOW:
                    flow = min([supply[source], drain[node], *(room[e] for e in path)])
                    supply[source] -= flow
                    drain[node] -= flow
                    for edge in path:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    path, node = [], source
                    continue
                while tried[node] < len(ends[node]):
                    edge = ends[node][tried[node]]
                    if steps[node] < nearest and room[edge] > _LEAST_FLOW and steps.get(target[edge]) == steps[node] + 1:
                        path.append(edge)
                        node = target[edge]
                        break
                    tried[node] += 1
                else:
                    if not path:
                        break
                    node = target[path.pop() ^ 1]
                    tried[node] += 1


def main_text(page: str | None) -> str:
    """The page's content blocks, one to a line; empty if it has none."""
    blocks = text_blocks(page or "")
    edges = [(k, k + 1, _NEIGHBOURS) for k in range(len(blocks) - 1)]
    latest: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if block.parent in latest:
            edges.append((latest[block.parent], k, _SIBLINGS))
        latest[block.parent] = k
    content = minimum_cut([b.cost() for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the html. Null html gives an empty text."""
    keep = [c for c in pages.columns if c not in (html_col, out_col)]
    schema = pages.select(*keep).withColumn(out_col, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(len(keep))], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(k) for k in range(len(keep))] + [texts], names=[*keep, out_col])

    return pages.select(*keep, F.col(html_col).alias("html to read")).mapInArrow(run, schema)
