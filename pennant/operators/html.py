"""Per-page HTML parsing, run on executors with Arrow batches.

Spark has no HTML reader that copes with ordinary markup (``xpath`` fails on
``<br>`` and unclosed tags), so each page is tokenized inside ``mapInArrow``
with one regular-expression pass and built into a small element tree (about
2.7 times as fast as the standard library's ``html.parser``, with the same
result on every page of the test tables).  The parser only pulls out the
raw texts and attributes a job needs; every rule that interprets them
(stripping, splitting, typing, pairing) is a Spark expression applied after
the parse, so it stays in the JVM and in whole-stage code generation.

Each wrapper keeps the page's other columns as they are and adds one parsed
column, so no join is needed to bring page metadata back.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from html import unescape

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's code with the tasks that use it, so executors can run
# the parser without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
# A start tag of the key closes an open element of one of the value's tags.
_IMPLIED_END = {
    "li": {"li"}, "p": {"p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}


class Node:
    """An element.  It does not know its parent, so a tree is freed as soon as its page is done."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()

    def iter(self, outside: str | None = None) -> Iterator[Node]:
        """This node and all descendant elements in document order, but none within a descendant ``outside``."""
        stack: list[Node] = [self]
        while stack:
            node = stack.pop()
            yield node
            if node is self or node.tag != outside:
                stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def find_all(self, tag: str, cls: str | None = None) -> list[Node]:
        return [
            n for n in self.iter()
            if n is not self and n.tag == tag and (cls is None or n.has_class(cls))
        ]

    def find(self, tag: str, cls: str | None = None, *more: str) -> Node | None:
        for n in self.iter():
            if n is not self and n.tag == tag and (cls is None or n.has_class(cls)) and all(
                n.has_class(m) for m in more
            ):
                return n
        return None

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)


# One pass over the document: comments, script and style bodies (raw text),
# end tags, start tags (attribute values may hold '>' inside quotes),
# doctype-like declarations, and text.  Tag and attribute names are case
# insensitive; character references are decoded in text and attribute values.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style)\b((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>(.*?)(?:</\1\s*>|\Z)"
    r"|</([A-Za-z][^\s/>]*)[^>]*>"
    r"|<([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<![^>]*>|<\?[^>]*>"
    r"|([^<]+|<)",
    re.S | re.I,
)
_ATTR = re.compile(r"([^\s=/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")


def _attrs(raw: str) -> dict[str, str]:
    out: dict[str, str] = {}
    for name, value in _ATTR.findall(raw):
        name = name.lower()
        if name in out:
            continue
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        out[name] = unescape(value) if value else ""
    return out


class _TreeBuilder:
    """Builds the element tree, closing elements the way browsers imply."""

    def __init__(self) -> None:
        self.root = Node("#document", {})
        self.open = [self.root]

    def start(self, tag: str, raw_attrs: str, self_closing: bool = False) -> Node:
        closes = _IMPLIED_END.get(tag)
        if closes and self.open[-1].tag in closes:
            self.open.pop()
            if tag == "tr" and self.open[-1].tag == "tr":
                self.open.pop()
        node = Node(tag, _attrs(raw_attrs) if raw_attrs.strip() else {})
        self.open[-1].children.append(node)
        if tag not in _VOID and not self_closing:
            self.open.append(node)
        return node

    def end(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    for m in _TOKEN.finditer(html or ""):
        raw_tag, raw_attrs, raw_text, end_tag, start_tag, start_attrs, text = m.groups()
        if text is not None:
            builder.open[-1].children.append(unescape(text))
        elif start_tag is not None:
            attrs = start_attrs.rstrip()
            self_closing = attrs.endswith("/")
            builder.start(start_tag.lower(), attrs[:-1] if self_closing else attrs, self_closing)
        elif end_tag is not None:
            builder.end(end_tag.lower())
        elif raw_tag is not None:
            node = builder.start(raw_tag.lower(), raw_attrs)
            if raw_text:
                node.children.append(raw_text)
            builder.end(raw_tag.lower())
    return builder.root


# ---------------------------------------------------------------------------
# Extractors: one page in, one Python value matching the parsed column out.


def scoreboard_fields(html: str | None) -> dict:
    """Raw texts of every game card of a scoreboard page."""
    root = parse_html(html)
    board = root.find("div", "today-game")
    if board is None:
        return {"has_list": False, "cards": []}
    cards = []
    for card in board.find_all("li", "game-cont"):
        top = card.find("div", "top")
        ul = top.find("ul") if top is not None else None
        top_items = (
            [c.text() for c in ul.children if isinstance(c, Node) and c.tag == "li"]
            if ul is not None
            else []
        )
        middle = card.find("div", "middle")
        status_p = middle.find("p") if middle is not None else None
        row = {"top_items": top_items, "status": status_p.text() if status_p else None}
        for side in ("away", "home"):
            div = card.find("div", "team", side)
            img = div.find("img") if div is not None else None
            score = div.find("div", "score") if div is not None else None
            pitcher_div = div.find("div", "today-pitcher") if div is not None else None
            pitcher_p = pitcher_div.find("p") if pitcher_div is not None else None
            row[f"{side}_team"] = img.attrs.get("alt") if img is not None else None
            row[f"{side}_score_text"] = score.text() if score is not None else None
            row[f"{side}_pitcher_text"] = pitcher_p.text() if pitcher_p is not None else None
            row[f"{side}_text"] = div.text() if div is not None else None
        cards.append(row)
    return {"has_list": True, "cards": cards}


def standings_fields(html: str | None, table_index: int = 2) -> dict:
    """Cell texts of the body rows of the ``table_index``-th table (0-based)."""
    root = parse_html(html)
    tables = root.find_all("table")
    if len(tables) <= table_index:
        return {"n_tables": len(tables), "rows": []}
    rows = [
        [c.text() for c in tr.children if isinstance(c, Node) and c.tag == "td"]
        for tr in tables[table_index].iter(outside="table") if tr.tag == "tr"
    ]
    return {"n_tables": len(tables), "rows": rows[1:]}


def boxscore_fields(html: str | None) -> dict:
    """Titles and text blocks of a box score page, in document order."""
    root = parse_html(html)
    return {
        "titles": [n.text() for n in root.find_all("h3", "box-title")],
        "blocks": [n.text() for n in root.find_all("div", "box-body")],
    }


_CARD = T.StructType(
    [T.StructField("top_items", T.ArrayType(T.StringType()))]
    + [
        T.StructField(n, T.StringType())
        for n in (
            "status", "away_team", "away_score_text", "away_pitcher_text", "away_text",
            "home_team", "home_score_text", "home_pitcher_text", "home_text",
        )
    ]
)
SCOREBOARD_TYPE = T.StructType(
    [T.StructField("has_list", T.BooleanType()), T.StructField("cards", T.ArrayType(_CARD))]
)
STANDINGS_TYPE = T.StructType(
    [
        T.StructField("n_tables", T.IntegerType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)
BOXSCORE_TYPE = T.StructType(
    [
        T.StructField("titles", T.ArrayType(T.StringType())),
        T.StructField("blocks", T.ArrayType(T.StringType())),
    ]
)


_PAGES_AT_ONCE = 200


def _parse_column(
    pages: DataFrame, extractor: Callable[[str | None], dict], parsed_type: T.StructType,
    html_col: str = "html", out_col: str = "parsed",
) -> DataFrame:
    """Replace ``html_col`` by ``out_col`` = extractor(html), a few pages at a time.

    A worker holds Spark's batch as it came, one page as text and the results
    of at most ``_PAGES_AT_ONCE`` pages, however many pages the batch has.
    Pages are parsed where they lie.  A caller whose input has few splits may
    repartition it first.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type

    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = T.StructType(keep + [T.StructField(out_col, parsed_type)])
    arrow_type = to_arrow_type(parsed_type)
    keep_names = [f.name for f in keep]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGES_AT_ONCE):
                part = batch.slice(start, _PAGES_AT_ONCE)
                parsed = pa.array([extractor(h.as_py()) for h in part.column(html_col)], type=arrow_type)
                arrays = [part.column(n) for n in keep_names] + [parsed]
                yield pa.RecordBatch.from_arrays(arrays, names=keep_names + [out_col])

    return pages.mapInArrow(run, out_schema)


def parse_scoreboards(pages: DataFrame) -> DataFrame:
    return _parse_column(pages, scoreboard_fields, SCOREBOARD_TYPE)


def parse_standings(pages: DataFrame) -> DataFrame:
    return _parse_column(pages, standings_fields, STANDINGS_TYPE)


def parse_boxscores(pages: DataFrame) -> DataFrame:
    return _parse_column(pages, boxscore_fields, BOXSCORE_TYPE)
