"""Visible text of web pages, laid out as a browser would show it.

A page is read into a tree, with end tags implied where HTML leaves them out, and
rendered from there: blocks start on lines of their own, paragraphs and headings
are set off by an empty line, list items get bullets or numbers and are indented,
and the cells of a table are aligned in columns. White space collapses except in
preformatted text. What a browser does not show is left out: scripts, styles,
templates, the page's head, and elements hidden by attribute or inline style.

All visible text is kept, menus included. Null and empty pages give an empty text.
Broken markup never fails: stray end tags are ignored, open elements end with
their parent, and unknown declarations are comments. Elements may be nested to any
depth. Repeated rows give equal texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from unicodedata import east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placeflow.llm.tables import read

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "iframe", "object", "audio", "video", "canvas", "svg"}
SET_OFF = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "figure", "dl"}
BLOCKS = SET_OFF | {"html", "body", "div", "section", "article", "main", "header", "footer", "nav", "aside", "address", "form", "fieldset", "ul", "ol",
                    "li", "dt", "dd", "hr", "figcaption", "details", "summary", "caption", "center", "tr", "legend", "option"}
#: A start tag ends these open elements, looking up no further than the elements after the bar.
_ROWS = {"tr", "thead", "tbody", "tfoot"}
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "td", "th"}, {"table"}),
        **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROWS | {"td", "th"}, {"table"})), "body": ({"head"}, {"html"})}
#: A part of a table stands directly in one of these; what else is open in there ends before it.
_GROUPS = {"table", "thead", "tbody", "tfoot"}
WITHIN = {"td": _GROUPS | {"tr"}, "th": _GROUPS | {"tr"}, "tr": _GROUPS, **dict.fromkeys(("thead", "tbody", "tfoot"), {"table"})}
#: What can stand in a page's head; any other tag or text ends it.
IN_HEAD = {"html", "head", "base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
_NO_DISPLAY = re.compile(r"(?<![-\w])display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"(?<![-\w])visibility\s*:\s*(hidden|collapse|visible|initial)", re.IGNORECASE)
_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})(?![0-9])")
_BLANK = re.compile(r"[ \t\n\r\f]+")


def _number(text: str | None, otherwise: int) -> int:
    found = _NUMBER.match(text or "")
    return int(found[1]) if found else otherwise


class Node:
    """An element. ``shown`` is false if nothing in it is laid out; ``visible`` holds for its own text and is inherited."""

    __slots__ = ("tag", "shown", "visible", "attributes", "children", "laid")

    def __init__(self, tag: str, shown: bool = True, visible: bool = True, attributes: dict[str, str | None] | None = None):
        self.tag, self.shown, self.visible, self.attributes = tag, shown, visible, attributes or {}
        self.children: list[Node | str] = []
        self.laid: list[str] = []  # the lines of a table


class Tree(HTMLParser):
    """Builds the tree of a page; ``root`` holds it and ``tables`` its tables, outer ones first."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open elements of each tag
        self.tables: list[Node] = []

    def _push(self, node: Node) -> None:
        self.places[node.tag].append(len(self.open))
        self.open.append(node)

    def _cut(self, size: int) -> None:
        """End all open elements but the first ``size``."""
        while len(self.open) > size:
            self.places[self.open.pop().tag].pop()

    def _innermost(self, tags: set[str]) -> int:
        """Place of the innermost open element of ``tags``, 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """End the elements of ``tags`` within the innermost element of ``limits``."""
        limit = self._innermost(limits)
        within = [self.places[t][k] for t in tags if (k := bisect_right(self.places[t], limit)) < len(self.places[t])]
        if within:
            self._cut(min(within))

    def _back_to(self, tags: set[str]) -> None:
        """End what is open within the innermost element of ``tags``."""
        place = self._innermost(tags)
        if place and place > self._innermost({"template"}):
            self._cut(place + 1)

    def _end_head(self) -> None:
        """End the head if it is the innermost open element."""
        if self.open[-1].tag == "head":
            self._cut(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in ENDS:
            self._end(*ENDS[tag])
        elif tag in BLOCKS:
            self._end({"p"}, {"table", "td", "th", "button", "object"})
        if tag in WITHIN:
            self._back_to(WITHIN[tag])
            if tag in ("td", "th") and self.open[-1].tag in _GROUPS:
                self.open[-1].children.append(row := Node("tr", visible=self.open[-1].visible))
                self._push(row)
        given = dict(attrs)
        style = given.get("style") or ""
        visibility = _VISIBILITY.findall(style)
        visible = visibility[-1].lower() in ("visible", "initial") if visibility else self.open[-1].visible
        node = Node(tag, tag not in UNSEEN and "hidden" not in given and not _NO_DISPLAY.search(style), visible, given)
        self.open[-1].children.append(node)
        if tag == "table":
            self.tables.append(node)
        if tag not in VOID and not (tag == "form" and self.open[-1].tag in _GROUPS | {"tr"}):  # a form among rows or cells holds none of them
            self._push(node)

    def handle_endtag(self, tag: str) -> None:
        place = self._innermost({tag})
        if place and not (tag == "form" and self._innermost({"table"}) > place):
            self._cut(place)

    def handle_data(self, data: str) -> None:
        if _BLANK.sub("", data):
            self._end_head()
        if self.open[-1].visible:
            self.open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as ``<![if ...]>`` are comments up to the next ``>``."""
        return self.parse_bogus_comment(i)


class Lines:
    """Lines of text as they are laid out; ``gap`` is the number of empty lines due before the next."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.now = ""
        self.gap = 0

    def end(self, gap: int = 0) -> None:
        text = self.now.rstrip(" ")
        if text:
            self.add([text])
        self.now = ""
        self.gap = max(self.gap, gap)

    def add(self, lines: list[str]) -> None:
        if self.done:
            self.done += [""] * self.gap
        self.done += lines
        self.gap = 0

    def put(self, text: str) -> None:
        text = _BLANK.sub(" ", text)
        self.now += text.lstrip(" ") if not self.now or self.now.endswith(" ") else text


def _width(text: str) -> int:
    return len(text) if text.isascii() else sum(1 + (east_asian_width(c) in "WF") for c in text)


def _groups(table: Node) -> Iterator[list[Node]]:
    """The rows of each row group; rows that stand directly in the table form groups of their own."""
    loose: list[Node] = []
    for child in table.children:
        if isinstance(child, Node) and child.shown:
            if child.tag == "tr":
                loose.append(child)
            elif child.tag in _ROWS:
                yield loose
                yield [r for r in child.children if isinstance(r, Node) and r.shown and r.tag == "tr"]
                loose = []
    yield loose


def _placed(rows: list[Node]) -> Iterator[list[tuple[int, int, list[str]]]]:
    """(first column, column after the last, lines) of the cells of each row; cells from rows above keep their columns."""
    above: list[tuple[int, int, int]] = []  # first column, column after the last, row after the last
    for number, row in enumerate(rows):
        above = [x for x in above if x[2] > number]
        cells, column, k, longer = [], 0, 0, []
        for cell in row.children:
            if not (isinstance(cell, Node) and cell.shown and cell.tag in ("td", "th")):
                continue
            while k < len(above) and above[k][0] <= column:
                column = max(column, above[k][1])
                k += 1
            after = column + min(max(_number(cell.attributes.get("colspan"), 1), 1), 1000)
            down = _number(cell.attributes.get("rowspan"), 1)
            last = len(rows) if down == 0 else min(number + max(down, 1), len(rows))
            if last > number + 1:
                longer.append((column, after, last))
            cells.append((column, after, render(cell)))
            column = after
        if longer:
            joined: list[tuple[int, int, int]] = []
            for first, after, last in sorted(above + longer):
                if joined and joined[-1][1:] == (first, last):
                    first = joined.pop()[0]
                joined.append((first, after, last))
            above = joined
        yield cells


def _table(node: Node) -> list[str]:
    """The aligned cells. A cell over several columns widens the last of them if it needs to."""
    rows = [row for group in _groups(node) for row in _placed(group)]
    columns = sorted({first for row in rows for first, _, _ in row})
    wide = [0] * len(columns)
    spans = []
    for row in rows:
        for first, after, cell in row:
            a, b = bisect_left(columns, first), bisect_left(columns, after)
            spans.append((b - a, a, b, max(map(_width, cell), default=0)))
    for size, a, b, width in sorted(spans):
        wide[b - 1] = max(wide[b - 1], width - sum(wide[a:b - 1]) - 2 * (size - 1))
    left = [0]
    for width in wide:
        left.append(left[-1] + width + 2)
    out = []
    for row in rows:
        for line in range(max((len(cell) for _, _, cell in row), default=0)):
            text, size = "", 0
            for first, _, cell in row:
                if line < len(cell) and cell[line]:
                    start = max(left[bisect_left(columns, first)], size + 2 if text else 0)
                    text += " " * (start - size) + cell[line]
                    size = start + _width(cell[line])
            out.append(text.rstrip())
    return out


def render(top: Node) -> list[str]:
    """Lines of an element's visible text; tables in it are laid out already. Depth does not matter."""
    lines = Lines()
    stack: list[tuple[Node, Iterator[Node | str], Lines, bool]] = [(top, iter(top.children), lines, top.tag == "pre")]
    numbers: dict[int, int] = {}
    while stack:
        node, rest, lines, exact = stack[-1]
        child = next(rest, None)
        if child is None:
            stack.pop()
            if stack and node.tag not in BLOCKS:
                continue
            lines.end()
            if stack and lines is not stack[-1][2] and (lines.done or node.visible):  # a list item or quotation was laid out on its own
                mark = "> " if node.tag == "blockquote" else _mark(node, stack[-1][0], numbers)
                blank = mark if node.tag == "blockquote" else " " * len(mark)
                stack[-1][2].add([(blank if k else mark) + x if x else x for k, x in enumerate(lines.done or [""])])
            if stack:
                stack[-1][2].end(node.tag in SET_OFF)
        elif isinstance(child, str):
            if exact:
                first, *others = child.split("\n")
                lines.now += first
                for line in others:
                    lines.add([lines.now.rstrip()])
                    lines.now = line
            else:
                lines.put(child)
        elif child.shown:
            if child.tag == "br":
                lines.add([lines.now.rstrip()])
                lines.now = ""
            elif child.tag == "table":
                lines.end(1)
                lines.add(child.laid)
                lines.end(1)
            elif child.tag in BLOCKS:
                lines.end(child.tag in SET_OFF)
                own = Lines() if child.tag in ("li", "blockquote") else lines
                stack.append((child, iter(child.children), own, exact or child.tag == "pre"))
            else:
                stack.append((child, iter(child.children), lines, exact))
    return lines.done


def _outside(table: Node, lines: Lines) -> None:
    """Text of a table, row group or row that stands in no cell, such as a caption, comes first."""
    for child in table.children:
        if isinstance(child, str):
            lines.put(child)
        elif child.shown and child.tag in _ROWS:
            lines.end()
            _outside(child, lines)
        elif child.shown and not (table.tag == "tr" and child.tag in ("td", "th")):
            lines.end()
            if found := render(child):
                lines.add(found)


def _mark(item: Node, parent: Node, numbers: dict[int, int]) -> str:
    if parent.tag != "ol":
        return "- "
    first = _number(parent.attributes.get("start"), 1)
    numbers[id(parent)] = numbers.get(id(parent), first - 1) + 1
    return f"{numbers[id(parent)]}. "


def visible_text(html: str | None) -> str:
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    for table in reversed(tree.tables):  # inner tables first
        lines = Lines()
        _outside(table, lines)
        lines.end()
        lines.add(_table(table))
        table.laid, table.children = lines.done, []
    return "\n".join(render(tree.root)).strip("\n")


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                texts = pa.array([visible_text(x.as_py()) for x in part["html"]], pa.string())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def page_texts_job(spark: SparkSession, path: str) -> DataFrame:
    """Visible text of every page."""
    return page_texts(read(spark, path, "pages"))
