"""Visible text of web pages, laid out as a reader sees it.

A page is read into open elements, with the end tags that HTML lets authors
leave out. Hidden elements give nothing; blocks start on lines of their own,
paragraphs are set apart by an empty line, list items keep their marks and
depth, and the cells of a table are aligned in columns, unless that would take
much more room than the texts. Rows with longer contents, as in tables that
only lay out a page, show their cells one after another. What stands in a table
but in none of its cells is shown ahead of the table.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidelog.llm import common
from tidelog.sources.tables import load

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_BLANKS = re.compile(r"[ \t\r\n\f]+")
_MATTERS = re.compile("hidden|style|open|span", re.I)
_SPAN = re.compile(r"\d{1,5}")
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_DECLARATION = re.compile(r"(?:^|;)\s*([\w-]+)\s*:\s*([\w-]+)")

NEVER_SHOWN = frozenset("head script style template noscript title iframe object datalist rp video audio canvas".split())
NEVER_SHOWN_IN_SVG = frozenset("desc metadata defs symbol".split())
RAW = frozenset("script style textarea title iframe".split())  # no tags inside
NO_CONTENT = frozenset("area base br col embed hr img input link meta source track wbr".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr".split())
BLOCKS = SPACED | frozenset("html body div article section nav header footer main aside address form fieldset li dt dd "
                            "figcaption center details summary caption".split())
OWN_LINES = BLOCKS | frozenset("option textarea text".split())  # the last one is of SVG
# Elements that end when another begins, and the elements that this doesn't reach beyond.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th"}, {"table"}),
    "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}), "table": ({"table"}, {"td", "th", "caption"}), "body": ({"head"}, set())}
# Between these and their cells blanks don't show; a new part of a table ends all that is open inside them.
AROUND_CELLS = frozenset("table thead tbody tfoot tr".split())
TABLE_PARTS = frozenset("thead tbody tfoot tr td th caption colgroup".split())
_ENDS_PARAGRAPH = ({"p"}, {"td", "th", "li", "table", "button"})


def attributes_of(start_tag: str) -> dict[str, str]:
    """Names, in lower case, and values of a start tag; of equal names the first counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(start_tag):
        found.setdefault(name.lower(), unescape(value.strip("\"'")))
    return found


def hiding(tag: str, attributes: dict[str, str]) -> tuple[bool, bool | None]:
    """Whether an element is left out with all it holds, and whether its own text is visible (None: as around it).

    A style that shows an element outdoes the attribute `hidden` and a closed dialog.
    """
    style = dict(_DECLARATION.findall(attributes.get("style", "").lower()))
    display, visibility = style.get("display"), style.get("visibility")
    gone = display == "none" or display is None and ("hidden" in attributes or tag == "dialog" and "open" not in attributes)
    return gone, {"visible": True, "hidden": False, "collapse": False}.get(visibility)


class Flow:
    """Lines of text under construction."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line, self.mark, self.depth, self.gap = "", "", 0, False

    def text(self, s: str) -> None:
        if s != " " or self.line:
            self.line += s.lstrip(" ") if not self.line or self.line.endswith(" ") else s

    def end_line(self, gap: bool = False) -> None:
        line = self.line.rstrip(" ")
        if line:
            self.put([line])
        self.line, self.gap = "", self.gap or gap

    def put(self, lines: list[str]) -> None:
        """Add finished lines, after the empty line that may be due."""
        if self.gap and self.lines:
            self.lines.append("")
        margin = "  " * max(0, self.depth - 1)
        for n, line in enumerate(lines):
            lead = self.mark if n == 0 and self.mark else "  " if self.depth else ""
            self.lines.append((margin + lead + line).rstrip())
        self.mark, self.gap = "", False


class Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def in_columns(rows: list[list[Cell]]) -> list[list[tuple[int, list[str]]]]:
    """The column in which each cell begins, counting only columns in which some cell does."""
    placed, reaching = [], []  # reaching down: first column, column after the last, row after the last
    for n, row in enumerate(rows):
        reaching, at = [r for r in reaching if r[2] > n], 0
        placed.append([])
        for cell in row:
            while taken := [r[1] for r in reaching if r[0] <= at < r[1]]:
                at = max(taken)
            placed[-1].append((at, cell.lines))
            if cell.rows > 1:
                reaching.append((at, at + cell.columns, n + cell.rows))
            at += cell.columns
    order = {c: i for i, c in enumerate(sorted({c for row in placed for c, _ in row}))}
    return [[(order[c], lines) for c, lines in row] for row in placed]


def table_lines(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table. Cells of one line are padded to the width of their column if that keeps the table small."""
    placed = [[c for c in row] for row in in_columns(rows) if any(lines for _, lines in row)]
    plain = [row for row in placed if all(len(lines) < 2 for _, lines in row)]
    widths: dict[int, int] = {}
    for column, lines in (c for row in plain for c in row):
        widths[column] = max(widths.get(column, 0), *map(len, lines), 0)
    texts, cells = sum(len(x) for row in plain for _, lines in row for x in lines), sum(map(len, plain))
    align = len(plain) * (sum(widths.values()) + 2 * len(widths)) <= 3 * texts + 12 * cells + 200
    found = []
    for row in placed:
        if any(len(lines) > 1 for _, lines in row):
            found += [line for _, lines in row for line in lines]
        elif align:
            own = {column: "".join(lines) for column, lines in row}
            found.append("  ".join(own.get(c, "").ljust(widths.get(c, 0)) for c in range(max(own) + 1)).rstrip())
        else:
            found.append("  ".join("".join(lines) for _, lines in row if lines))
    return found


class Element(NamedTuple):
    tag: str
    hidden: bool  # with all it holds
    visible: bool  # its own text, and that of elements that don't say otherwise
    closed: bool = False  # details of which only the summary shows
    span: tuple[int, int] = (1, 1)


class Page:
    """Open elements of a page, and the text of those that are done."""

    def __init__(self) -> None:
        self.open: list[Element] = []
        self.opened: Counter[str] = Counter()  # how many of each tag are open
        self.flows, self.tables, self.lists = [Flow()], [], []
        self.hidden, self.preformatted = 0, 0

    def text(self, raw: str) -> None:
        around = self.open[-1] if self.open else None
        if self.hidden or not raw or around and (not around.visible or around.closed):
            return
        if self.tables and around.tag in AROUND_CELLS and not raw.strip(" \t\r\n\f"):
            return
        text = unescape(raw)
        if not self.preformatted:
            self.flows[-1].text(_BLANKS.sub(" ", text))
            return
        first, *more = text.split("\n")
        self.flows[-1].line += first
        for line in more:
            self.flows[-1].put([self.flows[-1].line.rstrip()])
            self.flows[-1].line = line

    def start(self, tag: str, attributes: str) -> None:
        ends, within = IMPLIED_END.get(tag, (set(), set()))
        self.close(ends, within)
        while self.tables and tag in TABLE_PARTS and self.open[-1][0] not in AROUND_CELLS | NEVER_SHOWN:
            self.end_innermost()
        if tag in BLOCKS:
            self.close(*_ENDS_PARAGRAPH)
        flow = self.flows[-1]
        if tag in NO_CONTENT or (tag == "svg" or self.opened["svg"]) and attributes.endswith("/"):
            if not self.hidden and tag in ("br", "hr"):
                flow.end_line(tag == "hr")
            return
        around, found = self.open[-1] if self.open else Element("", False, True), attributes_of(attributes) if _MATTERS.search(attributes) else {}
        gone, visible = hiding(tag, found)
        hidden = gone or tag in NEVER_SHOWN or tag in NEVER_SHOWN_IN_SVG and self.opened["svg"] > 0 or around.closed and tag != "summary"
        span = tuple(max(1, min(most, int(m[0]))) if (m := _SPAN.match(found.get(name, ""))) else 1
                     for name, most in (("colspan", 1000), ("rowspan", 65534)))
        self.open.append(Element(tag, hidden, around.visible if visible is None else visible, tag == "details" and "open" not in found, span))
        self.opened[tag] += 1
        self.hidden += hidden
        if self.hidden:
            return
        if tag in OWN_LINES:
            flow.end_line(tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        if tag in ("ul", "ol"):
            self.lists.append([tag, 0])
            flow.depth += 1
        elif tag == "li" and self.lists:
            self.lists[-1][1] += 1
            flow.mark = "- " if self.lists[-1][0] == "ul" else f"{self.lists[-1][1]}. "
        elif tag in ("pre", "textarea"):
            self.preformatted += 1
        elif tag == "table":
            self.tables.append(([], []))  # rows, caption
        elif tag == "tr" and self.tables:
            self.tables[-1][0].append([])
        elif tag in ("td", "th", "caption") and self.tables:
            self.flows.append(Flow())

    def close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of `tags`, and all inside it, unless one of `within` comes first."""
        if not any(self.opened[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in within:
                return
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self.end_innermost()
                if self.open and self.open[-1][0] in tags:
                    self.close(tags, within)
                return

    def end_innermost(self) -> None:
        tag, hidden, _, _, span = self.open.pop()
        self.opened[tag] -= 1
        shown, self.hidden = not self.hidden, self.hidden - hidden
        if not shown:
            return
        if tag in OWN_LINES:
            self.flows[-1].end_line(tag in SPACED and not (tag in ("ul", "ol") and len(self.lists) > 1))
        if tag in ("ul", "ol"):
            self.lists.pop()
            self.flows[-1].depth -= 1
        elif tag in ("pre", "textarea"):
            self.preformatted -= 1
        elif tag in ("td", "th", "caption") and self.tables:
            cell = self.flows.pop()
            cell.end_line()
            rows = self.tables[-1][0]
            if tag == "caption":
                self.tables[-1][1].extend(cell.lines)
            else:
                rows[-1].append(Cell(cell.lines, *span)) if rows else rows.append([Cell(cell.lines, *span)])
        elif tag == "table":
            rows, caption = self.tables.pop()
            for lines in (caption, table_lines(rows)):
                self.flows[-1].put(lines) if lines else None
                self.flows[-1].gap = True


def visible_text(html: str | None) -> str:
    """The text that a page shows; "" for null and for pages that show nothing."""
    page, at, html = Page(), 0, html or ""
    last = html.rfind(">") + 1  # no tag ends beyond
    while m := _TAG.search(html, at, last):
        page.text(html[at:m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if tag and m[1]:
            page.close({tag}, {"table"} if tag not in ("table", "html", "body") else set())
        elif tag:
            page.start(tag, m[3])
            if tag in RAW and page.open and page.open[-1][0] == tag:
                end = re.compile(f"</{tag}", re.I).search(html, at)
                start, at = at, end.start() if end else len(html)
                if tag == "textarea":
                    page.text(html[start:at].removeprefix("\n"))
    page.text(html[at:])
    while page.open:
        page.end_innermost()
    page.flows[0].end_line()
    return "\n".join(page.flows[0].lines)


def with_text(pages: DataFrame) -> DataFrame:
    """page_id and the visible text of each page (page_id, html)."""
    common.python_tasks(pages.sparkSession)

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(visible_text)

    return pages.select("page_id", text("html").alias("text"))


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return with_text(load(spark, data_dir, "pages"))
