"""Visible text of web pages, laid out as a browser would show it.

Pages become element trees: end tags that HTML lets authors leave out are implied, stray ones
are ignored, and whatever is never shown (scripts, styles, the head, hidden elements, comments)
is left out with all it holds. An element is laid out when it closes: blocks start new lines,
paragraphs, headings, lists and tables stand apart by a blank line, list items carry their mark
and indent what is below them, and table cells are padded so that columns line up.

Null pages give null, pages without visible text an empty string. Broken markup never fails: an
unclosed tag runs to the end, a lone ``<`` is text. Repeated rows are each answered.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

TOKEN = re.compile(
    r"""<!--(?:.*?--!?>|.*)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>?)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)
SPACE = re.compile(r"[ \t\n\r\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
UNSEEN = frozenset("head script style template title noscript iframe noembed noframes object audio video canvas datalist select".split())
#: Parts of drawings and formulas that are not shown.
UNSEEN_DRAWN = frozenset("title desc metadata defs symbol clippath mask pattern marker annotation annotation-xml".split())
#: What stands directly in these is shown before the table, unless it is a part of the table.
LOOSE = frozenset("table thead tbody tfoot tr".split())
PARTS = frozenset("caption colgroup thead tbody tfoot tr td th".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
BLOCKS = APART | frozenset(
    "html body div section article aside main nav header footer address form li dt dd tr td th caption details summary figcaption legend option".split())
#: Open elements that a start tag closes, and the element that they are looked for within.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
#: A wider cell does not widen its column.
WIDEST = 60


class Element:
    __slots__ = ("tag", "lines", "inline", "cells", "rows", "count", "pre", "unseen", "drawn")

    def __init__(self, tag: str, above: Element | None, hidden: bool = False):
        self.tag = tag
        # Drawings and formulas, but for pieces of a page within them.
        self.drawn = tag in ("svg", "math") or bool(above and above.drawn and above.tag != "foreignobject")
        self.unseen = hidden or tag in UNSEEN or self.drawn and tag in UNSEEN_DRAWN
        self.cells: list[list[str]] = []
        self.rows: list[list[list[str]]] = []
        self.count = 0
        self.pre = tag == "pre" or bool(above and above.pre)
        # Inline elements write into the block they are in.
        self.lines, self.inline = ([], []) if above is None or tag in BLOCKS or self.unseen else (above.lines, above.inline)

    def end_line(self) -> None:
        text = "".join(self.inline)
        if text:
            self.inline.clear()
            if self.pre:
                self.lines.extend(x.rstrip() for x in text.strip("\n").split("\n"))
            elif text := SPACE.sub(" ", text).strip(" "):
                self.lines.append(text)


def _trimmed(lines: list[str]) -> list[str]:
    """Without blank lines at either end or two in a row."""
    out: list[str] = []
    for line in lines:
        if line or (out and out[-1]):
            out.append(line)
    while out and not out[-1]:
        out.pop()
    return out


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *(min(len(x), WIDEST) for x in cell), 0)
    out = []
    for row in rows:
        for n in range(max((len(c) for c in row), default=0)):
            out.append("  ".join((c[n] if n < len(c) else "").ljust(w) for c, w in zip(row, widths, strict=False)).rstrip())
    return out


class Page:
    """The open elements of a page, outermost first."""

    def __init__(self):
        self.open = [Element("html", None)]
        self.names: dict[str, int] = {}

    def home(self) -> Element:
        """The innermost open element that can hold text."""
        i = len(self.open) - 1
        while self.open[i].tag in LOOSE:
            while i and self.open[i].tag != "table":
                i -= 1
            if not i:
                return self.open[-1]  # a row without a table
            i -= 1
        return self.open[i]

    def start(self, tag: str, hidden: bool) -> None:
        if tag in BLOCKS and self.names.get("p") and tag not in ("option", "summary", "legend"):
            self.end({"p"}, {"td", "th", "table", "li", "div"} - {tag})
        if tag in ("thead", "tbody", "tfoot"):
            self.end({"tr"}, {"table"})
        if tag in CLOSES:
            self.end(*CLOSES[tag])
        if tag in ("td", "th"):
            row = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag in ("tr", "table")), 0)
            if self.open[row].tag == "tr":
                while len(self.open) > row + 1:
                    self.close()
            else:
                self.start("tr", False)
        elif tag == "table" and self.open[-1].tag in LOOSE:
            self.end({"table"}, set())
        above = self.open[-1] if tag in PARTS else self.home()
        if tag in BLOCKS:
            above.end_line()
        self.open.append(Element(tag, above, hidden))
        self.names[tag] = self.names.get(tag, 0) + 1

    def end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost of these elements and all in it, unless it is outside of ``within``."""
        if not any(self.names.get(t) for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i].tag
            if name in tags:
                while len(self.open) > i:
                    self.close()
                return
            if name in within:
                return

    def close(self) -> None:
        done = self.open.pop()
        self.names[done.tag] -= 1
        above, tag = self.open[-1] if done.tag in PARTS else self.home(), done.tag
        if done.unseen or done.lines is above.lines:
            return
        done.end_line()
        # Containers keep the blank lines at their edges; cells and items start and end with text.
        lines = _trimmed(done.lines) if tag in ("td", "th", "tr", "li", "dd", "blockquote") else done.lines
        if tag in ("td", "th") and above.tag == "tr":
            above.cells.append(lines)
            return
        if tag == "tr":
            for element in reversed(self.open):
                if element.tag == "table":
                    element.rows.append(done.cells)
                if element.tag == "table" or element.unseen:
                    return
            lines = _aligned([done.cells]) + lines
        above.end_line()
        if tag == "table":
            lines = _trimmed([*lines, *_aligned(done.rows)])
        if tag == "li" and lines:
            above.count += 1
            mark = f"{above.count}. " if above.tag == "ol" else "- "
            lines = [mark + lines[0], *((" " * len(mark) + x if x else x) for x in lines[1:])]
        elif tag in ("dd", "blockquote"):
            lines = ["  " + x if x else x for x in lines]
        apart = tag in APART and not (tag in ("ul", "ol") and above.tag == "li")
        above.lines.extend(["", *lines, ""] if apart and lines else lines)

    def text(self, text: str) -> None:
        if text and self.open[-1].tag in LOOSE:
            if text.strip():
                self.home().inline.append(unescape(text))
        elif text:
            self.open[-1].inline.append(unescape(text) if "&" in text else text)


def _hidden(attributes: str) -> bool:
    low = attributes.lower()
    if "hidden" not in low and "none" not in low and "collapse" not in low:
        return False
    for name, *values in ATTRIBUTE.findall(low.rstrip(">")):
        if name == "hidden" or name == "style" and UNSEEN_STYLE.search(unescape("".join(values))):
            return True
    return False


def visible_text(html: str) -> str:
    page, at, size = Page(), 0, len(html)
    while at < size:
        token = TOKEN.search(html, at)
        if not token:
            page.text(html[at:])
            break
        page.text(html[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            if tag == "p" and not page.names.get("p"):
                page.open[-1].end_line()
            page.end({tag}, {"td", "th", "table"} - {tag} if tag not in ("tr", "tbody", "thead", "tfoot", "table") else {"table"} - {tag})
        elif tag == "br":
            if page.home().pre:
                page.home().inline.append("\n")
            else:
                page.home().end_line()
        elif tag == "hr":
            page.home().end_line()
            page.home().lines.append("")
        elif tag not in VOID and not (token[3].endswith("/>") and (tag in ("svg", "math") or page.home().drawn)):
            if tag == "text" and page.home().drawn:
                page.text(" ")  # labels stand apart
            page.start(tag, _hidden(token[3]))
            if tag in RAW:
                ending = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                if tag == "textarea":
                    page.text(html[at:ending.start() if ending else size])
                at = ending.start() if ending else size
    while len(page.open) > 1:
        page.close()
    page.open[0].end_line()
    return "\n".join(_trimmed(page.open[0].lines))


def _extracted(batches):
    for batch in batches:
        texts = [None if h is None else visible_text(h) for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])


def extract_text(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    """``(id, text)`` for each page."""
    id_type = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).mapInArrow(_extracted, f"id {id_type}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_table(spark, folder, "pages"), "page_id", "html").select(F.col("id").alias("page_id"), "text")
