"""Extract visible text from HTML, approximating browser layout."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from playtally.llm.corpus import sanitize_text
from playtally.llm.html_style import StyleSheet
from playtally.llm.html_tree import CELLS, HEADINGS, LISTS, Element, parse
from playtally.llm.words import byte_lengths, chunk_slices

# Limit the padding a malicious page can generate. These limits never truncate text.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 400
MAX_SPAN = 100
COLUMN_GAP = 2

_BLANK_LINE_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-row",
}
_VISIBLE_INPUT_TYPES = {"button", "reset", "search", "submit", "text"}
_SPACES = re.compile(r"[ \t\n\f]+")


class _LineBuffer:
    """Text buffer that collapses line breaks and spaces by deferring them until more text is written."""

    def __init__(self):
        self.indent, self.marker = 0, ""
        self._parts = []
        self._breaks = 0
        self._space = False

    def set_off(self, n_breaks: int) -> None:
        if not self.marker:
            self._breaks = max(self._breaks, n_breaks)

    def new_line(self) -> None:
        self._breaks += 1

    def put(self, text: str) -> None:
        """Append single-line text verbatim."""
        if not text:
            return
        if self._breaks or not self._parts:
            margin = self.marker.rjust(min(self.indent, MAX_INDENT))
            self._parts.append("\n" * self._breaks + margin if self._parts else margin)
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self.marker, self._breaks, self._space = "", 0, False

    def write(self, text: str, white_space: str) -> None:
        """Append text according to the given CSS ``white-space`` value."""
        for line_idx, line in enumerate(
            text.split("\n") if white_space.startswith("pre") else [text]
        ):
            self._breaks += line_idx > 0
            if white_space in ("pre", "pre-wrap"):
                self.put(line)
                continue
            if any(space in line for space in ("  ", "\n", "\t", "\f")):
                line = _SPACES.sub(" ", line)
            self._space |= line.startswith(" ")
            self.put(line.strip(" "))
            self._space |= line.endswith(" ")

    def text(self) -> str:
        return "".join(self._parts)


@dataclass
class _Cell:
    lines: list[str]
    align: str
    n_columns: int
    n_rows: int
    column: int = 0


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
        if not unicodedata.combining(c)
    )


def _parse_int_attribute(attributes: dict[str, str], name: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", attributes.get(name, ""))
    return int(match[1]) if match else default


def _format_table_rows(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the table's text lines, with cells padded to common column widths."""
    occupied_until_row = {}
    for row_idx, row in enumerate(rows):
        column = 0
        for cell in row:
            cell.column = next(
                col
                for col in count(column)
                if occupied_until_row.get(col, 0) <= row_idx
            )
            column = cell.column + cell.n_columns
            occupied_until_row.update(
                dict.fromkeys(range(cell.column, column), row_idx + cell.n_rows)
            )
    widths = [0] * (max(occupied_until_row, default=0) + 1)
    for cell in sorted(
        (cell for row in rows for cell in row if any(cell.lines)),
        key=lambda cell: cell.n_columns,
    ):
        end = cell.column + cell.n_columns
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        widths[end - 1] += max(required_width - sum(widths[cell.column : end]), 0)
    offsets = [min(start, MAX_TABLE_WIDTH) for start in accumulate(widths, initial=0)]

    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        lines = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            for line_idx, text in (
                (line_idx, text) for line_idx, text in enumerate(cell.lines) if text
            ):
                extra_width = max(
                    offsets[cell.column + cell.n_columns]
                    - offsets[cell.column]
                    - COLUMN_GAP
                    - _display_width(text),
                    0,
                )
                start = offsets[cell.column] + {
                    "right": extra_width,
                    "center": extra_width // 2,
                }.get(cell.align, 0)
                padding = max(
                    start - line_widths[line_idx], COLUMN_GAP if lines[line_idx] else 0
                )
                lines[line_idx].append(" " * padding + text)
                line_widths[line_idx] += padding + _display_width(text)
        yield from map("".join, lines if any(lines) else [])


class _Layout:
    """Lay out elements as text. Layout methods are generators that yield each child when it should be rendered."""

    def __init__(self):
        self.lines = _LineBuffer()
        self._tables = []
        self._numbers = []

    def element(
        self, element: Element, style: dict[str, str]
    ) -> Iterator[Element | str]:
        tag = element.tag
        attributes = element.attributes
        buffer = self.lines
        is_block = style.get("display") in _BLOCK_DISPLAYS
        n_breaks = is_block * (
            2 if tag in _BLANK_LINE_TAGS and not (tag in LISTS and self._numbers) else 1
        )
        buffer.set_off(n_breaks)
        if tag == "br":
            buffer.new_line()
        elif tag in LISTS:
            self._numbers.append(
                _parse_int_attribute(attributes, "start", 1) if tag == "ol" else None
            )
            yield from element.children
            self._numbers.pop()
        elif tag == "li" and is_block:
            yield from self._indented(element, self._next_marker(attributes))
        elif tag in ("blockquote", "dd"):
            yield from self._indented(element, "")
        elif tag == "table":
            yield from self._table(element)
        elif tag in CELLS:
            yield from self._cell(
                element, style.get("text-align", attributes.get("align", "").lower())
            )
        elif tag == "tr":
            self._tables[-1].append([])
            yield from element.children
        elif tag == "details" and "open" not in attributes:
            yield from [
                child
                for child in element.children
                if getattr(child, "tag", "") == "summary"
            ][:1]
        elif (
            tag == "input"
            and attributes.get("type", "text").lower() in _VISIBLE_INPUT_TYPES
        ):
            yield f" {attributes.get('value', '')} "
        else:
            yield from element.children
        buffer.set_off(n_breaks)

    def _next_marker(self, attributes: dict[str, str]) -> str:
        if not self._numbers or self._numbers[-1] is None:
            return "* "
        self._numbers[-1] = (
            _parse_int_attribute(attributes, "value", self._numbers[-1]) + 1
        )
        return f"{self._numbers[-1] - 1}. "

    def _indented(self, element: Element, marker: str) -> Iterator[Element | str]:
        buffer = self.lines
        indent_step = len(marker) or 2
        pending_marker = self.lines.marker
        buffer.indent, buffer.marker = (
            buffer.indent + indent_step,
            (pending_marker + marker)[-MAX_INDENT:],
        )
        yield from element.children
        buffer.indent, buffer.marker = (
            buffer.indent - indent_step,
            buffer.marker and pending_marker,
        )

    def _table(self, element: Element) -> Iterator[Element | str]:
        """Lay out a table. Cells are buffered until the end, so the caption and other non-cell content come first."""
        self._tables.append([])
        yield from element.children
        self.lines.set_off(1)
        self.lines.write("\n".join(_format_table_rows(self._tables.pop())), "pre")

    def _cell(self, element: Element, align: str) -> Iterator[Element | str]:
        parent_buffer, self.lines = self.lines, _LineBuffer()
        yield from element.children
        spans = (
            min(max(_parse_int_attribute(element.attributes, name, 1), 1), MAX_SPAN)
            for name in ("colspan", "rowspan")
        )
        self._tables[-1][-1].append(_Cell(self.lines.text().split("\n"), align, *spans))
        self.lines = parent_buffer


def render(html: str) -> str:
    """Render an HTML page as plain text. Traversal is iterative, so any nesting depth is supported."""
    root, css = parse(
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    style_sheet, layout = StyleSheet(css), _Layout()
    stack = [(iter(root.children), {})]
    while stack:
        children, parent_style = stack[-1]
        node = next(children, None)
        if node is None:
            stack.pop()
        elif not isinstance(node, str):
            if (node_style := style_sheet.style(node, parent_style)).get(
                "display"
            ) != "none":
                stack.append((layout.element(node, node_style), node_style))
        elif parent_style.get("visibility") in ("hidden", "collapse"):
            layout.lines.write(" ", "normal")
        else:
            layout.lines.write(node, parent_style.get("white-space", "normal"))
    return (
        layout.lines.text()
        .replace("\N{NO-BREAK SPACE}", " ")
        .replace("\N{SOFT HYPHEN}", "")
        .rstrip()
    )


def extract_visible_text(html: Column | str = "html") -> Column:
    """Extract all visible text from an HTML column, including navigation and footers.

    Block elements start new lines, and blank lines separate paragraphs, headings, lists and tables.
    List items are bulleted or numbered and indented, and table cells are aligned in columns. Scripts,
    the head, comments and hidden elements are excluded. Malformed markup gets browser-style error
    recovery. Null or empty input returns an empty string.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for row_slice in chunk_slices(byte_lengths(pages)):
                yield pa.array(
                    [render(page) for page in pages[row_slice].to_pylist()], pages.type
                )

    return extract(sanitize_text(html))
