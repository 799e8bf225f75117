"""Extract the visible text of web pages with browser-like layout.

Block elements start a new line, and paragraphs, headings, lists and tables are separated by a blank
line. List items keep their bullets, numbers and indentation, table cells are aligned in columns,
and preformatted text keeps its whitespace. Scripts, styles, comments and content hidden by
attributes or inline styles are omitted. Style sheets are not applied, and boilerplate is not
removed.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.workers import shipped
from monthline.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    Element,
    build_tree,
)
from monthline.llm.rows import for_each_value, pack_rows, unpack_rows

COLUMN_GAP = 2
# Beyond these limits, cells overflow their column and columns are no longer aligned, so that one
# huge cell cannot pad every other row of its table. Text is never truncated.
MAX_COLUMN_WIDTH = 80
MAX_TABLE_WIDTH = 1_000

_SPACES = re.compile("  +")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")
_PREFORMATTED = ("listing", "plaintext", "pre", "textarea", "xmp")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the ``title`` and the visible ``text`` of each row's ``html``, without a shuffle.

    ``text`` is null for null HTML and empty for a page with no visible content. ``title`` is null
    if the page has none. Malformed, truncated and very long pages are rendered in full, and
    duplicate rows are rendered independently.
    """
    return_type = pa.struct({"title": pa.string(), "text": pa.string()})
    rendered_df = pack_rows(
        pages,
        page=for_each_value(lambda: render, return_type)(F.make_valid_utf8("html")),
    )
    return unpack_rows(rendered_df, title=F.col("page.title"), text=F.col("page.text"))


@shipped
def render(html: str | None) -> tuple[str | None, str | None]:
    """Return the title and visible text of one page."""
    if html is None:
        return None, None
    root, title = build_tree(html)
    return title, "\n".join(_render_lines(root, _RenderContext()))


class _RenderContext(NamedTuple):
    """Inherited rendering state. ``numbering`` belongs to the enclosing list, if any."""

    visible: bool = True
    preformatted: bool = False
    numbering: "_Numbering | None" = None


class _Numbering:
    """Generates the bullet or number markers for a list's items."""

    def __init__(self, list_element: Element):
        self.ordered = list_element.tag == "ol"
        self.step = -1 if "reversed" in list_element.attributes else 1
        n_items = sum(
            child.tag == "li" for child in _displayed_child_elements(list_element)
        )
        self.next = _get_int_attribute(
            list_element, "start", 1 if self.step > 0 else n_items
        )

    def marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.next)
        self.next = number + self.step
        return f"{number}. " if self.ordered else "* "


class _TextBuffer:
    """Output buffer that collapses line breaks and spaces by deferring them to the next write."""

    def __init__(self):
        self.pieces: list[str] = []
        self.breaks = 0
        self.space = False

    def write(self, text: str) -> None:
        if self.pieces:
            self.pieces.append("\n" * self.breaks or " " * self.space)
        self.pieces.append(text)
        self.breaks, self.space = 0, False

    def write_collapsed(self, text: str) -> None:
        for whitespace in "\t\n\f\r":
            text = text.replace(whitespace, " ")
        self.space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.write(_SPACES.sub(" ", stripped) if "  " in stripped else stripped)
            self.space = text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for i, line in enumerate(
            text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        ):
            self.breaks += i > 0
            if line:
                self.write(line)

    def set_off(self, n_breaks: int) -> None:
        self.breaks = max(self.breaks, n_breaks)

    def lines(self) -> list[str]:
        text = "".join(self.pieces)
        return text.split("\n") if text else []


def _render_lines(element: Element, context: _RenderContext) -> list[str]:
    buffer = _TextBuffer()
    _write_children(element, context, buffer)
    return buffer.lines()


def _write_children(
    element: Element, context: _RenderContext, buffer: _TextBuffer
) -> None:
    for child in _visible_children(element):
        if not isinstance(child, str):
            _write_element(child, context, buffer)
        elif not context.visible:
            buffer.space = True
        elif context.preformatted:
            buffer.write_verbatim(child)
        else:
            buffer.write_collapsed(child)


def _visible_children(element: Element) -> list[Element | str]:
    """Return the children to render.

    A closed ``<details>`` shows only its summary, and a drop-down only its selected option.
    """
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in _displayed_child_elements(element)
            if child.tag == "summary"
        ][:1]
    if element.tag == "select" and "multiple" not in element.attributes:
        options = [
            option
            for option, _ in _detach_descendants(element, {"option"}, _RenderContext())
        ]
        return [option for option in options if "selected" in option.attributes][
            -1:
        ] or options[:1]
    return element.children


def _write_element(
    element: Element, parent_context: _RenderContext, buffer: _TextBuffer
) -> None:
    if not element.displayed:
        return
    context = _inherit_context(element, parent_context)
    n_breaks = _count_line_breaks(element, parent_context)
    buffer.set_off(n_breaks)
    if element.tag == "br":
        buffer.breaks += 1
    elif element.tag == "li":
        marker = (
            parent_context.numbering.marker(element)
            if parent_context.numbering
            else "* "
        )
        for i, line in enumerate(_render_lines(element, context)):
            buffer.breaks += i > 0
            buffer.write(line and (" " * len(marker) if i else marker) + line)
    elif element.tag == "table":
        _write_table(element, context, buffer)
    else:
        _write_children(element, context, buffer)
    buffer.set_off(n_breaks)


def _inherit_context(element: Element, context: _RenderContext) -> _RenderContext:
    if element.tag in LISTS:
        context = context._replace(numbering=_Numbering(element))
    if element.tag in _PREFORMATTED or "white-space" in element.style:
        whitespace_mode = element.style.get("white-space", "pre")
        context = context._replace(
            preformatted=whitespace_mode.startswith(("pre", "break-spaces"))
        )
    if element.style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=element.style["visibility"] == "visible")
    return context


def _count_line_breaks(element: Element, parent_context: _RenderContext) -> int:
    display = element.style.get("display", "")
    if display.startswith(("inline", "contents")):
        return 0
    if element.tag in PARAGRAPHS:
        return 1 if element.tag in LISTS and parent_context.numbering else 2
    starts_line = element.tag in BLOCKS or element.tag in ("option", "td", "th")
    return int(
        starts_line or display in ("block", "flex", "grid", "list-item", "table")
    )


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _write_table(table: Element, context: _RenderContext, buffer: _TextBuffer) -> None:
    """Write the caption and any content outside the cells, followed by the aligned rows."""
    rows = list(_detach_descendants(table, {"tr"}, context._replace(numbering=None)))
    grid = list(_place_cells(rows))
    for element, element_context in [(table, context), *rows]:
        _write_children(element, element_context, buffer)
    column_offsets = _column_starts([cell for cells in grid for cell in cells])
    for cells in grid:
        for line in _render_row(cells, column_offsets):
            buffer.set_off(1)
            buffer.write(line)


def _detach_descendants(
    parent: Element, tags, context: _RenderContext
) -> Iterator[tuple[Element, _RenderContext]]:
    """Detach and yield the displayed descendants with these tags, skipping nested tables."""
    for child in _displayed_child_elements(parent):
        if child.tag in tags:
            yield child, _inherit_context(child, context)
        elif child.tag != "table":
            yield from _detach_descendants(
                child, tags, _inherit_context(child, context)
            )
    parent.children = [
        c for c in parent.children if isinstance(c, str) or c.tag not in tags
    ]


def _place_cells(rows: list[tuple[Element, _RenderContext]]) -> Iterator[list[_Cell]]:
    """Yield each row's cells with column positions, skipping columns occupied by a rowspan."""
    span_ends: dict[int, tuple[int, int]] = {}
    for row_index, (row, context) in enumerate(rows):
        cells, column = [], 0
        for cell, cell_context in _detach_descendants(row, CELLS, context):
            while column in span_ends and row_index < span_ends[column][0]:
                column = span_ends[column][1]
            colspan = min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_TABLE_WIDTH
            )
            rowspan = _get_int_attribute(cell, "rowspan", 1) or len(rows)
            span_ends[column] = (row_index + rowspan, column + colspan)
            cells.append(_Cell(column, colspan, _render_lines(cell, cell_context)))
            column += colspan
        yield cells


def _column_starts(cells: list[_Cell]) -> list[int]:
    """Return each column's start offset. A multi-column cell widens its last column if needed."""
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for column, colspan, lines in sorted(cells, key=lambda cell: cell.span):
        if lines:
            required_width = (
                min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
            )
            widths[column + colspan - 1] += max(
                0, required_width - sum(widths[column : column + colspan])
            )
    return [min(offset, MAX_TABLE_WIDTH) for offset in accumulate(widths, initial=0)]


def _render_row(cells: list[_Cell], column_offsets: list[int]) -> list[str]:
    height = max((len(cell.lines) for cell in cells), default=0)
    lines = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in cells:
        for i, text in enumerate(cell.lines):
            if text:
                padding = max(
                    column_offsets[cell.column] - line_widths[i],
                    COLUMN_GAP if lines[i] else 0,
                )
                lines[i].append(" " * padding + text)
                line_widths[i] += padding + _display_width(text)
    return ["".join(line) for line in lines]


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )


def _displayed_child_elements(parent: Element) -> list[Element]:
    return [
        child
        for child in parent.children
        if not isinstance(child, str) and child.displayed
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
