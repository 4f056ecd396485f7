"""Layout-aware extraction of all visible text from web pages.

Blocks start on a new line, and paragraphs, headings, lists and tables are separated by a blank line. List items get
a bullet or number and a hanging indent, table cells are aligned in columns, and preformatted text is preserved.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
    build_tree,
)
from eventmart.llm.words import split_text_batches
from eventmart.operators.skew import spread

_COLLAPSIBLE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLUMN_GAP = 2
# Cap padding at these widths so that one huge cell or row cannot inflate all the others. Text is never truncated.
_WIDEST_COLUMN, _WIDEST_TABLE = 120, 2000
_MAX_COLSPAN = 1000


def extract_text(pages: DataFrame) -> DataFrame:
    """Map each row of ``page_id`` and ``html`` to ``page_id``, ``title`` and visible ``text``, without a shuffle.

    Excludes scripts, styles, comments, templates, collapsed details, and anything hidden by the ``hidden``
    attribute, an inline style, or a CSS rule for a tag, a single class or id, or both. Form fields contribute their
    displayed text. Malformed or truncated markup is repaired as in a browser. Null input returns null, and a page
    with no visible text returns an empty string. Pages are processed independently, so duplicate rows are preserved.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            rendered = [
                (None, None) if html is None else render_page(html)
                for html in batch["text"].to_pylist()
            ]
            titles, texts = (
                pa.array(column, pa.string()) for column in zip(*rendered, strict=True)
            )
            yield pa.record_batch(
                {"page_id": batch["page_id"], "title": titles, "text": texts}
            )

    markup = spread(
        pages.select(
            F.col("page_id").cast("bigint"), F.col("html").cast("string").alias("text")
        )
    )
    return markup.mapInArrow(
        extract_batches, "page_id bigint, title string, text string"
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a page."""
    root, title = build_tree(html)
    return title, "\n".join(_render_lines(root, False))


class _Cell(NamedTuple):
    column: int
    end: int
    lines: list[str]
    align: str


class _TextFlow:
    """Accumulates the rendered lines of one layout box. Adjacent margins collapse into a single blank line."""

    def __init__(self, in_item: bool = False):
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._margin = self._space = False
        self._in_item = in_item

    def add_children(self, parent: Element, preformatted: bool) -> None:
        step = -1 if "reversed" in parent.attributes else 1
        ordinal = _get_int_attribute(
            parent, "start", len(_children(parent, {"li"})) if step < 0 else 1
        )
        for index, child in enumerate(parent.children):
            if isinstance(child, str):
                self._add_text(
                    (
                        child.removeprefix("\n")
                        if parent.tag == "pre" and not index
                        else child
                    ),
                    preformatted,
                )
            elif child.tag == "li":
                ordinal = _get_int_attribute(child, "value", ordinal)
                self._add_lines(
                    _render_lines(child, preformatted),
                    f"{ordinal}. " if parent.tag == "ol" else "- ",
                )
                ordinal += step
            else:
                self._add_element(
                    child, preformatted, nested=self._in_item or parent.tag in LISTS
                )

    def end_line(self, even_if_empty: bool = False) -> None:
        if self._parts or even_if_empty and self.lines:
            self._emit(["".join(self._parts)])
        self._parts, self._space = [], False

    def _add_element(self, element: Element, preformatted: bool, nested: bool) -> None:
        tag = element.tag
        display = element.style.get("display", "")
        is_block = (
            display in ("block", "flex", "grid")
            or (tag in BLOCKS or tag == "option")
            and "inline" not in display
        )
        has_margin = is_block and tag in SPACED_BLOCKS and not (nested and tag in LISTS)
        preformatted |= tag in ("pre", "textarea", "xmp") or element.style.get(
            "white-space"
        ) in ("pre", "pre-wrap")
        if is_block or tag == "br":
            self.end_line(even_if_empty=tag == "br")
        self._margin |= has_margin
        if tag == "table":
            self._add_table(element, preformatted)
        elif tag in _INDENTS:
            self._add_lines(_render_lines(element, preformatted), _INDENTS[tag])
        else:
            self.add_children(element, preformatted)
        if is_block:
            self.end_line()
        self._margin |= has_margin

    def _add_table(self, table: Element, preformatted: bool) -> None:
        """Render a table, with the caption and any content outside the cells first and the footer last."""
        section_order = {"thead": -1, "tfoot": 1}
        sections = sorted(
            _children(table, ROW_GROUPS | {"tr"}),
            key=lambda section: section_order.get(section.tag, 0),
        )
        rows = [
            row
            for section in sections
            for row in (
                [section] if section.tag == "tr" else _children(section, {"tr"})
            )
        ]
        self.add_children(
            Element("", children=list(_iter_non_cell_content(table))), preformatted
        )
        self._add_lines(_render_grid(_build_grid(rows, preformatted)), "")

    def _add_text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_no, line in enumerate(text.split("\n")):
                if line_no:
                    self.end_line(even_if_empty=True)
                self._append(line)
        else:
            text = _COLLAPSIBLE.sub(" ", text)
            self._space |= text.startswith(" ")
            self._append(text.strip(" "))
            self._space |= text.endswith(" ")

    def _append(self, text: str) -> None:
        if text:
            self._parts.append(" " + text if self._space and self._parts else text)
            self._space = False

    def _add_lines(self, lines: list[str], marker: str) -> None:
        self.end_line()
        self._emit(
            [
                line and (" " * len(marker) if line_no else marker) + line
                for line_no, line in enumerate(lines)
            ]
        )

    def _emit(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * bool(
                self._margin and self.lines and self.lines[-1]
            ) + lines
            self._margin = False


def _render_lines(element: Element, preformatted: bool) -> list[str]:
    flow = _TextFlow(in_item=element.tag == "li")
    flow.add_children(element, preformatted)
    flow.end_line()
    while flow.lines and not flow.lines[-1]:
        flow.lines.pop()
    return flow.lines


def _children(element: Element, tags: frozenset[str] | set[str]) -> list[Element]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) and child.tag in tags
    ]


def _iter_non_cell_content(element: Element) -> Iterator[Element | str]:
    for child in element.children:
        if isinstance(child, str) or child.tag not in ROW_GROUPS | CELLS | {"tr"}:
            yield child
        elif child.tag not in CELLS:
            yield from _iter_non_cell_content(child)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = attribute in element.attributes and re.match(
        r"\s*(-?[0-9]{1,9})", element.attributes[attribute]
    )
    return int(match[1]) if match else default


def _build_grid(rows: list[Element], preformatted: bool) -> list[list[_Cell]]:
    """Start each cell at the next column that is not occupied by a rowspan from an earlier row."""
    grid, next_free_row = [], {}
    for row_no, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell in _children(row, CELLS):
            while next_free_row.get(column, 0) > row_no:
                column += 1
            end = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
            )
            rowspan = _get_int_attribute(cell, "rowspan", 1)
            if rowspan > 1:
                next_free_row.update(
                    dict.fromkeys(
                        range(column, min(end, _WIDEST_TABLE)), row_no + rowspan
                    )
                )
            align = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            grid[-1].append(
                _Cell(column, end, _render_lines(cell, preformatted), align)
            )
            column = end
    return grid


def _render_grid(grid: list[list[_Cell]]) -> list[str]:
    """Render the grid, placing each column boundary at the smallest offset that fits the cells ending there."""
    cells = [cell for row in grid for cell in row if cell.lines]
    cells_by_end = {
        edge: []
        for edge in sorted({edge for cell in cells for edge in (cell.column, cell.end)})
    }
    for cell in cells:
        cells_by_end[cell.end].append(cell)
    offsets, offset = {}, 0
    for edge, edge_cells in cells_by_end.items():
        for cell in edge_cells:
            offset = max(
                offset,
                offsets[cell.column]
                + min(max(map(_display_width, cell.lines)), _WIDEST_COLUMN)
                + _COLUMN_GAP,
            )
        offsets[edge] = min(offset, _WIDEST_TABLE)
    return [line for row in grid for line in _render_row(row, offsets)]


def _render_row(row: list[_Cell], offsets: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    lines = [[] for _ in range(height)]
    widths = [0] * height
    for cell in row:
        for line_no, text in enumerate(cell.lines):
            free_width = max(
                0,
                offsets[cell.end]
                - offsets[cell.column]
                - _COLUMN_GAP
                - _display_width(text),
            )
            start = offsets[cell.column] + {
                "right": free_width,
                "center": free_width // 2,
            }.get(cell.align, 0)
            padding = (
                max(start - widths[line_no], _COLUMN_GAP if widths[line_no] else 0)
                if text
                else 0
            )
            lines[line_no].append(" " * padding + text)
            widths[line_no] += padding + _display_width(text)
    return ["".join(parts) for parts in lines]


def _display_width(text: str) -> int:
    """Return the width in monospace columns. East Asian wide characters count as two, combining marks as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
