"""Split CSV export text into lines and cells.

Spark's CSV reader doesn't support the exports' dialect: a quote toggles quoting at any position,
quoted sections never span lines, and a blank line is a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substring_index,
    transform,
    when,
)

from dishlake.functions.expressions import let
from dishlake.functions.text import trim_whitespace

_LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"
# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL_PATTERN = r',((?:[^",]++|"[^"]*+"?+)*+)'
_QUOTED_SECTION_PATTERN = r'"((?:[^"]++|"")*+)"?'


def split_lines(text: Column | str) -> Column:
    """Split text into lines on LF, CRLF or CR. A trailing line terminator adds no empty line."""
    return regexp_extract_all(text, lit(_LINE_PATTERN), 1)


def first_line(text: Column) -> Column:
    """Return the first line without its BOM, or null for empty text. The rest is never decoded."""
    line = substring_index(substring_index(text, "\n", 1), "\r", 1)
    return when(text != "", regexp_replace(line, r"^\x{FEFF}", ""))


def count_data_lines(text: Column) -> Column:
    return regexp_count(text, lit(r"(?>\r\n?|\n)(?!\z)")).cast("bigint")


def split_cells(line: Column) -> Column:
    """Split a line into unquoted, untrimmed cells."""
    quoted_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(quoted_cells, _unquote)).otherwise(
        split(line, ",")
    )


def split_headers(line: Column) -> Column:
    return transform(split_cells(line), trim_whitespace)


def header_positions(headers: Column | str, expected_headers: Column) -> Column:
    """Return the zero-based index of each expected header's last occurrence, or -1 if missing."""

    def last_index_of(reversed_headers: Column, header: Column) -> Column:
        reverse_position = array_position(reversed_headers, header)
        index = size(reversed_headers) - reverse_position
        return when(reverse_position == 0, -1).otherwise(index).cast("int")

    return let(
        reverse(headers),
        lambda rev: transform(expected_headers, lambda h: last_index_of(rev, h)),
    )


def select_cells(line: Column, positions: Column | str) -> Column:
    """Return the trimmed cell at each position: ``''`` if missing, null if the position is null."""

    def get_cell(cells: Column, index: Column) -> Column:
        return when(index.isNotNull(), trim_whitespace(get(cells, index)))

    return let(
        split_cells(line),
        lambda cells: transform(positions, lambda i: get_cell(cells, i)),
    )


def _unquote(cell: Column) -> Column:
    return replace(
        regexp_replace(cell, _QUOTED_SECTION_PATTERN, "$1"), lit('""'), lit('"')
    )
