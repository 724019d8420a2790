"""Clean text cells and parse boolean flags and enum values from them.

Only ``trim_whitespace`` and ``clean_text`` trim their input. The other functions expect trimmed
input, so that a query plan trims each cell only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    nullif,
    substring,
    when,
)

# Tab through carriage return, the Unicode separators (category Z) and the byte order mark.
WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
WHITESPACE_PATTERN = r"[\t-\r\p{Z}\x{FEFF}]"

# Lowercase strings that parse as true.
TRUTHY_VALUES = ("on", "true", "1")


def trim_whitespace(cell: Column | str) -> Column:
    """Trim leading and trailing whitespace. Null becomes ``''``."""
    return coalesce(btrim(cell, lit(WHITESPACE)), lit(""))


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def clean_text(cell: Column | str) -> Column:
    """Trim the cell, returning null if the result is empty."""
    return nullif(btrim(cell, lit(WHITESPACE)), lit(""))


def fill_blank(text: Column, default: str = "unknown") -> Column:
    return when(text != "", text).otherwise(default)


def is_truthy(text: Column) -> Column:
    """Parse a boolean leniently: true for ``on``, ``true`` or ``1``, ignoring case."""
    return lower(text).isin(*TRUTHY_VALUES)


def equals_marker(text: Column, marker: str = "1") -> Column:
    """Parse a boolean strictly: true only if the text equals ``marker`` exactly."""
    return text.eqNullSafe(marker)


def normalize_enum_value(
    text: Column, values: Sequence[str], unlisted: Column | None = None
) -> Column:
    """Return the first case-insensitive match in ``values``, else ``unlisted`` or the input text."""
    lower_text = lower(text)
    matches = [when(lower_text == value.lower(), value) for value in values]
    return coalesce(*matches, text if unlisted is None else unlisted)


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate to ``max_length`` code points for display, appending an ellipsis if truncated."""
    truncated = concat(substring(text, 1, max_length), lit("..."))
    return when(length(text) > max_length, truncated).otherwise(text)
