"""Normalize and tokenize names, and generate blocking keys for fuzzy matching."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    concat,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    substr,
    substring,
    transform,
    translate,
    when,
)

from dishlake.functions.expressions import let

_LATIN_LETTERS = map(chr, range(0xC0, 0x250))
_ACCENTED = "".join(
    char for char in _LATIN_LETTERS if not unicodedata.is_normalized("NFD", char)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", char)[0] for char in _ACCENTED)
_APOSTROPHES_AND_ACCENTS = r"['’\u0300-\u036f]"
_WORD = r"[\p{L}\p{M}\p{N}]+"


def normalize_words(name: Column | str) -> Column:
    """Tokenize a name into lowercase words with accents and punctuation removed."""
    normalized = translate(lower(name), _ACCENTED, _UNACCENTED)
    normalized = regexp_replace(normalized, _APOSTROPHES_AND_ACCENTS, "")
    return regexp_extract_all(
        replace(normalized, lit("&"), lit(" and ")), lit(_WORD), 0
    )


def join_words(words: Column | str) -> Column:
    return array_join(words, " ")


def wildcard_variants(text: Column | str) -> Column:
    """Return all variants of the text with one wildcard inserted or substituted for a letter.

    Two strings share a variant if and only if they differ by at most one letter insertion,
    deletion or substitution.
    """
    return concat(
        _edit_at_each_position(text, _insert_wildcard),
        _edit_at_each_position(text, _substitute_wildcard),
    )


def transposition_variants(text: Column | str) -> Column:
    """Return all variants of the text with two adjacent letters transposed."""
    return _edit_at_each_position(text, _transpose_letters)


def _edit_at_each_position(
    text: Column | str, edit_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``edit_fn(prefix, suffix)`` at every split position and drop null results."""

    def apply_edits(value: Column) -> Column:
        positions = sequence(lit(0), length(value))
        return transform(
            positions, lambda i: edit_fn(left(value, i), substr(value, i + 1))
        )

    return array_compact(let(text, apply_edits))


def _is_letter(text: Column, position: int) -> Column:
    """Return whether the character at the one-based ``position`` is a letter.

    Digits identify restaurant branches, so a differing digit is never treated as a typo.
    """
    return substring(text, position, 1) > "9"


def _transpose_letters(prefix: Column, suffix: Column) -> Column:
    first, second = (substring(suffix, position, 1) for position in (1, 2))
    transposed = concat(prefix, second, first, substr(suffix, lit(3)))
    return when(_is_letter(suffix, 1) & _is_letter(suffix, 2), transposed)


def _insert_wildcard(prefix: Column, suffix: Column) -> Column:
    return concat(prefix, lit("*"), suffix)


def _substitute_wildcard(prefix: Column, suffix: Column) -> Column:
    return when(_is_letter(suffix, 1), _insert_wildcard(prefix, substr(suffix, lit(2))))
