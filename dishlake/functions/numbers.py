"""Parse amounts, durations and percentages from trimmed text. Unparseable text yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    format_string,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from dishlake.functions.text import WHITESPACE_PATTERN

_DIGITS = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_LEADING_AMOUNT = rf"^(-?{_DIGITS})"
_LEADING_DECIMAL = rf"^([+-]?{_DIGITS}(?:[eE][+-]?[0-9]+)?)"
_MAX_LONG_AS_DOUBLE = float(2**63 - 1024)


def _extract_number(text: Column, pattern: str) -> Column:
    """Extract the first capture group as a double. No match yields null without a slow failed cast."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0).cast("double")


def parse_amount(text: Column) -> Column:
    """Parse a number after stripping currency symbols, separators and words."""
    return _extract_number(regexp_replace(text, r"[^0-9.\-]+", ""), _LEADING_AMOUNT)


def parse_leading_number(text: Column) -> Column:
    """Parse the decimal number at the start of the text, with an optional sign and exponent."""
    return _extract_number(text, _LEADING_DECIMAL)


def parse_duration_minutes(text: Column) -> Column:
    """Parse a duration given as minutes, ``H:M`` or ``H:M:S``, rounded half up to whole minutes.

    Two components are hours and minutes, so ``04:15`` is 255. A component without digits counts
    as 0. Negative durations and minute or second components above 59 yield null.
    """
    hours, minutes, seconds = (
        _extract_duration_part(text, index) for index in range(3)
    )
    clock_minutes = hours * 60 + minutes + (seconds >= 30).cast("int")
    numeric_minutes = parse_leading_number(text)
    return when(
        text.contains(":"), when(~text.rlike(_INVALID_DURATION_PATTERN), clock_minutes)
    ).when(~text.startswith("-") | (numeric_minutes == 0), F.round(numeric_minutes))


_INVALID_DURATION_PATTERN = "|".join(
    [
        r"^(?:[^:]*+:){3}",  # more than three components
        rf"(?:^|:){WHITESPACE_PATTERN}*+-0*+[1-9]",  # a negative component
        rf":{WHITESPACE_PATTERN}*+\+?0*+(?:[6-9][0-9]|[0-9]{{3}})",  # minutes or seconds above 59
    ]
)


def _extract_duration_part(text: Column, index: int) -> Column:
    pattern = rf"^(?:[^:]*+:){{{index}}}{WHITESPACE_PATTERN}*+\+?([0-9]+)"
    return coalesce(_extract_number(text, pattern), lit(0.0))


def format_percent(text: Column) -> Column:
    """Format a leading fraction as a whole percentage, rounded half up: ``0.856`` is ``86%``."""
    return concat(format_integer(parse_leading_number(text) * 100 + 0.5), lit("%"))


def format_integer(number: Column) -> Column:
    """Format the number's floor without scientific notation, even beyond the range of a long."""
    exceeds_long = F.abs(number) > _MAX_LONG_AS_DOUBLE
    return when(exceeds_long, format_string("%.0f", number)).otherwise(
        floor(number).cast("string")
    )
