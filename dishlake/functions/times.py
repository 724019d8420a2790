"""Parse trimmed text into ``timestamp_ntz`` values in UTC. Unparseable text yields null."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    timestamp_add,
    trunc,
    when,
)

from dishlake.functions.text import WHITESPACE_PATTERN

_YEAR = r"(?!0000)\d{4}"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO = rf"^{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|{_OFFSET})?)?\z"
_ISO_TO_MILLISECONDS = r"^.{10}[ T\d:]*(?:\.\d{1,3})?"
_MONTH_FIRST = rf"^(\d\d?)/(\d\d?)/({_YEAR})((?: \d\d?:\d\d(?::\d\d)?)?)\z"
_DAY_FIRST = rf"^(\d\d?)/(\d\d?)/({_YEAR}){WHITESPACE_PATTERN}+(\d\d?:\d\d:\d\d)\z"
_TIME_OF_DAY = r"^\d\d?:\d\d\z"


def _parse_clock_minutes(text: Column) -> Column:
    """Convert already validated ``H:mm`` text to total minutes."""
    hours, minutes = (
        substring_index(text, ":", index).cast("int") for index in (1, -1)
    )
    return hours * 60 + minutes


def _parse_iso_timestamp(text: Column) -> Column:
    local_ts = regexp_extract(text, _ISO_TO_MILLISECONDS, 0).try_cast("timestamp_ntz")
    sign = when(text.contains("+"), -1).otherwise(1)
    minutes_to_utc = when(
        text.rlike(_OFFSET), sign * _parse_clock_minutes(substring(text, -5, 5))
    )
    return timestamp_add("MINUTE", minutes_to_utc.otherwise(0), local_ts)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO or month-first ``M/d/yyyy`` timestamp, converting ISO offsets to UTC."""
    month_first_ts = regexp_replace(text, _MONTH_FIRST, "$3-$1-$2$4").try_cast(
        "timestamp_ntz"
    )
    return when(text.rlike(_ISO), _parse_iso_timestamp(text)).when(
        text.rlike(_MONTH_FIRST), month_first_ts
    )


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse ``d/M/yyyy H:mm:ss``. A day past the end of the month rolls over into the next month.

    Other formats fall back to ``parse_timestamp``, so a slash-separated date without seconds is
    parsed as month-first.
    """
    day = substring_index(text, "/", 1).cast("int")
    first_of_month_ts = regexp_replace(text, _DAY_FIRST, "$3-$2-1 $4").try_cast(
        "timestamp_ntz"
    )
    day_first_ts = when(
        day.between(1, 31), timestamp_add("DAY", day - 1, first_of_month_ts)
    )
    return when(text.rlike(_DAY_FIRST), day_first_ts).otherwise(parse_timestamp(text))


def swap_day_and_month(text: Column) -> Column:
    """Swap the day and month of a slash-separated date. Other text is returned unchanged."""
    return regexp_replace(text, _MONTH_FIRST, "$2/$1/$3$4")


def with_time_of_day(timestamp: Column, time_text: Column) -> Column:
    """Combine the timestamp's date with an ``H:mm`` time, which may roll over into later days.

    A null or empty time leaves the timestamp unchanged; a malformed time yields null.
    """
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return when(time_text.isNull() | (time_text == ""), timestamp).when(
        time_text.rlike(_TIME_OF_DAY),
        timestamp_add("MINUTE", _parse_clock_minutes(time_text), midnight),
    )


def truncate_to_day(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would read a datetime in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that task retries write the same value."""
    return timestamp_ntz_literal(datetime.now(timezone.utc).replace(tzinfo=None))
