"""Reference implementations of the conversions applied to a single trimmed cell."""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from datetime import datetime, time, timedelta
from fractions import Fraction

WHITESPACE = "\t\n\v\f\r\ufeff" + "".join(
    filter(
        lambda char: unicodedata.category(char)[0] == "Z",
        map(chr, range(sys.maxunicode)),
    )
)


class InvalidValue:
    """Sentinel for a cell that fails a strict conversion."""


def trim(cell: str | None) -> str:
    return (cell or "").strip(WHITESPACE)


def _parse_longest_numeric_prefix(text: str, allowed_chars: str) -> float | None:
    prefix_length = len(text) - len(text.lstrip(allowed_chars))
    for end in range(prefix_length, 0, -1):
        try:
            return float(text[:end])
        except ValueError:
            continue
    return None


def parse_amount(text: str) -> float | None:
    allowed_chars = "0123456789.-"
    return _parse_longest_numeric_prefix(
        "".join(char for char in text if char in allowed_chars), allowed_chars
    )


def parse_leading_number(text: str) -> float | None:
    return _parse_longest_numeric_prefix(text, "0123456789.+-eE")


def parse_minutes(text: str):
    if ":" not in text:
        number = parse_leading_number(text)
        if number is not None and number >= 0:
            return (
                number if math.isinf(number) else float((Fraction(number) * 2 + 1) // 2)
            )
        return InvalidValue if text else None
    parts = [
        _parse_longest_numeric_prefix(part.lstrip(WHITESPACE), "0123456789+-") or 0
        for part in text.split(":")
    ]
    if len(parts) > 3 or min(parts) < 0 or max(parts[1:]) > 59:
        return InvalidValue
    return float(60 * parts[0] + parts[1] + (sum(parts[2:]) >= 30))


def _mask_digits(text: str) -> str:
    return re.sub("[0-9]", "9", text)


def _try_datetime(*fields: int) -> datetime | None:
    try:
        return datetime(*fields)
    except ValueError:
        return None


def _extract_integers(text: str) -> list[int]:
    return [int(digits) for digits in re.findall("[0-9]+", text)]


def parse_timestamp(text: str) -> datetime | None:
    if re.fullmatch("99?/99?/9999( 99?:99(:99)?)?", _mask_digits(text)):
        month, day, year, *time_parts = _extract_integers(text)
        return _try_datetime(year, month, day, *time_parts)
    iso_match = re.fullmatch(
        r"9999-99-99(?:[ T]99:99(?::99(\.9+)?)?(?:Z|([+-]99:99))?)?", _mask_digits(text)
    )
    if not iso_match:
        return None
    fraction, offset = (text[slice(*iso_match.span(group))] for group in (1, 2))
    timestamp = _try_datetime(*_extract_integers(text.removesuffix(offset))[:6])
    if timestamp is None or not _try_datetime(2000, 1, 1, *_extract_integers(offset)):
        return None
    hours, minutes = _extract_integers(offset) or (0, 0)
    utc_offset = timedelta(hours=hours, minutes=minutes) * (-1 if "-" in offset else 1)
    return (
        timestamp
        + timedelta(milliseconds=int(fraction[1:4].ljust(3, "0")))
        - utc_offset
    )


def parse_day_first_timestamp(text: str):
    if not re.fullmatch(f"99?/99?/9999[{WHITESPACE}]+99?:99:99", _mask_digits(text)):
        return (parse_timestamp(text) or InvalidValue) if text else None
    day, month, year, *time_parts = _extract_integers(text)
    first_of_month = _try_datetime(year, month, 1, *time_parts)
    return (
        first_of_month + timedelta(days=day - 1)
        if first_of_month and 1 <= day <= 31
        else InvalidValue
    )


def with_time_of_day(timestamp: datetime | None, text: str | None) -> datetime | None:
    if timestamp is None or not text:
        return timestamp
    if _mask_digits(text) not in ("9:99", "99:99"):
        return None
    hours, minutes = _extract_integers(text)
    return datetime.combine(timestamp, time()) + timedelta(hours=hours, minutes=minutes)


def format_percent(text: str) -> str | None:
    number = parse_leading_number(text)
    return None if number is None else f"{math.floor(100 * number + 0.5)}%"


def auto_accept_status(text: str) -> str:
    return (
        {"on": "accepted"}.get(text.lower())
        or format_percent(text)
        or text
        or "unknown"
    )


def match_ignoring_case(text: str, choices: list[str], default: str) -> str:
    return {choice.lower(): choice for choice in reversed(choices)}.get(
        text.lower(), default
    )


def delivery_type(text: str) -> str:
    return match_ignoring_case(text, ["DELIVERY", "COLLECTION", "PICKUP"], "UNKNOWN")


def parse_status_label(text: str) -> str:
    return {"completed": "COMPLETED", "canceled": "REJECTED_CUSTOMER"}.get(
        text.lower(), "REJECTED"
    )


def is_truthy(text: str) -> bool:
    return text.lower() in ("on", "true", "1")


# Transforms by name. Any name not listed here leaves the cell unchanged.
TRANSFORMS = {
    "existsOrDefault": lambda text: text or "unknown",
    "parseBoolean": "1".__eq__,
    "parsePercentage": lambda text: format_percent(text) or "unknown",
    "timeToMinutes": parse_minutes,
    "parseDate": parse_day_first_timestamp,
    "parseDeliveryPlatform2DateTime": parse_day_first_timestamp,
    "deliveryType": delivery_type,
    "deliveryPlatform1OrderStatus": parse_status_label,
    "deliveryPlatform1Boolean": "1".__eq__,
    "deliveryPlatform2AcceptStatus": auto_accept_status,
}


def convert(text: str, entry: dict):
    """Convert a cell using the transform, type or default in its field mapping entry."""
    converters_by_type = {
        "number": parse_amount,
        "boolean": is_truthy,
        "date": parse_timestamp,
        "enum": lambda cell: match_ignoring_case(
            cell, entry.get("enum_values", []), cell
        ),
    }
    type_converter = converters_by_type.get(
        entry.get("type"), lambda cell: cell or None
    )
    converter = (
        TRANSFORMS.get(entry["transform"], str)
        if "transform" in entry
        else type_converter
    )
    return converter(text) if text or "default" not in entry else entry["default"]
