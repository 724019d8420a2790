"""Regex-based PII detection for emails, IPv4 addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

from dishlake.llm.spans import VIA_PATTERN, Span

_DIGIT = re.compile("[0-9]")


def is_card_number(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(value))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_ip_address(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone_number(value: str) -> bool:
    return 10 <= len(_DIGIT.findall(value)) <= 15


# For each kind: the character class of the pattern's leading run (if any), the rest of the pattern,
# and a validator that matches must pass.
_PATTERN_SPECS = {
    "email": (r"[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]", r"(?:\.[0-9]+){3}", _is_ip_address),
    "card": (None, r"[0-9](?:[ -]?[0-9])+", is_card_number),
    "phone": (None, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}
PATTERN_KINDS = tuple(_PATTERN_SPECS)
# A match that starts inside a run would also match from the start of that run. The lookbehind
# restricts the search to run starts, which keeps it linear on very long words.
_MATCHERS = {
    kind: (
        re.compile(f"{char_class}+{rest}" if char_class else rest),
        re.compile(f"(?<!{char_class}){char_class}+{rest}" if char_class else rest),
        validator,
    )
    for kind, (char_class, rest, validator) in _PATTERN_SPECS.items()
}


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    has_digit = _DIGIT.search(text)
    for kind, (pattern, search_pattern, validator) in _MATCHERS.items():
        if "@" in text if kind == "email" else has_digit:
            position = 0
            while match := pattern.match(text, position) or search_pattern.search(
                text, position
            ):
                position = match.end()
                if validator(match[0]):
                    yield kind, match.start(), position, VIA_PATTERN


def match_pattern_kind(value: str) -> str | None:
    """Return the kind whose pattern and validator accept the entire value, or None."""
    for kind, (pattern, _, validator) in _MATCHERS.items():
        if pattern.fullmatch(value) and validator(value):
            return kind
    return None
