"""Generate candidate segments for the PII tagger and extract their span-level features.

Every kind of PII contains a *trigger* that ordinary text lacks: a cluster of digits, an at sign, a
street word next to a number, or a capitalised word after a title or salutation. Candidates are the
short token sequences that overlap a trigger. No other token can be part of an entity, so the
regions around triggers are decoded independently.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

from dishlake.llm.pii_patterns import match_pattern_kind

MAX_ENTITY_TOKENS = 16
MAX_ENTITY_CHARS = 64
_MAX_FREE_WORDS = 4
_CONTEXT_CHARS = 24
_CUE_TOKENS = 4

# Titles, phrases that introduce a name, and street words in English, French, German and Spanish.
TITLES = "Mr Mrs Ms Dr Prof Mme Madame Monsieur Herr Frau Señor Señora Sra".split()
INTRODUCTIONS = ["Dear", "name is", "Name:", "Regards,", "Sincerely,"]
STREET_WORDS = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Rue rue Calle Avenida".split()
)
STREET_SUFFIXES = ("straße", "strasse", "weg", "platz")
# Context words that indicate the kind of the value that follows.
CUES = {
    "phone": "phone tel telephone mobile cell call fax telefon téléphone teléfono",
    "card": "card visa mastercard amex carte karte tarjeta",
    "national_id": "ssn social insurance",
    "bank_account": "iban account konto compte cuenta",
    "birth_date": "born birth birthday dob geboren naissance nacimiento",
    "reference": "order invoice tracking isbn doi sku version build serial id ref total token",
}
_CUE_BY_WORD = {word: cue for cue, words in CUES.items() for word in words.split()}
_CUE_BY_WORD |= {title.lower(): "title" for title in TITLES}
_CUE_BY_WORD |= dict.fromkeys(("dear", "name", "regards", "sincerely"), "title")

_CAPITALISED = "[A-ZÀ-Þ][a-zß-ÿ]+"
_TRIGGER = re.compile(
    "|".join(
        [
            r"[0-9](?:[ ()./-]{0,2}[0-9]){5,}",
            r"@|[\[({](?:at|AT)[\])}]",
            r":[0-9a-fA-F]{0,4}:[0-9a-fA-F]{0,4}:",
            rf"[0-9],? (?:{_CAPITALISED} ){{0,3}}(?:{'|'.join(STREET_WORDS)})\b",
            *(rf"[0-9](?<={suffix} .)" for suffix in STREET_SUFFIXES),
            rf"\b(?:{'|'.join(TITLES)})\.? {_CAPITALISED}",
            rf"\b(?:{'|'.join(INTRODUCTIONS)})\s{_CAPITALISED} {_CAPITALISED}",
        ]
    )
)
# Cheap prefilter: any text with a trigger contains at least one of these substrings.
_TRIGGER_SUBSTRINGS = (*"0123456789@:[({", *TITLES, *INTRODUCTIONS)
_TOKEN = re.compile(r"[^\W_]+|\S")
_LOOSE_PATTERNS = re.compile(
    r"(?P<spelled_email>[\w.+-]+ ?(?:[\[({](?i:at)[\])}]|@) ?"
    r"[\w-]+(?:(?: ?[\[({](?i:dot)[\])}] ?|\.)[\w-]+)+)"
    r"|(?P<ipv6>(?i:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}|[0-9a-f:]+::[0-9a-f:]+))"
    r"|(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)"
    r"|(?P<date>[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"|(?P<card_layout>[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{5})"
    rf"|(?P<name>{_CAPITALISED}(?:[ -]{_CAPITALISED}){{0,2}})"
)


class CandidateRegion:
    """The tokens surrounding a group of nearby triggers."""

    def __init__(self, text: str, triggers: list[tuple[int, int]]):
        margin = MAX_ENTITY_CHARS + _CONTEXT_CHARS
        self.text = text
        self.starts = []
        self.ends = []
        self._tokens = []
        for match in _TOKEN.finditer(
            text, max(triggers[0][0] - margin, 0), triggers[-1][1] + margin
        ):
            self.starts.append(match.start())
            self.ends.append(match.end())
            self._tokens.append(match[0])
        self._triggered = {
            index
            for start, end in triggers
            for index in range(
                bisect_right(self.ends, start), bisect_left(self.starts, end)
            )
        }
        space_before = [
            start > end for start, end in zip(self.starts, [-1, *self.ends])
        ]
        self._shapes = [
            " " * gap + _token_shape(token)
            for gap, token in zip(space_before, self._tokens)
        ]
        self._outlines = [shape.rstrip("0123456789") for shape in self._shapes]

    def candidates(self) -> Iterator[dict[int, list[tuple]]]:
        """For each token, yield the features of the segments ending there, keyed by start index."""
        for last, token in enumerate(self._tokens):
            first_indices = self._first_tokens(last) if token.isalnum() else ()
            yield {first: self._features(first, last + 1) for first in first_indices}

    def _first_tokens(self, last: int) -> Iterator[int]:
        has_trigger, free_words = False, 0
        for first in range(last, max(last - MAX_ENTITY_TOKENS, -1), -1):
            token = self._tokens[first]
            has_trigger |= first in self._triggered
            free_words += token.isalpha() and self._shapes[first][0] == " "
            too_long = self.ends[last] - self.starts[first] > MAX_ENTITY_CHARS
            if too_long or free_words > _MAX_FREE_WORDS:
                return
            if has_trigger and (token.isalnum() or token in "+("):
                yield first

    def _features(self, first: int, end: int) -> list[tuple]:
        value = self.text[self.starts[first] : self.ends[end - 1]]
        tokens = self._tokens[first:end]
        short_shape = "".join(self._outlines[first:end]).lstrip()
        loose_match = _LOOSE_PATTERNS.fullmatch(value)
        loose_kind = loose_match and loose_match.lastgroup
        preceding = reversed(self._tokens[max(first - _CUE_TOKENS, 0) : first])
        cue = next(
            filter(None, (_CUE_BY_WORD.get(token.lower()) for token in preceding)), None
        )
        has_street = any(
            token in STREET_WORDS or token.endswith(STREET_SUFFIXES) for token in tokens
        )
        left_context = "".join(self._outlines[max(first - 2, 0) : first + 1])[:-1][-2:]
        right_context = "".join(self._outlines[end : end + 2])[:2]
        return [
            ("segment",),
            ("shape", "".join(self._shapes[first:end]).lstrip()),
            ("outline", short_shape, has_street),
            ("digits", sum(map(str.isdigit, value)), any(map(str.isalpha, value))),
            ("pattern", match_pattern_kind(value)),
            ("form", loose_kind),
            ("form after cue", loose_kind, cue),
            ("cue", cue),
            ("holds cue", any(token.lower() in _CUE_BY_WORD for token in tokens)),
            ("street", has_street, short_shape[0], short_shape[-1]),
            ("free words", short_shape.count(" a") + short_shape.startswith("a ")),
            ("opening", short_shape[:3]),
            ("closing", short_shape[-3:]),
            ("before", left_context, short_shape[0]),
            ("after", short_shape[-1], right_context),
            (
                "cut out of a word",
                _is_attached(left_context[::-1]),
                _is_attached(right_context),
            ),
        ]


def find_candidate_regions(text: str) -> Iterator[CandidateRegion]:
    """Yield the regions of a text that may contain an entity."""
    if not any(substring in text for substring in _TRIGGER_SUBSTRINGS):
        return
    group: list[tuple[int, int]] = []
    for trigger in _TRIGGER.finditer(text):
        if group and trigger.start() - group[-1][1] > 2 * (
            MAX_ENTITY_CHARS + _CONTEXT_CHARS
        ):
            yield CandidateRegion(text, group)
            group = []
        group.append(trigger.span())
    if group:
        yield CandidateRegion(text, group)


def _token_shape(token: str) -> str:
    """Return a one-character token type, followed by the token's length if it is a number."""
    if token.isdigit():
        return f"d{min(len(token), 20)}"
    if token.isalpha():
        return "C" if token.istitle() else "U" if token.isupper() else "a"
    return "x" if token.isalnum() else token if token in "@+-.,:/()[]{}" else "*"


def _is_attached(context: str) -> bool:
    """Return whether ``context``, read outwards, is a symbol then an alphanumeric, with no space."""
    return len(context) == 2 and context[0] != " " and context[1].isalpha()
