"""Detect credentials in text, including inside nested URL, Unicode, base64 and compressed layers.

Layers are processed breadth-first, starting from the original text: each is scanned, then decoded
into further layers until no new ones appear. Layers are deduplicated by content and source span,
which breaks cycles and merges equivalent decoding orders. Findings are mapped back to character
offsets in the original text. Scanning is a projection and needs no shuffle.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column

from dishlake.llm.layers import DecodedLayer, unwrap
from dishlake.llm.spans import VIA_PATTERN, Span, spans_column

# Credential patterns. A match with a ``value`` group counts only if that value is long enough.
_PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)"
        r"""["']? *[:=] *["']?(?P<value>[\w+/.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f][0-9a-f]{31,}",
    "private_key": (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=]*(?:-----END [A-Z ]+-----)?"
    ),
    "bearer": r"Bearer [\w+/.~-]{20,}=*",
    "url_login": r"://[^\s/:@]+:[^\s/@]+@",
}
_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERNS.items()
}
_MIN_VALUE_CHARS = 8
_EXTRA_DECODE_CHARS = 4 << 20
# Span kind for encoded text that could not be inspected, such as a decompression bomb.
OPAQUE = "opaque"
KINDS = (*_PATTERNS, OPAQUE)


def detect_secrets(text: Column | str, max_expansion: int = 100) -> Column:
    """Return the secret spans in each text, with fields ``kind``, ``start``, ``end`` and ``via``.

    ``via`` lists the encoding layers, outermost first, such as ``url>base64>gzip``. Nesting depth
    is unlimited, but total decoded size is capped at 4 Mi characters plus ``max_expansion`` times
    the text length. Content over that budget is reported as ``opaque``, never treated as clean.

    Null or empty texts have no spans, and long texts are not truncated. Spans with the same start
    follow the order of ``KINDS``. Rows are scanned independently, so extra columns, null ids,
    duplicate rows and empty tables need no special handling.
    """
    return spans_column(text, partial(find_secrets, max_expansion=max_expansion), KINDS)


def find_secrets(text: str, max_expansion: int = 100) -> list[Span]:
    """Return the secret spans in a single text, each with its shortest decoding path."""
    budget = _EXTRA_DECODE_CHARS + max_expansion * len(text)
    worklist = deque([DecodedLayer.original(text)])
    seen = {(text, 0, len(text))}
    findings: dict[tuple[str, int, int], str] = {}
    while worklist:
        layer = worklist.popleft()
        for kind, start, end in _find_pattern_matches(layer.text):
            findings.setdefault(
                (kind, *layer.origin(start, end)), ">".join(layer.path) or VIA_PATTERN
            )
        for inner in filter(
            lambda decoded: decoded.text, unwrap(layer, max(budget, 0))
        ):
            source_span = inner.origin(0, len(inner.text))
            if (inner.text, *source_span) in seen:
                continue
            budget -= len(inner.text)
            if budget < 0:
                findings.setdefault((OPAQUE, *source_span), ">".join(inner.path))
            else:
                seen.add((inner.text, *source_span))
                worklist.append(inner)
    return [(*span, via) for span, via in findings.items()]


def _find_pattern_matches(text: str) -> Iterator[tuple[str, int, int]]:
    has_separator = "=" in text or ":" in text
    for kind, pattern in _COMPILED_PATTERNS.items():
        if kind != "assign" or has_separator:
            for match in pattern.finditer(text):
                if not match.lastgroup or len(match["value"]) >= _MIN_VALUE_CHARS:
                    yield kind, *match.span()
