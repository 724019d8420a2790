"""Utilities for the labelled text spans reported by the PII and secret scanners."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    concat_ws,
    flatten,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

# (kind, start, end, detection method). Offsets are in code points, and the end is exclusive.
Span = tuple[str, int, int, str]
# ``via`` value for spans found by matching a fixed pattern against the raw text.
VIA_PATTERN = "pattern"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "via": pa.string(),
        }
    )
)


def spans_column(
    text: Column | str, scan: Callable[[str], Iterable[Span]], kinds: Sequence[str]
) -> Column:
    """Return the spans ``scan`` finds in each full text, sorted by start, then ``kinds`` order."""

    def scan_sorted(content: str) -> list[Span]:
        return sorted(
            scan(content), key=lambda span: (span[1], kinds.index(span[0]), span[2])
        )

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_sorted(value.as_py() or "") for value in texts], _SPANS_TYPE
        )

    return find_spans(text)


def redact_spans(text: Column | str, *spans: Column | str) -> Column:
    """Replace the spans from one or more scanners with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the
    longest. A text that is null or has no spans is returned unchanged, and null span arrays are
    treated as empty. Runtime is linear in the text length, regardless of the number of spans.
    """

    @arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact(text, flatten(array_compact(array(*spans))))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    if not text:
        return text
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]
