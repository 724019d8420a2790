"""Decode one layer of encoding from a text while tracking each character's source offsets.

Decoded bytes are stored as Latin-1 characters (0 to 255), so that every decoder and regex can run
on any layer.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import numpy as np

_URL_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
# Matches backslash escapes, HTML character references, and full-width and zero-width characters.
# The last two are also matched as raw UTF-8 bytes.
_UNICODE_ESCAPE = re.compile(
    r"[\\&\xe2\xef\uff01-\uff5e\u200b-\u200d\u2060\ufeff]"
    r"(?:(?<=\\)(?:x[0-9A-Fa-f]{2}|(?:u|U0000)[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,4}\}|[\\\"'/nr])"
    r"|(?<=&)(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon);"
    r"|(?<=\xef)[\xbc\xbd][\x80-\xbf]|(?<=\xe2)\x80[\x8b-\x8d]|(?<=[^\x00-\xff]))"
)
_UTF16_RUN = re.compile(r"\x00(?:[\t-~]\x00){7,}")
_BASE64_RUN = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII)
# Magic bytes for gzip, zlib, bzip2 and xz streams.
_COMPRESSION_MAGIC = re.compile(
    r"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY|\xfd7zXZ\x00"
)
_INFLATE_STEP = 256
_XZ_MEMORY_LIMIT = 128 << 20


@dataclass(frozen=True)
class DecodedLayer:
    """Decoded text whose character ``i`` maps to ``starts[i]:ends[i]`` in the original text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    path: tuple[str, ...] = ()

    @classmethod
    def original(cls, text: str) -> DecodedLayer:
        offsets = np.arange(len(text) + 1, dtype=np.int32)
        return cls(text, offsets[:-1], offsets[1:])

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])

    def derive(
        self, encoding: str, text: str, first: np.ndarray | int, last: np.ndarray | int
    ) -> DecodedLayer:
        """Create a child layer whose characters each map to positions ``first`` to ``last`` here."""
        starts = np.broadcast_to(self.starts[first], len(text))
        ends = np.broadcast_to(self.ends[last], len(text))
        return DecodedLayer(text, starts, ends, (*self.path, encoding))


def unwrap(layer: DecodedLayer, max_chars: int) -> Iterator[DecodedLayer]:
    """Yield every layer one decoding step away. Decompression stops just past ``max_chars``."""
    yield from _unescape_lines(
        layer, "url", _URL_ESCAPE, lambda escape: chr(int(escape[1:], 16))
    )
    yield from _unescape_lines(layer, "unicode", _UNICODE_ESCAPE, _unescape_character)
    yield from _decode_utf16(layer)
    yield from _decode_base64(layer)
    yield from _decompress(layer, max_chars)


def _unescape_lines(
    layer: DecodedLayer,
    encoding: str,
    pattern: re.Pattern,
    unescape: Callable[[str], str],
) -> Iterator[DecodedLayer]:
    """Yield each line with escapes, decoded in full because a secret may be only partly escaped."""
    text, end = layer.text, 0
    while match := pattern.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end()) % (len(text) + 1)
        first = np.arange(start, end)
        last = first.copy()
        keep_mask = np.ones(end - start, bool)
        parts, position = [], start
        for match in pattern.finditer(text, match.start(), end):
            character = unescape(match[0])
            parts += [text[position : match.start()], character]
            position = match.end()
            last[match.start() - start] = position - 1
            keep_mask[match.start() - start + len(character) : position - start] = False
        yield layer.derive(
            encoding,
            "".join(parts) + text[position:end],
            first[keep_mask],
            last[keep_mask],
        )


def _unescape_character(escape: str) -> str:
    """Decode an escape to a single character, or to an empty string for a zero-width character."""
    if escape[0] == "&":
        return html.unescape(escape)[:1]
    if escape[0] == "\\":
        if len(escape) > 2:
            return chr(int(escape[2:].strip("{}"), 16))
        return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])
    character = escape if len(escape) == 1 else escape.encode("latin-1").decode()
    is_invisible = unicodedata.category(character) == "Cf"
    return "" if is_invisible else unicodedata.normalize("NFKC", character)[:1]


def _decode_utf16(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode runs of UTF-16 encoded ASCII, where every other byte is zero.

    Each run is extended by one character at either end to handle both byte orders.
    """
    for run in _UTF16_RUN.finditer(layer.text):
        start = abs(run.start() - 1)
        end = min(run.end() + 1, len(layer.text))
        positions = np.arange(start, end, 2)
        yield layer.derive("utf16", layer.text[start:end:2], positions, positions)


def _decode_base64(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode each base64 run at all four alignments, as it may have a prefix such as a path."""
    for match in _BASE64_RUN.finditer(layer.text):
        run = match[0]
        if run.isalpha() and (run[1:].islower() or run.isupper()):
            continue
        symbols = np.frombuffer(run.encode(), np.uint8)
        non_newline_indices = np.flatnonzero(symbols > ord("\r"))
        for alignment in range(4):
            indices = non_newline_indices[alignment:]
            indices = indices[:-1] if len(indices) % 4 == 1 else indices
            data = base64.urlsafe_b64decode(
                symbols[indices].tobytes() + b"=" * (-len(indices) % 4)
            )
            first = np.arange(len(data)) * 4 // 3
            positions = match.start() + indices
            yield layer.derive(
                "base64", data.decode("latin-1"), positions[first], positions[first + 1]
            )


def _decompress(layer: DecodedLayer, max_chars: int) -> Iterator[DecodedLayer]:
    """Decompress embedded streams, yielding partial output for corrupt ones.

    Every output character maps to the span of the whole compressed stream.
    """
    for header in _COMPRESSION_MAGIC.finditer(layer.text):
        match header[0][0]:
            case "B":
                codec = "bzip2"
                decompressor = bz2.BZ2Decompressor()
            case "\xfd":
                codec = "xz"
                decompressor = lzma.LZMADecompressor(memlimit=_XZ_MEMORY_LIMIT)
            case first_byte:
                codec = "zlib" if first_byte == "x" else "gzip"
                decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        data, end = bytearray(), header.start()
        with suppress(zlib.error, lzma.LZMAError, OSError):
            while (
                end < len(layer.text)
                and not decompressor.eof
                and len(data) <= max_chars
            ):
                chunk = layer.text[end : end + _INFLATE_STEP].encode(
                    "latin-1", "replace"
                )
                end += len(chunk)
                data += decompressor.decompress(chunk, max_chars + 1 - len(data))
        if data:
            last = end - len(decompressor.unused_data) - 1
            yield layer.derive(codec, data.decode("latin-1"), header.start(), last)
            max_chars = max(max_chars - len(data), 0)
