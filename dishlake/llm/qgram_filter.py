"""Find approximate matches of benchmark item windows using q-gram counting and banded alignment.

By the q-gram lemma, a match of ``w`` characters with at most ``k`` edits still shares at least
``w + 1 - q * (k + 1)`` q-grams, which lie on ``k + 1`` adjacent diagonals. Hits are therefore
counted in overlapping diagonal bands, and only bands that reach this threshold are aligned
(Rasmussen, Stoye and Myers, 2006). The filter never drops a match that the alignment would accept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from dishlake.llm.arrays import concat_ranges, rolling_hashes, run_lengths, run_starts

_SPACE, _GAP = 32, 0
_DIAGONAL_BITS = 36
_HITS_AT_ONCE = 500_000
_BAND_BATCH_SIZE = 8192


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching sliding windows of ``window`` characters, ``stride`` apart.

    A window matches if a text contains it with at most ``error_rate`` edits per character. An item
    shorter than ``window`` forms a single window, and one under ``min_chars`` is ignored because it
    would match by chance. Edits per window are also capped so that at least one q-gram is intact.
    """

    window: int = 64
    stride: int = 16
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 32

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.window
            and 1 <= self.stride <= self.window
        ):
            raise ValueError(f"q, min_chars and stride must fit in the window: {self}")
        if not 0 <= int(self.error_rate * self.window) < self.window // self.q:
            raise ValueError(f"so many edits can destroy all q-grams; lower q: {self}")

    def max_edits(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(self.error_rate * length), length // self.q - 1
        ).astype(np.int64)

    @property
    def band_step(self) -> int:
        """Band stride. Bands are two steps wide, so any ``k + 1`` adjacent diagonals fit in one."""
        return int(self.max_edits(self.window)) + 1


class NormalizedTexts:
    """Concatenated, lowercased texts with each non-alphanumeric run collapsed to a single space.

    Each text is padded on both sides so that no band can span two texts.
    """

    def __init__(self, texts: Sequence[str | None], settings: MatchSettings):
        gap = settings.window + 4 * settings.band_step
        padded_lens = np.array([gap + len(text or "") for text in texts], np.int64)
        self._firsts = np.cumsum(padded_lens) - padded_lens + gap
        joined = (" " * gap).join(["", *(text or "" for text in texts), ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_map = np.full(codes.max() + 1, _SPACE, np.uint32)
        for code in [
            *range(min(256, len(char_map))),
            *np.unique(codes[codes > 255]).tolist(),
        ]:
            if chr(code).isalnum():
                char_map[code] = ord(chr(code).lower()[0])
        codes = char_map[codes]
        codes[
            concat_ranges(
                np.append(0, np.cumsum(padded_lens)), np.full(len(texts) + 1, gap)
            )
        ] = _GAP

        self._places = np.flatnonzero((codes != _SPACE) | (np.roll(codes, 1) > _SPACE))
        self.codes = codes[self._places]
        self.starts = np.searchsorted(self._places, self._firsts)
        ends = np.searchsorted(self._places, np.cumsum(padded_lens))
        self.lengths = ends - self.starts - (self.codes[ends - 1] == _SPACE)

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map each range to the text at its midpoint and to its original code point offsets."""
        rows = np.searchsorted(self.starts, (starts + ends) // 2, side="right") - 1
        low = self.starts[rows]
        high = self.starts[rows] + self.lengths[rows] - 1
        first, last = (
            self._places[np.clip(pos, low, high)] for pos in (starts, ends - 1)
        )
        return rows, first - self._firsts[rows], last + 1 - self._firsts[rows]


class QgramIndex:
    """Inverted index over the q-grams and windows of benchmark items."""

    def __init__(self, items: Sequence[str | None], settings: MatchSettings):
        normalized = NormalizedTexts(items, settings)
        lengths = np.where(
            normalized.lengths >= settings.min_chars, normalized.lengths, 0
        )
        self.settings = settings
        self._codes = normalized.codes
        self._starts = normalized.starts
        self._widths = np.minimum(lengths, settings.window)
        self._last_offsets = lengths - self._widths
        self._edits = settings.max_edits(self._widths)
        self._bounds = self._widths + 1 - settings.q * (self._edits + 1)
        self.window_counts = -(-self._last_offsets // settings.stride) + 1
        self._first_windows = np.cumsum(self.window_counts) - self.window_counts

        counts = np.maximum(lengths - settings.q + 1, 0)
        hashes = rolling_hashes(normalized.codes, settings.q)[
            concat_ranges(normalized.starts, counts)
        ]
        order = np.argsort(hashes)
        self._items = np.repeat(np.arange(len(counts)), counts)[order]
        self._offsets = concat_ranges(0, counts)[order]
        self._firsts = run_starts(hashes[order])
        self._counts = run_lengths(self._firsts, len(order))
        self._hashes = hashes[order[self._firsts]]
        # A sparse lookup table on the high hash bits rejects most q-grams without a binary search.
        self._shift = np.uint64(60 - len(self._hashes).bit_length())
        self._present = np.zeros(16 << len(self._hashes).bit_length(), bool)
        self._present[self._hashes >> self._shift] = True

    def search(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of verified matches as (text, start, end, item, window, edits) arrays."""
        normalized = NormalizedTexts(texts, self.settings)
        for hits in self._hits(normalized.codes):
            windows, diagonals = self._window_bands(*self._in_item_bands(*hits))
            for start in range(0, len(windows), _BAND_BATCH_SIZE):
                batch = slice(start, start + _BAND_BATCH_SIZE)
                yield self._verify(normalized, windows[batch], diagonals[batch])

    def _hits(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the position, item and offset of shared q-grams in bounded, overlapping batches."""
        hashes = rolling_hashes(codes, self.settings.q)
        positions = np.flatnonzero(
            self._present[(hashes >> self._shift).view(np.int64)]
        )
        gram_ids = np.searchsorted(self._hashes[:-1], hashes[positions])
        is_shared = self._hashes[gram_ids] == hashes[positions]
        positions = positions[is_shared]
        gram_ids = gram_ids[is_shared]
        batch_starts = run_starts(np.cumsum(self._counts[gram_ids]) // _HITS_AT_ONCE)
        overlap = self.settings.window + self.settings.band_step
        for start, length in zip(
            batch_starts, run_lengths(batch_starts, len(gram_ids))
        ):
            batch = slice(
                start,
                np.searchsorted(positions, positions[start + length - 1] + overlap),
            )
            counts = self._counts[gram_ids[batch]]
            entries = concat_ranges(self._firsts[gram_ids[batch]], counts)
            yield np.repeat(positions[batch], counts), self._items[
                entries
            ], self._offsets[entries]

    def _in_item_bands(
        self, positions: np.ndarray, items: np.ndarray, offsets: np.ndarray
    ):
        """Prefilter hits with a cheap per-item count; rejected hits would fail every window too."""
        cells = self._cells(items, positions - offsets + len(self._codes))
        bands = _find_candidate_bands(cells, self._bounds)
        in_band = np.searchsorted(bands, cells, "right") > np.searchsorted(
            bands, cells - 1
        )
        return positions[in_band], items[in_band], offsets[in_band]

    def _window_bands(
        self, positions: np.ndarray, items: np.ndarray, offsets: np.ndarray
    ):
        """Return the window and first diagonal of each band that meets the q-gram threshold."""
        stride = self.settings.stride
        max_offsets = self._widths[items] - self.settings.q
        min_indices = np.maximum(-((max_offsets - offsets) // stride), 0)
        counts = (
            np.minimum(offsets // stride + 2, self.window_counts[items]) - min_indices
        )
        positions, items, offsets = np.repeat(
            [positions, items, offsets], counts, axis=1
        )
        indices = concat_ranges(min_indices, counts)
        rel_offsets = offsets - np.minimum(indices * stride, self._last_offsets[items])
        cells = self._cells(
            self._first_windows[items] + indices, positions - rel_offsets
        )[rel_offsets >= 0]
        bands = _find_candidate_bands(
            cells, np.repeat(self._bounds, self.window_counts)
        )
        return (
            bands >> _DIAGONAL_BITS,
            bands % (1 << _DIAGONAL_BITS) * self.settings.band_step,
        )

    def _cells(self, pattern_ids: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        return (pattern_ids << _DIAGONAL_BITS) + diagonals // self.settings.band_step

    def _verify(
        self, normalized: NormalizedTexts, windows: np.ndarray, diagonals: np.ndarray
    ):
        step = self.settings.band_step
        items = np.searchsorted(self._first_windows, windows, side="right") - 1
        offsets = (windows - self._first_windows[items]) * self.settings.stride
        starts = self._starts[items] + np.minimum(offsets, self._last_offsets[items])
        rows = np.arange(self.settings.window + 4 * step - 1)[:, None]
        edits, shifts = banded_edit_distance(
            self._codes.take(starts + rows[: self.settings.window], mode="clip"),
            self._widths[items],
            normalized.codes.take(diagonals - step + rows, mode="clip"),
        )
        is_match = edits <= self._edits[items]
        match_starts = (diagonals - step + shifts)[is_match]
        spans = normalized.locate(
            match_starts, match_starts + self._widths[items[is_match]]
        )
        return (
            *spans,
            items[is_match],
            (offsets // self.settings.stride)[is_match],
            edits[is_match],
        )


def banded_edit_distance(
    patterns: np.ndarray, lengths: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's minimum edit distance within its target, and the ending diagonal.

    Each column is one pattern-target pair. The band width is ``len(targets) - len(patterns) + 1``.
    """
    band_width = len(targets) - len(patterns) + 1
    gap_costs = np.arange(band_width, dtype=np.int32)[:, None]
    costs = np.zeros((band_width, len(lengths)), np.int32)
    for row, characters in enumerate(patterns):
        next_costs = costs + (targets[row : row + band_width] != characters)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        next_costs = np.minimum.accumulate(next_costs - gap_costs) + gap_costs
        costs = np.where(row < lengths, next_costs, costs)
    return costs.min(axis=0), costs.argmin(axis=0)


def _find_candidate_bands(cells: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the cells whose hits, plus those of the next cell, meet their pattern's threshold."""
    cells = np.sort(cells)
    last_needed = np.arange(len(cells)) + thresholds[cells >> _DIAGONAL_BITS] - 1
    is_candidate = (last_needed < len(cells)) & (
        cells.take(last_needed, mode="clip") - cells <= 1
    )
    return np.unique(cells[is_candidate])
