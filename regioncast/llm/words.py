"""Vectorised words and word-window hashes over Arrow text columns.

A word is a maximal run of bytes other than space and the ASCII controls 0x09-0x0D. Hashes are
64-bit polynomial hashes with a final mix, the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WORD_SPLIT = r"[ \t\n\x0B\f\r]+"
WORD_MATCH = r"[^ \t\n\x0B\f\r]+"


@dataclass
class Words:
    """The words of consecutive texts: hashes, byte spans, and where each text's words begin."""

    first_row: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def of(self, row: int) -> slice:
        return slice(int(self.bounds[row]), int(self.bounds[row + 1]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes the words of text columns, and windows of consecutive words."""

    def __init__(self, fold_case: bool = False, seed: int = 1):
        codes = np.arange(256, dtype=np.uint64)
        if fold_case:
            codes[65:91] += np.uint64(32)
        self.codes = mix(codes + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
        self.space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
        self.base = (0x2545F4914F6CDD1D + 2 * seed) | 1
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base & ((1 << 64) - 1), np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up[:n], self.down[:n]

    def _spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of values[start:end] for each span, independent of where the span lies."""
        up, down = self._powers(len(values) + 1)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], dtype=np.uint64, out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def texts(self, column: pa.Array) -> Iterator[Words]:
        """The column's words, a bounded slice of whole texts at a time; null texts count as empty."""
        column = column.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(column):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
            data = raw[offsets[row] : offsets[stop]]
            yield self._slice(row, data, offsets[row : stop + 1] - offsets[row])
            row = stop

    def _slice(self, row: int, data: np.ndarray, offsets: np.ndarray) -> Words:
        inside = ~self.space[data]
        begins, finishes = inside.copy(), inside.copy()
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        begins[1:] &= ~inside[:-1]
        begins[cuts] = inside[cuts]
        finishes[:-1] &= ~inside[1:]
        finishes[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        return Words(row, self._spans(self.codes[data], starts, ends), starts, ends,
                     np.searchsorted(starts, offsets), data)

    def windows(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Hash of each run of ``size`` consecutive words; fewer words give no window."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        starts = np.arange(n)
        return self._spans(hashes, starts, starts + size)

    def shingles(self, hashes: np.ndarray, size: int) -> np.ndarray:
        """Sorted distinct word shingles of one text; a shorter text is one shingle, an empty one none."""
        return np.unique(self.windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes
