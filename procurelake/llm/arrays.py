"""Whole Arrow string columns as numpy arrays: words, lines and their hashes.

A batch of texts is one UTF-8 buffer plus offsets, so words, lines and byte
n-grams of all its texts are found with a few array operations instead of a
loop over texts.  Hashes come from one running polynomial sum (modulo 2**64):
the hash of any span is a difference of two sums times a power.  Buffers are
taken in chunks of a few megabytes or less to keep the temporary arrays small; a
longer text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
SMALL_CHUNK_BYTES = 256 << 10  # for work whose temporary arrays take dozens of times that
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_U = np.uint64

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(32)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, grown on demand."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, SMALL_CHUNK_BYTES + 1), base, _U)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=_U)
    return have[:n]


_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U))
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[65:91] = _BYTE_VALUE[97:123]


class Texts:
    """Some texts as one byte array; ``offsets`` has one entry more than texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int, lower: bool):
        self.data, self.offsets, self.first_row, self.lower = data, offsets, first, lower

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        value = (_BYTE_VALUE_LOWER if self.lower else _BYTE_VALUE)[self.data]
        value *= _power(_BASE, len(value))
        out = np.zeros(len(value) + 1, _U)
        np.cumsum(value, out=out[1:])
        return out

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte spans [start, end)."""
        return mix((self._sums[end] - self._sums[start]) * _power(_INVERSE, len(self.data) + 1)[start])

    @cached_property
    def code_points(self) -> np.ndarray:
        """How many characters begin before each byte."""
        out = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=out[1:])
        return out

    def words(self, letters: np.ndarray = NOT_SPACE) -> "Words":
        inside = letters[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        before[cuts], after[cuts - 1] = False, False
        return Words(self, np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        r"""Starts and ends of all \n-separated lines, in order."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        return starts, np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")

    def text_of(self, ends: np.ndarray) -> np.ndarray:
        """The text that each non-empty span with these ends lies in."""
        return np.searchsorted(self.offsets, ends, "left") - 1


class Words:
    """The words of some texts: spans, hashes and where each text's words begin."""

    def __init__(self, texts: Texts, start: np.ndarray, end: np.ndarray):
        self.texts, self.start, self.end = texts, start, end
        self.bounds = np.searchsorted(start, texts.offsets)

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def hash(self) -> np.ndarray:
        return self.texts.hashes(self.start, self.end)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def text(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(position of the first word, hash) of all runs of n words within one text."""
        total = len(self) - n + 1
        if total <= 0:
            return np.zeros(0, np.int64), np.zeros(0, _U)
        value = self.hash[:total].copy()
        for j in range(1, n):
            value *= _U(_BASE)
            value += self.hash[j:j + total]
        at = np.flatnonzero(self.text[:total] == self.text[n - 1:])
        return at, mix(value[at])


def total_by(bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds; empty ranges give 0."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def texts(column: pa.Array, lower: bool = False, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in chunks; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        stop = min(stop, len(column))
        yield Texts(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], row, lower)
        row = stop
