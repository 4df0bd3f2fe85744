"""Array helpers for text in Arrow batches.

Texts are handled as UTF-8 bytes in one flat array with row offsets, so a task
hashes words and windows with a few array operations for a whole slice of rows
instead of one Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one array operation covers; bounds a task's memory.
SLICE_BYTES = 1 << 18

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def byte_codes(seed: int) -> np.ndarray:
    """A random odd 64-bit code for each byte value."""
    codes = np.random.default_rng(seed).integers(0, 1 << 63, 256, dtype=np.uint64)
    return codes * np.uint64(2) + np.uint64(1)


BYTE_CODES = byte_codes(17)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        held[0] = 1
        np.multiply.accumulate(held, out=held)
        _powers[base] = held
    return held[:n]


class RollingHash:
    """64-bit hashes of arbitrary byte ranges of one flat array."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data] * powers(BASE, n), out=self.sums[1:])
        self.back = powers(INVERSE, n + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts]
                   + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` bytes."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.back[:len(self.sums) - size]
                   + np.uint64(size))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and its row offsets; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``limit`` bytes of text, or one longer row.

    Yields the rows, their bytes and their offsets within those bytes.
    """
    if not len(column):
        return
    data, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values; no run crosses a row's end."""
    edge = np.zeros(len(solid) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], solid])
    after = np.concatenate([solid, [False]])
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each row's first word index.

    Words are runs of bytes other than space and the ASCII control characters
    09 to 0D; a word never crosses from one row to the next.
    """
    starts, ends = runs(~IS_SPACE[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word-shingle hashes of each row, sorted, and the rows' offsets.

    A row with fewer words than a shingle has its whole sequence as the only
    one; a row without words has none. A to Z count as lower case.
    """
    starts, ends, first = word_bounds(data, offsets)
    hashes = RollingHash(data, LOWER_CODES).ranges(starts, ends)
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - first[row]
    combined = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        there = np.flatnonzero(place < counts[row] - k)
        combined[there] = combined[there] * np.uint64(BASE) + hashes[there + k]
    keep = place <= np.maximum(counts[row] - words, 0)
    row, combined = row[keep], mix(combined[keep])
    order = np.lexsort((combined, row))
    row, combined = row[order], combined[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (combined[1:] != combined[:-1])
    return combined[new], np.searchsorted(row[new], np.arange(len(counts) + 1))
