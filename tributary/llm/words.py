"""Words of whole Arrow text columns, split and hashed without Python strings.

A word is a longest run of bytes other than the space and the ASCII controls 9
to 13.  Its 64-bit hash is a polynomial over its bytes, taken from one running
sum over the chunk, so the cost is a few array operations per byte however the
text is cut into words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
_STEP = 0x9E3779B97F4A7C15
_FIRST = np.uint64(0xD6E8FEB86659FD93)
_SECOND = np.uint64(0xBF58476D1CE4E5B9)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(32))) * _FIRST
    values = (values ^ (values >> np.uint64(29))) * _SECOND
    return values ^ (values >> np.uint64(32))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of hashes."""
    return mix(left * _SECOND + (right ^ (right >> np.uint64(31))))


def runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    if not len(keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start+1, ... of every span, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The values of every span, one span after the other.  Positions are made
    for about a million values at a time, as they take more room than bytes."""
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]) if len(ends) else 0, values.dtype)
    low = 0
    while low < len(ends):
        done = int(ends[low - 1]) if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + (1 << 20))))
        out[done:int(ends[high - 1])] = values[spans(starts[low:high], sizes[low:high])]
        low = high
    return out


class Words(NamedTuple):
    """The words of some consecutive texts; those of text ``i`` are the
    positions ``bounds[i]`` to ``bounds[i + 1]`` of the other arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


class WordReader:
    """Splits texts into hashed words, about ``chunk`` bytes at a time.  A longer
    text is split at white space and put together again, so what is in use beside
    its bytes and words follows the chunk or the longest word."""

    def __init__(self, fold_case: bool = True, chunk: int = 1 << 18):
        self.chunk = chunk
        self.codes = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            self.codes[65:91] = self.codes[97:123]
        self.is_word = np.ones(256, bool)
        self.is_word[list(SPACES)] = False
        self._powers(chunk)

    def _powers(self, size: int) -> None:
        steps = np.full(size + 1, _STEP, np.uint64)
        steps[0] = 1
        self.powers = np.cumprod(steps)
        steps[1:] = pow(_STEP, -1, 1 << 64)
        self.inverse = np.cumprod(steps)

    def read(self, column: pa.Array) -> Iterator[tuple[int, int, Words]]:
        """First row, row after the last, and words of each chunk of texts."""
        data, bounds = text_buffer(column)
        row, rows = 0, len(bounds) - 1
        while row < rows:
            full = int(np.searchsorted(bounds, bounds[row] + self.chunk, side="right")) - 1
            stop = min(rows, max(row + 1, full))
            part = data[bounds[row]:bounds[stop]]
            yield row, stop, self._split_long(part) if len(part) > 2 * self.chunk else self.split(part, bounds[row:stop + 1] - bounds[row])
            row = stop
        # Workers are kept for later tasks, and what they hold counts against the executor.
        pa.default_memory_pool().release_unused()

    def _split_long(self, data: np.ndarray) -> Words:
        parts, low, before = [], 0, 0
        while low < len(data):
            high = min(len(data), low + self.chunk)
            gaps = np.flatnonzero(~self.is_word[data[low:high]])
            if high < len(data):
                after = ~self.is_word[data[high:]] if not len(gaps) else None
                high = low + int(gaps[-1]) + 1 if len(gaps) else high + int(after.argmax()) if after.any() else len(data)
            part = self.split(data[low:high], np.array([0, high - low]))
            parts.append(part._replace(starts=part.starts + before, ends=part.ends + before))
            low, before = high, before + len(part.data)
        hashes, starts, ends, _, held = (np.concatenate(field) for field in zip(*parts))
        return Words(hashes, starts, ends, np.array([0, len(hashes)]), held)

    def split(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        return self._cut(data, self.codes[data], self.is_word[data], bounds)

    def _cut(self, data: np.ndarray, codes: np.ndarray, inside: np.ndarray, bounds: np.ndarray) -> Words:
        """Words are the runs of ``inside`` that no text bound divides."""
        size = len(data)
        if size >= len(self.powers):
            self._powers(2 * size)
        near = np.zeros(size + 1, bool)
        near[1:] = inside
        near[bounds] = False
        starts = np.flatnonzero(inside & ~near[:size])
        near[:size] = inside
        near[bounds] = False
        ends = np.flatnonzero(inside & ~near[1:]) + 1
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(codes * self.powers[:size], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.inverse[starts])
        return Words(hashes, starts, ends, np.searchsorted(starts, bounds), data)


class LetterReader(WordReader):
    """Reads runs of letters instead, lower-cased; ``data`` of its words holds
    code points.  Letters are Unicode's category L."""

    POINTS = 0x20000

    def __init__(self, chunk: int = 1 << 18):
        super().__init__(chunk=chunk)
        self.letters = np.zeros(self.POINTS + 1, np.uint32)
        for point in range(self.POINTS):
            if (letter := chr(point)).isalpha():
                low = letter.lower()
                self.letters[point] = ord(low) if len(low) == 1 else point

    def split(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        after = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
        first = after[lead]
        points = first.copy()
        # Lead bytes of two, three and four tell how many six-bit parts follow.
        for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
            long = np.flatnonzero(first >= low)
            value = first[long] & mask
            for k in range(1, size):
                value = (value << 6) | (after[lead[long] + k] & 0x3F)
            points[long] = value
        letters = self.letters[np.minimum(points, self.POINTS)]
        rare = np.flatnonzero((points >= self.POINTS) & (points < 0x33480))  # further ideographs, which have no case
        letters[rare] = points[rare]
        return self._cut(letters, mix(letters.astype(np.uint64)), letters > 0, np.searchsorted(lead, bounds))
