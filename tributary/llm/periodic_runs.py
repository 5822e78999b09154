"""Stretches of a text that repeat the same words over and over.

A run with period q is a stretch of words in which words q apart are the same,
at least four periods long, that no neighbour extends.  Runs of a text are found
exactly, in about linear time, with string synchronising sets:

* At scale t (4, 8, 16, ...) a position is picked if the hash of its next t words
  is smallest among those of the t + 1 positions from it on, or if that of the
  last of these is.  The choice depends only on the 2t words after a position, so
  a run picks the same places in each of its periods, less than t words apart.
* A picked position and the next one with the same 2t words after it propose
  their distance as a period.  For a run whose period is t to 2t - 1 this is its
  smallest period, and the proposals cover it but for t words at either end, which
  are then compared word by word.
* Positions inside a run of much smaller period are never picked: that run is
  known from a smaller scale already.  Periods below 4 are found by comparing each
  word with the next, the second and the third after it.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import mix, pair, runs, text_buffer

#: The bounds above need runs of at least four periods.
PERIODS = 4
#: Shorter repeats, like "no no no no", are ordinary text.
LEAST_WORDS = 6
FIRST_SCALE = 4

_NEVER = np.uint64(2**64 - 1)
_RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Runs:
    """Stretches from ``start`` up to ``end`` with their smallest period."""

    def __init__(self, start: np.ndarray, end: np.ndarray, period: np.ndarray):
        self.start, self.end, self.period = start, end, period

    def where(self, keep: np.ndarray) -> "Runs":
        return Runs(self.start[keep], self.end[keep], self.period[keep])

    def joined(self, other: "Runs") -> "Runs":
        return Runs(*(np.concatenate(both) for both in zip(vars(self).values(), vars(other).values())))

    def cover(self, size: int, skip: np.ndarray | int, short: np.ndarray | int = 0) -> np.ndarray:
        """Which of ``size`` positions lie in a run, without its first ``skip``
        and its last ``short`` positions."""
        change = np.zeros(size + 1, np.int32)
        np.add.at(change, self.start + skip, 1)
        np.add.at(change, self.end - short, -1)
        return np.cumsum(change[:size]) > 0


def _close_runs(words: np.ndarray, period: int) -> Runs:
    same = words[:-period] == words[period:]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    found = Runs(edges[::2], edges[1::2] + period, np.full(len(edges) // 2, period))
    found = found.where(found.end - found.start >= PERIODS * period)
    if period > 1:  # 2 and 3 are prime, so a smaller period can only be 1
        found = found.where(np.any([words[found.start] != words[found.start + k] for k in range(1, period)], axis=0))
    return found


def _picked(names: np.ndarray, scale: int, known: Runs) -> np.ndarray:
    """Positions of the synchronising set for a scale; ``names`` are hashes of
    the next ``scale`` words of each position."""
    inner = known.where((PERIODS * known.period <= scale) & (known.end - known.start >= scale))
    if len(inner.start):
        names = np.where(inner.cover(len(names), 0, scale - 1), _NEVER, names)
    least, step = names, 1
    while step < scale:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    size = len(names) - scale
    first, last = names[:size], names[scale:]
    least = np.minimum(least[:size], last)
    return np.flatnonzero(((first == least) | (last == least)) & (least < _NEVER))


def _same_ahead(words: np.ndarray, at: np.ndarray, other: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """For each pair of positions, how many steps the words agree."""
    last = len(words) - 1
    same = words[np.clip(at[:, None] + steps, 0, last)] == words[np.clip(other[:, None] + steps, 0, last)]
    return np.argmin(np.column_stack([same, np.zeros(len(at), bool)]), axis=1)


def _runs_at(words: np.ndarray, names: np.ndarray, contexts: np.ndarray, scale: int, known: Runs) -> Runs:
    """Runs whose period is ``scale`` or more, but below twice that."""
    picked = _picked(names, scale, known)
    order = np.argsort(contexts[picked], kind="stable")
    place, context = picked[order], contexts[picked][order]
    period = np.diff(place)
    close = np.flatnonzero((context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale))
    place, period = place[close], period[close]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    first = runs(period * len(words) + np.cumsum(np.diff(place, prepend=0) > 2 * scale))
    last = np.append(first[1:], len(place))[:len(first)] - 1
    found = Runs(place[first], place[last] + period[last] + 2 * scale, period[first])
    found = found.where(found.end - found.start + 2 * scale >= PERIODS * found.period)
    steps = np.arange(scale)
    before = _same_ahead(words, found.start - 1, found.start - 1 + found.period, -steps)
    after = _same_ahead(words, found.end, found.end - found.period, steps)
    found = Runs(found.start - before, found.end + after, found.period)
    return found.where(found.end - found.start >= PERIODS * found.period)


def find_runs(words: np.ndarray, longest: int) -> Runs:
    """All runs among hashed words.  The first and the last word, and one between
    any two texts, must occur only once; no text has more than ``longest`` words."""
    found = Runs(*np.zeros((3, 0), np.int64))
    for period in range(1, FIRST_SCALE):
        found = found.joined(_close_runs(words, period))
    names, scale = words, 1
    while PERIODS * scale <= longest:
        wider = pair(names[:-scale], names[scale:])
        if scale >= FIRST_SCALE:
            found = found.joined(_runs_at(words, names, wider, scale, found))
        names, scale = wider, 2 * scale
    found = found.where(found.end - found.start >= LEAST_WORDS)
    return found.where(np.lexsort((found.period, found.start)))


def _read(texts: list[list[bytes]]) -> Iterator[tuple[int, Runs, bytes]]:
    """Number, runs and collapsed words of each text, in any order: texts of
    similar length share the scales that they need."""
    by_size = sorted(range(len(texts)), key=lambda n: len(texts[n]))
    while by_size:
        own, held = [], 0
        while by_size and (not own or held < GROUP_WORDS):
            own.append(by_size.pop())
            held += len(texts[own[-1]]) + 1
        words = np.zeros(held + 1, np.uint64)
        bounds = np.cumsum([0, *(len(texts[n]) + 1 for n in own)])
        for n, low, high in zip(own, bounds, bounds[1:]):
            words[low + 1:high] = np.fromiter(map(hash, texts[n]), np.int64, len(texts[n])).view(np.uint64)
        words = mix(words)
        words[bounds] = mix(np.arange(len(bounds), dtype=np.uint64) + np.uint64(1 << 40))
        found = find_runs(words, len(texts[own[0]]))
        keep = ~found.cover(len(words), found.period)
        cuts = np.searchsorted(found.start, bounds)
        for k, (n, low) in enumerate(zip(own, bounds + 1)):
            at = slice(cuts[k], cuts[k + 1])
            kept = compress(texts[n], keep[low:low + len(texts[n])].tolist()) if cuts[k] < cuts[k + 1] else texts[n]
            yield n, Runs(found.start[at] - low, found.end[at] - low, found.period[at]), b" ".join(kept)


#: Texts are read about so many bytes at a time, and searched so many words at a time.
CHUNK_BYTES = 4 << 20
GROUP_WORDS = 1 << 17


def repeated_runs(text: Column | str) -> Column:
    """For each text its ``runs`` (``start``, counted in words from 0, ``length``
    and ``period``, by start and period) and ``collapsed``: the words that no run
    repeats, each run's first period included, joined by spaces.

    Words are what white space (space and ASCII 9 to 13) separates.  A null or
    empty text has no runs and collapses to an empty string.  Memory follows the
    longest single text."""
    @F.arrow_udf(_RUNS)
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            data, bounds = text_buffer(column)
            row, rows = 0, len(column)
            if not rows:
                yield _results([])
            while row < rows:
                stop = min(rows, max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1))
                texts = [data[bounds[n]:bounds[n + 1]].tobytes().split() for n in range(row, stop)]
                yield _results([own for _, *own in sorted(_read(texts), key=lambda found: found[0])])
                row = stop

    return found(text)


def _results(found: list[tuple[Runs, bytes]]) -> pa.Array:
    every = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in zip(*((r.start, r.end - r.start, r.period) for r, _ in found))]
    fields = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in every or [[]] * 3], names=["start", "length", "period"])
    offsets = np.cumsum([0, *(len(r.start) for r, _ in found)]).astype(np.int32)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, fields), pa.array([c for _, c in found], pa.binary()).cast(pa.string())],
                                      names=["runs", "collapsed"])
