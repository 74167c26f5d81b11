"""Whole-batch text primitives: byte views of Arrow strings, word spans and 64-bit hashes.

Tasks read documents as Arrow batches. A chunk is a run of whole documents seen as one byte array with
document offsets, so that words and hashes of thousands of documents come from a few numpy passes.
Hashes are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. A longer document makes a chunk of its own.
CHUNK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """n odd pseudo-random 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_BYTES = constants(256, 1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_SHIFT = constants(1, 4)[0]
_BASE = int(constants(1, 2)[0])
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    if len(_powers[sign]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), pow(_BASE, sign, 1 << 64), np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign][:n]


class SpanHasher:
    """Hashes any spans of an array of bytes or code points in constant time each, after one pass over it."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = (_LOWER if lower else _BYTES)[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + _SHIFT)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * powers(len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = powers(len(self.sums), -1)
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])

    def grams(self, length: int) -> np.ndarray:
        """The hash of the `length` elements from each position on; fewer at the end."""
        out = np.append(self.sums[length:], np.full(min(length, len(self.sums)) - 1, self.sums[-1]))
        out -= self.sums[:-1]
        out *= powers(len(self.sums), -1)[:-1]
        out ^= out >> np.uint64(32)
        out *= np.uint64(0x94D049BB133111EB)
        out ^= out >> np.uint64(29)
        return out


def chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield runs of whole rows with their text as one byte array and its row offsets; null counts as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(column).fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(text):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
            yield (
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs of bytes but space, tab and line ends) and each row's first word.

    The last array has one entry more than there are rows: row i has the words first[i] to first[i + 1].
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each element, given where each row's elements begin."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sequence_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive 64-bit values."""
    n = max(0, len(values) - length + 1)
    total = np.zeros(n, np.uint64)
    for step, factor in enumerate(constants(length, 3)):
        total += mix(values[step : step + n] ^ factor) * factor
    return mix(total)
