"""Exact substring deduplication with a run-length compressed suffix index.

Text that may repeat (see `repeats`) is indexed in shards: the suffixes of a shard are sorted, and the Burrows-Wheeler
transform is kept as runs of equal characters with the suffixes at the runs' ends as samples. A match with
the neighbouring suffix has to be measured only at these samples. Streaming over the text gives all other matches,
each one character shorter than the one before. Windows with a match of the asked length are repeated.

Null and empty texts have nothing to remove. Copies of a row repeat all its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.repeats import covered, repeated_stretches, spans
from millstream.llm.text import SpanHasher, chunks

#: A repeated string has at least so many bytes.
LENGTH = 200
#: Bytes in the grams that name a window.
GRAM = 32


class RunLengthIndex:
    """The suffix order of a text, its run-compressed transform, and matching lengths."""

    def __init__(self, text: np.ndarray, length: int):
        """text: symbols below 512, with 0 between parts. Only matches of at least `length` symbols are told."""
        n = len(text)
        self.text, self.length, reach = text, length, 4
        padded = np.concatenate([text, np.zeros(4, np.int64)])
        key = padded[:n] << 27 | padded[1 : n + 1] << 18 | padded[2 : n + 2] << 9 | padded[3 : n + 3]
        rank, self.order = self._ranked(key)
        self.ranks = [(reach, rank.astype(np.int32))]
        # Suffixes are put in order by their first symbols, some more than a match needs.
        while reach < length + max(1, length // 8):
            later = np.zeros(n, np.int64)
            later[: max(0, n - reach)] = rank[reach:]
            rank, self.order = self._ranked(rank * (n + 1) + later)
            reach *= 2
            self.ranks.append((reach, rank.astype(np.int32)))
        self.reach = reach
        before = np.where(self.order == 0, -1, text[self.order - 1])
        self.run_starts = np.flatnonzero(np.append(True, before[1:] != before[:-1]))

    @staticmethod
    def _ranked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank from 1 of each key, and the order of the keys."""
        n, bits = len(key), len(key).bit_length()
        if bits <= 20:  # sorting key and place as one number is several times faster
            both = np.sort(key << bits | np.arange(n))
            order, key = both & (1 << bits) - 1, both >> bits
        else:
            order = np.argsort(key)
            key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(True, key[1:] != key[:-1]))
        return rank, order

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at these places share, up to the order's reach; 0 if clearly too few."""
        n, shared = len(self.text), np.zeros(len(left), np.int64)
        enough = [rank for reach, rank in self.ranks if reach <= max(4, self.length)][-1]
        going = np.flatnonzero(enough[left] == enough[right])
        left, right, own = left[going], right[going], np.zeros(len(going), np.int64)
        for reach, rank in reversed(self.ranks):
            a, b = left + own, right + own
            inside = np.maximum(a, b) < n
            own += reach * (inside & (rank[np.minimum(a, n - 1)] == rank[np.minimum(b, n - 1)]))
        for _ in range(3):
            a, b = left + own, right + own
            inside = np.maximum(a, b) < n
            own += inside & (self.text[np.minimum(a, n - 1)] == self.text[np.minimum(b, n - 1)])
        shared[going] = own
        return shared

    def matches(self) -> np.ndarray:
        """For each place, whether the `length` symbols from it on occur at another place too."""
        n = len(self.text)
        place = np.empty(n, np.int64)
        place[self.order] = np.arange(n)
        # Besides the runs' ends, samples at even distances: a match is known no further than the order reaches.
        even = place[:: self.reach - self.length + 1]
        at = np.concatenate([self.run_starts, np.append(self.run_starts[1:], n) - 1, even])
        own, sampled = self.order[at], np.full(n, -1, np.int64)
        sampled[own] = 0
        for other in (-1, 1):
            beside = at + other
            real = (beside >= 0) & (beside < n)
            found = self.common(own[real], self.order[beside[real]])
            sampled[own[real]] = np.maximum(sampled[own[real]], found)
        # Without a sample, a match is the one of the symbol before, less that symbol.
        known = np.maximum.accumulate(np.where(sampled >= 0, np.arange(n), 0))
        return sampled[known] - (np.arange(n) - known) >= self.length


def repeated_windows(contents: list[bytes], sizes: list[int], length: int) -> list[np.ndarray]:
    """For parts of text with so many windows of `length` bytes each: which windows occur more than once."""
    data = np.frombuffer(b"\n".join(contents) + b"\n", np.uint8).astype(np.int64) + 1
    begin = np.cumsum([0, *(len(c) + 1 for c in contents)])
    data[begin[1:] - 1] = 0
    long = RunLengthIndex(data, length).matches()
    return [long[b : b + size] for b, size in zip(begin[:-1].tolist(), sizes, strict=True)]


def mark_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add `stretches`: the parts of each text, in bytes, covered by a string of `length` bytes found elsewhere too."""
    gram = min(GRAM, length)

    def hashes(data: np.ndarray, offsets: np.ndarray) -> tuple:
        span = SpanHasher(data)
        return span.grams(gram), offsets, span, lambda a, b: [data[x:y].tobytes() for x, y in zip(a.tolist(), b.tolist(), strict=True)]

    return repeated_stretches(docs, length, gram, hashes, lambda contents, sizes: repeated_windows(contents, sizes, length))


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Marks of removed bytes, spread to all bytes of a character that loses one."""
    character = np.cumsum((data & 0xC0) != 0x80)
    cut = np.zeros(character[-1] + 1, bool)
    cut[character[gone]] = True
    return cut[character]


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, characters: bool = False) -> DataFrame:
    """Add kept (the remaining bytes), n_bytes, n_removed and n_spans to docs; columns of these names are replaced.

    With `characters`, a character that loses a byte goes as a whole, so that what is kept is text.
    """
    base = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "stretches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches):
            gone = covered(part.column("stretches"), offsets, len(data))
            kept, removed, runs = [], [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = gone[a:b]
                if characters and own.any():
                    own = whole_characters(data[a:b], own)
                kept.append(data[a:b][~own].tobytes())
                removed.append(int(own.sum()))
                runs.append(len(spans(own)[0]))
            names = [n for n in part.schema.names if n != "stretches"]
            added = [pa.array(kept, pa.binary()), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *added], [*names, "kept", "n_bytes", "n_removed", "n_spans"])

    zero = F.lit(0).cast("long")
    schema = base.select("*", F.lit(b"").alias("kept"), zero.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans")).schema
    return mark_repeated_text(base, length).mapInArrow(cut, schema)


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur elsewhere too."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
