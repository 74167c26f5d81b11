"""Benchmark decontamination: find test items in documents, also with a few characters changed.

Case and white space are levelled. An item is cut into passages of at most 64 characters. A passage may differ by
one edit for every 16 characters: it is cut into one piece more than that, so at least one piece of any match is
unchanged. An Aho-Corasick automaton finds the pieces in one pass over each document, and Myers' bit-parallel
edit distance, run on all hits of a chunk at once, confirms the passages.

A document holds an item if it holds at least half of the item's passages. Items too short for an edit are found as
whole words only, in scripts with upper and lower case. Null and empty texts and items match nothing. Repeated items and rows each give their own result rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.text import chunks

#: A passage is one machine word of characters.
PASSAGE = 64
CHARACTERS_PER_EDIT = 16
#: Characters of items in one automaton. A larger benchmark takes several passes over the documents.
AUTOMATON_CHARACTERS = 4_000_000
#: Hits that are confirmed at once.
HITS = 20_000


def level(text: str) -> str:
    return " ".join(text.lower().split())


def passages(item: str) -> list[str]:
    """Cut a levelled item into passages of nearly equal length."""
    count = -(-len(item) // PASSAGE)
    cuts = [len(item) * i // count for i in range(count + 1)] if count else []
    return [item[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def inside_word(text: str, at: int) -> bool:
    """Whether the characters before and after a place are letters (with upper and lower case) or digits."""
    return 0 < at < len(text) and all(c.isdigit() or c.lower() != c.upper() for c in text[at - 1 : at + 1])


class Matcher:
    """Finds the passages of some items in texts."""

    def __init__(self, items: list[tuple[int, str]]):
        cut = [(key, passages(level(text))) for key, text in items]
        self.keys = [key for key, _ in cut]
        self.needed = np.array([-(-len(own) // 2) for _, own in cut])
        flat = [(number, passage) for number, (_, own) in enumerate(cut) for passage in own]
        self.item = np.array([number for number, _ in flat], np.int64)
        self.length = np.array([len(p) for _, p in flat], np.int64)
        self.budget = self.length // CHARACTERS_PER_EDIT
        self.text = [p for _, p in flat]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, passage) in enumerate(flat):
            parts = int(self.budget[number]) + 1
            cuts = [len(passage) * i // parts for i in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                places.setdefault(passage[a:b], []).append((number, b))
        self.automaton = ahocorasick.Automaton()
        for piece, own in places.items():
            self.automaton.add_word(piece, own)
        self.automaton.make_automaton()
        # For each character that a passage has, the bits at which it stands there.
        number = np.repeat(np.arange(len(flat)), self.length)
        place = np.arange(len(number)) - np.repeat(np.cumsum(self.length) - self.length, self.length)
        have = number << 21 | np.frombuffer("".join(self.text).encode("utf-32-le"), np.uint32)
        order = np.argsort(have, kind="stable")
        self.have, first = np.unique(have[order], return_index=True)
        self.bits = np.bitwise_or.reduceat(np.uint64(1) << place[order].astype(np.uint64), first) if len(first) else np.zeros(0, np.uint64)

    def distances(self, points: np.ndarray, passage: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The smallest edit distance of each passage to any part of its stretch of the text."""
        one, length = np.uint64(1), self.length[passage]
        last = one << (length - 1).astype(np.uint64)
        plus, minus = np.full(len(passage), ~np.uint64(0)), np.zeros(len(passage), np.uint64)
        now, best = length.copy(), length.copy()
        for step in range(int(size.max())):
            inside = step < size
            wanted = passage << 21 | points[np.where(inside, begin + step, 0)]
            found = np.minimum(np.searchsorted(self.have, wanted), len(self.have) - 1)
            equal = np.where(self.have[found] == wanted, self.bits[found], np.uint64(0))
            across = (((equal & plus) + plus) ^ plus) | equal | minus
            up, down = minus | ~(across | plus), plus & across
            now = now + ((up & last) > 0) - ((down & last) > 0)
            best = np.where(inside, np.minimum(best, now), best)
            up, down = up << one, down << one
            plus, minus = down | ~((equal | minus) | up), up & (equal | minus)
        return best

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text, item, edits) for each item that a text holds; edits adds up over its passages."""
        hits: dict[tuple[int, int, int], None] = {}
        levelled, start, offsets = [], 0, []
        for row, text in enumerate(texts):
            text = level(text)
            levelled.append(text)
            offsets.append(start)
            for end, own in self.automaton.iter(text) if len(self.text) else ():
                for number, at in own:
                    begin = end + 1 - at
                    if self.budget[number] or not (inside_word(text, begin) or inside_word(text, end + 1)):
                        hits[row, number, begin] = None
            start += len(text)
        if not hits:
            return
        points = np.frombuffer("".join(levelled).encode("utf-32-le"), np.uint32)
        found = np.array(list(hits), np.int64)
        found = found[np.lexsort(found.T[::-1])]
        row, number, at = found.T
        offset, size = np.array(offsets), np.array([len(t) for t in levelled])
        low = np.maximum(0, at - self.budget[number])
        high = np.minimum(size[row], at + self.length[number] + self.budget[number])
        edits = np.concatenate([
            self.distances(points, number[i : i + HITS], (offset[row] + low)[i : i + HITS], (high - low)[i : i + HITS])
            for i in range(0, len(found), HITS)
        ])
        least: dict[tuple[int, int], dict[int, int]] = {}
        for r, n, e in zip(*(x[edits <= self.budget[number]].tolist() for x in (row, number, edits)), strict=True):
            own = least.setdefault((r, int(self.item[n])), {})
            own[n] = min(e, own.get(n, e))
        for (r, item), own in sorted(least.items()):
            if len(own) >= self.needed[item]:
                yield r, item, sum(own.values())


def mark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add `items` to docs: the (item_id, edits) of each item of benchmark (item_id, text) that the text holds."""
    items = benchmark.filter("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-size // AUTOMATON_CHARACTERS)
    kind = "array<struct<item_id: long, edits: long>>"
    marked = docs.drop("items").withColumn("items", F.array().cast(kind))
    for k in range(passes):
        # At most about AUTOMATON_CHARACTERS reach the driver and the tasks at once.
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in own])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value)
            for part, _, _ in chunks(batches):
                found = part.column("items").to_pylist()
                for row, item, edits in matcher.find(part.column("text").fill_null("").to_pylist()):
                    found[row].append({"item_id": matcher.keys[item], "edits": edits})
                at = part.schema.get_field_index("items")
                yield part.set_column(at, part.schema.field(at), pa.array(found, part.schema.field(at).type))

        marked = marked.mapInArrow(run, marked.schema)
    return marked


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, edits) for each document of docs that holds an item of benchmark (item_id, text)."""
    return mark_items(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its number of edits."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
