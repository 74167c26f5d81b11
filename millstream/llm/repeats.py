"""Find every stretch of a fixed length that occurs more than once in a corpus, however far apart.

Each window (so many consecutive bytes or words of one document) is named by the smallest hash of the short grams in
it. Equal windows have equal names, and consecutive windows mostly share one, so a document is a short list of runs
of windows. Only runs with a name that occurs elsewhere can hold a repeated window. Equal runs are counted once;
the text of the different runs of a name goes to one task, where an index decides each window exactly.

Matching is exact up to 64-bit hashes of whole runs and documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.tables import tiled, written
from millstream.llm.text import chunks, row_of

#: Bytes of run text that one index covers, and that runs of one name may have before they are cut into tiles.
INDEX_BYTES = 1 << 19
NAME_BYTES = 1 << 20
#: Bytes of text whose windows are named at once: few, so that the arrays stay in the processor's cache.
NAMED_BYTES = 1 << 18
#: Longer runs go by a digest of their content: long ones can be built to share a span hash.
HASHED_LENGTH = 256


def sliding(values: np.ndarray, width: int, pick: np.ufunc = np.minimum) -> np.ndarray:
    """The smallest (or largest) of each `width` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def runs(grams: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one name: document, first window, number of windows, name, whether grams repeat in it.

    grams has the hash of the gram at each position of all documents in a row; first, where each document begins.
    """
    width = window - gram + 1
    if len(grams) < width:
        return (*(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64), np.zeros(0, bool))
    name = sliding(grams, width)
    doc = row_of(first)[: len(name)]
    whole = np.arange(len(name)) + window <= first[doc + 1]
    edge = np.append(True, (name[1:] != name[:-1]) | (doc[1:] != doc[:-1]) | ~whole[:-1]) & whole
    begin = np.flatnonzero(edge)
    counted = np.concatenate([[0], np.cumsum(whole)])
    count = np.diff(np.append(counted[begin], counted[-1]))
    # A window can repeat within its run only if the run's smallest gram occurs in it twice.
    run = np.cumsum(edge) - 1
    lowest = np.zeros(len(grams), np.uint64)
    lowest[: len(name)] = np.where(whole, name, 0)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), lowest])
    chosen = np.flatnonzero(sliding(padded, width, np.maximum) == grams)
    twice = np.flatnonzero((grams[chosen][1:] == grams[chosen][:-1]) & (np.diff(chosen) <= width))
    repeats = np.zeros(len(begin), bool)
    if len(twice) and len(begin):
        low = np.maximum(0, run[np.clip(chosen[twice + 1] - width + 1, 0, len(run) - 1)])
        high = np.maximum(0, run[np.minimum(chosen[twice], len(run) - 1)])
        for step in range(int((high - low).max()) + 1):
            at = np.minimum(low + step, high)
            repeats[at[name[begin[at]] == grams[chosen[twice]]]] = True
    return doc[begin], begin, count, name[begin], repeats


def spans(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def repeated_stretches(
    docs: DataFrame,
    window: int,
    gram: int,
    hashes: Callable[[np.ndarray, np.ndarray], tuple],
    index: Callable[[list[bytes], list[int]], list[np.ndarray]],
) -> DataFrame:
    """Add `stretches` to docs: the sorted (begin, end) of every repeated window, joined where they touch.

    docs has a column `text`. hashes(data, offsets) gives, for a chunk of documents, the gram hash at each position,
    where each document begins, a function hashing spans of positions, and one giving a span's content as bytes.
    index(contents, sizes) says for several runs of windows, given by their contents and numbers of windows, which
    windows occur more than once among them.
    """

    def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, max_bytes=NAMED_BYTES):
            grams, first, span, text_of = hashes(data, offsets)
            doc, begin, count, name, repeats = runs(grams, first, window, gram)
            end = begin + count + window - 1
            content = span(begin, end)
            long = np.flatnonzero(end - begin > HASHED_LENGTH)
            for i, text in zip(long.tolist(), text_of(begin[long], end[long]), strict=True):
                content[i] = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")
            yield pa.RecordBatch.from_pydict({
                "name": name.view(np.int64),
                "content": content.view(np.int64),
                "key": part.column("key").take(pa.array(doc)),
                "start": (begin - first[doc]).astype(np.int64),
                "size": count.astype(np.int64),
                "repeats": repeats,
            })

    keyed = docs.withColumn("_document", F.xxhash64(*[c for c in ("doc_id", "text") if c in docs.columns]))
    schema = "name long, content long, key long, start long, size long, repeats boolean"
    texts = keyed.select(F.col("_document").alias("key"), "text")
    found = written(texts.mapInArrow(name_runs, schema), "window-runs")
    names = found.groupBy("name").agg(F.count("*").alias("n"), F.max("repeats").alias("any")).filter("n > 1 or any").select("name")
    shared = written(found.join(names, "name", "left_semi"), "shared-runs")
    # Equal runs are one, held by its first document.
    distinct = shared.groupBy("name", "content", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("holder"), F.max("repeats").alias("repeats")
    )
    per_name = distinct.groupBy("name").agg(
        F.count("*").alias("contents"), F.sum(F.col("size") + window).alias("weight"), F.max("repeats").alias("any")
    )
    judged = written(distinct.join(per_name, "name").select("*", (F.expr("contents > 1 or any")).alias("open")), "distinct-runs")

    # Fetch the text of the runs to be indexed from the documents that hold them.
    wanted = judged.filter("open").select("holder.key", F.struct("holder.start", "size", "name", "content", "copies", "weight").alias("run"))
    wanted = wanted.groupBy("key").agg(F.collect_list("run").alias("runs"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches):
            _, first, _, content = hashes(data, offsets)
            lists = part.column("runs")
            doc = np.repeat(np.arange(part.num_rows), np.diff(lists.offsets.to_numpy()))
            rows = pa.RecordBatch.from_struct_array(lists.flatten())
            begin = first[doc] + rows.column("start").to_numpy()
            texts = content(begin, begin + rows.column("size").to_numpy() + window - 1)
            columns = [rows.column(n) for n in ("name", "content", "size", "copies", "weight")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], ["name", "content", "size", "copies", "weight", "data"])

    fetched = texts.join(wanted, "key").mapInArrow(fetch, "name long, content long, size long, copies long, weight long, data binary")
    fetched = tiled(fetched, F.col("weight"), NAME_BYTES, F.col("content"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple, tuple] = {}
        held, last = 0, None

        def result() -> pa.RecordBatch:
            rows = list(waiting.values())
            marks = index([r[2] for r in rows], [r[1] for r in rows])
            at = [spans(m | (r[3] > 1)) for m, r in zip(marks, rows, strict=True)]
            ends = np.cumsum([0, *(len(b) for b, _ in at)])
            flat = pa.StructArray.from_arrays([pa.array(np.concatenate([a[k] for a in at])) for k in (0, 1)], ["first", "last"])
            keys = [pa.array([key[k] for key in waiting], pa.int64()) for k in (0, 2)]
            sizes = pa.array([r[1] for r in rows], pa.int64())
            waiting.clear()
            return pa.RecordBatch.from_arrays([*keys, sizes, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["name", "content", "size", "windows"])

        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("name", "tile", "content", "size", "data", "copies")]
            for name, tile, content, size, data, copies in zip(*columns, strict=True):
                if held > INDEX_BYTES and (name, tile) != last:  # all runs of a name share an index
                    yield result()
                    held = 0
                last = (name, tile)
                if (name, tile, content, size) not in waiting:
                    waiting[name, tile, content, size] = (None, size, data, copies)
                    held += len(data)
        if waiting:
            yield result()

    schema = "name long, content long, size long, windows array<struct<first: long, last: long>>"
    grouped = fetched.repartition("name", "tile").sortWithinPartitions("name", "tile")
    decided = grouped.mapInArrow(decide, schema)
    equal = judged.filter("not open and copies > 1").select(
        "name", "content", "size", F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("last"))).alias("windows")
    )
    repeated = decided.filter("size(windows) > 0").union(equal)
    pieces = shared.select("name", "content", "size", "key", "start").join(repeated, ["name", "content", "size"]).select(
        "key", F.transform("windows", lambda w: F.struct((F.col("start") + w["first"]).alias("begin"), (F.col("start") + w["last"] + window - 1).alias("end"))).alias("own")
    )
    stretches = pieces.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("own"))).alias("stretches"))
    return keyed.join(stretches.withColumnRenamed("key", "_document"), "_document", "left").drop("_document")


def covered(stretches: pa.ListArray, first: np.ndarray, length: int) -> np.ndarray:
    """Mark the positions, of all documents in a row, that lie in a stretch."""
    lists = stretches.fill_null([]) if stretches.null_count else stretches
    doc = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    flat = lists.flatten()
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, first[doc] + flat.field("begin").to_numpy(), 1)
    np.add.at(change, first[doc] + flat.field("end").to_numpy(), -1)
    return np.cumsum(change)[:length] > 0
