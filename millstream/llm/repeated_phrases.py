"""Remove passages of words that occur more than once, located by sharded Aho-Corasick automata.

Text that may repeat (see `repeats`) is dealt to shards. A shard confirms which passages recur, compiles them into an
automaton over word numbers, and streams its text through it to mark every place where a recurring passage
stands.

Null and empty texts have no words. Copies of a row repeat all windows of their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.repeats import covered, repeated_stretches, spans
from millstream.llm.text import SpanHasher, chunks, sequence_hashes, word_spans

#: Consecutive words that make a passage.
WINDOW = 35
#: Words in the grams that name a window.
GRAM = 8


def _characters(codes: np.ndarray) -> str:
    """One character for each number, leaving out the surrogates."""
    return (codes + 0x800 * (codes >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")


def recurring_windows(contents: list[bytes], sizes: list[int], window: int) -> list[np.ndarray]:
    """For word sequences (64-bit hashes) with so many windows each: which windows occur more than once."""
    words = np.frombuffer(b"".join(contents), np.uint64)
    codes = np.unique(words, return_inverse=True)[1] + 1
    ends = np.cumsum([len(c) // 8 for c in contents])
    begin = np.concatenate([[0], ends[:-1]])
    # Confirm: count the windows and join recurring ones to passages.
    names = SpanHasher(codes).grams(window)
    whole = np.zeros(len(codes), bool)
    for b, size in zip(begin.tolist(), sizes, strict=True):
        whole[b : b + size] = True
    _, back, count = np.unique(names[whole], return_inverse=True, return_counts=True)
    recurs = np.zeros(len(codes), bool)
    recurs[whole] = count[back] > 1
    recurs[ends[ends < len(codes)] - 1] = False
    text = _characters(codes)
    passages = {text[b : e + window - 1] for b, e in zip(*spans(recurs), strict=True)}
    marks = [np.zeros(size, bool) for size in sizes]
    if not passages:
        return marks
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for passage in passages:
        automaton.add_word(passage)
    automaton.make_automaton()
    # Locate every occurrence of every passage.
    for own, b, e in zip(marks, begin.tolist(), ends.tolist(), strict=True):
        for last, length in automaton.iter(text[b:e]):
            own[last + 1 - length : last + 2 - window] = True
    return marks


def mark_repeated_phrases(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add `stretches`: the parts of each text, in words, covered by `window` words found elsewhere too."""
    gram = min(GRAM, window)

    def hashes(data: np.ndarray, offsets: np.ndarray) -> tuple:
        starts, ends, first = word_spans(data, offsets)
        words = SpanHasher(data)(starts, ends)
        grams = np.zeros(len(words), np.uint64)
        runs = sequence_hashes(words, gram)
        grams[: len(runs)] = runs
        return grams, first, SpanHasher(words), lambda a, b: [words[x:y].tobytes() for x, y in zip(a.tolist(), b.tolist(), strict=True)]

    return repeated_stretches(docs, window, gram, hashes, lambda contents, sizes: recurring_windows(contents, sizes, window))


def remove_repeated_phrases(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add kept (the remaining words, joined by blanks), n_words and n_removed; columns of these names are replaced."""
    base = docs.drop("kept", "n_words", "n_removed", "stretches")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches):
            starts, ends, first = word_spans(data, offsets)
            gone = covered(part.column("stretches"), first, len(starts))
            # Each kept word takes its bytes and a blank, which the last word of a text loses again.
            begin, size = starts[~gone], (ends - starts)[~gone]
            left = np.concatenate([[0], np.cumsum(~gone)])[first]
            place = np.cumsum(size + 1) - size - 1
            out = np.full(int((size + 1).sum()), 32, np.uint8)
            step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            out[np.repeat(place, size) + step] = data[np.repeat(begin, size) + step]
            cuts = np.append(place, len(out))[left]
            kept = [out[a : max(a, b - 1)].tobytes().decode() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            names = [n for n in part.schema.names if n != "stretches"]
            count = np.diff(first)
            added = [pa.array(kept, pa.string()), pa.array(count), pa.array(count - np.diff(left))]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *added], [*names, "kept", "n_words", "n_removed"])

    zero = F.lit(0).cast("long")
    schema = base.select("*", F.lit("").alias("kept"), zero.alias("n_words"), zero.alias("n_removed")).schema
    return mark_repeated_phrases(base, window).mapInArrow(cut, schema)


def repeated_phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 35 words that occur elsewhere too."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    return remove_repeated_phrases(docs).select("doc_id", "n_words", "n_removed", kept)
