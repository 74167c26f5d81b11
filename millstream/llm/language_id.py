"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranking of its most frequent n-grams (one to three letters; a word's edge counts as
a character) over all training texts. A document is compared by the out-of-place distance: how far its own most
frequent n-grams are from their ranks in a profile; absent n-grams count as one full profile. The nearest
profile wins; of equally near ones, the first by name.

Null texts and texts without a letter are `und` with score 0. Rows without a language don't train. Without any
training rows every document is `und`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.llm.byte_bpe import character_classes
from millstream.llm.text import chunks

#: N-grams in a profile, of a language or of a document.
PROFILE_SIZE = 300
UNDETERMINED = "und"


def gram_counts(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text given as code points (0 for anything but a letter), and their counts."""
    edged = np.zeros(len(points) + 2, np.int64)
    edged[1:-1] = points
    before, here, after = edged[:-2], edged[1:-1], edged[2:]
    letter = here > 0
    # Letters are below 1 << 18, so the top bits can tell the lengths apart.
    grams = np.concatenate([
        here[letter],
        (here << 21 | after | 1 << 61)[letter | (after > 0)],
        (before << 42 | here << 21 | after | 1 << 62)[letter],
    ])
    grams.sort()
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, np.int64)
    return grams[first], np.diff(np.append(first, len(grams)))


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as lower-case code points, 0 for anything but a letter, and where each text begins and ends."""
    lower = [text.lower() for text in texts]
    points = np.frombuffer("".join(lower).encode("utf-32-le"), np.uint32)
    return np.where(character_classes()[points] == 1, points, 0), np.cumsum([0, *map(len, lower)])


def learn_profiles(docs: DataFrame) -> DataFrame:
    """The profile of each language in docs (text, lang): rows (lang, gram, rank), ranks from 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in chunks(batches):
            texts = part.column("text").to_pylist()
            by_lang: dict[str, list[str]] = {}
            for lang, text in zip(part.column("lang").to_pylist(), texts, strict=True):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                grams, counts = gram_counts(letters(["\n".join(own)])[0])
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    known = docs.filter("lang is not null and text is not null").select("text", "lang")
    total = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    # A bound on the row number itself lets each task keep its best rows only, before they are shuffled.
    best = total.withColumn("rank", order).filter(F.col("rank") <= PROFILE_SIZE)
    return best.select("lang", "gram", (F.col("rank") - 1).alias("rank"))


def predict_language(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add lang_pred and score to docs; columns of these names are replaced.

    The score is 1 for a document that ranks its n-grams as the profile does and 0 for one that shares none.
    """
    rows = profiles.orderBy("lang", "gram").toPandas()  # PROFILE_SIZE rows for each language
    names = sorted(rows["lang"].unique())
    tables = [(own["gram"].to_numpy(), own["rank"].to_numpy()) for _, own in rows.groupby("lang", sort=True)]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in chunks(batches):
            points, ends = letters(part.column("text").fill_null("").to_pylist())
            own, sizes = [], []
            for begin, end in zip(ends[:-1], ends[1:], strict=True):
                grams, counts = gram_counts(points[begin:end])
                own.append(grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]])
                sizes.append(len(own[-1]))
            flat, size = np.concatenate(own), np.array(sizes)
            begin = np.cumsum(size) - size
            place = np.arange(len(flat)) - np.repeat(begin, size)
            far = np.full((max(1, len(tables)), len(size)), np.inf)
            for k, (grams, ranks) in enumerate(tables):
                at = np.minimum(np.searchsorted(grams, flat), len(grams) - 1)
                out = np.where(grams[at] == flat, np.abs(ranks[at] - place), PROFILE_SIZE)
                sums = np.concatenate([[0], np.cumsum(out)])
                far[k] = (sums[begin + size] - sums[begin]) / np.maximum(1, size * PROFILE_SIZE)
            best, sure = far.argmin(0), (size > 0) & np.isfinite(far.min(0))
            lang = [names[b] if s else UNDETERMINED for b, s in zip(best, sure, strict=True)]
            score = np.where(sure, 1 - np.where(sure, far.min(0), 0), 0.0)
            kept = [n for n in part.schema.names if n not in ("lang_pred", "score")]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), pa.array(lang, pa.string()), pa.array(score)], [*kept, "lang_pred", "score"])

    base = docs.drop("lang_pred", "score")
    return docs.mapInArrow(predict, base.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)


def fold(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key, as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from profiles learned on three of four folds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    profiles = learn_profiles(docs.filter(~held_out))
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), profiles).drop("text")
