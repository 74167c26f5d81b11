"""How the sources of each language differ in their words, with the terms that set a source apart.

A term's share in a source is its smoothed frequency in parts per billion. Two sources are compared by the sum of the
differences of their shares over all terms of the language. Most terms are missing from most sources, and all missing
terms have one share there. So the sum starts from sources without terms, and is corrected for the terms they have.

Terms found in two sources at once are corrected in a frequent-pattern tree: each term is a path of the sources that
have it, with its shares there. Terms with equal paths are one path with a multiplicity. Paths are sorted, so terms
that begin alike share their nodes, and each node meets each of its ancestors once for all terms below it. Corrections
are sums, so the sorted paths are cut into as many trees as there are batches.

Null text, lang and source count as empty. Each row is a document. Sources without any terms are compared too. All
arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.llm.tables import written
from millstream.llm.text import chunks

#: A language keeps the terms found in so many of its documents.
DOCUMENTS = 30
#: Occurrences added to every term in every source.
SMOOTHING = 5
#: Terms told of each source.
TERMS = 50
#: Nodes of a tree that meet their ancestors at once.
NODES = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TERM = np.zeros(256, bool)
_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The terms of some texts (runs of letters A-Z and of characters beyond ASCII, A-Z in lower case), and each one's text."""
    inside = _TERM[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
    starts = np.flatnonzero(begins)
    bounds = np.concatenate([[0], np.cumsum(np.flatnonzero(ends) + 1 - starts)])
    letters = _LOWER[data[inside]]
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))
    return terms, np.searchsorted(offsets, starts, "right") - 1


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each source of a language, and in how many documents: n and documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches):
            terms, row = terms_of(data, offsets)
            coded = terms.dictionary_encode()
            size = max(1, len(coded.dictionary))
            own, n = np.unique(row * size + coded.indices.to_numpy(), return_counts=True)
            lang, source = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            key = group[own // size] * size + own % size
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[: len(key)])
            key = key[order][first]
            group = key // size
            yield pa.RecordBatch.from_pydict({
                "lang": lang.dictionary.take(pa.array(group // len(source.dictionary))),
                "source": source.dictionary.take(pa.array(group % len(source.dictionary))),
                "term": coded.dictionary.take(pa.array(key % size)).cast(pa.string()),
                "n": np.add.reduceat(n[order], first) if len(first) else n,
                "documents": np.diff(np.append(first, len(order))),
            })

    found = docs.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, total: Column) -> Column:
    """A term's share of a source in parts per billion, from 1: n occurrences, of a total that includes the smoothing."""
    scaled = (n + SMOOTHING).cast("decimal(27,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.greatest(total, F.lit(1)).cast("decimal(20,0)")) + 1


def tree_corrections(paths: DataFrame) -> DataFrame:
    """Sum up the corrections for terms that two sources have: rows (lang, a, b, value) with a before b in the paths.

    paths has sorted rows (lang, path, terms): an array of (number of the source, its share, its share of missing terms),
    and how many terms have exactly this path.
    """

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, path = batch.column("lang").dictionary_encode(), batch.column("path")
            number, own, missing = (column.to_numpy() for column in path.flatten().flatten())
            begin = path.offsets.to_numpy()[:-1].astype(np.int64) - path.offsets[0].as_py()
            size, terms = np.diff(path.offsets.to_numpy()), batch.column("terms").to_numpy()
            code = lang.indices.to_numpy()
            # How many nodes each path shares with the one before it.
            shared, alike = np.zeros(len(size), np.int64), np.append(False, code[1:] == code[:-1])
            for depth in range(int(size.max())):
                at = np.flatnonzero(alike & (size > depth) & (np.append(0, size[:-1]) > depth))
                here, before = begin[at] + depth, begin[at - 1] + depth
                same = (number[here] == number[before]) & (own[here] == own[before])
                alike = np.zeros(len(size), bool)
                alike[at[same]] = True
                shared[alike] += 1
            for depth in range(1, int(size.max())):
                opened = np.flatnonzero(shared <= depth)
                below = np.add.reduceat(terms, opened)
                real = size[opened] > depth
                opened, below = opened[real], below[real]
                for some in range(0, len(opened), max(1, NODES // depth)):
                    row = opened[some : some + max(1, NODES // depth)]
                    node = np.repeat(begin[row] + depth, depth)
                    above = (begin[row][:, None] + np.arange(depth)).ravel()
                    value = np.abs(own[above] - own[node]) - np.abs(own[above] - missing[node])
                    value += np.abs(missing[above] - missing[node]) - np.abs(missing[above] - own[node])
                    value *= np.repeat(below[some : some + len(row)], depth)
                    order = np.lexsort((number[node], number[above], np.repeat(code[row], depth)))
                    keys = np.stack([np.repeat(code[row], depth), number[above], number[node]])[:, order]
                    first = np.flatnonzero(np.append(True, (np.diff(keys) != 0).any(0)))
                    yield pa.RecordBatch.from_pydict({
                        "lang": lang.dictionary.take(pa.array(keys[0][first])),
                        "a": keys[1][first], "b": keys[2][first], "value": np.add.reduceat(value[order], first),
                    })

    return paths.mapInArrow(climb, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def missing_corrections(groups: DataFrame) -> DataFrame:
    """Compare each source with all others of its language as if they had none of its terms: rows (lang, a, b, value).

    groups has, for each source, its number, missing (the share of missing terms there), kept (the language's number of terms), shares (an
    array of share and number of terms with it), and others (the number and missing of all sources). Each pair has
    two rows, one for the terms of either side.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number, missing, kept = (batch.column(name)[row].as_py() for name in ("number", "missing", "kept"))
                own, terms = (column.to_numpy() for column in batch.column("shares")[row].values.flatten())
                other, level = (column.to_numpy() for column in batch.column("others")[row].values.flatten())
                other, level = other[other != number], level[other != number]
                order = np.argsort(own)
                own, terms = own[order], terms[order]
                count, total = (np.concatenate([[0], np.cumsum(x)]) for x in (terms, terms * own))
                under = np.searchsorted(own, level)
                far = level * (2 * count[under] - count[-1]) + total[-1] - 2 * total[under]
                apart = np.abs(missing - level)
                value = far - count[-1] * apart + np.where(number < other, kept * apart, 0)
                low, high = np.minimum(number, other), np.maximum(number, other)
                lang = pa.array([batch.column("lang")[row].as_py()] * len(other), pa.string())
                yield pa.RecordBatch.from_pydict({"lang": lang, "a": low, "b": high, "value": value})

    return groups.select("lang", "number", "missing", "kept", "shares", "others").mapInArrow(compare, "lang string, a int, b int, value long")


def audit_sources(docs: DataFrame, documents: int = DOCUMENTS, top: int = TERMS) -> DataFrame:
    """Compare the sources of docs (text, lang, source): rows (lang, source, part, item, value, rank).

    Part `pair` has each other source of the language with the summed difference of all shares. Part `term` has the
    `top` terms whose share in the source is furthest above that in the whole language. Ranks go down by value.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    counted = written(count_terms(docs), "term-counts")
    kept = counted.groupBy("lang", "term").agg(F.sum("documents").alias("found"), F.sum("n").alias("all")).filter(F.col("found") >= documents)
    terms = written(counted.drop("documents").join(kept.drop("found"), ["lang", "term"]), "kept-terms")

    vocabulary = terms.groupBy("lang", "term").agg(F.max("all").alias("all"))
    vocabulary = vocabulary.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    groups = groups.select("lang", "source", *(F.coalesce(name, none).alias(name) for name in ("total", "kept", "lang_total")))
    smoothing = SMOOTHING * F.col("kept")
    # Small sources have few different counts, so paths that begin with them share more nodes.
    groups = written(groups.select(
        "lang", "source", "kept", (F.col("total") + smoothing).alias("total"), (F.col("lang_total") + smoothing).alias("lang_total"),
        F.row_number().over(Window.partitionBy("lang").orderBy("total", "source")).alias("number"),
    ).withColumn("missing", share(none, F.col("total"))), "sources")

    shares = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "number", "missing", share(F.col("n"), F.col("total")).alias("share"),
        share(F.col("all"), F.col("lang_total")).alias("usual"),
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = shares.filter("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("share - usual").alias("value"))
    above = above.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)

    path = F.sort_array(F.collect_list(F.struct("number", "share", "missing"))).alias("path")
    paths = shares.groupBy("lang", "term").agg(path).groupBy("lang", "path").agg(F.count("*").alias("terms"))
    both = tree_corrections(paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path"))
    levels = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("terms"))
    levels = levels.groupBy("lang", "source").agg(F.collect_list(F.struct("share", "terms")).alias("shares"))
    others = groups.groupBy("lang").agg(F.collect_list(F.struct("number", "missing")).alias("others"))
    empty = F.array().cast("array<struct<share: long, terms: long>>")
    alone = groups.join(levels, ["lang", "source"], "left").join(others, "lang").withColumn("shares", F.coalesce("shares", empty))
    pairs = both.unionByName(missing_corrections(alone)).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "value", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    names = groups.select("lang", F.col("number").alias("a"), "source")
    items = groups.select("lang", F.col("number").alias("b"), F.col("source").alias("item"))
    pairs = pairs.join(names, ["lang", "a"]).join(items, ["lang", "b"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
    return pairs.unionByName(above)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of every language of the documents."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
