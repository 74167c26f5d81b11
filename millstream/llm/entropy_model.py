"""Language-model scores of whole texts from a hashed maximum-entropy model with a class-factored softmax.

All words stand in a tree of classes: by their last letters, then by frequency, each class is split in two until single
words are left. The probability of a word is the product of the choices on its way down, and every choice depends on
the words before it. Words too rare for a table in every task are told apart by the bits of their hashes, in as many
steps as their number needs.

A choice adds up weights of hashed features: the word before, the two classes before (an n-gram) and pairs of classes
further back (skips). All training texts take part in training: tasks sum up the gradients of their texts, Spark adds
these up by weight, and takes a Newton step for each share of the texts. The table of weights grows with the number of distinct words.

Among rare words, the share of words never seen in training is the share of those seen once. Words are compared by
64-bit hashes. Null and empty texts are just their end. Extra columns are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.llm.byte_bpe import NONE, HashTable
from millstream.llm.language_id import fold
from millstream.llm.tables import written
from millstream.llm.text import SpanHasher, chunks, constants, mix, word_spans

#: Words known to every task by their counts. The others are looked up with a join.
FREQUENT_WORDS = 250_000
#: Classes in features: rare words, the end, the most frequent words one by one, and the others by their last letters.
CLASSES, SINGLE_WORDS = 48, 14
#: Newton steps, how far each goes (features overlap, so not all the way), and what holds back rarely seen weights.
STEPS, PRIOR = (0.4, 0.3), 4.0
#: Training tokens for each task, once all cores are busy.
TASK_TOKENS = 8_000_000
#: Weights that are added up as one row.
BLOCK = 1 << 14
#: Choices in a row whose weights stand side by side, so that they are found with one hash: 2 ** 3 - 1 of 8 places.
LEVELS = 3
#: Bytes of text split into tokens, and tokens scored, at once.
TEXT_BYTES, TOKENS = 1 << 20, 1 << 14
#: A task hands on its counts when it holds this many different words.
COUNTED_WORDS = 1_000_000

_END = constants(1, 7)[0]
_FEATURES = constants(5, 8)


class Tokens(NamedTuple):
    word: np.ndarray  #: 64-bit hash of each token
    suffix: np.ndarray  #: a number for the word's last letters
    first: np.ndarray  #: each text's first token, and one more entry


def tokenize(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Words in lower case (A-Z), with an end after each text."""
    starts, ends, first = word_spans(data, offsets)
    ranks = np.arange(len(starts)) + np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    word = np.full(len(starts) + len(offsets) - 1, _END)
    word[ranks] = SpanHasher(data, lower=True)(starts, ends)
    suffix = np.zeros(len(word), np.int64)
    last, before = data[ends - 1].astype(np.int64), data[np.maximum(ends - 2, starts)].astype(np.int64)
    suffix[ranks] = ((last | 32) * 31 + (before | 32)) % (CLASSES - 2 - SINGLE_WORDS)
    return Tokens(word, suffix, first + np.arange(len(offsets)))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs in docs (text), with the number for its last letters: rows (word, suffix, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            word, suffix, n = (np.concatenate([part[k] for part in held]) for k in range(3))
            words, one, place = np.unique(word, return_index=True, return_inverse=True)
            return words, suffix[one], np.bincount(place, n).astype(np.int64)

        def batch(words: np.ndarray, suffix: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "suffix": suffix, "n": n})

        for _, data, offsets in chunks(batches):
            tokens = tokenize(data, offsets)
            words, one, n = np.unique(tokens.word, return_index=True, return_counts=True)
            held.append((words, tokens.suffix[one], n))
            if sum(len(part[0]) for part in held) > 3 * COUNTED_WORDS:
                held = [merged()]
                if len(held[0][0]) > COUNTED_WORDS:
                    yield batch(*held.pop())
        if held:
            yield batch(*merged())

    found = docs.select("text").mapInArrow(count, "word long, suffix long, n long")
    return found.groupBy("word").agg(F.min("suffix").alias("suffix"), F.sum("n").alias("n"))


def split(mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a row of leaves in two of about the same mass, and so on: the nodes below each node, and its log odds.

    A node is the number of the first leaf on its right. below has the next node on the left of node n at 2 * n, and on
    the right at 2 * n + 1; 0 stands for a leaf, where going right is certain. The root comes last.
    """
    total = np.concatenate([[0], np.cumsum(mass, dtype=float)])
    below, odds = np.zeros(2 * len(mass) + 1, np.int32), np.zeros(len(mass), np.float32)
    ranges = np.array([[0], [len(mass)], [len(mass)], [0]])
    while (ranges := ranges[:, ranges[1] - ranges[0] > 1]).size:
        low, high, above, side = ranges
        node = np.clip(np.searchsorted(total, (total[low] + total[high]) / 2), low + 1, high - 1)
        below[2 * above + side] = node
        odds[node] = np.log((total[high] - total[node]) / (total[node] - total[low]))
        ranges = np.hstack([[low, node, node, 0 * node], [node, high, node, 0 * node + 1]])
    odds[0] = np.inf
    return below, odds


def salted(nodes: np.ndarray) -> np.ndarray:
    """An odd factor for each node, which tells its weights from those of the others."""
    return mix(nodes.astype(np.uint64)) | np.uint64(1)


class Model:
    """Frequent words with their counts, the tree of classes, and the weights of the features."""

    def __init__(self, words: np.ndarray, suffixes: np.ndarray, counts: np.ndarray, rare: int, rare_total: int):
        """The frequent words, the most frequent first; how many rare words there are, and how often they occur."""
        self.table, self.counts = HashTable(len(words) + 1), counts
        self.table.add(words, np.arange(len(words), dtype=np.int32))
        single = np.flatnonzero(words != _END)[:SINGLE_WORDS]
        kind = 2 + SINGLE_WORDS + suffixes
        kind[words == _END] = 1
        kind[single] = 2 + np.arange(len(single))
        # Rare words have the last place here, and the first leaf of the tree.
        self.kind = np.append(kind, 0).astype(np.uint64)
        order = np.argsort(kind, kind="stable")
        self.leaf = np.zeros(len(words) + 1, np.int32)
        self.leaf[order] = np.arange(1, len(words) + 1)
        self.below, self.odds = split(np.append(max(rare_total, 1), counts[order]))
        self.salts = salted(np.arange(len(self.odds)))
        self.bits = max(1, int(rare).bit_length())
        self.size = max(20, (2 * (len(words) + rare)).bit_length())
        self.weights = np.zeros(1 << self.size, np.float32)

    def features(self, tokens: Tokens, place: np.ndarray) -> np.ndarray:
        """A row of hashes for each feature, all from tokens before each one in its text."""
        depth = np.arange(len(place)) - np.repeat(tokens.first[:-1], np.diff(tokens.first))

        def back(values: np.ndarray, step: int) -> np.ndarray:
            out = np.zeros(len(values), np.uint64)
            out[step:] = values[: max(0, len(values) - step)]
            out[depth < step] = 0
            return out

        own = self.kind[place] + np.uint64(1)
        one, two, three, four, five = (back(own, step) for step in range(1, 6))
        wide = np.uint64(CLASSES + 1)
        raw = (back(tokens.word, 1), one * wide + two, two * wide + three, three * wide + four, four * wide + five)
        return np.stack([mix(x ^ salt) for x, salt in zip(raw, _FEATURES, strict=True)])

    def choices(self, features: np.ndarray, word: np.ndarray, place: np.ndarray) -> Iterator[tuple]:
        """Go down the tree: for tokens with a choice, where its weights are, whether they go right, and the log odds.

        The last value says whether the choice is among the hashes of rare words.
        """
        leaf, at = self.leaf[place], np.arange(len(place))
        rare, node = np.flatnonzero(leaf == 0), np.full(len(place), self.below[-1])
        while len(on := np.flatnonzero(node)):
            at, node, leaf = at[on], node[on], leaf[on]
            rows, step = self.rows(features[:, at], self.salts[node]), np.ones(len(at), np.int64)
            for _ in range(LEVELS):
                right = leaf >= node
                yield at, rows + step, right, self.odds[node], False
                step = 2 * step + right
                node = self.below[2 * node + right]
        path = (word[rare] >> np.uint64(64 - self.bits)).astype(np.int64) | 1 << self.bits
        for left in range(self.bits, 0, -1) if len(rare) else ():
            if (self.bits - left) % LEVELS == 0:
                rows, step = self.rows(features[:, rare], salted(-(path >> left))), np.ones(len(rare), np.int64)
            right = (path >> (left - 1) & 1).astype(bool)
            yield rare, rows + step, right, np.float32(0), True
            step = 2 * step + right

    def rows(self, features: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Where the weights of each feature for the choices from a node on begin, given the nodes' salts."""
        row = features * salts
        row >>= np.uint64(64 - self.size + LEVELS)
        return row.view(np.int64) << LEVELS

    def batches(self, tokens: Tokens) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Some tokens at a time: which, their places among the frequent words (the last for rare ones), and features."""
        place = self.table.get(tokens.word)
        place = np.where(place == NONE, len(self.counts), place)
        features = self.features(tokens, place)
        for i in range(0, len(place), TOKENS):
            some = slice(i, i + TOKENS)
            yield some, place[some], features[:, some]

    def add_gradient(self, tokens: Tokens, sums: np.ndarray) -> None:
        """Add each weight's first and second derivative over some texts.

        sums has one complex number a weight, with the first derivative as its real part and the second as the other, so
        that both are added at once.
        """
        for some, place, features in self.batches(tokens):
            for _, rows, right, odds, _ in self.choices(features, tokens.word[some], place):
                chance = 1 / (1 + np.exp(-odds - self.weights.take(rows).sum(0)))
                slopes = np.empty(len(chance), np.complex64)
                slopes.real, slopes.imag = right - chance, chance * (1 - chance)
                for row in rows:
                    np.add.at(sums, row, slopes)

    def score(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's place, the log10 probability of its leaf, and that of its hash among rare words."""
        places, gain, tail = np.empty(len(tokens.word), np.int64), *np.zeros((2, len(tokens.word)))
        for some, place, features in self.batches(tokens):
            places[some] = place
            for at, rows, right, odds, rare in self.choices(features, tokens.word[some], place):
                total = odds + self.weights.take(rows).sum(0)
                np.negative(total, out=total, where=right)
                loss = np.log(1 + np.exp(np.minimum(total, 80, out=total), out=total), out=total)
                (tail if rare else gain)[some][at] -= loss * np.float32(1 / math.log(10))
        return places, gain, tail


def newton_step(sums: np.ndarray, step: float) -> np.ndarray:
    """How far to move each weight."""
    return (step * sums[::2] / (sums[1::2] + PRIOR)).astype(np.float32)


def packed(values: np.ndarray) -> np.ndarray:
    """The upper half of each 32-bit float: its full range with 8 bits of precision."""
    return ((values.view(np.uint32) + np.uint32(1 << 15)) >> np.uint32(16)).astype(np.uint16)


def unpacked(data: bytes) -> np.ndarray:
    return (np.frombuffer(data, np.uint16).astype(np.uint32) << np.uint32(16)).view(np.float32)


def train(model: Model, texts: DataFrame, tokens: int) -> None:
    """Take a Newton step over each share of the texts, until all have taken part. They have so many tokens."""
    context = texts.sparkSession.sparkContext
    tasks = max(2 * context.defaultParallelism, tokens // TASK_TOKENS)
    for number, step in enumerate(STEPS):
        share = texts.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(len(STEPS))) == number).coalesce(tasks)
        shared = context.broadcast(model)

        def derive(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = shared.value
            sums = np.zeros(len(own.weights), np.complex64)
            for _, data, offsets in chunks(batches, max_bytes=TEXT_BYTES):
                own.add_gradient(tokenize(data, offsets), sums)
            for block in range(0, len(own.weights), BLOCK):
                some = sums[block : block + BLOCK].view(np.float32)
                if some.any():
                    yield pa.RecordBatch.from_pydict({"block": [block], "sums": [packed(some).tobytes()]})

        def add(batches: Iterator[pa.RecordBatch], step=step) -> Iterator[pa.RecordBatch]:
            held: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, sums in zip(batch.column("block").to_pylist(), batch.column("sums"), strict=True):
                    held[block] = held.get(block, 0) + unpacked(sums.as_buffer())
            for block, sums in held.items():
                yield pa.RecordBatch.from_pydict({"block": [block], "change": [newton_step(sums, step).tobytes()]})

        found = share.mapInArrow(derive, "block long, sums binary").repartition("block").mapInArrow(add, "block long, change binary")
        changes = found.toArrow()  # one table, whatever the number of tasks
        for block, change in zip(changes.column("block").to_pylist(), changes.column("change"), strict=True):
            model.weights[block : block + BLOCK] += np.frombuffer(change.as_buffer(), np.float32)
        shared.unpersist()


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score to docs, learning from training (doc_id, text).

    Scores are log10 probabilities. base_score takes every word for itself, by its smoothed count.
    """
    spark = docs.sparkSession
    counts = written(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most FREQUENT_WORDS rows reach the driver, as Arrow columns.
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    word, suffix, n = (top.column(name).to_numpy() for name in ("word", "suffix", "n"))
    least = (int(n[-1]), int(word[-1])) if len(n) == FREQUENT_WORDS else (0, 0)
    rare = counts.filter((F.col("n") < least[0]) | ((F.col("n") == least[0]) & (F.col("word") > least[1])))
    rare_total, rare_once = rare.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") == 1, 1))).first()
    model = Model(word.view(np.uint64), suffix, n, distinct - len(n), rare_total)
    if not rare_total:  # every word is frequent: only words never seen are left
        rare_once = rare_total = 1
    unseen = (rare_once + 0.5) / (rare_total + 1)
    train(model, training, total)
    inverse = 1 / (total + 0.5 * (distinct + 1))
    shared = spark.sparkContext.broadcast(model)
    base = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for part, data, offsets in chunks(batches, max_bytes=TEXT_BYTES):
            tokens = tokenize(data, offsets)
            place, gain, tail = own.score(tokens)
            known = place < len(own.counts)
            plain = np.where(known, np.log10((np.append(own.counts, 0)[place] + 0.5) * inverse), 0.0)
            begin = tokens.first[:-1]
            sums = [np.add.reduceat(x, begin) for x in (known.astype(np.int64), plain, gain)]
            ends = np.concatenate([[0], np.cumsum(~known)])[tokens.first]
            rest = pa.StructArray.from_arrays([pa.array(tokens.word[~known].view(np.int64)), pa.array(tail[~known])], ["word", "path"])
            others = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)
            kept = [name for name in part.schema.names if name != "text"]
            columns = [*(part.column(name) for name in kept), pa.array(np.diff(tokens.first)), *map(pa.array, sums), others]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "n_tokens", "_known", "_base", "_score", "_rare"])

    kept = base.drop("text").withColumn("_row", F.monotonically_increasing_id())
    schema = kept.select("*", *(F.lit(0).cast(t).alias(name) for name, t in (("n_tokens", "long"), ("_known", "long"), ("_base", "double"), ("_score", "double"))), F.array(F.struct(F.lit(0).cast("long").alias("word"), F.lit(0.0).alias("path"))).alias("_rare")).schema
    partly = written(base.withColumn("_row", F.monotonically_increasing_id()).select(*kept.columns, "text").mapInArrow(score, schema), "partly-scored")
    # Words whose hashes begin alike share the end of their path by their counts.
    path = Window.partitionBy(F.shiftrightunsigned("word", 64 - model.bits))
    rare = rare.select("word", "n", F.sum("n").over(path).alias("alike"))
    looked = partly.select("_row", F.inline("_rare")).groupBy("_row", "word").agg(F.count("*").alias("times"), F.sum("path").alias("path"))
    looked = looked.join(rare, "word", "left")
    c = F.coalesce("n", F.lit(0))
    gain = F.when(c > 0, F.col("path") + F.col("times") * F.log10((1 - unseen) * c / F.col("alike"))).otherwise(F.col("times") * math.log10(unseen))
    tail = looked.groupBy("_row").agg(
        F.sum(F.when(c > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.log10((c + 0.5) * inverse)).alias("plain"),
        F.sum(gain).alias("gain"),
    )
    zero = F.lit(0)
    return partly.join(tail, "_row", "left").select(
        *(name for name in kept.columns if name != "_row"), "n_tokens",
        (F.col("_known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("plain", zero)).alias("base_score"),
        (F.col("_score") + F.coalesce("gain", zero)).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learned on four of five folds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.filter(~held_out))
