"""Document quality by a linear-chain conditional random field over lines.

Every line is good or bad. A line's features, with those of the lines before and after it, say how it looks:
letter case, symbols, digits, repeated words, lengths. The chain's transitions say how lines follow each other. A
document's quality is the mean of its lines' marginal probabilities of being good, weighted by their lengths.

The field learns from labelled documents, whose label stands for each line. Null and empty texts are one empty line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.language_id import fold
from millstream.llm.tables import chosen_rows
from millstream.llm.text import SpanHasher, chunks, word_spans

#: Labelled documents that the field learns from at most.
TRAINING_DOCUMENTS = 4_000
#: Of a longer one it takes so many blocks of consecutive lines, spread evenly from its first line to its last.
BLOCKS, BLOCK_LINES = 5, 20
#: Bytes of text whose lines are described at once; very short lines take over 100 times as much.
LINES_BYTES = 1 << 20
#: Steps of gradient descent, and the weight of the squared weights.
STEPS, RIDGE = 200, 1e-4

_KIND = np.zeros(256, np.int64)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 1, 2, 3, 2
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()]] = 4
_PIPE = ord("|")


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, its length in bytes, and each text's first line (and one more entry)."""
    breaks = np.flatnonzero(data == 10) + 1
    # A line begins at each text's start and after each line end within it.
    starts = np.concatenate([offsets[:-1], breaks])
    owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks - 1, "right") - 1])
    order = np.lexsort((np.arange(len(starts)), starts, owner))
    starts, owner = starts[order], owner[order]
    last = np.append(owner[1:] != owner[:-1], True)
    ends = np.where(last, offsets[owner + 1], np.append(starts[1:], 0))
    first = np.searchsorted(owner, np.arange(len(offsets)))
    length = ends - starts
    share = []
    for chosen in (_KIND[data] == 1, _KIND[data] == 2, _KIND[data] == 3, _KIND[data] == 4, data == _PIPE):
        total = np.concatenate([[0], np.cumsum(chosen)])
        share.append((total[ends] - total[starts]) / np.maximum(1, length))
    word_start, word_end, _ = word_spans(data, offsets)
    words = SpanHasher(data, lower=True)(word_start, word_end)
    line = np.searchsorted(starts, word_start, "right") - 1
    count = np.bincount(line, minlength=len(starts))
    lead = np.append(True, line[1:] != line[:-1]) if len(line) else np.zeros(0, bool)
    again = np.append(False, words[1:] == words[:-1]) & ~lead if len(line) else lead
    pair = np.lexsort((words, line))
    fresh = np.append(True, (words[pair][1:] != words[pair][:-1]) | (line[pair][1:] != line[pair][:-1])) if len(line) else lead
    distinct = np.bincount(line[pair][fresh], minlength=len(starts))
    repeats = np.bincount(line[again], minlength=len(starts)) / np.maximum(1, count)
    columns = [
        *share,
        repeats,
        1 - distinct / np.maximum(1, count),
        np.log1p(length) / 8,
        np.log1p(count) / 6,
        (length - count) / np.maximum(1, count) / 20,
        count == 0,
    ]
    return spread(np.stack(columns, 1).astype(np.float32)), length, first


def spread(values: np.ndarray) -> np.ndarray:
    """Each value with three soft steps, so that weights can follow thresholds."""
    return np.concatenate([values, *(np.clip(values / step, 0, 1) for step in (0.02, 0.1, 0.3))], 1)


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Features of the line before, the line, the line after (zeros outside the text), and a constant."""
    n, width = features.shape
    out = np.zeros((n, 3 * width + 1), np.float32)
    out[1:, :width], out[:, width : 2 * width], out[:-1, 2 * width : -1] = features[:-1], features, features[1:]
    out[first[:-1], :width], out[first[1:] - 1, 2 * width : -1], out[:, -1] = 0, 0, 1
    return out


def line_scores(features: np.ndarray, first: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What `with_neighbours(features, first) @ weights` gives, without copies of the features."""
    before, own, after = (features @ part for part in weights[:-1].astype(np.float32).reshape(3, -1))
    total = own + weights[-1]
    inside = np.ones(len(features), bool)
    inside[first[:-1]] = False
    at = np.flatnonzero(inside)
    total[at] += before[at - 1]
    total[at - 1] += after[at]
    return total


def training_blocks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines of texts to learn from: each block's text, first line and end. Short texts are one block."""
    size = np.diff(first)
    long = size > BLOCKS * BLOCK_LINES
    text = np.repeat(np.arange(len(size)), np.where(long, BLOCKS, 1))
    number = np.arange(len(text)) - np.searchsorted(text, text)
    begin = first[text] + number * (size[text] - BLOCK_LINES) // (BLOCKS - 1)
    return text, begin, np.where(long[text], begin + BLOCK_LINES, first[text + 1])


def marginals(scores: np.ndarray, follow: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    scores is each line's log-odds of being good, follow the 2 x 2 weights of one line's label following another's.
    Returns each line's probability of being good, and the expected number of each pair of labels.
    """
    n, size = len(scores), np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    steps = int(size.max()) if len(size) else 0
    reach = np.searchsorted(-size, -np.arange(steps), "left")  # texts that have more lines than the step
    local = np.exp(np.stack([np.zeros(n), scores], 1) - np.maximum(0, scores)[:, None])
    move = np.exp(follow - follow.max())
    ahead, back = local.copy(), np.ones((n, 2))
    for step in range(steps):
        at = begin[: reach[step]] + step
        if step:
            ahead[at] *= ahead[at - 1] @ move
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for step in range(steps - 1, 0, -1):
        at = begin[: reach[step]] + step
        right = back[at] * local[at]
        joint = ahead[at - 1][:, :, None] * move * right[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        back[at - 1] = right @ move.T
        back[at - 1] /= back[at - 1].sum(1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(1), pairs


def train(inputs: np.ndarray, first: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit line weights and transition weights by gradient ascent (Adam) on the labels' likelihood.

    inputs has each line's features with those of its neighbours; first, where each block of lines begins.
    """
    size = np.diff(first)
    target = np.repeat(good, size).astype(float)
    held = np.zeros((2, 2))
    for label in (0, 1):
        held[label, label] = (size[good == label] - 1).sum()
    weights, moment, square = (np.zeros(inputs.shape[1] + 4) for _ in range(3))
    for step in range(1, STEPS + 1):
        chance, pairs = marginals(inputs @ weights[:-4].astype(np.float32), weights[-4:].reshape(2, 2), first)
        slope = np.concatenate([(target - chance).astype(np.float32) @ inputs, (held - pairs).ravel()]) / len(inputs) - RIDGE * weights
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights[:-4], weights[-4:].reshape(2, 2)


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Learn from docs (doc_id, text) and labels (doc_id, quality): from TRAINING_DOCUMENTS labelled ones at most.

    Labels other than 0 and 1 don't train; without any labelled document there is no model.
    """
    labels = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    chosen = chosen_rows(labels, "doc_id", TRAINING_DOCUMENTS)
    usable = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, max_bytes=LINES_BYTES):
            features, _, first = line_features(data, offsets)
            text, begin, end = training_blocks(first)
            around = with_neighbours(features, first)
            own = [around[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"quality": part.column("quality").cast("int64").take(pa.array(text)), "size": end - begin, "features": own})

    rows = usable.mapInArrow(extract, "quality long, size long, features binary").toPandas()
    if rows.empty:
        return None
    inputs = np.frombuffer(b"".join(rows.pop("features")), np.float32).reshape(int(rows["size"].sum()), -1)
    return train(inputs, np.cumsum([0, *rows["size"]]), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to docs; columns of these names are replaced.

    Without a model every document scores 0.5.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, max_bytes=LINES_BYTES):
            score = np.full(part.num_rows, 0.5)
            if model:
                features, length, first = line_features(data, offsets)
                chance, _ = marginals(line_scores(features, first, model[0]), model[1], first)
                weight = length + 1.0
                score = np.add.reduceat(chance * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
            kept = [n for n in part.schema.names if n not in ("score", "predicted")]
            added = [pa.array(np.clip(score, 0, 1)), pa.array((score >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), *added], [*kept, "score", "predicted"])

    base = docs.drop("score", "predicted")
    return docs.mapInArrow(run, base.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a field learned on two of three folds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{folder}/labels.parquet").filter(fold("doc_id", 3) != 1))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return score_quality(docs.select("doc_id", held_out, "text"), model).drop("text")
