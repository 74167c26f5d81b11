"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

1. Each document becomes the set of its hashed word shingles and a SuperMinHash signature: every shingle
   visits the signature's slots in an order of its own, one slot a level, so a value from level j is at least
   j and a set stops once no slot can improve.
2. Equal sets are one node. Nodes that agree on a band of the signature share a bucket. Within buckets, nodes
   whose signatures agree enough are grouped.
3. Within these groups the full sets are compared, and nodes that are linked get one component.

Memory is bounded: buckets and groups above a size are cut into tiles that together still hold every pair.
A pair at the lowest similarity misses all buckets with a chance below one in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.components import components
from millstream.llm.tables import tiled, written
from millstream.llm.text import SpanHasher, chunks, constants, mix, row_of, sequence_hashes, word_spans

#: Signature slots: a prime, so that any step visits every slot.
SLOTS = 127
BANDS, BAND_ROWS = 31, 4
#: How far an estimated similarity may lie below the asked one; over five standard deviations.
MARGIN = 0.19
#: Nodes of a bucket, and shingles of a group, that one task compares at once.
BUCKET_NODES = 4_000
GROUP_SHINGLES = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased; a shorter text is one shingle."""
    starts, ends, first = word_spans(data, offsets)
    single = SpanHasher(data, lower=True)(starts, ends)
    runs = sequence_hashes(single, words)
    out = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= words:
            out.append(np.unique(runs[begin : end - words + 1]))
        else:
            out.append(sequence_hashes(single[begin:end], end - begin) if end > begin else single[:0])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of SLOTS 16-bit values for each set; two sets agree in a slot as often as they are similar."""
    row = row_of(np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    slot = (items % np.uint64(SLOTS)).astype(np.int64)
    step = ((items >> np.uint64(20)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    best = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max)
    for level, salt in enumerate(constants(SLOTS, 5)):
        value = (mix(items ^ salt) >> np.uint64(8)) | np.uint64(level << 56)
        np.minimum.at(best.reshape(-1), row * SLOTS + slot, value)
        going = (best.max(1) >> np.uint64(56) > level)[row]  # early stop: later levels only bring larger values
        if not going.any():
            break
        row, items, step = row[going], items[going], step[going]
        slot = (slot[going] + step) % SLOTS
    return (mix(best) >> np.uint64(48)).astype(np.uint16)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit name of the set of shingles (name_a, name_b) and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches):
            sets = shingle_sets(data, offsets, words)
            names = [[int(mix(s ^ c).sum(dtype=np.uint64).view(np.int64)) for s in sets] for c in constants(2, 6)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(n, pa.int64()) for n in names),
                    pa.array([m.tobytes() for m in signatures(sets)], pa.binary()),
                ],
                ["doc_id", "n_shingles", "name_a", "name_b", "signature"],
            )

    schema = "doc_id long, n_shingles long, name_a long, name_b long, signature binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_shingles(texts: DataFrame, words: int) -> DataFrame:
    """Replace the text of (node, component, total, text) by its set of shingles; rows without any go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches):
            sets = shingle_sets(data, offsets, words)
            ends = np.cumsum([0, *map(len, sets)])
            shingles = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            kept = [part.column(name) for name in ("node", "component", "total")]
            yield pa.RecordBatch.from_arrays([*kept, shingles], ["node", "component", "total", "shingles"])

    schema = "node long, component long, total long, shingles array<long>"
    return texts.select("node", "component", "total", "text").mapInArrow(run, schema).filter(F.size("shingles") > 0)


def _unite(parent: np.ndarray, left: int, right: np.ndarray) -> None:
    """Union-find on labels held by every member: the smallest label wins."""
    labels = np.unique(np.append(parent[right], parent[left]))
    if len(labels) > 1:
        parent[np.isin(parent, labels)] = labels[0]


def _per_group(df: DataFrame, keys: list[str], match: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Run `match` on each group of rows; links (a, b) from each node to the first one with its label."""

    def links(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        label = match(table) if len(node) > 1 else np.arange(len(node))
        moved = label != np.arange(len(node))
        return pa.table({"a": node[moved], "b": node[label[moved]]})

    return df.groupBy(*keys).applyInArrow(links, "a long, b long")


def alike_signatures(least: float) -> Callable[[pa.Table], np.ndarray]:
    """Group nodes whose signatures agree in at least this share of slots, directly or through others."""

    def match(table: pa.Table) -> np.ndarray:
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, SLOTS)
        label = np.arange(len(marks))
        for i in range(len(marks) - 1):
            others = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
            if len(others):
                same = (marks[others] == marks[i]).sum(1)
                _unite(label, i, others[same >= least * SLOTS])
        return label

    return match


def linked_sets(percent: int) -> Callable[[pa.Table], np.ndarray]:
    """Group nodes whose full sets have a similarity of at least this many percent, directly or through others."""

    def match(table: pa.Table) -> np.ndarray:
        sets = table.column("shingles").combine_chunks()
        ends = sets.offsets.to_numpy()
        values, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        ends = ends - ends[0]
        size, label, held = np.diff(ends), np.arange(len(ends) - 1), np.zeros(len(values), np.int32)
        for i in range(len(size) - 1):
            if (label[i + 1 :] == label[i]).all():
                continue
            own = codes[ends[i] : ends[i + 1]]
            held[own] = 1
            common = np.add.reduceat(held[codes[ends[i + 1] :]], ends[i + 1 : -1] - ends[i + 1])
            held[own] = 0
            union = size[i] + size[i + 1 :] - common
            _unite(label, i, i + 1 + np.flatnonzero(100 * common >= percent * union))
        return label

    return match


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of each document: (doc_id, n_shingles, component_id, kept), one row for each row of docs.

    Documents are linked if their sets of `words`-word shingles have a similarity of at least `percent` percent.
    component_id is the smallest doc_id reachable by links, and kept marks the document of that id. Null and
    empty texts have no shingles and no links. Rows that share a doc_id count as linked. Rows without a doc_id
    are never linked and are kept; their component_id is null.
    """
    made = written(sketches(docs, words), "shingle-sketches")
    full = made.filter("doc_id is not null and n_shingles > 0")
    # Equal sets are one node, named by its smallest document.
    nodes = written(
        full.groupBy("name_a", "name_b", "n_shingles").agg(F.min(F.struct("doc_id", "signature")).alias("least"))
        .select("name_a", "name_b", F.col("least.doc_id").alias("node"), "least.signature"),
        "shingle-nodes",
    )
    bands = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"), "signature").select(
        "node", F.xxhash64("band", F.expr(f"substring(signature, {2 * BAND_ROWS} * band + 1, {2 * BAND_ROWS})")).alias("bucket")
    )
    shared = bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = tiled(bands.join(shared, "bucket"), F.col("size"), BUCKET_NODES, F.xxhash64("node"))
    alike = _per_group(members.join(nodes.select("node", "signature"), "node"), ["bucket", "tile"], alike_signatures(percent / 100 - MARGIN))
    groups = components(alike)
    # Sets are built again for grouped nodes only: all sets together take far more room than the texts.
    sizes = groups.join(full.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    total = sizes.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(groups.join(total, "component"), "node")
    tiles = tiled(with_shingles(texts, words), F.col("total"), GROUP_SHINGLES, F.xxhash64("node"))
    links = _per_group(tiles.select("node", "component", "tile", "shingles"), ["component", "tile"], linked_sets(percent))
    # Documents join the node of their set; a shared doc_id joins the sets of its rows.
    same = full.join(nodes.drop("signature"), ["name_a", "name_b"]).filter("doc_id <> node")
    found = components(links.union(same.select(F.col("doc_id").alias("a"), F.col("node").alias("b"))))
    return (
        made.select("doc_id", "n_shingles")
        .join(found, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each doc_id; all rows without a doc_id."""
    gone = near_duplicate_groups(docs, words, percent).filter(~F.col("kept")).select("doc_id").distinct()
    named = docs.filter("doc_id is not null").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).union(docs.filter("doc_id is null"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85 or more."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
