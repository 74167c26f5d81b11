"""Nearest neighbours of a set of query vectors among all vectors, as a join of matrix blocks.

Vectors are packed into blocks, rounded to int8 with a scale and a rounding error of their own. Each query block
meets each candidate block once, as a tile: one matrix product of int8 codes gives all distances up to the
two rounding errors. Pairs that can't be among the nearest of their tile go; the others are measured in double
precision on the original vectors. Heaps merge the tiles of a task, and Spark merges the tasks. The result is exact.

Vectors that are null, zero or hold a null or non-finite component take no part. Vectors of different
lengths aren't compared. Equal vectors are compared once: only the smallest ids of each vector can be among the
nearest. Ids should be unique; of rows with one id, all take part. A null id takes no part.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.llm.tables import written

#: Vectors in a block of candidates and in a block of queries.
BLOCK = 2_048
QUERY_BLOCK = 512


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack vectors (vec_id, vector) into rows (width, ids, data) of at most `size` vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}

        def row(width: int) -> pa.RecordBatch:
            ids, data = waiting.pop(width)
            values = [pa.array([width]), pa.array([np.array(ids, np.int64).tobytes()]), pa.array([np.array(data, np.float64).tobytes()])]
            return pa.RecordBatch.from_arrays(values, ["width", "ids", "data"])

        for batch in batches:
            for key, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector"), strict=True):
                values = vector.values.to_numpy()
                own = waiting.setdefault(len(values), ([], []))
                own[0].append(key)
                own[1].append(values)
                if len(own[0]) == size:
                    yield row(len(values))
        for width in list(waiting):
            yield row(width)

    return vectors.select("vec_id", "vector").mapInArrow(pack, "width long, ids binary, data binary")


def _rounded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of each row, their scale, and the length of what rounding has changed."""
    scale = np.abs(data).max(1) / 127
    scale[scale == 0] = 1
    codes = np.rint(data / scale[:, None]).astype(np.int8)
    return codes, scale, np.sqrt(((data - codes * scale[:, None]) ** 2).sum(1))


def tile(queries: tuple, candidates: tuple, k: int) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """For each query (its place in the block), the pairs (distance, id) of a tile that may be among its k nearest."""
    (query_ids, query, query_code, query_scale, query_error), (ids, data, code, scale, error) = queries, candidates
    # Sums of int8 products stay exact in single precision up to a thousand components, else in double.
    kind = np.float32 if data.shape[1] <= 1_000 else np.float64
    product = (query_code.astype(kind) @ code.astype(kind).T).astype(np.float64)
    norm = (code.astype(np.float64) ** 2).sum(1) * scale**2
    query_norm = (query_code.astype(np.float64) ** 2).sum(1) * query_scale**2
    squared = query_norm[:, None] + norm - 2 * product * query_scale[:, None] * scale
    about = np.sqrt(np.maximum(squared, 0))
    slack = 1e-7 * np.sqrt(query_norm[:, None] + norm)  # rounding of this computation itself
    bound = query_error[:, None] + error + slack
    high = np.where(query_ids[:, None] == ids, np.inf, about + bound)
    reach = np.partition(high, k - 1, 1)[:, k - 1] if len(ids) >= k else np.full(len(query), np.inf)
    near = (about - bound <= reach[:, None]) & (query_ids[:, None] != ids)
    for i in range(len(query)):
        own = np.flatnonzero(near[i])
        far = np.sqrt(((data[own] - query[i]) ** 2).sum(1))
        best = np.lexsort((ids[own], far))[:k]
        yield i, list(zip(far[best].tolist(), ids[own][best].tolist(), strict=True))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest other vectors of each query: (query_id, rank, vec_id, score), score being the distance.

    vectors has vec_id and embedding. Ties go to the smaller vec_id.
    """
    whole = F.col("embedding").cast("array<double>")
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.filter("vec_id is not null").select("vec_id", whole.alias("vector")).filter(
        F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    # A query can be one of its own equals, so k + 1 of them are enough.
    level = F.transform("vector", lambda x: x + F.lit(0.0))  # -0.0 and 0.0 are equal
    order = Window.partitionBy("name", "vector").orderBy("vec_id")
    candidates = usable.withColumn("vector", level).withColumn("name", F.xxhash64("vector"))
    candidates = candidates.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    queries = written(_blocks(usable.filter(is_query), QUERY_BLOCK), "query-blocks")
    blocks = _blocks(candidates, BLOCK).withColumnsRenamed({"ids": "other_ids", "data": "other_data"})

    def unpacked(ids: bytes, data: bytes, width: int) -> tuple:
        values = np.frombuffer(data).reshape(-1, width)
        return np.frombuffer(ids, np.int64), values, *_rounded(values)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}

        def result() -> pa.RecordBatch:
            rows = [(q, -key, -far) for q, heap in heaps.items() for far, key in heap]
            heaps.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [()] * 3, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in batch.to_pylist():
                own = unpacked(row["ids"], row["data"], row["width"])
                for i, pairs in tile(own, unpacked(row["other_ids"], row["other_data"], row["width"]), k):
                    heap = heaps.setdefault(int(own[0][i]), [])
                    for far, key in pairs:
                        if len(heap) < k:
                            heapq.heappush(heap, (-far, -key))
                        elif (-far, -key) > heap[0]:
                            heapq.heapreplace(heap, (-far, -key))
                        else:
                            break
                if len(heaps) > 100 * QUERY_BLOCK:
                    yield result()
        yield result()

    # Each task keeps its candidate blocks and reads all query blocks from their files, so no query is copied or broadcast.
    met = queries.coalesce(1).hint("shuffle_replicate_nl").join(blocks, "width")
    pairs = met.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
