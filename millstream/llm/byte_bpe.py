"""Byte-level BPE encoding and decoding of text columns.

A text is cut into pieces by the vocabulary's split pattern; each distinct piece is merged by rank. Pieces of
similar length share one padded numpy matrix: in every round each row merges its leftmost pair of lowest rank,
found by a hashed pair lookup, and rows without a mergeable pair leave the matrix. Spark distributes the rows;
nothing is shuffled. A Python worker remembers the pieces it has merged.

Null and empty texts encode to no tokens and decode to empty text. Repeated rows and extra columns are kept
as they are.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millstream.llm.text import SpanHasher, chunks, mix

#: Matches the pieces of a text that are merged separately. `piece_starts` finds the same pieces without it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces longer than this are merged one by one with a heap, in n log n steps, not in rounds.
MATRIX_WIDTH = 64
#: A task forgets the pieces it knows once it has seen this many different ones.
CACHE_PIECES = 500_000
#: Bytes of text encoded at once, but for longer single texts; the arrays for splitting take over 30 times as much.
ENCODE_BYTES = 2 << 20
#: Tokens decoded at once.
DECODE_TOKENS = 1 << 20

#: Stands for no token and no number.
NONE = np.int32(2**31 - 1)


def load_ranks(path: str) -> list[bytes]:
    """Read a rank file (one base64 token and its rank a line); the tokens come back in rank order."""
    with open(path, "rb") as file:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, file))}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [ranked[i] for i in range(len(ranked))]


class HashTable:
    """64-bit keys, none of them zero, to 32-bit numbers: open addressing in numpy arrays, looked up in bulk."""

    def __init__(self, room: int):
        self.mask = (1 << (2 * room).bit_length()) - 1
        self.keys = np.zeros(self.mask + 1, np.uint64)
        self.values = np.full(self.mask + 1, NONE, np.int32)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the table doesn't hold."""
        slot = (mix(keys) & np.uint64(self.mask)).astype(np.int64)
        while len(keys):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[free]  # of several keys that want one slot, the last one gets it
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & self.mask

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; NONE for a key that the table doesn't hold."""
        slot = (mix(keys) & np.uint64(self.mask)).astype(np.int64)
        held = self.keys[slot]
        out = np.where(held == keys, self.values[slot], NONE)
        at = np.flatnonzero((held != keys) & (held != 0))
        while len(at):
            slot[at] = (slot[at] + 1) & self.mask
            held = self.keys[slot[at]]
            found = held == keys[at]
            out[at[found]] = self.values[slot[at[found]]]
            at = at[~found & (held != 0)]
        return out


class PairTable:
    """Which token two neighbouring tokens merge into."""

    def __init__(self, tokens: list[bytes]):
        rank = {token: i for i, token in enumerate(tokens)}
        pairs = {}
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = rank.get(token[:cut]), rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[(left + 1) << 32 | right + 1] = i
        self.table = HashTable(len(pairs))
        self.table.add(np.fromiter(pairs, np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, which is also its rank; NONE if there is none. Padding is -1."""
        keys = (left.astype(np.int64) + 1 << 32 | right.astype(np.int64) + 1).ravel()
        return self.table.get(keys.view(np.uint64)).reshape(left.shape)


@functools.cache
def character_classes() -> np.ndarray:
    """0 white space, 1 letter, 2 number, 3 anything else, for each code point."""
    classes = np.full(0x110000, 3, np.uint8)
    points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for found in regex.finditer(pattern, points):
            classes[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return classes


def piece_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts begin; points are code points, offsets where each text begins and ends."""
    n = len(points)
    kind = character_classes()[points]
    fresh = np.zeros(n + 1, bool)
    fresh[offsets] = True
    edge = fresh[:n].copy()
    edge[1:] |= kind[1:] != kind[:-1]
    starts = edge.copy()
    # The last white-space character before other text stands alone or, if it is a blank, leads that text.
    follows = np.flatnonzero(edge & (kind != 0) & ~fresh[:n])
    follows = follows[kind[follows - 1] == 0]
    starts[follows - 1] = True
    led = follows[points[follows - 1] == 32]
    starts[led] = False
    # 's, 't, 're, 've, 'm, 'll and 'd are pieces where a piece begins with the apostrophe.
    quotes = np.flatnonzero(starts & (points == 39))
    ahead = np.zeros((3, len(quotes)), np.uint32)
    for k in (1, 2):
        inside = quotes + k < n
        ahead[k, inside] = points[quotes[inside] + k]
        ahead[k, inside] *= ~fresh[quotes[inside] + k]
        if k == 2:
            ahead[2] *= ahead[1] > 0
    one = np.isin(ahead[1], [ord(c) for c in "stmd"])
    two = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (ahead[1] == ord(a)) & (ahead[2] == ord(b))
    for at, size in ((quotes[one], 2), (quotes[two], 3)):
        starts[at + 1] = False
        starts[(at + size)[at + size < n]] = True
    return np.flatnonzero(starts)


class Encoder:
    """Encodes texts as the vocabulary's tokenizer does, without special tokens."""

    def __init__(self, tokens: list[bytes]):
        self.pairs = PairTable(tokens)
        single = {token[0]: i for i, token in enumerate(tokens) if len(token) == 1}
        if len(single) < 256:
            raise ValueError("every single byte must be a token")
        self.single = np.array([single[i] for i in range(256)], np.int32)
        self.whole = {token: i for i, token in enumerate(tokens)}
        self.forget()

    def forget(self, room: int = 0) -> None:
        """Start anew, with room for so many pieces at least."""
        self.known = HashTable(max(CACHE_PIECES, room))
        self.flat = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def merge_rows(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces of at most MATRIX_WIDTH bytes in one padded matrix; the tokens, and how many each has."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        rows = np.full((len(pieces), width), -1, np.int32)
        rows[np.arange(width) < lengths[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full(rows.shape, NONE, np.int32)
        rank[:, :-1] = self.pairs.merged(rows[:, :-1], rows[:, 1:])
        merged, counts, alive = rows.copy(), lengths.copy(), np.arange(len(pieces))
        while len(alive):
            best = rank.argmin(1)
            token = rank[np.arange(len(alive)), best]
            over = token == NONE
            if over.any():
                merged[alive[over], :width], counts[alive[over]] = rows[over], lengths[over]
                merged[alive[over], width:] = -1
                alive, rows, rank, lengths, best, token = (x[~over] for x in (alive, rows, rank, lengths, best, token))
            if not len(alive):
                break
            # Compaction: everything right of the merged pair moves one place to the left.
            width = int(lengths.max()) - 1
            lengths -= 1
            line, at = np.arange(len(alive)), np.arange(width)
            rows = np.take_along_axis(rows, at + (at > best[:, None]), 1)
            rows[line, best] = token
            rank = np.take_along_axis(rank, at + (at >= best[:, None]), 1)
            rank[:, -1] = NONE
            for left in (best - 1, best):
                has = (left >= 0) & (left + 1 < width)
                own, left = line[has], left[has]
                rank[own, left] = self.pairs.merged(rows[own, left], rows[own, left + 1])
        return merged[merged >= 0], counts

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Merge one long piece: a heap holds the pairs by rank and place, links hold the neighbours."""
        tokens = self.single[np.frombuffer(piece, np.uint8)]
        first = self.pairs.merged(tokens[:-1], tokens[1:])
        heap = [(int(first[i]), int(i)) for i in np.flatnonzero(first < NONE)]
        heapq.heapify(heap)
        row, n = tokens.tolist(), len(tokens)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = dict((i, r) for r, i in heap)
        while heap:
            r, i = heapq.heappop(heap)
            if rank.get(i) != r:
                continue
            j = after[i]
            row[i], row[j], after[i] = r, -1, after[j]
            rank.pop(j, None)
            rank.pop(i)
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n:
                    pair = np.array([row[left]], np.int32), np.array([row[after[left]]], np.int32)
                    new = int(self.pairs.merged(*pair)[0])
                    rank.pop(left, None)
                    if new < NONE:
                        rank[left] = new
                        heapq.heappush(heap, (new, left))
        return np.array([t for t in row if t >= 0], np.int32)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before, those of similar length together."""
        tokens: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        order: list[int] = []
        buckets: dict[int, tuple[list[int], list[bytes]]] = {}
        for i, piece in enumerate(pieces):
            raw = piece.encode()
            if (whole := self.whole.get(raw)) is not None:
                tokens.append(np.array([whole], np.int32))
                lengths.append(np.ones(1, np.int64))
                order.append(i)
            elif len(raw) > MATRIX_WIDTH:
                tokens.append(self.merge_long(raw))
                lengths.append(np.array([len(tokens[-1])]))
                order.append(i)
            else:
                places, rows = buckets.setdefault((len(raw) + 3) // 4, ([], []))
                places.append(i)
                rows.append(raw)
        for places, rows in buckets.values():
            merged, counts = self.merge_rows(rows)
            tokens.append(merged)
            lengths.append(counts)
            order += places
        size = np.concatenate(lengths)
        begin = np.cumsum(size) - size
        back = np.argsort(order)
        self.flat = np.concatenate([self.flat, gather(np.concatenate(tokens), begin[back], size[back])])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(size[back])])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where those of each text begin and end."""
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        offsets = np.cumsum([0, *map(len, texts)])
        starts = piece_starts(points, offsets)
        ends = np.append(starts[1:], len(points))[: len(starts)]
        keys = SpanHasher(points)(starts, ends)
        # Long pieces can be built to share a span hash, so they go by a digest of their bytes.
        for i in np.flatnonzero(ends - starts > MATRIX_WIDTH).tolist():
            digest = hashlib.blake2b(joined[starts[i] : ends[i]].encode(), digest_size=8).digest()
            keys[i] = int.from_bytes(digest, "little")
        keys |= np.uint64(1)
        number = self.known.get(keys)
        if (new := np.flatnonzero(number == NONE)).size:
            fresh, first = np.unique(keys[new], return_index=True)
            first = new[first]
            met = len(self.ends) - 1
            if 2 * (met + len(fresh)) > self.known.mask:
                self.forget(len(fresh))
                return self.encode(texts)
            self.learn([joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)])
            self.known.add(fresh, np.arange(met, met + len(fresh), dtype=np.int32))
            number[new] = self.known.get(keys[new])
        begin = self.ends[number]
        size = self.ends[number + 1] - begin
        total = np.concatenate([[0], np.cumsum(size)])
        return gather(self.flat, begin, size), total[np.searchsorted(starts, offsets)]


def gather(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The slices values[begin : begin + size], one after another."""
    shift = begin - (np.cumsum(size) - size)
    return values[np.repeat(shift, size) + np.arange(int(size.sum()))]


def _replacing(df: DataFrame, source: str, target: str, kind: T.DataType) -> T.StructType:
    if source not in df.columns:
        raise ValueError(f"no column {source!r}")
    fields = [f for f in df.schema.fields if f.name != target]
    return T.StructType([*fields, T.StructField(target, kind)])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != name]
    return pa.RecordBatch.from_arrays([*(c for _, c in kept), values], [*(n for n, _ in kept), name])


def encode(df: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column as an array column; a column of that name is replaced."""
    # A vocabulary's size doesn't depend on the data. The workers keep the encoder, and what it learns, between tasks.
    shared = df.sparkSession.sparkContext.broadcast(Encoder(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in chunks(batches, text, ENCODE_BYTES):
            flat, ends = shared.value.encode(part.column(text).fill_null("").to_pylist())
            yield _with_column(part, ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)))

    return df.mapInArrow(run, _replacing(df, text, ids, T.ArrayType(T.IntegerType())))


def decode(df: DataFrame, tokens: list[bytes], ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for; a column of that name is replaced.

    Null ids decode to no bytes. An id outside the vocabulary fails the job.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = np.array(shared.value, object)
        for batch in batches:
            out = []
            for row in batch.column(ids):
                numbers = row.values.to_numpy(zero_copy_only=False) if row.is_valid else ()
                if len(numbers) and numbers.min() < 0:
                    raise ValueError(f"token id {numbers.min()} isn't in the vocabulary")
                parts = range(0, len(numbers), DECODE_TOKENS)
                out.append(b"".join(b"".join(vocabulary[numbers[i : i + DECODE_TOKENS]]) for i in parts))
            yield _with_column(batch, data, pa.array(out, pa.binary()))

    return df.mapInArrow(run, _replacing(df, ids, data, T.BinaryType()))


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document: its token count and digests of the ids and of the decoded bytes.

    The rank file defaults to byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    tokens = load_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, tokens).drop("text"), tokens)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
