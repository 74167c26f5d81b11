"""URL allow and block rules held in Bloom filter cascades: exact answers without a join or a list of rules.

A rule is a host with a path prefix, such as `example.com/en/`, and fits its host and all subdomains. Every URL has
a small set of keys that a fitting rule could have. All distinct keys of the corpus are the universe. A cascade's
first Bloom filter holds the listed keys, the second the other keys of the universe that pass the first, the third
the listed keys that pass the second, and so on until nothing passes wrongly. Within that universe its answers
are exact, and its size depends on the number of listed keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.text import constants, mix

#: Most rules that a cascade is built for; its filters then take about a hundred megabytes.
MOST_RULES = 20_000_000

#: Crawl rules: which part of the web to read.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: What happens to a URL that no rule fits.
DEFAULT_VERDICT = "allow"


class BloomFilter:
    def __init__(self, keys: np.ndarray, error: float, seed: int):
        self.hashes = max(1, round(-math.log2(error)))
        self.size = np.uint64(max(64, math.ceil(1.45 * len(keys) * self.hashes)))
        self.salts = constants(self.hashes, 100 + seed)
        self.bits = np.zeros(int(self.size), bool)
        for salt in self.salts:
            self.bits[mix(keys ^ salt) % self.size] = True
        self.bits = np.packbits(self.bits, bitorder="little")

    def has(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), bool)
        for salt in self.salts:
            at = mix(keys ^ salt) % self.size
            out &= self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0
        return out


class Cascade:
    """Levels alternate between listed keys and keys that passed wrongly."""

    def __init__(self, levels: list[BloomFilter]):
        self.levels = levels

    def has(self, keys: np.ndarray) -> np.ndarray:
        out, at = np.zeros(len(keys), bool), np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            passed = level.has(keys[at])
            out[at[~passed]] = depth % 2 == 1
            at = at[passed]
        out[at] = len(self.levels) % 2 == 1
        return out


def _passing(universe: DataFrame, level: BloomFilter) -> DataFrame:
    shared = universe.sparkSession.sparkContext.broadcast(level)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            yield batch.filter(pa.array(shared.value.has(keys)))

    return universe.mapInArrow(run, "hash long")


def build_cascade(listed: np.ndarray, universe: DataFrame, universe_size: int) -> Cascade:
    """A cascade that is exact for every key hash in universe (hash long, distinct) and every listed one.

    The first filter's error rate lets about as many other keys pass as keys are listed, so what reaches the
    driver is as bounded as the list.
    """
    if len(listed) > MOST_RULES:
        raise ValueError(f"{len(listed)} rules; a cascade is built for {MOST_RULES} at most")
    if not len(listed):
        return Cascade([])
    listed = np.unique(listed)
    levels = [BloomFilter(listed, min(0.5, len(listed) / max(1, universe_size)), 0)]
    passed = _passing(universe, levels[0]).toPandas()["hash"].to_numpy().view(np.uint64)
    wrong, right = np.setdiff1d(passed, listed), listed
    while len(wrong):
        levels.append(BloomFilter(wrong, 0.5, len(levels)))
        right, wrong = wrong, right[levels[-1].has(right)]
    return Cascade(levels)


def host_of(url: Column) -> Column:
    """The text after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """The text after the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every key that a rule fitting the URL can have, the longest first; of equals, that of the longer host."""
    labels = F.split(host, "\\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keys = F.flatten(F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: F.length(path) >= n),
        lambda n: F.transform(hosts, lambda h: F.struct(
            (-F.length(h) - n).alias("order"), (-F.length(h)).alias("then"), F.concat(h, F.substring(path, 1, n)).alias("key"),
        )),
    ))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = DEFAULT_VERDICT) -> DataFrame:
    """Add host, path, rule and verdict to pages (url); columns of these names are replaced.

    rules are (host, path prefix, verdict), in lower case for the host. The longest rule that fits decides. Where
    none fits, as for a null or malformed url, rule is null and the verdict is the default.
    """
    spark = pages.sparkSession
    if len({(host, path) for host, path, _ in rules}) < len(rules):
        raise ValueError("two rules have the same host and path")
    lengths = sorted({len(path) for _, path, _ in rules}) or [0]
    base = pages.drop("host", "path", "rule", "verdict")
    parted = base.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    keyed = parted.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select("host", "_keys").distinct().select(F.explode("_keys").alias("key")).distinct().select(F.xxhash64("key").alias("hash"))
    size = universe.count()
    cascades = {}
    for verdict in sorted({v for _, _, v in rules}):
        own = spark.createDataFrame([(h + p,) for h, p, v in rules if v == verdict], "key string")
        listed = own.select(F.xxhash64("key").alias("hash")).toPandas()["hash"].to_numpy().view(np.uint64)
        cascades[verdict] = build_cascade(listed, universe, size)
    shared = spark.sparkContext.broadcast(cascades)  # bounded by MOST_RULES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = batch.column("_keys"), batch.column("_hashes")
            ends = keys.offsets.to_numpy() - keys.offsets[0].as_py()
            row = np.repeat(np.arange(batch.num_rows), np.diff(ends))
            flat = hashes.flatten().to_numpy().view(np.uint64)
            chosen = np.full(batch.num_rows, len(flat))
            verdict = np.full(batch.num_rows, default, object)
            for name, cascade in shared.value.items():
                hit = np.flatnonzero(cascade.has(flat))
                own = np.full(batch.num_rows, len(flat))
                np.minimum.at(own, row[hit], hit)  # the longest key comes first
                verdict[own < chosen] = name
                chosen = np.minimum(own, chosen)
            fits = chosen < len(flat)
            rule = keys.flatten().take(pa.array(np.where(fits, chosen, 0), mask=~fits))
            kept = batch.schema.names[:-2]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), rule, pa.array(verdict, pa.string())], [*kept, "rule", "verdict"])

    hashed = keyed.withColumn("_hashes", F.transform("_keys", lambda k: F.xxhash64(k)))
    return hashed.mapInArrow(run, parted.select("*", F.lit(None).cast("string").alias("rule"), F.lit("").alias("verdict")).schema)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the crawl rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).drop("url")
