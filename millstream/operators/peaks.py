"""Per-key lists of the top rows, in rank order."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def collect_peaks(
    top: DataFrame,
    key: str = "product",
    rank: str = "rnk",
    fields: tuple[str, ...] = ("time", "diff"),
    names: tuple[str, ...] = ("times", "diffs"),
) -> DataFrame:
    """One row per key with one list per field, ordered by rank.

    Rows are collected as (rank, fields) structs and sorted, so NULL field
    values stay in the lists and all lists have the same length.
    """
    packed = F.sort_array(
        F.collect_list(F.struct(F.col(rank).alias("r"), *[F.col(f).alias(f) for f in fields]))
    )
    grouped = top.groupBy(key).agg(packed.alias("_peaks"))
    return grouped.select(
        key,
        *[F.col("_peaks").getField(f).alias(n) for f, n in zip(fields, names)],
    )
