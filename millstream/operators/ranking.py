"""Numbering rows within groups, in full or only the top k.

``top_changes`` keeps the first k rows of each group with ``row_number``;
Spark cuts every group to k rows on the map side before the shuffle, so a hot
group moves only k rows per input partition.

``number_within`` numbers every row of a group.  A window per group would put
a hot group in one task, so the rows are range-partitioned on (group, order)
instead: each task sorts one slice, counts rows per group, and the counts of
earlier slices give each row its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from millstream.session import stable

# Joins with a side of at most this many rows broadcast it.
BROADCAST_ROW_LIMIT = 2_000_000


def change_order(
    diff: str = "diff", time: str = "time", value: str = "production"
) -> list[Column]:
    """Largest change first (NaN above all numbers, NULL last), then time, then value."""
    return [
        F.col(diff).desc_nulls_last(),
        F.col(time).asc_nulls_first(),
        F.col(value).asc_nulls_first(),
    ]


def top_changes(
    df: DataFrame,
    k: int = 3,
    key: str = "product",
    order: list[Column] | None = None,
    out: str = "rnk",
) -> DataFrame:
    """Rows ranked 1..k within each key by ``order`` (largest change first)."""
    order = order or change_order()
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= F.lit(k))


def number_within(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    out: str = "seq",
    size: str | None = None,
    ties: bool = True,
) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order`` without a per-group task.

    ``order`` should be total; rows it cannot tell apart get distinct numbers
    in some order.  If there are none, ``ties=False`` saves a column in the sort.
    ``size`` names a column for the number of rows in the group.  The rows are
    kept in the checkpoint folder, so reading them again doesn't compute ``df`` again.
    """
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    if ties:  # The last sort key deals equal rows over several slices too.
        df, order = df.withColumn("_row", F.monotonically_increasing_id()), [*order, F.col("_row")]
    sliced = df.orderBy(*group_order, *order).drop("_row").withColumn("_pos", F.monotonically_increasing_id())
    # The upper bits of these ids are the number of the slice.
    sliced = stable(sliced).withColumn("_slice", F.shiftright("_pos", 33))

    # Group keys as (value or 0, is-null) pairs so NULL groups join as equals.
    def key_columns() -> list[Column]:
        cols = []
        for g in groups:
            zero = F.lit(0).cast(df.schema[g].dataType)
            cols += [F.coalesce(F.col(g), zero).alias(f"_key_{g}"), F.col(g).isNull().alias(f"_null_{g}")]
        return cols

    blocks = sliced.groupBy("_slice", *[F.col(g) for g in groups]).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sizes = [F.sum("_n").over(Window.partitionBy(*groups)).alias(size)] if size else []
    # Row number = rows of the group in earlier slices + place inside this slice.
    offsets = blocks.select(
        "_slice",
        *key_columns(),
        (
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + F.lit(1)
        ).alias("_base"),
        *sizes,
    )
    offsets = stable(offsets)
    if offsets.count() <= BROADCAST_ROW_LIMIT:
        offsets = F.broadcast(offsets)
    join_keys = ["_slice"] + [c for g in groups for c in (f"_key_{g}", f"_null_{g}")]
    numbered = sliced.select("*", *key_columns()).join(offsets, join_keys)
    numbered = numbered.withColumn(out, F.col("_pos") + F.col("_base"))
    return numbered.drop("_pos", "_base", *join_keys)


def rank_changes(
    df: DataFrame,
    key: str = "product",
    diff: str = "diff",
    time: str = "time",
    value: str = "production",
    out: str = "rnk",
) -> DataFrame:
    """Number every row of each key from the largest change down (1-based, int)."""
    numbered = number_within(df, [key], change_order(diff, time, value), out)
    return numbered.withColumn(out, F.col(out).cast("int"))
