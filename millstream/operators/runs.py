"""Runs: consecutive rows of a key that hold the same value, found without one task for each key.

The rows of a key are cut into buckets by time.  Inside a bucket a window tells where the value changes, and each run
becomes one row.  Only the first and the last run of a bucket can go on in another one, so only those meet in a window
over the whole key: two rows a bucket at most, however many rows the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from millstream.operators.deltas import bucket_length


def steady_runs(df: DataFrame, key: str, time: str, value: str, grain_us: int | None = None) -> DataFrame:
    """Every longest run of rows with equal values: key, start, end, value, rows, and whether the key's last row is in it.

    Rows are taken by time, then by value.  All three columns must be filled.
    """
    us = F.unix_micros(time)
    bucket = us - F.pmod(us, F.lit(grain_us or bucket_length(df, key, time)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time, value)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = F.coalesce((F.col(value) != F.lag(value).over(in_bucket)).cast("int"), F.lit(0))
    rows = df.select(key, time, value, bucket.alias("_bucket")).withColumn("_changed", changed)
    pieces = (
        rows.withColumn("_run", F.sum("_changed").over(so_far))
        .groupBy(key, "_bucket", "_run")
        .agg(F.min(time).alias("start"), F.max(time).alias("end"), F.min(value).alias(value), F.count("*").alias("rows"))
        .withColumn("_last", F.max("_run").over(Window.partitionBy(key, "_bucket")))
    )
    at_border = (F.col("_run") == 0) | (F.col("_run") == F.col("_last"))
    columns = [key, "start", "end", value, "rows", "lasting"]
    inner = pieces.where(~at_border).withColumn("lasting", F.lit(False)).select(*columns)

    in_key = Window.partitionBy(key).orderBy("_bucket", "_run")
    goes_on = (F.lag(value).over(in_key) == F.col(value)) & (F.lag("_bucket").over(in_key) != F.col("_bucket"))
    border = pieces.where(at_border).select(
        "*", (~F.coalesce(goes_on, F.lit(False))).cast("int").alias("_new"), F.lead("_run").over(in_key).isNull().alias("_final")
    )
    joined = border.withColumn("_whole", F.sum("_new").over(in_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = joined.groupBy(key, "_whole").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min(value).alias(value),
        F.sum("rows").alias("rows"), F.max("_final").alias("lasting"),
    )
    return inner.unionByName(merged.select(*columns))
