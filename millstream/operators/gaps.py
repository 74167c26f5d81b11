"""Silence in series of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from millstream.functions.time import DAY_US


def silent_gaps(readings: DataFrame, threshold_us: int = DAY_US, key: str = "id", time: str = "time") -> DataFrame:
    """Gaps of more than the threshold between consecutive readings of a key: key, gap_start, gap_end, gap_us.

    Silence that lasts up to the latest reading of any key has no gap_end.  Rows without a key or time are left
    out, and repeated rows change nothing.

    No such gap fits inside a span as long as the threshold, so each key's readings are first reduced to the
    first and last of every span, on the map side too.  The window then sees one row a span, however many
    readings a key has.
    """
    us = F.unix_micros(time)
    known = readings.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    spans = known.groupBy(key, (us - F.pmod(us, F.lit(threshold_us))).alias("_span")).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last")
    )
    latest = known.agg(F.max(us)).scalar()
    following = F.lead("_first").over(Window.partitionBy(key).orderBy("_span"))
    gaps = spans.withColumn("_next", following).withColumn("gap_us", F.coalesce("_next", latest) - F.col("_last"))
    return gaps.where(F.col("gap_us") > threshold_us).select(
        key, F.timestamp_micros("_last").alias("gap_start"), F.timestamp_micros("_next").alias("gap_end"), "gap_us"
    )
