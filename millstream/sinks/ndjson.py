"""Line-delimited JSON: lossless table export and per-dataset replay feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from millstream.functions.json import JSON_READ_OPTIONS, JSON_WRITE_OPTIONS
from millstream.operators.ranking import number_within


def write_ndjson(df: DataFrame, path: str) -> None:
    """One JSON object per line; NULL fields written as null, timestamps to the microsecond.

    NaN and infinite floats are written as the NaN / Infinity tokens, which the
    reader accepts, so a round trip gives back every row exactly.
    """
    df.write.mode("errorifexists").options(**JSON_WRITE_OPTIONS).json(path)


def read_ndjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**JSON_READ_OPTIONS).schema(schema).json(path)


def write_feeds(records: DataFrame, feed_root: str, group: str = "dataset", seq: str = "seq", line: str = "record") -> None:
    """Write one feed per group: its lines in ``seq`` order, no blank lines.

    Rows are range-partitioned on (group, seq) and written in that order, so a
    feed is the concatenation of its part files in task order.
    """
    (
        records.select(group, seq, line)
        .orderBy(group, seq)
        .select(group, F.col(line).alias("value"))
        .write.mode("errorifexists")
        .partitionBy(group)
        .text(feed_root)
    )


def read_feeds(spark: SparkSession, feed_root: str, group: str = "dataset") -> DataFrame:
    """Read feeds back with each line's 1-based place in its feed as ``seq``.

    Part files are ordered by their task number and lines by their place in
    the file (file split start, then read order).
    """
    lines = spark.read.text(feed_root).select(
        group,
        F.col("value").alias("line"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_read"),
    )
    task = F.regexp_extract("_file", r"^part-(\d+)", 1).cast("bigint")
    lines = lines.withColumn("_task", task)
    order = [F.col("_task"), F.col("_file"), F.col("_start"), F.col("_read")]
    numbered = number_within(lines, [group], order, out="seq")
    return numbered.select(group, F.col("seq").cast("bigint").alias("seq"), "line")
