"""Stream a landed record feed (line_no, feed, line) into typed records.

Empty keep-alive lines are dropped; every other line is decoded with its
feed's schema, the other feed's columns left NULL.  A micro-batch is bounded
by the size of its files, not by their number, so a backlog of many small
files takes few batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millstream.operators.filters import drop_blank_lines
from millstream.plans.messages import with_payload
from millstream.schemas import DEFAULT_TOPICS
from millstream.sources.topics import FILE_AGE

FEED_SCHEMA = "line_no bigint, feed string, line string"
MAX_BYTES_PER_BATCH = 256 * 1024 * 1024


def stream_feed(spark: SparkSession, feed_dir: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH) -> DataFrame:
    lines = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .option("maxFileAge", FILE_AGE)
        .parquet(feed_dir)
    )
    return decode_feed(lines)


def decode_feed(lines: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    records = with_payload(drop_blank_lines(lines).select("line_no", "feed", "line"), "line", "feed", topics, raw_controls=True)
    return records.select("line_no", "feed", "id", "val", "product", "production", "time")


def land_feed(
    spark: SparkSession, feed_dir: str, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the decoded feed to a Parquet table with a durable checkpoint."""
    return (
        stream_feed(spark, feed_dir)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
