"""Streaming ingest, console monitor and continuous report on small topic logs."""

import glob
import os
import threading
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from millstream.streaming import continuous
from millstream.streaming.logs import cheap_logs

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def metric_rows(n, start=0):
    return [(i % 5, float(i), T0 + timedelta(minutes=i)) for i in range(start, start + n)]


def order_rows(n, start=0):
    return [(T0 + timedelta(hours=i), i % 3, float(i * i % 17)) for i in range(start, start + n)]


def test_log_settings_last_for_the_run_and_keep_the_users_own(spark, scratch):
    delay, manager = "spark.sql.streaming.fileSink.log.cleanupDelay", "spark.sql.streaming.checkpointFileManagerClass"
    spark.conf.set(delay, "2m")
    try:
        with cheap_logs(spark, f"{scratch}/ck"):
            assert spark.conf.get(delay) == "2m"  # the user's own
            assert spark.conf.get(manager).endswith("FileSystemBasedCheckpointFileManager")
        assert spark.conf.get(delay) == "2m" and spark.conf.get(manager, None) is None
    finally:
        spark.conf.unset(delay)


def _log(spark, rows, folder, per_file=1000):
    env = spark.createDataFrame(
        [(b"7", v.encode(), t, 0, i, None, 0) for i, (t, v) in enumerate(rows)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    env = env.withColumn("log", F.col("topic")).coalesce(1)
    env.write.mode("append").option("maxRecordsPerFile", per_file).partitionBy("log").parquet(folder)
