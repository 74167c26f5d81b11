"""Settings for bounded streams of many small batches: cheap checkpoint logs, and progress kept for every batch.

Every micro-batch writes four small log files.  By default Spark renames each
of them in a way that starts eight processes on a mounted disk, and keeps
outdated log files for ten minutes, which it lists again with every batch.
With small batches this takes a good part of a stream's time.  This applies to
logs on a mounted disk only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from millstream.session import mounted_path

# On a mounted disk both ways of renaming look for an existing file first and then rename in one step.
_ON_DISK = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.fileSource.log.cleanupDelay": "1m",
    "spark.sql.streaming.fileSink.log.cleanupDelay": "1m",
}


@contextmanager
def cheap_logs(spark: SparkSession, checkpoints: str) -> Iterator[None]:
    """Streams that start and end within this block write their logs cheaply, if ``checkpoints`` is on a mounted disk.

    Settings that the session already has are kept.  For other stores nothing changes.
    """
    known = spark.conf.getAll
    added = [name for name in _ON_DISK if name not in known] if mounted_path(spark, checkpoints) else []
    for name in added:
        spark.conf.set(name, _ON_DISK[name])
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


_REMEMBERED = "spark.sql.streaming.numRecentProgressUpdates"


@contextmanager
def every_batch_remembered(spark: SparkSession) -> Iterator[None]:
    """Streams within this block remember the progress of all their micro-batches, not only of the last hundred.

    A listener would be told of each batch too, but in Python it can fall behind the batches, and Spark drops
    events when too many wait.
    """
    own = spark.conf.getAll.get(_REMEMBERED)
    spark.conf.set(_REMEMBERED, 2**31 - 1)
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(_REMEMBERED)
        else:
            spark.conf.set(_REMEMBERED, own)
