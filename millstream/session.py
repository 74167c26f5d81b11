"""Session helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names for checkpoints; local sessions without one get a new scratch folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "millstream writes tables and stream checkpoints under it"
            )
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="run-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stable(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that later steps read more than once.

    The rows are written to the checkpoint folder and the lineage is cut, so
    a lost executor costs a re-read rather than a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a mounted disk, None for folders in other stores."""
    fs, p = _fs(spark, path)
    return p.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files in a folder, which has to exist."""
    fs, p = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isFile()]


def has_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding at least one file or folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    return len(fs.listStatus(p)) > 0
