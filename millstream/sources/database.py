"""A database is a folder whose children are Parquet tables.

Each readable child becomes a table named after it (a ``.parquet`` suffix is
dropped); a child that cannot be read as Parquet is logged and skipped.  A
missing database folder is an error.  Listing runs through Spark's file
index, so the folder may live on any file system the cluster can read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_log = logging.getLogger(__name__)


def _hadoop_children(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"database folder not found: {root}")
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith((".", "_")):
            continue
        found.append((name, status.getPath().toString()))
    return sorted(found)


def table_name(child: str) -> str:
    return child[: -len(".parquet")] if child.endswith(".parquet") else child


def load_database(spark: SparkSession, root: str, only: list[str] | None = None) -> dict[str, DataFrame]:
    """Load every readable child of ``root`` as a table; ``only`` limits the names loaded."""
    tables: dict[str, DataFrame] = {}
    for child, path in _hadoop_children(spark, root):
        name = table_name(child)
        if only is not None and name not in only:
            continue
        try:
            tables[name] = spark.read.parquet(path)
            _log.info("loaded table %s", name)
        except Exception as exc:
            _log.warning("skipped %s: cannot read it as Parquet (%s)", child, str(exc).splitlines()[0])
    return tables


def type_name(data_type: T.DataType) -> str:
    """Lower-case SQL name of a column type ('int', 'float', 'timestamp', ...)."""
    return data_type.simpleString()


def schema_listing(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: name, 1-based position, type and nullability."""
    rows = [
        (name, pos, field.name, type_name(field.dataType), field.nullable)
        for name, df in sorted(tables.items())
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    schema = "table_name string, position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)
