"""Intermediate tables on shared storage, and groups dealt to tasks in parts of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.session import work_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back, which cuts its lineage.

    The files stay: the returned table, and what is derived from it, reads them.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tiled(df: DataFrame, weight: Column, limit: int, salt: Column) -> DataFrame:
    """Copy the rows of heavy groups so that each two rows of a group still meet in one tile.

    `weight` is the weight of a row's whole group. A group over the limit is cut into blocks by the salt, and
    each pair of blocks is a tile, so no task needs more than about the limit. Adds the column `tile`.
    """
    blocks = F.when(weight <= limit, 1).otherwise(F.ceil(2 * weight / limit)).cast("long")
    own = F.pmod(salt, F.col("_blocks"))
    pair = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1),
        lambda other: F.least(own, other) * F.col("_blocks") + F.greatest(own, other),
    )
    return df.withColumn("_blocks", blocks).withColumn("tile", F.explode(pair)).drop("_blocks")


def chosen_rows(df: DataFrame, key: str, most: int) -> DataFrame:
    """At most so many rows, for fitting a model; which ones depends on the hash of their keys only."""
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(most)
    return df.join(F.broadcast(keys), key, "left_semi")
