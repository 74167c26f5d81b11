"""Rebuilding landed tables for analysis: repeated rows once, unusable rows apart, few large files by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from millstream.functions.time import day_index


def rebuild_table(table: DataFrame, key: str, folder: str) -> DataFrame:
    """Write a table anew under ``folder`` and read it back with the columns ``day`` and ``quarantined``.

    Rows equal in all columns are stored once.  ``clean`` holds the rows with a key and a time, partitioned by
    UTC day; ``quarantine`` holds the others.  Small files are merged and large days are split by the sizes that
    Spark measures while it shuffles.  The landed table is left as it is.
    """
    spark = table.sparkSession
    day = F.date_from_unix_date(day_index(F.unix_micros("time")).cast("int"))
    usable = F.col(key).isNotNull() & F.col("time").isNotNull()
    schema = T.StructType([*table.schema.fields, T.StructField("day", T.DateType())])

    clean = table.where(usable).distinct().withColumn("day", day)
    clean.hint("rebalance", "day").write.partitionBy("day").parquet(f"{folder}/clean")
    apart = table.where(~usable).distinct().withColumn("day", day)
    apart.hint("rebalance").write.parquet(f"{folder}/quarantine")
    return (
        spark.read.schema(schema).parquet(f"{folder}/clean").withColumn("quarantined", F.lit(False))
        .unionByName(spark.read.schema(schema).parquet(f"{folder}/quarantine").withColumn("quarantined", F.lit(True)))
    )
