"""Keep the production report current while rows keep landing.

The report cannot be maintained row by row: a late work order changes its
successor's delta, and with it the ranks and matches of its product.  So the
job recomputes exactly the products that new rows touch.  Products are
hashed into slots; each micro-batch of new work orders or readings names the
slots it touches, and those slots are recomputed from the full landed tables
and replace their partitions of the report table (dynamic partition
overwrite, so a retried batch writes the same result again).  No row is ever
dropped for being late.

A refresh reads the landed tables whole, however few rows are new.  So a
micro-batch takes every file that has arrived since the last one, and a
backlog costs one refresh instead of one for each of its files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from millstream.plans.report import production_report
from millstream.schemas import METRICS_SCHEMA, WORKORDER_SCHEMA
from millstream.sources.topics import FILE_AGE

SLOTS = 64


def slot_of(key: F.Column, slots: int = SLOTS) -> F.Column:
    return F.pmod(F.hash(key), F.lit(slots)).cast("int")


def refresh_slots(
    spark: SparkSession,
    work_orders_path: str,
    metrics_path: str,
    report_path: str,
    slots: list[int],
    n_slots: int = SLOTS,
) -> None:
    """Recompute the report for the products of ``slots`` and replace those partitions."""
    if not slots:
        return
    chosen = F.lit(slots)
    work_orders = spark.read.schema(WORKORDER_SCHEMA).parquet(work_orders_path)
    metrics = spark.read.schema(METRICS_SCHEMA).parquet(metrics_path)
    work_orders = work_orders.where(F.array_contains(chosen, slot_of(F.col("product"), n_slots)))
    metrics = metrics.where(F.array_contains(chosen, slot_of(F.col("id"), n_slots)))
    report = production_report(work_orders, metrics).withColumn("slot", slot_of(F.col("product"), n_slots))
    (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot")
        .parquet(report_path)
    )


def keep_report_current(
    spark: SparkSession,
    work_orders_path: str,
    metrics_path: str,
    report_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    n_slots: int = SLOTS,
) -> StreamingQuery:
    """Start the refresh stream over the two landed tables' folders."""
    new_orders = (
        spark.readStream.schema(WORKORDER_SCHEMA)
        .option("maxFileAge", FILE_AGE)
        .parquet(work_orders_path)
        .select(F.col("product").alias("key"))
    )
    new_readings = (
        spark.readStream.schema(METRICS_SCHEMA)
        .option("maxFileAge", FILE_AGE)
        .parquet(metrics_path)
        .select(F.col("id").alias("key"))
    )
    touched = new_orders.unionByName(new_readings).select(slot_of(F.col("key"), n_slots).alias("slot"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        slots = sorted(r.slot for r in batch.distinct().collect())
        refresh_slots(spark, work_orders_path, metrics_path, report_path, slots, n_slots)

    return (
        touched.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    return spark.read.parquet(report_path).select(
        "product", "rnk", "peak_time", "diff", "id", "value", "time"
    )
