"""Runnable jobs over a folder of tables: one function per job, each taking a
session and the folder path.

The folder is read as a database: every readable child is a table named after
it.  Factory tables are looked up by name (``sensor_metrics`` and
``work_orders`` by default); jobs that write files put them under a new
folder inside the session's checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach.
"""

from __future__ import annotations

import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from millstream.functions.time import instant_micros
from millstream.operators.asof import nearest_in_band
from millstream.operators.duplicates import repeated_rows, republished
from millstream.operators.faults import faulty_readings as find_faulty
from millstream.operators.filters import key_filter, time_band_filter
from millstream.operators.gaps import silent_gaps
from millstream.operators.stats import pearson_by_key
from millstream.plans import lines, messages as msg, publish as pub, report as rp
from millstream.plans.monitoring import ingest_lag, payload_fields
from millstream.plans.rebuild import rebuild_table
from millstream.schemas import DEFAULT_TOPICS, METRICS, METRICS_SCHEMA, WORKORDER, TopicSpec, all_fields
from millstream.session import stable, work_folder
from millstream.sinks.csv_report import read_report_csv, write_report_csv
from millstream.sinks.ndjson import read_ndjson, write_ndjson
from millstream.sinks.topics import read_topic_log, write_topic_log
from millstream.sources.database import load_database
from millstream.sources.files import dataset_names
from millstream.streaming.ingest import TopicSource, ingest_available, read_landed, validate_topics

METRICS_TABLE = "sensor_metrics"
WORKORDER_TABLE = "work_orders"

# Defaults of the parameterised jobs.
HOT_SENSOR = 7
PROBE_INSTANT = datetime(2025, 4, 15, 13, 45, 0, tzinfo=timezone.utc)
NEAREST_INSTANT = datetime(2025, 4, 15, 13, 45, 0, 500000, tzinfo=timezone.utc)
PERIOD = (
    datetime(2025, 4, 1, tzinfo=timezone.utc),
    datetime(2025, 5, 1, tzinfo=timezone.utc),
)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    tables = load_database(spark, folder, only=list(names))
    missing = [n for n in names if n not in tables]
    if missing:
        raise FileNotFoundError(f"tables {missing} not found under {folder}")
    return [tables[n] for n in names]


def production_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report peaks with nearest readings and export one CSV per product.

    The report is computed once, kept in the checkpoint folder, exported and
    returned.
    """
    started = time.time()
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    report = stable(rp.production_report(work_orders, metrics))
    write_report_csv(report, work_folder(spark, "report"), started)
    return report


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report as per-product CSVs and read the run folder back."""
    started = time.time()
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    run_dir = write_report_csv(rp.production_report(work_orders, metrics), work_folder(spark, "report"), started)
    return read_report_csv(spark, run_dir)


def nearest_reading_per_work_order(spark: SparkSession, folder: str) -> DataFrame:
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    return rp.nearest_reading_per_work_order(work_orders, metrics)


def production_deltas(spark: SparkSession, folder: str) -> DataFrame:
    (work_orders,) = _tables(spark, folder, WORKORDER_TABLE)
    return rp.production_deltas(work_orders)


def production_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Work orders where the product's counter dropped, with the size of the drop."""
    (work_orders,) = _tables(spark, folder, WORKORDER_TABLE)
    return rp.production_resets(work_orders)


def ranked_production_changes(spark: SparkSession, folder: str) -> DataFrame:
    (work_orders,) = _tables(spark, folder, WORKORDER_TABLE)
    return rp.ranked_production_changes(work_orders)


def top_production_changes(spark: SparkSession, folder: str) -> DataFrame:
    (work_orders,) = _tables(spark, folder, WORKORDER_TABLE)
    return rp.top_production_changes(work_orders, k=3)


def peak_lists(spark: SparkSession, folder: str) -> DataFrame:
    (work_orders,) = _tables(spark, folder, WORKORDER_TABLE)
    return rp.peak_lists(work_orders, k=3)


def report_for_period(spark: SparkSession, folder: str) -> DataFrame:
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    return rp.report_for_period(work_orders, metrics, *PERIOD)


def sensor_series(spark: SparkSession, folder: str, sensor: int = HOT_SENSOR) -> DataFrame:
    """Every reading of one sensor; the key predicate reaches the Parquet scan."""
    (metrics,) = _tables(spark, folder, METRICS_TABLE)
    return key_filter(metrics, "id", sensor).select("id", "val", "time")


def readings_in_band(spark: SparkSession, folder: str, at: datetime = PROBE_INSTANT) -> DataFrame:
    """Every reading inside the calendar search band of one instant."""
    (metrics,) = _tables(spark, folder, METRICS_TABLE)
    return time_band_filter(metrics, at).select("id", "val", "time")


def nearest_reading_at(
    spark: SparkSession,
    folder: str,
    sensor: int = HOT_SENSOR,
    at: datetime = NEAREST_INSTANT,
) -> DataFrame:
    """The one reading of a sensor nearest to an instant inside its band, or no row.

    Key and band predicates reach the scan; the top-1 runs as a per-task
    partial sort plus one merge of a row per task.
    """
    (metrics,) = _tables(spark, folder, METRICS_TABLE)
    t = F.lit(instant_micros(at))
    cands = time_band_filter(key_filter(metrics, "id", sensor), at)
    gap = F.abs(F.unix_micros("time") - t)
    return (
        cands.select(
            F.col("id").cast("bigint").alias("id"),
            F.col("val").cast("double").alias("value"),
            "time",
            gap.alias("gap_us"),
            F.col("val").alias("_v"),
        )
        .orderBy(F.col("gap_us").asc(), F.col("time").asc(), F.col("_v").asc_nulls_first())
        .limit(1)
        .drop("_v")
    )


def _finite(name: str) -> F.Column:
    c = F.col(name)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def metric_production_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: Pearson correlation of production changes with the nearest reading."""
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    deltas = rp.production_deltas(work_orders)
    matched = nearest_in_band(deltas, metrics, out_value="_val")
    pairs = matched.where(F.col("product").isNotNull() & _finite("diff") & _finite("_val"))
    stats = pearson_by_key(pairs, "product", "diff", "_val")
    products = work_orders.where(F.col("product").isNotNull()).select("product").distinct()
    out = products.join(stats, "product", "left")
    return out.select(
        "product",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("corr").cast("double").alias("corr"),
    )


def repeated_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored more than once in the landed metrics and workorder tables."""
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    m = repeated_rows(metrics.select("id", "val", "time")).select(
        F.lit("sensor_metrics").alias("source"), "id", "val", "time",
        F.lit(None).cast("int").alias("product"), F.lit(None).cast("float").alias("production"), "copies",
    )
    w = repeated_rows(work_orders.select("time", "product", "production")).select(
        F.lit("work_orders").alias("source"), F.lit(None).cast("int").alias("id"),
        F.lit(None).cast("float").alias("val"), "time", "product", "production", "copies",
    )
    return m.unionByName(w)


def faulty_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings that are not finite or far from their sensor's usual level."""
    (metrics,) = _tables(spark, folder, METRICS_TABLE)
    return find_faulty(metrics)


def sensor_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every silence of more than 24 hours of a sensor, including silence that still lasts."""
    (metrics,) = _tables(spark, folder, METRICS_TABLE)
    return silent_gaps(metrics)


def daily_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Production, counter resets and sensor readings of every line and UTC day."""
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    return lines.daily_line_summary(work_orders, metrics)


def line_stoppages(spark: SparkSession, folder: str) -> DataFrame:
    """Every period without progress of a production line, with what its sensor read meanwhile."""
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    return lines.line_stoppages(work_orders, metrics)


def top_correlated_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the three sensors of the plant that go along most closely with its production."""
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    return lines.top_correlated_metrics(work_orders, metrics)


def rebuild_landed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write both landed tables anew, cleaned and laid out by day, and return the rows of all written tables."""
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    root = work_folder(spark, "rebuilt")
    m = rebuild_table(metrics.select("id", "val", "time"), "id", f"{root}/{METRICS.name}")
    w = rebuild_table(work_orders.select("time", "product", "production"), "product", f"{root}/{WORKORDER.name}")
    rows = m.withColumn("table_name", F.lit(METRICS.name)).unionByName(
        w.withColumn("table_name", F.lit(WORKORDER.name)), allowMissingColumns=True
    )
    return rows.select("table_name", "id", "val", "time", "product", "production", "day", "quarantined")


# ---------------------------------------------------------------- messages

MESSAGES_TABLE = "topic_messages"
FEED_TABLE = "feed_lines"


def decode_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    (envelopes,) = _tables(spark, folder, MESSAGES_TABLE)
    return msg.decode_envelopes(envelopes)


def malformed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    (envelopes,) = _tables(spark, folder, MESSAGES_TABLE)
    return msg.malformed_payloads(envelopes)


def recover_lost_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose fields the ingest loses or misreads, with the fields as their senders meant them."""
    (envelopes,) = _tables(spark, folder, MESSAGES_TABLE)
    return msg.recovered_fields(envelopes).select("topic", "partition", "offset", "id", "val", "time", "product", "production")


def republished_messages(spark: SparkSession, folder: str) -> DataFrame:
    (envelopes,) = _tables(spark, folder, MESSAGES_TABLE)
    return republished(envelopes)


def ingest_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late the messages of each topic and micro-batch were sent."""
    (envelopes,) = _tables(spark, folder, MESSAGES_TABLE)
    return ingest_lag(envelopes)


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types that the payloads of each topic carry."""
    (envelopes,) = _tables(spark, folder, MESSAGES_TABLE)
    return payload_fields(envelopes)


def metrics_ndjson_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the metrics table as line-delimited JSON and read it back."""
    (metrics,) = _tables(spark, folder, METRICS_TABLE)
    path = work_folder(spark, "metrics-ndjson")
    write_ndjson(metrics.select("id", "val", "time"), path)
    return read_ndjson(spark, path, METRICS_SCHEMA)


def relay_feed_to_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Relay the record feed into a new topic log; returns the relayed messages."""
    (feed,) = _tables(spark, folder, FEED_TABLE)
    return pub.relay_feed(feed, work_folder(spark, "topics"))


def republish_landed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both landed tables to a new topic log and decode the messages back."""
    work_orders, metrics = _tables(spark, folder, WORKORDER_TABLE, METRICS_TABLE)
    log_root = work_folder(spark, "topics")
    messages = pub.table_messages(metrics, METRICS).unionByName(pub.table_messages(work_orders, WORKORDER))
    write_topic_log(messages, log_root, order="_order")
    envelopes = read_topic_log(spark, log_root)
    decoded = msg.decode_envelopes(envelopes)
    return decoded.select("topic", "key", "id", "val", "time", "product", "production")


# ---------------------------------------------------------------- end to end


def report_database(spark: SparkSession, database: str, report_root: str) -> DataFrame:
    """Report over a landed database (tables ``metrics`` and ``workorder``) and export it."""
    started = time.time()
    tables = load_database(spark, database)
    report = stable(rp.production_report(tables[WORKORDER.name], tables[METRICS.name]))
    write_report_csv(report, report_root, started)
    return report


def land_topics(spark: SparkSession, log_root: str, topics=DEFAULT_TOPICS) -> str:
    """Land every message of the topic log into a new database; returns its path."""
    database = work_folder(spark, "database")
    ingest_available(spark, TopicSource(log_root=log_root), database, work_folder(spark, "checkpoints"), topics)
    return database


def land_datasets(spark: SparkSession, source_folder: str, topics: tuple[TopicSpec, ...]) -> DataFrame:
    """Publish every dataset of a source folder to its topic and land each topic under its declared schema.

    Returns the rows of all tables.  Nothing is published unless every dataset has a schema.
    """
    declared = {spec.name for spec in validate_topics(topics)}
    undeclared = [name for name in dataset_names(spark, source_folder) if name not in declared]
    if undeclared:
        raise ValueError(f"no schema is declared for the datasets {undeclared}")
    all_fields(topics)  # shared fields must agree before anything is written
    log_root = work_folder(spark, "topics")
    pub.publish_datasets(spark, source_folder, log_root, topics)
    return read_landed(spark, land_topics(spark, log_root, topics), topics)


def feed_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Relay the record feed to topics, then land the topics as the two tables."""
    (feed,) = _tables(spark, folder, FEED_TABLE)
    log_root = work_folder(spark, "topics")
    pub.relay_feed(feed, log_root)
    return read_landed(spark, land_topics(spark, log_root))


def feed_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Relay the feed, land the topics, then report peaks over the landed tables."""
    (feed,) = _tables(spark, folder, FEED_TABLE)
    log_root = work_folder(spark, "topics")
    pub.relay_feed(feed, log_root)
    database = land_topics(spark, log_root)
    return report_database(spark, database, work_folder(spark, "report"))
