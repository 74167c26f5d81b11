"""Health of the topics: how late messages are sent, and which fields their payloads carry."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from millstream.functions.json import decode_payload
from millstream.operators.duplicates import distinct_messages
from millstream.operators.ranking import number_within
from millstream.schemas import DEFAULT_TOPICS, METRICS_SCHEMA, TopicSpec

#: Messages of one partition that a micro-batch takes: three partitions stay under 1,000.
WAVE = 333
#: A message sent more than ten minutes after its payload's time is late.
LATE_US = 600_000_000

_TIME = type(METRICS_SCHEMA)([METRICS_SCHEMA["time"]])


def ingest_lag(envelopes: DataFrame, wave: int = WAVE, late_us: int = LATE_US) -> DataFrame:
    """How long after their payload's time the messages of each topic and micro-batch were created.

    A micro-batch holds the next ``wave`` messages of each partition. Lags are in microseconds and negative
    for payload times in the future; payloads without a readable time count as messages only.
    """
    messages = distinct_messages(envelopes).select(
        "topic",
        "partition",
        "offset",
        F.unix_micros("timestamp").alias("sent"),
        F.unix_micros(decode_payload(F.col("value").cast("string"), _TIME, raw_controls=False)["time"]).alias("happened"),
    )
    numbered = number_within(messages, ["topic", "partition"], [F.col("offset").asc()], "number")
    lag = F.try_subtract("sent", "happened")
    # At most one wave of each partition meets in a group, so its sorted lags stay small.
    grouped = (
        numbered.select("topic", F.floor((F.col("number") - 1) / wave).alias("batch_id"), "happened", lag.alias("lag"))
        .groupBy("topic", "batch_id")
        .agg(
            F.count("*").alias("messages"),
            F.count("happened").alias("timed"),
            F.sort_array(F.collect_list("lag")).alias("lags"),
            F.max("lag").alias("max_lag_us"),
            F.count_if(F.col("lag") > late_us).alias("late"),
        )
    )
    middle = F.get("lags", F.floor((F.size("lags") - 1) / 2).cast("int"))
    return grouped.select("topic", "batch_id", "messages", "timed", middle.alias("median_lag_us"), "max_lag_us", "late")


def _json_type(value: object) -> str:
    if value is None:
        return "null"
    names = {bool: "boolean", int: "integer", float: "decimal", str: "string", list: "array", dict: "object"}
    return names[type(value)]


def top_level_fields(text: str | None) -> list[tuple[str, str]]:
    """(name, type) of each field of a JSON object; nothing for any other text."""
    try:
        # Only the kind of a number matters, and very long ones are slow to read.
        found = json.loads(text or "", parse_int=lambda digits: 0, parse_float=lambda digits: 0.0)
    except (ValueError, RecursionError):
        return []
    if not isinstance(found, dict):
        return []
    # Half of a surrogate pair has no UTF-8 form.
    return [(name.encode("utf-8", "replace").decode(), _json_type(value)) for name, value in found.items()]


def payload_fields(envelopes: DataFrame, topics: tuple[TopicSpec, ...] = DEFAULT_TOPICS) -> DataFrame:
    """How many messages of each topic carry which top-level field with which JSON type.

    ``declared`` tells whether the topic's schema has a field of exactly that name. Payloads that are not one
    JSON object are left out; the last of two fields of one name counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (topic, *field)
                for topic, text in zip(batch["topic"].to_pylist(), batch["payload"].to_pylist(), strict=True)
                for field in top_level_fields(text)
            ]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["topic", "field", "json_type"])

    payload = F.regexp_replace(F.col("value").cast("string"), r"^\s+|\s+$", "")
    texts = distinct_messages(envelopes).select("topic", payload.alias("payload"))
    fields = texts.mapInArrow(run, "topic string, field string, json_type string")
    known = [(F.col("topic") == t.name) & F.col("field").isin(t.schema.fieldNames()) for t in topics]
    declared = F.coalesce(F.greatest(F.lit(False), *known), F.lit(False))
    return fields.groupBy("topic", "field", "json_type").agg(F.count("*").alias("messages")).withColumn("declared", declared)
