"""Record schemas of the two factory topics and the message envelope."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TopicSpec:
    """One topic: its name, the schema its payloads decode to and its key field.

    ``key`` is the payload field whose JSON value becomes the message key;
    ``None`` publishes unkeyed messages.
    """

    name: str
    schema: T.StructType
    key: str | None = None


METRICS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("val", T.FloatType()),
        T.StructField("time", T.TimestampType()),
    ]
)

WORKORDER_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("product", T.IntegerType()),
        T.StructField("production", T.FloatType()),
    ]
)

METRICS = TopicSpec("metrics", METRICS_SCHEMA, "id")
WORKORDER = TopicSpec("workorder", WORKORDER_SCHEMA, "product")
DEFAULT_TOPICS = (METRICS, WORKORDER)

# Columns of one message as a broker hands it to a reader.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Typed fields of a source dataset record, by exact field name.
SOURCE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("val", T.FloatType()),
        T.StructField("product", T.IntegerType()),
        T.StructField("production", T.FloatType()),
        T.StructField("time", T.TimestampType()),
    ]
)


def all_fields(topics=DEFAULT_TOPICS) -> T.StructType:
    """The fields of all topics side by side; topics that share a field must give it one type."""
    fields: dict[str, T.StructField] = {}
    for spec in topics:
        for field in spec.schema.fields:
            known = fields.setdefault(field.name, field)
            if known.dataType != field.dataType:
                raise ValueError(f"field {field.name!r} of topic {spec.name!r} has another type than in an earlier topic")
    return T.StructType(list(fields.values()))


def topic_spec(name: str, topics=DEFAULT_TOPICS) -> TopicSpec:
    for spec in topics:
        if spec.name == name:
            return spec
    raise KeyError(f"no schema for topic {name!r}")
