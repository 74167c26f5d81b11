"""Fields that strict decoding loses, read as their senders meant them. All payloads are made up for the test."""

from datetime import datetime, timezone

import pytest
from millstream.schemas import ENVELOPE_SCHEMA, METRICS, TopicSpec, all_fields
from pyspark.sql.types import LongType, StructField, StructType

T0 = 1_704_067_200_000_000

# Payload -> (id, val, time as epoch microseconds) of a metrics message, or None if both ways of decoding agree.
CASES = {
    '{"id":1,"val":1.5,"time":1704067200}': None,
    '{"id":1,"val":NaN,"time":null}': None,
    '{"id":1,"val":"NaN"}': None,
    '{"id":3000000000,"val":1.5}': None,
    '{"id":"x","val":"1,5","time":"soon"}': None,
    '{"id":1.5,"val":true,"time":[1]}': None,
    '{"id":"7","val":"1.5","time":"1704067200"}': (7, 1.5, T0),
    '{"id":" 7","val":"15e-1"}': (None, 1.5, None),
    '{"id":"07","val":".5","time":"+1704067200"}': None,
    '{"id":"7.5","val":2,"TIME":1704067200}': (None, 2.0, T0),
    '{"ID":4,"Id":5,"val":1}': (4, 1.0, None),
    '{"ID":4,"id":5,"val":1}': None,
    '{"ID":4,"id":null,"VAL":"-2"}': (None, -2.0, None),
    '{"id":1,"time":1704067200.123456789}': (1, None, T0 + 123_456),
    '{"id":1,"time":-0.0000019}': (1, None, -1),
    '{"id":1,"time":99999999999}': None,
    '{"id":1,"time":100000000000}': (1, None, 100_000_000_000_000),
    '{"id":1,"time":1704067200123.4567}': (1, None, T0 + 123_456),
    '{"id":1,"time":"1704067200123"}': (1, None, T0 + 123_000),
    '{"id":1,"time":1e300}': None,
    '﻿{"id":1,"val":2}': (1, 2.0, None),
    '{"id":1,"val":2,"site":"a\tb"}': (1, 2.0, None),
    '﻿{"id":1': None,
    "[1]": None,
    "": None,
    None: None,
}


def envelopes(spark, payloads, topic="metrics"):
    sent = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(b"1", None if p is None else p.encode(), topic, 0, i, sent, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows + rows[:3], ENVELOPE_SCHEMA)


def test_shared_fields_need_one_type():
    other = TopicSpec("other", StructType([StructField("id", LongType())]))
    with pytest.raises(ValueError, match="another type"):
        all_fields((METRICS, other))
