"""Payload decoding, quarantine and lossless encoding."""

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from millstream.functions.json import decode_payload, encode_record, is_json_object
from millstream.schemas import ENVELOPE_SCHEMA, METRICS_SCHEMA

T0 = 1_704_067_200_000_000

# Payload text -> (id, val, time as epoch microseconds); NaN marks a NaN value.
# The payloads, including the cut-off and otherwise broken ones, are made up for the test.
CASES = [
    ('{"id":1,"val":1.5,"time":1704067200}', (1, 1.5, T0)),
    ('{"id":1,"val":1.5,"time":"2024-01-01 00:00:00"}', (1, 1.5, T0)),
    ('{"id":1,"val":1.5,"time":"2024-01-01T00:00:00.123456Z"}', (1, 1.5, T0 + 123456)),
    ('{"id":1,"val":1.5,"time":"2024-01-01T02:00:00+02:00"}', (1, 1.5, T0)),
    ('{"id":1,"val":1.5,"time":1704067200.5}', (1, 1.5, None)),
    ('{"id":1,"val":1.5,"time":"1704067200"}', (1, 1.5, None)),
    ('{"id":1,"val":1.5,"time":"10:15:00"}', (1, 1.5, None)),
    ('{"id":1,"val":1.5,"time":"2024"}', (1, 1.5, None)),
    ('{"id":1,"val":1.5,"time":"2024-02-30 00:00:00"}', (1, 1.5, None)),
    ('{"id":1,"val":1.5,"time":2024}', (1, 1.5, 2_024_000_000)),
    ('{"id":1,"val":1.5,"time":1741234567890123}', (1, 1.5, None)),
    ('{"id":1,"time":99999999999999999999,"val":1.5}', (1, 1.5, None)),
    ('{"id":"x","val":1.5,"time":1704067200}', (None, 1.5, T0)),
    ('{"id":3000000000,"val":1.5,"time":1704067200}', (None, 1.5, T0)),
    ('{"id":1.5,"val":1.5}', (None, 1.5, None)),
    ('{"id":1,"val":"1.5","time":1704067200}', (1, None, T0)),
    ('{"id":1,"val":NaN,"time":1704067200}', (1, "NaN", T0)),
    ('{"id":1,"val":"NaN","time":1704067200.0}', (1, "NaN", None)),
    ('{"id":1,"val":"inf","time":true}', (1, None, None)),
    ('{"id":1,"val":-Infinity,"time":[1]}', (1, -math.inf, None)),
    ('{"id":1,"val":1e999}', (1, math.inf, None)),
    ('{"id":1,"val":16777217,"time":1704067200}', (1, 16777216.0, T0)),
    ('{"id":1,"extra":2}', (1, None, None)),
    ('{"id":1,"val":2.0,"site":"made-up\tnote"}', (1, 2.0, None)),
    ('{"ID":1}', (None, None, None)),
    ("{bad", (None, None, None)),
    ('{"id":1,"val":2.5,"time":', (None, None, None)),
    ('[{"id":1}]', (None, None, None)),
    ("", (None, None, None)),
    ("null", (None, None, None)),
    ("NaN", (None, None, None)),
    ('﻿{"id":1}', (None, None, None)),
    (None, (None, None, None)),
]


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_payload_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, v string")
    out = df.select("i", decode_payload(F.col("v"), METRICS_SCHEMA).alias("p")).select(
        "i", "p.id", "p.val", F.unix_micros("p.time").alias("t")
    )
    got = {r.i: (r.id, norm(r.val), r.t) for r in out.collect()}
    for i, (text, want) in enumerate(CASES):
        assert got[i] == want, text


def test_object_check(spark):
    texts = ['{"a":NaN}', ' {"a":1} ', "{}", "[]", "7", "null", '﻿{"a":1}', '{"a":', "", '{"a":1} x']
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.ok for r in df.select(is_json_object("v").alias("ok")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False, False]


def envelopes(spark, rows):
    ts = datetime(2025, 3, 1, tzinfo=timezone.utc)
    data = [
        (None if k is None else k.encode(), None if v is None else v.encode(), topic, part, off, ts, 0)
        for k, v, topic, part, off in rows
    ]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def test_encode_round_trip(spark):
    rows = [
        (1, float("nan"), datetime(2025, 3, 1, 0, 0, 0, 1, tzinfo=timezone.utc)),
        (None, float("inf"), None),
        (2, float("-inf"), datetime(2025, 5, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)),
        (3, None, datetime(2025, 4, 1, tzinfo=timezone.utc)),
    ]
    df = spark.createDataFrame(rows, METRICS_SCHEMA)
    text = df.select(encode_record("id", "val", "time").alias("v"))
    back = text.select(decode_payload(F.col("v"), METRICS_SCHEMA).alias("p")).select("p.*")
    key = lambda r: (repr(r.id), repr(r.val), repr(r.time))
    assert sorted(map(key, back.collect())) == sorted(map(key, df.collect()))
    assert all("null" in r.v for r in text.where(F.col("id").isNull()).collect())


def test_a_payload_is_exactly_one_object(spark):
    # Made-up payloads, some damaged on purpose.
    good = ['{"id":1}', ' {"id":NaN} ', '{"a":{"b":[1,2]}}', '{"a":"}{"}', "{}"]
    bad = ['{"id":1}{"id":2}', '{"id":1} junk}', "{'id':1}", '{"id":1},{"id":2}', '[{"id":1}]', '{"id":1', "", "7", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.select(is_json_object("t")).collect()] == [True] * len(good) + [False] * len(bad)
