"""Send lags of micro-batches and the fields that payloads carry, on rows worked out by hand."""

from datetime import datetime, timedelta, timezone

from millstream.plans.monitoring import ingest_lag, payload_fields
from millstream.schemas import ENVELOPE_SCHEMA

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)  # 1704067200


def envelopes(spark, rows):
    """(topic, partition, offset, seconds after T0 when sent, payload); the payloads are made up for the test."""
    data = [
        (None, None if text is None else text.encode(), topic, part, offset, T0 + timedelta(seconds=sent), 0)
        for topic, part, offset, sent, text in rows
    ]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def test_lag_of_each_wave(spark):
    at = '{"time":1704067200}'
    rows = [
        ("metrics", 0, 10, 5, at),
        ("metrics", 0, 10, 5, at),  # the same message once more
        ("metrics", 0, 14, 601, at),
        ("metrics", 0, 15, 600, at),
        ("metrics", 1, 3, 7, '{"time":1704067210}'),
        ("metrics", 1, 4, 9, '{"time":1704067200,"note":"raw\ttab"}'),
        ("workorder", 0, 0, 1, None),
        ("workorder", 0, 1, 1, '{"time":9000000000000}'),
    ]
    got = {tuple(r) for r in ingest_lag(envelopes(spark, rows), wave=2).collect()}
    far = 1_704_067_201_000_000 - 9_000_000_000_000_000_000
    assert got == {
        ("metrics", 0, 4, 3, 5_000_000, 601_000_000, 1),
        ("metrics", 1, 1, 1, 600_000_000, 600_000_000, 0),
        ("workorder", 0, 2, 1, far, far, 0),
    }
    assert ingest_lag(envelopes(spark, [])).count() == 0


def test_fields_and_types(spark):
    texts = [
        ' {"id":1,"val":1.0,"ID":"1","x":{"id":2}} ',
        '{"id":-7,"val":NaN,"x":[1],"time":null,"b":true," id":1e3}',
        '{"id":2,"note":"raw\ttab"}', '{"id":2}{"id":3}', "[1]", "7", "", "\ufeff{}", None,
        '{"id":' + "9" * 5000 + "}",
        '{"\\ud800":1}',
    ]
    rows = [("metrics", 0, i, 0, t) for i, t in enumerate(texts)] + [("workorder", 0, 0, 0, '{"id":1}')]
    rows += [rows[0]]
    got = {tuple(r) for r in payload_fields(envelopes(spark, rows)).collect()}
    assert got == {
        ("metrics", "id", "integer", 3, True), ("metrics", "val", "decimal", 2, True),
        ("metrics", "ID", "string", 1, False), ("metrics", "x", "object", 1, False),
        ("metrics", "x", "array", 1, False), ("metrics", "time", "null", 1, True),
        ("metrics", "b", "boolean", 1, False), ("metrics", " id", "decimal", 1, False),
        ("metrics", "?", "integer", 1, False), ("workorder", "id", "integer", 1, False),
    }
