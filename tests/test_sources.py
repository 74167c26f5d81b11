"""Source folders, databases and the file sinks, on files the tests write."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from millstream.schemas import METRICS_SCHEMA
from millstream.sinks.ndjson import read_ndjson, write_ndjson
from millstream.sources.database import load_database, schema_listing
from tests.conftest import spark_rows


@pytest.fixture()
def source_folder(scratch):
    folder = os.path.join(scratch, "source")
    os.makedirs(folder)
    # Records are made up for the test; ties, nulls and an extra field are on purpose.
    m1 = [
        {"id": 7, "val": 1.5, "time": "2025-03-02 00:00:00"},
        {"id": None, "val": 2.5, "time": "2025-03-01 00:00:00.5"},
        {"val": 3.5, "time": "2025-03-01 00:00:00.5", "note": "ünï"},
    ]
    m2 = [{"id": 7, "val": 4.5, "time": "2025-03-01 00:00:00.5"}]
    w1 = [{"time": "2025-03-01 10:00:00", "product": 7, "production": 10}]
    files_ = {
        "metrics.a.json": json.dumps(m1, indent=2),
        "metrics.b.json": json.dumps(m2),
        "workorder.a.json": json.dumps(w1),
        "empty.json": "[]",
        "layout.x.geojson": json.dumps([{"time": "2025-03-01 00:00:00", "zone": "A"}]),
        "notes.txt": "plain text",
        "workorder.c.json.partial": '[{"time": "2025',
    }
    for name, text in files_.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder


def test_database_load_skips_junk(spark, scratch):
    db = os.path.join(scratch, "db")
    spark.createDataFrame([(1, 1.0, None)], METRICS_SCHEMA).write.parquet(f"{db}/metrics")
    os.makedirs(f"{db}/junk")
    with open(f"{db}/junk/readme.txt", "w") as fh:
        fh.write("not parquet")
    tables = load_database(spark, db)
    assert sorted(tables) == ["metrics"]
    rows = [tuple(r) for r in schema_listing(spark, tables).orderBy("position").collect()]
    assert rows == [("metrics", 1, "id", "int", True), ("metrics", 2, "val", "float", True), ("metrics", 3, "time", "timestamp", True)]
    with pytest.raises(FileNotFoundError):
        load_database(spark, os.path.join(scratch, "absent"))


def test_ndjson_round_trip(spark, scratch):
    rows = [
        (1, float("nan"), datetime(2025, 3, 1, 0, 0, 0, 7, tzinfo=timezone.utc)),
        (None, None, None),
        (None, None, None),
        (2, float("inf"), datetime(2025, 3, 1, tzinfo=timezone.utc)),
    ]
    df = spark.createDataFrame(rows, METRICS_SCHEMA)
    path = os.path.join(scratch, "nd")
    write_ndjson(df, path)
    assert spark_rows(read_ndjson(spark, path, METRICS_SCHEMA)) == spark_rows(df)
    first = spark.read.text(path).where(F.col("value").contains("null")).first().value
    assert '"id":null' in first
