"""Landing datasets of any fields under the schemas declared for them. The files are made up for the test."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import types as T

from millstream import jobs
from millstream.schemas import TopicSpec

TIME = T.StructField("time", T.TimestampNTZType())
TOPICS = (
    TopicSpec("tool", T.StructType([TIME, T.StructField("id", T.LongType()), T.StructField("note", T.StringType())]), "id"),
    TopicSpec("shift", T.StructType([TIME, T.StructField("late", T.BooleanType()), T.StructField("id", T.LongType())])),
    TopicSpec("empty", T.StructType([TIME])),
)


@pytest.fixture()
def folder(scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for name, text in {
        "tool.1.json": json.dumps([
            {"time": "2025-03-30 02:30:00", "id": 5_000_000_000, "note": "  ünï\t ", "other": 1},
            {"time": "2025-03-09T02:30:00.123456+05:00", "id": None, "NOTE": "x"},
            {"time": "2025-03-09T02:30:00.123456+05:00", "id": None, "NOTE": "x"},
        ]),
        "tool.2.json": '[{"time": 1704067200, "note": "a\tb"}]',
        "shift.json": '[{"time": "10:15", "late": true}]',
        "empty.json": "[]",
        "notes.txt": "plain text",
    }.items():
        with open(os.path.join(source, name), "w", encoding="utf-8") as file:
            file.write(text)
    return source


def test_every_dataset_lands_with_its_own_fields(spark, folder):
    # The session's zone skips 02:30 on 2025-03-09; zone-free times keep it.
    landed = jobs.land_datasets(spark, folder, TOPICS)
    assert landed.columns == ["topic", "time", "id", "note", "late"]
    found = sorted((tuple(r) for r in landed.collect()), key=repr)
    assert found == sorted([
        ("tool", datetime(2025, 3, 30, 2, 30), 5_000_000_000, "  ünï\t ", None),
        ("tool", datetime(2025, 3, 9, 2, 30, 0, 123456), None, None, None),
        ("tool", datetime(2025, 3, 9, 2, 30, 0, 123456), None, None, None),
        ("tool", datetime(2024, 1, 1), None, "a\tb", None),
        ("shift", None, None, None, True),
    ], key=repr)


def test_a_dataset_without_a_schema_is_refused(spark, folder):
    with pytest.raises(ValueError, match="shift"):
        jobs.land_datasets(spark, folder, (TOPICS[0], TOPICS[2]))
    with pytest.raises(ValueError, match="no schema"):
        jobs.land_datasets(spark, folder, (*TOPICS[:2], TopicSpec("empty", T.StructType([]))))
