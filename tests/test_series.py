"""Runs of equal values and closest series, against plain versions."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from millstream.operators.runs import steady_runs
from tests.conftest import spark_rows

SERIES = "key long, step long, value double"


@pytest.mark.parametrize("grain", [3, 10, None])
def test_runs_cross_buckets(spark, grain):
    rnd = random.Random(3)
    rows = list({(rnd.randint(1, 3), rnd.randint(0, 60), float(rnd.randint(0, 2))) for _ in range(130)})
    df = spark.createDataFrame(rows, "key int, us long, value float").withColumn("time", F.timestamp_micros("us"))
    expected = set()
    for key, own in groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(own, lambda row: row[2])]
        for run in runs:
            expected.add((key, run[0][1], run[-1][1], run[0][2], len(run), run is runs[-1]))
    assert set(spark_rows(steady_runs(df, "key", "time", "value", grain))) == expected
