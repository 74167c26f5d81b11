"""Silent sensors, daily figures of production lines and rebuilt tables, against results worked out by hand."""

from pyspark.sql import functions as F
from millstream.operators.gaps import silent_gaps
from millstream.plans.rebuild import rebuild_table
from tests.conftest import spark_rows

HOUR = 3_600_000_000
DAY = 24 * HOUR


def _at(spark, rows, columns):
    """Rows whose `time` is given in hours since the epoch."""
    return spark.createDataFrame(rows, columns).withColumn("time", F.timestamp_micros((F.col("time") * HOUR).cast("long")))


def test_silent_gaps(spark):
    readings = _at(
        spark,
        [
            (1, 1.0, 0.0), (1, None, 24.0), (1, 2.0, 24.0), (1, 2.0, 24.0),  # exactly a day is no gap
            (1, 3.0, 49.0), (1, 3.0, 100.0),
            (2, 1.0, 70.0),  # a single reading: silence that still lasts
            (3, 1.0, 76.0),  # a day before the latest reading of all
            (None, 1.0, 900.0), (4, 1.0, None),
        ],
        "id int, val float, time double",
    )
    assert spark_rows(silent_gaps(readings)) == {
        (1, 24 * HOUR, 49 * HOUR, 25 * HOUR): 1,
        (1, 49 * HOUR, 100 * HOUR, 51 * HOUR): 1,
        (2, 70 * HOUR, None, 30 * HOUR): 1,
    }
    assert spark_rows(silent_gaps(readings.limit(0))) == {}


def test_rebuilt_table(spark, scratch):
    nan = float("nan")
    landed = _at(
        spark,
        [(1, 1.0, 1.0), (1, 1.0, 1.0), (1, nan, 25.0), (1, nan, 25.0), (1, None, 25.0), (None, 2.0, 1.0), (3, 2.0, None), (3, 2.0, None)],
        "id int, val float, time double",
    )
    first = rebuild_table(landed, "id", f"{scratch}/first")
    assert spark_rows(first.withColumn("day", F.unix_date("day"))) == {
        (1, 1.0, HOUR, 0, False): 1,
        (1, "NaN", 25 * HOUR, 1, False): 1,
        (1, None, 25 * HOUR, 1, False): 1,
        (None, 2.0, HOUR, 0, True): 1,
        (3, 2.0, None, None, True): 1,
    }
    again = rebuild_table(first.select("id", "val", "time"), "id", f"{scratch}/again")
    assert spark_rows(again) == spark_rows(first)
    empty = rebuild_table(landed.limit(0), "id", f"{scratch}/empty")
    assert spark_rows(empty) == {}
