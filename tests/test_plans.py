"""Physical-plan properties that matter at scale."""

import pytest

from millstream import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = data_dir / "sf0.01"
    return (
        spark.read.parquet(str(folder / "work_orders.parquet")),
        spark.read.parquet(str(folder / "sensor_metrics.parquet")),
    )


def test_key_and_band_filters_reach_the_scan(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    series = plan_text(jobs.sensor_series(spark, folder))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,7)]" in series
    band = plan_text(jobs.readings_in_band(spark, folder))
    assert "GreaterThanOrEqual(time" in band and "LessThanOrEqual(time" in band
    nearest = plan_text(jobs.nearest_reading_at(spark, folder))
    assert "EqualTo(id,7)" in nearest and "TakeOrderedAndProject" in nearest


def test_scans_read_only_used_columns(spark, data_dir):
    plan = plan_text(jobs.production_deltas(spark, str(data_dir / "sf0.01")))
    for line in plan.split("\n"):
        if "FileScan parquet" in line:
            assert "ReadSchema: struct<time:timestamp,product:int,production:float>" in line
