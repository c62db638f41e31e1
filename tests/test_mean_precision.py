"""The mean is right to the last of its two decimals in all three forms of the summary."""

import datetime as dt

import pytest

from sensorlake.operators.windows import apply_per_window, summarize_windows
from sensorlake.plans.summaries import sql_window_summary
from sensorlake.schemas import DEVICE_TYPES, SENSOR_READINGS

AT = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("values, mean", [([20.1349999], 20.13), ([2e9 + 0.25, 2e9 + 0.75, 0.5], 1333333333.83), ([3e18], 3e18)])
def test_mean_to_two_decimals(spark, tmp_path, values, mean):
    readings = spark.createDataFrame([(1, AT, v, 1.0) for v in values], SENSOR_READINGS)
    named = readings.selectExpr("*", "'a' AS type_name")
    readings.write.parquet(str(tmp_path / "sensor_readings.parquet"))
    spark.createDataFrame([], DEVICE_TYPES).write.parquet(str(tmp_path / "device_types.parquet"))
    for summary in (summarize_windows(named), apply_per_window(named), sql_window_summary(spark, str(tmp_path))):
        assert [r.avg_temperature for r in summary.collect()] == [mean]


def test_window_functions_get_whole_readings(spark):
    def newest(key, batches):
        import pyarrow as pa
        rows = [r for b in batches for r in b.to_pylist()]
        yield pa.RecordBatch.from_pydict({"type_id": [max(rows, key=lambda r: r["event_time"])["type_id"]]}, pa.schema([("type_id", pa.int32())]))

    rows = [(i, AT + dt.timedelta(seconds=s), 1.0, 1.0) for i, s in ((1, 5), (2, 9), (3, 7))]
    named = spark.createDataFrame(rows, SENSOR_READINGS).selectExpr("*", "'a' AS type_name")
    assert [r.type_id for r in apply_per_window(named, newest, "type_id int").collect()] == [2]
