"""Large inputs are dealt over more tasks, and state stays compact; all messages are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F
from test_live_streams import Feed, drain, start

from sensorlake.operators.arrival import needed_delays
from sensorlake.plans import messages as message_jobs
from sensorlake.schemas import SENSOR_MESSAGES
from sensorlake.sources import tables
from sensorlake.streaming import lookup, window_apply

AT = dt.datetime(2026, 3, 2, 12, 0)
PAYLOAD = f'{{"type_id": 1, "event_time": "{AT}", "temperature": 20, "humidity": 50}}'


def messages(spark, n):
    return spark.createDataFrame([(0, i, AT, None, PAYLOAD) for i in range(n)], SENSOR_MESSAGES)


def test_open_windows_keep_messages_in_few_lists(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in")
    names = spark.createDataFrame([(i, f"Type {i}") for i in range(20)], "id int, type_name string")
    readings = window_apply.closed_window_readings(feed.stream, names)
    [query] = start(window_apply.window_apply_writer(readings, str(tmp_path / "out"), str(tmp_path / "ck")))
    try:
        feed.send([(i, i, 50) for i in range(20)])
        feed.sent = 0  # the same messages again
        feed.send([(i, i, 50) for i in range(20)])
        drain(query)
        assert sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]) == 1
        feed.send([(100, 1, 50)])
        drain(query)
    finally:
        query.stop()
    found = window_apply.read_batches(spark, str(tmp_path / "out"), window_apply.STANDARD_OUTPUT)
    assert found.count() == 20


def test_copies_in_a_closed_window_reach_user_code_once(spark, tmp_path):
    stored = messages(spark, 3).union(messages(spark, 3))
    late = stored.limit(1).withColumns({"msg_offset": F.lit(9).cast("long"), "payload": F.replace("payload", F.lit("12:00"), F.lit("12:05"))})
    stored.union(late).coalesce(1).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    spark.createDataFrame([(1, "One")], "id int, type_name string").write.parquet(str(tmp_path / "device_types.parquet"))

    def count(key, batches):
        import pyarrow as pa

        yield pa.RecordBatch.from_pydict({"n": pa.array([sum(b.num_rows for b in batches)], pa.int64())})

    schema = spark.createDataFrame([], "n long").schema
    assert [r.n for r in window_apply.stream_window_apply(spark, str(tmp_path), None, count, schema).collect()] == [3]


def test_tasks_follow_the_size_of_the_stored_table(spark, tmp_path, monkeypatch):
    messages(spark, 100).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    assert tables.table_tasks(spark, str(tmp_path), "sensor_messages") == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "TASK_BYTES", 100)
    tasks = tables.table_tasks(spark, str(tmp_path), "sensor_messages")
    assert tasks > spark.sparkContext.defaultParallelism
    plan = message_jobs.payload_field_inventory(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert f", {tasks}" in plan


def test_lookup_decodes_over_the_given_tasks(spark):
    assert lookup.valid_message_readings(messages(spark, 20).coalesce(1), 5).rdd.getNumPartitions() == 5


def test_delay_study_stores_only_times_and_keys(spark):
    readings = messages(spark, 5).withColumns({"event_time": F.col("broker_time"), "temperature": F.lit(1.0)})
    files = needed_delays(readings).inputFiles()
    assert "temperature" not in spark.read.parquet(*files).columns
