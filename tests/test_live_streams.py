"""Streams that go on while names change, restart, and call user code; all messages are made up for the tests."""

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.schemas import SENSOR_MESSAGES
from sensorlake.session import use_utc
from sensorlake.sources.tables import read_table
from sensorlake.streaming import lookup, window_apply
from sensorlake.streaming import sql as stream_sql

START = dt.datetime(2026, 3, 2, 12, 0)


class Feed:
    """A folder of messages read as a stream; each ``send`` arrives as one micro-batch."""

    def __init__(self, spark, folder):
        use_utc(spark)
        self.spark, self.folder, self.sent = spark, str(folder), 0
        os.makedirs(self.folder)
        self.stream = spark.readStream.schema(SENSOR_MESSAGES).option("maxFilesPerTrigger", 1).parquet(self.folder)

    def send(self, readings):
        """Send (seconds after the start, type id, humidity), stamped with the time of the reading."""
        rows = []
        for seconds, type_id, humidity in readings:
            at = START + dt.timedelta(seconds=seconds)
            payload = f'{{"type_id": {type_id}, "event_time": "{at}", "temperature": 20, "humidity": {humidity}}}'
            rows.append((0, self.sent, at, None, payload))
            self.sent += 1
        self.spark.createDataFrame(rows, SENSOR_MESSAGES).coalesce(1).write.mode("append").parquet(self.folder)


def drain(*queries):
    for _ in range(2):
        for query in queries:
            query.processAllAvailable()


def start(*writers):
    return [writer.trigger(processingTime="0 seconds").start() for writer in writers]


@pytest.mark.parametrize("ttl, expected", [(0, ["Old", "New", "New"]), (600, ["Old", "Old", "New"])])
def test_lookup_takes_up_a_rename_at_once_or_after_ten_minutes(spark, tmp_path, ttl, expected):
    feed = Feed(spark, tmp_path / "in")
    cache = lookup.SnapshotCache(spark, str(tmp_path / "names"), ttl, lookup.batch_broker_clock)
    [query] = start(lookup.lookup_writer(lookup.valid_message_readings(feed.stream), cache, str(tmp_path / "out"), str(tmp_path / "ck")))
    try:
        for version, (name, seconds) in enumerate([("Old", 0), ("New", 599), ("New", 600)]):
            spark.createDataFrame([(1, name)], "id int, type_name string").write.parquet(str(tmp_path / f"names/version={version}"))
            feed.send([(seconds, 1, 50)])
            drain(query)
    finally:
        query.stop()
    found = lookup.read_enriched(spark, str(tmp_path / "out")).orderBy("msg_offset").collect()
    assert [r.type_name for r in found] == expected
    assert all(r.proc_time > START for r in found)


@pytest.mark.parametrize("restart", [False, True])
def test_user_code_gets_each_closed_window_once(spark, tmp_path, restart, monkeypatch):
    def values_of_busy_windows(key, batches):
        """No row for a single reading, else one row per humidity."""
        window, name = key
        values = [v for batch in batches for v in batch.column("humidity").to_pylist()]
        if len(values) > 1:
            minute = [window["start"].strftime("%H:%M")] * len(values)
            yield pa.RecordBatch.from_pydict({"minute": minute, "name": [name] * len(values), "humidity": values})

    monkeypatch.setattr(window_apply, "LIST_OFFSETS", 2)
    feed = Feed(spark, tmp_path / "in")
    dimension = spark.createDataFrame([(1, "One"), (3, "One")], "id int, type_name string")
    schema = "minute string, name string, humidity double"

    def run():
        readings = window_apply.closed_window_readings(feed.stream, dimension)
        return start(window_apply.window_apply_writer(readings, str(tmp_path / "out"), str(tmp_path / "ck"), values_of_busy_windows, schema))

    [query] = run()
    try:
        for part in ([(0, 1, 5), (1, 1, 5), (2, 3, 6)], [(50, 1, 7), (51, 2, 1)], [(65, 1, 1), (66, 1, 2)], [(130, 1, 1), (131, 1, 1)]):
            feed.send(part)
            drain(query)
            if restart:
                query.stop()
                [query] = run()
        drain(query)
    finally:
        query.stop()
    found = window_apply.read_batches(spark, str(tmp_path / "out"), spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, found.collect())) == [
        ("12:00", "One", 5.0), ("12:00", "One", 5.0), ("12:00", "One", 6.0), ("12:00", "One", 7.0), ("12:01", "One", 1.0), ("12:01", "One", 2.0)
    ]


def test_later_sql_reads_a_named_result_as_a_stream(spark, tmp_path):
    feed = Feed(spark, tmp_path / "in")
    stream_sql.register_readings(lookup.valid_message_readings(feed.stream), "test_readings")
    counts = stream_sql.named_query(
        spark, "SELECT window(event_time, '1 minute').start AS start, count(*) AS n FROM test_readings GROUP BY window(event_time, '1 minute')",
        "test_counts")
    assert counts.isStreaming
    busy = stream_sql.named_query(spark, "SELECT * FROM test_counts WHERE n > 1", "test_busy")
    [query] = start(stream_sql.append_writer(busy, str(tmp_path / "out"), str(tmp_path / "ck")))
    try:
        feed.send([(0, 1, 5), (1, 1, 5), (61, 1, 6), (130, 1, 6)])
        drain(query)
    finally:
        query.stop()
    assert [(r.start, r.n) for r in stream_sql.read_batches(spark, str(tmp_path / "out"), busy.schema).collect()] == [(START, 2)]


def _slices(spark, data_dir, folder, parts, seed):
    """The stored topic in shuffled parts, some messages in two of them."""
    messages = read_table(spark, os.path.join(data_dir, "odd"), "sensor_messages")
    share = F.pmod(F.xxhash64("topic_partition", "msg_offset", F.lit(seed)), F.lit(100))
    for part in range(parts):
        inside = share.between(100 * part // parts, 100 * (part + 1) // parts + 3)
        messages.filter(inside).coalesce(1).write.parquet(f"{folder}/{part}")
        yield spark.readStream.schema(SENSOR_MESSAGES).parquet(f"{folder}/*")
