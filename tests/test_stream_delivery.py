"""Streams read tables of any layout, take late backfills, and survive interrupted writes."""

import datetime as dt

from sensorlake.plans.outputs import read_batches, write_batch_once
from sensorlake.schemas import SENSOR_MESSAGES

PAYLOAD = '{"type_id": 1, "event_time": "2024-01-01 00:00:00", "temperature": 1, "humidity": 2}'


def _messages(spark, rows):
    """Made-up messages of (partition, offset, days after the first)."""
    start = dt.datetime(2024, 1, 1)
    fields = {"topic_partition": 0, "msg_offset": 1, "broker_time": 2, "payload": 3}
    data = [(p, o, start + dt.timedelta(days=d), PAYLOAD) for p, o, d in rows]
    return spark.createDataFrame([tuple(r[fields[f]] if f in fields else None for f in SENSOR_MESSAGES.names) for r in data],
                                 SENSOR_MESSAGES)


def test_a_replayed_batch_counts_once_beside_an_interrupted_write(spark, tmp_path):
    rows, root = spark.range(3).coalesce(1), str(tmp_path / "out")
    torn = tmp_path / "out" / "batch=0" / "attempt=torn"
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(torn))
    assert read_batches(spark, root, rows.schema).count() == 0
    for _ in range(2):
        write_batch_once(rows, root, 0)
    assert sorted(r.id for r in read_batches(spark, root, rows.schema).collect()) == [0, 1, 2]
    assert read_batches(spark, root, rows.schema, before=0).count() == 0
