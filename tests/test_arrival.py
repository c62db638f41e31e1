"""The bulk prefix maximum equals a record-at-a-time running maximum, ties included."""

import datetime as dt
import random

import pytest

from sensorlake.operators.arrival import arrival_watermarks, prior_event_time


def _rows(n=600, seed=5):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    offsets = {}
    rows = []
    for _ in range(n):
        # Few distinct broker times so that many messages share one instant.
        bt = base + dt.timedelta(milliseconds=rnd.choice([0, 1, 999, 1000, 61_000, 61_001, 3_600_000]))
        p = rnd.randrange(3)
        offsets[p] = offsets.get(p, 0) + rnd.randrange(1, 3)
        et = bt + dt.timedelta(seconds=rnd.randrange(-120, 30))
        rows.append((p, offsets[p], bt, et))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("ranges", [1, 7])
def test_prior_maximum_matches_running_maximum(spark, ranges):
    rows = _rows()
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset long, broker_time timestamp, event_time timestamp")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        out = prior_event_time(df)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    got = {(r.topic_partition, r.msg_offset): r.prior_max for r in out.collect()}
    best = None
    expected = {}
    for p, o, bt, et in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        expected[(p, o)] = best
        best = et if best is None or et > best else best
    assert got == expected


def test_late_flag_uses_window_end(spark):
    rows = [
        (0, 1, dt.datetime(2026, 3, 2, 12, 35, 6), dt.datetime(2026, 3, 2, 12, 35, 6)),
        (0, 2, dt.datetime(2026, 3, 2, 12, 35, 7), dt.datetime(2026, 3, 2, 12, 34, 59)),
        (0, 3, dt.datetime(2026, 3, 2, 12, 35, 8), dt.datetime(2026, 3, 2, 12, 35, 1)),
    ]
    df = spark.createDataFrame(rows, "topic_partition int, msg_offset long, broker_time timestamp, event_time timestamp")
    flags = {r.msg_offset: r.late for r in arrival_watermarks(df).collect()}
    # Watermark 12:35:01 closes the 12:34 window; the 12:35 window stays open.
    assert flags == {1: False, 2: True, 3: False}
