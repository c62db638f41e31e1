"""Exact medians of large groups, found between two approximate bounds."""

import datetime as dt
import random
from statistics import median

import pytest

from sensorlake.operators.windows import summarize_hot_windows, summarize_windows


@pytest.mark.parametrize("accuracy", [50, 10_000])
def test_summary_equals_the_plain_one(spark, accuracy):
    draw = random.Random(8)
    start = dt.datetime(2026, 3, 2)
    rows = []
    for name, size in {"one": 1, "two": 2, "three": 3, "ten": 10, "many": 4001, "even": 4000, None: 77}.items():
        spread = draw.choice([10, 10_000_000])
        rows += [(1, start, name, draw.gauss(20, 5), draw.randrange(spread) / 100) for _ in range(size)]
    # Half of a group shares one value, and one group has a gap where its median lies.
    rows += [(1, start, "same", 1.0, 50.0)] * 500 + [(1, start, "same", 1.0, n / 10) for n in range(500)]
    rows += [(1, start, "gap", 1.0, float(n % 2 * 1000 + n % 7)) for n in range(1000)]
    readings = spark.createDataFrame(rows, "type_id int, event_time timestamp, type_name string, temperature double, humidity double")
    found = sorted(map(tuple, summarize_hot_windows(readings.repartition(5), accuracy=accuracy).collect()))
    assert found == sorted(map(tuple, summarize_windows(readings).collect()))
    assert [r[4] for r in found if r[2] == "gap"] == [round(median(r[4] for r in rows if r[2] == "gap"), 2)]
