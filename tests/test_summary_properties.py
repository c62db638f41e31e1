"""The window summary equals a brute-force Python version and ignores partitioning."""

import datetime as dt
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest

from sensorlake.operators.enrich import lookup_type_names
from sensorlake.operators.windows import summarize_windows

DIMENSION = [(1, "Thermostat"), (2, "Thermostat"), (3, "UNKNOWN"), (4, ""), (5, "Smart Plug")]


def _readings(seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 2, 23, 58, 0)
    rows = []
    for _ in range(n):
        t = base + dt.timedelta(milliseconds=rnd.randrange(0, 5 * 60_000))
        type_id = rnd.choice([1, 2, 3, 4, 5, 99, None])
        temp = round(rnd.uniform(-5, 40), rnd.choice([2, 2, 3]))
        hum = round(rnd.uniform(0, 100), rnd.choice([2, 2, 3]))
        rows.append((type_id, t, temp, hum))
    rows += rows[: n // 20]  # repeated rows count every time
    rnd.shuffle(rows)
    return rows


def _brute_force(rows):
    names = dict(DIMENSION)
    groups = {}
    for type_id, t, temp, hum in rows:
        start = t.replace(second=0, microsecond=0)
        key = (start, names.get(type_id, "UNKNOWN") if type_id is not None else "UNKNOWN")
        groups.setdefault(key, []).append((temp, hum))
    out = set()
    for (start, name), vals in groups.items():
        total = sum(Decimal(repr(v)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) for v, _ in vals)
        mean = float(total) / len(vals)
        median = statistics.median(h for _, h in vals)
        out.add((start, start.strftime("%H:%M"), name, round(mean, 2), round(median, 2)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_summary_matches_brute_force_under_any_partitioning(spark, seed):
    rows = _readings(seed)
    schema = "type_id int, event_time timestamp, temperature double, humidity double"
    dim = spark.createDataFrame(DIMENSION, "id int, type_name string")
    expected = _brute_force(rows)
    for parts in (1, 3, 7):
        readings = spark.createDataFrame(rows, schema).repartition(parts)
        got = {tuple(r) for r in summarize_windows(lookup_type_names(readings, dim)).collect()}
        assert got == expected


def test_lookup_without_broadcast_gives_the_same_summary(spark, data_dir):
    import os

    from sensorlake.plans.summaries import valid_archive_readings
    from sensorlake.sources.tables import read_table

    tables = os.path.join(data_dir, "odd")
    readings = valid_archive_readings(spark, tables)
    dim = read_table(spark, tables, "device_types")
    broadcast = summarize_windows(lookup_type_names(readings, dim))
    shuffled = summarize_windows(lookup_type_names(readings, dim, max_broadcast_rows=0))
    assert shuffled.count() > 0
    assert broadcast.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast).count() == 0


def test_hot_group_holding_a_third_of_the_rows(spark):
    rnd = random.Random(9)
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = []
    for i in range(9000):
        if i % 3 == 0:
            # One type, one minute: a third of all rows in a single group.
            rows.append((5, base + dt.timedelta(milliseconds=rnd.randrange(60_000)),
                         round(rnd.uniform(0, 40), 2), round(rnd.uniform(0, 100), 2)))
        else:
            rows.append((rnd.choice([1, 4, None]), base + dt.timedelta(milliseconds=rnd.randrange(3_600_000)),
                         round(rnd.uniform(0, 40), 2), round(rnd.uniform(0, 100), 2)))
    schema = "type_id int, event_time timestamp, temperature double, humidity double"
    dim = spark.createDataFrame(DIMENSION, "id int, type_name string")
    readings = spark.createDataFrame(rows, schema).repartition(6)
    got = {tuple(r) for r in summarize_windows(lookup_type_names(readings, dim)).collect()}
    assert got == _brute_force(rows)
