"""Hand-worked fixtures: window boundaries, medians, rounding, payload decoding, labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import json_number, json_string, parse_sql_timestamp, round_two_decimals
from sensorlake.operators.enrich import lookup_type_names
from sensorlake.operators.windows import summarize_windows
from sensorlake.sources.payloads import decode_with_outcome

DIMENSION = [(1, "Thermostat"), (2, "Humidity Sensor"), (3, "HVAC Controller"), (4, "Smart Plug"), (5, "Air Quality Monitor")]


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_golden_minute_summary(spark):
    rows = [
        (1, ts("2024-01-01 12:34:00.000"), 20.0, 40.0),
        (1, ts("2024-01-01 12:34:30.000"), 21.0, 50.0),
        (1, ts("2024-01-01 12:34:59.999"), 22.5, 90.0),
        (1, ts("2024-01-01 12:35:00.000"), 19.0, 44.0),
        (2, ts("2024-01-01 12:34:10.000"), 22.0, 60.0),
        (2, ts("2024-01-01 12:34:20.000"), 23.0, 65.0),
        (99, ts("2024-01-01 12:34:05.000"), 10.0, 10.0),
        (None, ts("2024-01-01 12:34:06.000"), -20.0, 30.0),
        (4, ts("2024-01-01 12:34:07.000"), 2.675, 0.125),
        (1, ts("2024-01-02 12:34:00.000"), 18.0, 41.0),
    ]
    readings = spark.createDataFrame(rows, "type_id int, event_time timestamp, temperature double, humidity double")
    dim = spark.createDataFrame(DIMENSION, "id int, type_name string")
    out = summarize_windows(lookup_type_names(readings, dim)).select(
        "window_time", "type_name", "avg_temperature", "median_humidity"
    )
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted(
        [
            ("12:34", "Thermostat", 21.17, 50.0),
            ("12:35", "Thermostat", 19.0, 44.0),
            ("12:34", "Humidity Sensor", 22.5, 62.5),
            ("12:34", "UNKNOWN", -5.0, 20.0),
            ("12:34", "Smart Plug", 2.67, 0.12),
            ("12:34", "Thermostat", 18.0, 41.0),
        ]
    )


def test_shared_names_merge_and_unknown_label_merges_with_misses(spark):
    readings = spark.createDataFrame(
        [(1, ts("2024-01-01 00:00:01"), 1.0, 1.0), (3, ts("2024-01-01 00:00:02"), 3.0, 3.0),
         (7, ts("2024-01-01 00:00:03"), 5.0, 5.0), (None, ts("2024-01-01 00:00:04"), 7.0, 7.0)],
        "type_id int, event_time timestamp, temperature double, humidity double",
    )
    dim = spark.createDataFrame([(1, "Thermostat"), (3, "Thermostat"), (7, "UNKNOWN")], "id int, type_name string")
    got = {r.type_name: (r.avg_temperature, r.median_humidity) for r in summarize_windows(lookup_type_names(readings, dim)).collect()}
    assert got == {"Thermostat": (2.0, 2.0), "UNKNOWN": (6.0, 6.0)}


@pytest.mark.parametrize(
    "x, expected",
    [(2.675, 2.67), (-2.675, -2.67), (0.125, 0.12), (0.375, 0.38), (0.025, 0.03), (45.205, 45.2)],
)
def test_rounding_on_the_binary_value(spark, x, expected):
    got = spark.range(1).select(round_two_decimals(F.lit(x)).alias("r")).first().r
    assert got == expected == round(x, 2)


def test_json_numbers_are_shortest_with_a_fraction(spark):
    values = [50.0, 20.13, -0.5, 1e20, 1.5e-5, 123456789.25, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.j for r in df.select(json_number("x").alias("j")).collect()]
    assert got == ["50.0", "20.13", "-0.5", "100000000000000000000.0", "0.000015", "123456789.25", "null"]


def test_json_strings_escape_but_keep_non_ascii(spark):
    df = spark.createDataFrame([('Café "A"\\B',), (None,)], "s string")
    got = [r.j for r in df.select(json_string("s").alias("j")).collect()]
    assert got == ['"Café \\"A\\"\\\\B"', "null"]


def test_sql_timestamps(spark):
    texts = ["2026-03-02 10:11:12.345", "2026-03-02 10:11:12", "2026-03-02 10:11:12.3456789",
             "2026-03-02T10:11:12.345Z", "1772424857", "2026-02-30 00:00:00", "yesterday", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_sql_timestamp("t").alias("p")).collect()]
    assert got == [ts("2026-03-02 10:11:12.345"), ts("2026-03-02 10:11:12"), ts("2026-03-02 10:11:12.345"),
                   None, None, None, None, None]


# Payloads below are made up for the test, one deviation from a valid reading each.
BASE = '"event_time": "2026-03-02 10:11:12.345"'
PAYLOADS = {
    "valid": ('{"type_id": 1, ' + BASE + ', "temperature": 20.5, "humidity": 40.0}', "ok"),
    "extra key": ('{"type_id": 1, ' + BASE + ', "temperature": 20.5, "humidity": 40.0, "fw": null}', "ok"),
    "quoted numbers": ('{"type_id": "1", ' + BASE + ', "temperature": "20.5", "humidity": "40"}', "ok"),
    "no fraction": ('{"type_id": 1, "event_time": "2026-03-02 10:11:12", "temperature": 1.0, "humidity": 2.0}', "ok"),
    "fractional id": ('{"type_id": 1.7, ' + BASE + ', "temperature": 20.5, "humidity": 40.0}', "ok-null-id"),
    "missing id": ('{' + BASE + ', "temperature": 20.5, "humidity": 40.0}', "ok-null-id"),
    "temperature x": ('{"type_id": 1, ' + BASE + ', "temperature": "x", "humidity": 40.0}', "temperature"),
    "temperature NaN text": ('{"type_id": 1, ' + BASE + ', "temperature": "NaN", "humidity": 40.0}', "temperature"),
    "bare Infinity": ('{"type_id": 1, ' + BASE + ', "temperature": Infinity, "humidity": 40.0}', "temperature"),
    "humidity missing": ('{"type_id": 1, ' + BASE + ', "temperature": 20.5}', "humidity"),
    "iso time": ('{"type_id": 1, "event_time": "2026-03-02T10:11:12.345Z", "temperature": 1.0, "humidity": 2.0}', "event_time"),
    "epoch time": ('{"type_id": 1, "event_time": 1772424857, "temperature": 1.0, "humidity": 2.0}', "event_time"),
    "empty object": ("{}", "event_time"),
    "spaced": ('\n {"type_id": 1, ' + BASE + ', "temperature": 20.5, "humidity": 40.0}\t\n', "ok"),
    "not json": ("type=71;t=18.71;h=43.42", "none"),
    "truncated": ('{"type_id": 56, "event_time": "2026-03-02 09:11:', "none"),
    "json null": ("null", "none"),
    "array": ('[{"type_id": 1, ' + BASE + ', "temperature": 20.5, "humidity": 40.0}]', "none"),
    "empty": ("", "none"),
    "tombstone": (None, "none"),
    "trailing text": ('{"type_id": 1, ' + BASE + ', "temperature": 20.5, "humidity": 40.0} x', "none"),
}


def test_payload_outcomes(spark):
    names = list(PAYLOADS)
    rows = [(0, i, PAYLOADS[n][0]) for i, n in enumerate(names)]
    msgs = spark.createDataFrame(rows, "topic_partition int, msg_offset long, payload string")
    out = {r.msg_offset: r for r in decode_with_outcome(msgs).collect()}
    for i, name in enumerate(names):
        expected = PAYLOADS[name][1]
        row = out[i]
        if expected == "none":
            assert not row.decoded, name
        elif expected.startswith("ok"):
            assert row.decoded and row.reason is None, name
            assert (row.type_id is None) == (expected == "ok-null-id"), name
        else:
            assert row.decoded and row.reason == expected, name
    assert out[names.index("quoted numbers")].temperature == 20.5
    assert out[names.index("bare Infinity")].temperature == float("inf")


def test_standard_window_function_folds_batches():
    import pyarrow as pa

    from sensorlake.operators.windows import standard_window_function

    batches = [
        pa.RecordBatch.from_pydict({"temperature": [2.67, 2.68], "humidity": [40.0, 50.0]}),
        pa.RecordBatch.from_pydict({"temperature": [2.675], "humidity": [50.0]}),
        pa.RecordBatch.from_pydict({"temperature": [1.0], "humidity": [10.0]}),
    ]
    key = ({"start": dt.datetime(2024, 1, 1, 12, 34), "end": dt.datetime(2024, 1, 1, 12, 35)}, "Thermostat")
    (out,) = list(standard_window_function(key, iter(batches)))
    row = out.to_pylist()[0]
    assert row["window_time"] == "12:34" and row["type_name"] == "Thermostat"
    assert row["avg_temperature"] == round((2.67 + 2.68 + 2.675 + 1.0) / 4, 2)
    assert row["median_humidity"] == 45.0
