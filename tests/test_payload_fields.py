"""The inventory of payload fields, and values that JSON readers take for others."""

import json
import os

from pyspark.sql import functions as F

from sensorlake.functions import json_number
from sensorlake.plans.messages import payload_field_inventory
from sensorlake.session import use_utc
from sensorlake.sources.payloads import decode_messages, decode_payload_columns, json_object_fields
from sensorlake.sources.tables import read_table


def json_type(value):
    if isinstance(value, bool):
        return "boolean"
    names = {str: "string", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    return names[type(value)]


def test_inventory_equals_plain_count(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    messages = read_table(spark, tables, "sensor_messages")
    decoded = decode_messages(messages).select("topic_partition", "msg_offset")
    rows = messages.join(decoded, ["topic_partition", "msg_offset"]).dropDuplicates(["topic_partition", "msg_offset"]).collect()
    seen = {}
    for row in rows:
        for pair in {(key, json_type(value)) for key, value in json.loads(row.payload).items()}:
            seen.setdefault(pair, []).append(row.broker_time)
    want = {pair: (len(times), min(times), max(times)) for pair, times in seen.items()}
    found = payload_field_inventory(spark, tables).collect()
    assert {(r.field, r.json_type): (r.n_messages, r.first_seen, r.last_seen) for r in found} == want
    assert len(want) > 6


def test_keys_of_made_up_payloads(spark):
    use_utc(spark)
    texts = {
        '{"a": 1, "A ": "1", "\\u00e9": NaN, "n": -Infinity}': {("a", "number"), ("A ", "string"), ("é", "number"), ("n", "number")},
        ' {"o": {"x": [1], "x": 2}, "l": [], "t": true, "z": null}\n': {("o", "object"), ("l", "array"), ("t", "boolean"), ("z", "null")},
        "{}": set(), "[1]": None, "null": None, "": None, '{"a": 1} {"b": 2}': None, '{"a": 1': None, None: None,
    }
    found = spark.createDataFrame([(t,) for t in texts], "payload string").select("payload", json_object_fields(F.col("payload")).alias("f"))
    assert {r.payload: r.f if r.f is None else {tuple(x) for x in r.f} for r in found.collect()} == texts


def test_numbers_in_text_hold_nothing_else(spark):
    values = ['"5\\n"', '"\\"NaN\\""', "NaN", '"NaN"', "-Infinity", '"5"', "5", '"\\u0022Infinity\\u0022"']
    rows = spark.createDataFrame([(n, f'{{"temperature": {v}}}') for n, v in enumerate(values)], "n int, payload string")
    found = [str(r.temperature) for r in decode_payload_columns(rows).orderBy("n").collect()]
    assert found == ["None", "None", "nan", "nan", "-inf", "5.0", "5.0", "None"]


def test_numbers_have_their_shortest_form(spark):
    values = [1e23, -1e23, 2e-44, 9007199254740993.0, 0.1 + 0.2, 2.0**-44, 1.7976931348623157e308, 20.13, 50.0, 1e7, 123456789012345680.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", json_number("v").alias("t")).collect()
    for value, text in rows:
        digits = text.lstrip("-").replace(".", "").strip("0")
        assert float(text) == value and "." in text and "E" not in text
        assert len(digits) == len(repr(value).lstrip("-").split("e")[0].replace(".", "").strip("0"))
