"""A payload or record is exactly one JSON object; anything before or after it spoils it."""

from pyspark.sql import functions as F

from sensorlake.sources.payloads import decode_payload_columns
from sensorlake.sources.topic import decode_aggregate_records

# Payloads made up for this test.
ONE = '{"type_id": 1, "event_time": "2024-01-01 00:00:00", "temperature": NaN, "humidity": 2}'
WHOLE = [ONE, f" \n{ONE}\t", "{}", '{"_end": "1"}', '{"x": {"y": [1, {}]}}']
BROKEN = [ONE + "}", ONE + ONE, f"{ONE} {ONE}", f"{ONE},{ONE}", ONE + "]", f"[{ONE}]", ONE[:-1], "null", "1", "", None,
          ONE + ',{"_end":"1"}', ONE + '],[{}']


def test_only_one_whole_object_decodes(spark):
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(WHOLE + BROKEN)], "i int, payload string")
    decoded = {r.i for r in decode_payload_columns(rows).filter("decoded").collect()}
    assert decoded == set(range(len(WHOLE)))


def test_aggregate_records_follow_the_same_rule(spark):
    one = '{"window_time": "12:00", "type_name": " a ", "avg_temperature": 1.5}'
    rows = spark.createDataFrame([(p,) for p in (one, one + one, one + "}", f"{one},{one}")], "value string")
    assert [(r.type_name, r.median_humidity) for r in decode_aggregate_records(rows).collect()] == [(" a ", None)]
