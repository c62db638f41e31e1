"""Readings rendered in many JSON styles decode back to their values."""

import datetime as dt
import json
import random

from sensorlake.sources.payloads import decode_with_outcome


def _render(rnd, type_id, when, temp, hum):
    """Payload text and the event time it carries, truncated to milliseconds."""
    digits = rnd.choice([0, 3, 6])
    fraction = "." + f"{when.microsecond:06d}"[:digits] if digits else ""
    carried = when.replace(microsecond=(when.microsecond // 1000 * 1000) if digits else 0)
    fields = {
        "type_id": str(type_id) if rnd.random() < 0.2 else type_id,
        "event_time": when.strftime("%Y-%m-%d %H:%M:%S") + fraction,
        "temperature": repr(temp) if rnd.random() < 0.2 else temp,
        "humidity": repr(hum) if rnd.random() < 0.2 else hum,
    }
    if rnd.random() < 0.3:
        # Extra keys, made up for the test, including non-ASCII text.
        fields["note"] = rnd.choice(["ok", "naïve Überprüfung 湿度", "x" * 500])
        fields["fw"] = None
    items = list(fields.items())
    rnd.shuffle(items)
    text = json.dumps(dict(items), ensure_ascii=rnd.random() < 0.5,
                      indent=rnd.choice([None, 2]), separators=rnd.choice([None, (",", ":")]))
    return rnd.choice(["", " ", "\n"]) + text + rnd.choice(["", "  \n", "\t"]), carried


def test_rendered_readings_decode_to_their_values(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows, expected = [], {}
    for i in range(500):
        type_id = rnd.randrange(-5, 300)
        when = base + dt.timedelta(microseconds=rnd.randrange(0, 10**11))
        temp = round(rnd.uniform(-30, 60), rnd.choice([1, 2, 3]))
        hum = round(rnd.uniform(-1, 101), rnd.choice([1, 2, 3]))
        text, carried = _render(rnd, type_id, when, temp, hum)
        rows.append((0, i, text))
        expected[i] = (type_id, carried, temp, hum)
    msgs = spark.createDataFrame(rows, "topic_partition int, msg_offset long, payload string")
    got = {r.msg_offset: r for r in decode_with_outcome(msgs).collect()}
    for i, (type_id, when, temp, hum) in expected.items():
        r = got[i]
        assert r.decoded and r.reason is None, rows[i][2]
        assert (r.type_id, r.event_time, r.temperature, r.humidity) == (type_id, when, temp, hum), rows[i][2]
