"""Jobs over the stored topic's raw messages: decoding and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.sql_files import load_sql
from sensorlake.session import use_utc
from sensorlake.sources.payloads import (
    READING_FIELDS,
    decode_messages,
    distinct_messages,
    json_object_fields,
    rejected_messages,
    unparsable_messages,
)
from sensorlake.sources.tables import read_table, table_tasks


def decode_json_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed reading per distinct message whose payload is a JSON object."""
    use_utc(spark)
    decoded = decode_messages(read_table(spark, tables_dir, "sensor_messages"))
    return decoded.select("topic_partition", "msg_offset", *READING_FIELDS)


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: decoded messages that cannot be aggregated, with the first failing check."""
    use_utc(spark)
    return rejected_messages(read_table(spark, tables_dir, "sensor_messages"))


def unparsable_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose payload yields no reading: tombstones, non-JSON, null, arrays, empty."""
    use_utc(spark)
    return unparsable_messages(read_table(spark, tables_dir, "sensor_messages"))


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the payloads carry, with which JSON types, in how many messages, and from when to when."""
    use_utc(spark)
    messages = read_table(spark, tables_dir, "sensor_messages").select("topic_partition", "msg_offset", "broker_time", "payload")
    # Copies are told by sorting, so each task gets a bounded share, and texts, which are smaller than their lists of fields.
    dealt = messages.repartition(table_tasks(spark, tables_dir, "sensor_messages"), "topic_partition", "msg_offset")
    fields = F.array_distinct(json_object_fields(F.col("payload")))
    each = distinct_messages(dealt).select("broker_time", F.inline(fields))
    return each.groupBy("field", "json_type").agg(
        F.count("*").alias("n_messages"), F.min("broker_time").alias("first_seen"), F.max("broker_time").alias("last_seen")
    )


# DuckDB statement of the decoding rules over a view ``sensor_messages``; the
# queries below extend it.  Bare NaN/Infinity tokens are quoted first because
# DuckDB's JSON reader rejects them while the decoder accepts them.
DECODED_MESSAGES_CTE = r"""
WITH msgs AS (
    SELECT DISTINCT topic_partition, msg_offset, broker_time, payload FROM sensor_messages
),
prep AS (
    SELECT topic_partition, msg_offset, broker_time, payload,
           regexp_replace(payload, '([:\[,]\s*)(-?Infinity|NaN)(\s*[,}\]])', '\1"\2"\3', 'g') AS j
    FROM msgs
),
checked AS (
    SELECT topic_partition, msg_offset, broker_time, payload,
           regexp_matches(payload, '^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$') AS framed,
           CASE WHEN json_valid(j) THEN j END AS vj
    FROM prep
),
parsed AS (
    SELECT topic_partition, msg_offset, broker_time, payload, vj,
           coalesce(framed AND json_type(vj) = 'OBJECT', false) AS decoded
    FROM checked
),
raw AS (
    SELECT topic_partition, msg_offset, broker_time, payload, decoded,
           json_extract_string(obj, '$.type_id') AS t_id,
           json_extract_string(obj, '$.event_time') AS t_time,
           json_extract_string(obj, '$.temperature') AS t_temp,
           json_extract_string(obj, '$.humidity') AS t_hum
    FROM (SELECT *, CASE WHEN decoded THEN vj END AS obj FROM parsed)
),
decoded AS (
    SELECT topic_partition, msg_offset, broker_time, payload, decoded,
           CASE WHEN regexp_full_match(t_id, '-?[0-9]+') THEN TRY_CAST(t_id AS INTEGER) END AS type_id,
           CASE WHEN regexp_full_match(t_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
                THEN date_trunc('millisecond', TRY_CAST(t_time AS TIMESTAMP)) END AS event_time,
           CASE WHEN regexp_full_match(t_temp, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')
                THEN TRY_CAST(t_temp AS DOUBLE) END AS temperature,
           CASE WHEN regexp_full_match(t_hum, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity)')
                THEN TRY_CAST(t_hum AS DOUBLE) END AS humidity
    FROM raw
),
outcome AS (
    SELECT *,
           CASE WHEN NOT decoded THEN NULL
                WHEN event_time IS NULL THEN 'event_time'
                WHEN NOT coalesce(isfinite(temperature), false) THEN 'temperature'
                WHEN NOT coalesce(isfinite(humidity), false) THEN 'humidity' END AS reason
    FROM decoded
)
"""

DECODED_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
SELECT topic_partition, msg_offset, type_id, event_time, temperature, humidity
FROM outcome WHERE decoded
"""

REJECTED_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
SELECT topic_partition, msg_offset, payload, reason
FROM outcome WHERE decoded AND reason IS NOT NULL
"""

UNPARSABLE_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
SELECT topic_partition, msg_offset, payload
FROM outcome WHERE NOT decoded
"""

VALID_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
SELECT topic_partition, msg_offset, type_id, event_time, temperature, humidity
FROM outcome WHERE decoded AND reason IS NULL
"""

TOPIC_WINDOW_SUMMARY_SQL = DECODED_MESSAGES_CTE + """
, valid AS (
    SELECT type_id, date_trunc('minute', event_time) AS window_start, temperature, humidity
    FROM outcome WHERE decoded AND reason IS NULL
)
SELECT v.window_start AS window_start,
       strftime(v.window_start, '%H:%M') AS window_time,
       coalesce(d.type_name, 'UNKNOWN') AS type_name,
       CAST(printf('%.2f', CAST(sum(CAST(v.temperature AS DECIMAL(28, 10))) AS DOUBLE) / count(*)) AS DOUBLE) AS avg_temperature,
       CAST(printf('%.2f', median(v.humidity)) AS DOUBLE) AS median_humidity
FROM valid AS v
LEFT JOIN device_types AS d ON v.type_id = d.id
GROUP BY v.window_start, coalesce(d.type_name, 'UNKNOWN')
"""

# The windows a streaming run over the whole topic emits: those whose end is at
# or before the final watermark (largest valid event time minus 5 seconds).
CLOSED_TOPIC_WINDOWS_SQL = f"""
SELECT * FROM ({TOPIC_WINDOW_SUMMARY_SQL}) AS s
WHERE s.window_start + INTERVAL 60 SECOND <= (
    SELECT max(event_time) - INTERVAL 5 SECOND FROM ({VALID_MESSAGES_SQL}) AS v
)
"""

# The same, each reading under the name that its type had at the message's broker time.
LIVE_NAMES_WINDOWS_SQL = f"""
WITH periods AS ({load_sql("dimension_history")}),
valid AS ({DECODED_MESSAGES_CTE}
    SELECT type_id, timezone('UTC', broker_time) AS broker_time, event_time, temperature, humidity
    FROM outcome WHERE decoded AND reason IS NULL
)
SELECT date_trunc('minute', event_time) AS window_start,
       strftime(date_trunc('minute', event_time), '%H:%M') AS window_time,
       coalesce(p.type_name, 'UNKNOWN') AS type_name,
       CAST(printf('%.2f', CAST(sum(CAST(v.temperature AS DECIMAL(28, 10))) AS DOUBLE) / count(*)) AS DOUBLE) AS avg_temperature,
       CAST(printf('%.2f', median(v.humidity)) AS DOUBLE) AS median_humidity
FROM valid AS v
LEFT JOIN periods AS p ON v.type_id = p.id
     AND (p.valid_from IS NULL OR p.valid_from <= v.broker_time) AND (p.valid_to IS NULL OR v.broker_time < p.valid_to)
WHERE date_trunc('minute', event_time) + INTERVAL 60 SECOND <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM valid)
GROUP BY 1, 2, 3
"""

# Quarantined messages per reason when the whole topic arrives as one micro-batch.
QUARANTINE_COUNTS_SQL = DECODED_MESSAGES_CTE + """
SELECT 0 AS batch_id, coalesce(reason, 'unparsable') AS reason, count(*) AS n_messages
FROM outcome WHERE NOT decoded OR reason IS NOT NULL GROUP BY ALL
"""

LATEST_READINGS_SQL = DECODED_MESSAGES_CTE + """
SELECT o.type_id, coalesce(d.type_name, 'UNKNOWN') AS type_name, o.event_time, o.temperature, o.humidity
FROM outcome AS o LEFT JOIN device_types AS d ON o.type_id = d.id
WHERE o.decoded AND o.reason IS NULL AND o.type_id IS NOT NULL AND o.event_time <= timezone('UTC', o.broker_time)
QUALIFY row_number() OVER (PARTITION BY o.type_id
                           ORDER BY o.event_time DESC, o.broker_time DESC, o.topic_partition DESC, o.msg_offset DESC) = 1
"""
