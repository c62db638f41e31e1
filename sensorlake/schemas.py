"""Declared schemas.  Nothing in the library infers a schema from data."""

from pyspark.sql import types as T

# Raw topic records as a topic reader returns them (one per delivered message).
SENSOR_MESSAGES = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Typed readings: the fields of one JSON payload.
SENSOR_READINGS = T.StructType(
    [
        T.StructField("type_id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)

# The device-type dimension (primary key id, name at most 100 characters).
DEVICE_TYPES = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("type_name", T.StringType()),
    ]
)

DEVICE_TYPE_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("type_name", T.StringType()),
    ]
)

DEVICE_PROFILES = T.StructType(
    [
        T.StructField("type_id", T.IntegerType()),
        T.StructField("temp_mean", T.DoubleType()),
        T.StructField("temp_sd", T.DoubleType()),
        T.StructField("hum_mean", T.DoubleType()),
        T.StructField("hum_sd", T.DoubleType()),
    ]
)

# One window summary row, as stored and as carried (JSON) on the output topic.
WINDOW_SUMMARY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_time", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("median_humidity", T.DoubleType()),
    ]
)

AGGREGATE_RECORD = T.StructType(
    [
        T.StructField("window_time", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("median_humidity", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "sensor_messages": SENSOR_MESSAGES,
    "sensor_readings": SENSOR_READINGS,
    "device_types": DEVICE_TYPES,
    "device_type_changes": DEVICE_TYPE_CHANGES,
    "device_profiles": DEVICE_PROFILES,
}
