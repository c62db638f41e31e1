"""Lenient decoding of JSON reading payloads.

A payload decodes when, ignoring surrounding white space, it is exactly one JSON
object.  Every field is first read as text and then converted on its own, so
one malformed field becomes NULL without spoiling the others:

* ``type_id``     an integer within INT range (number or text); otherwise NULL
* ``event_time``  'yyyy-MM-dd HH:mm:ss[.f{1,9}]' read as UTC, truncated to ms
* ``temperature``, ``humidity``  a number, or NaN / Infinity, bare or quoted

Extra keys are ignored; key order and spacing do not matter.  NULL payloads
(tombstones), empty text, non-JSON text, truncated JSON, ``null``, arrays and
scalars decode to nothing and are reported separately.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import is_finite, parse_double_text, parse_int_text, parse_sql_timestamp

READING_FIELDS = ("type_id", "event_time", "temperature", "humidity")
RAW_PAYLOAD = T.StructType([T.StructField(f, T.StringType()) for f in READING_FIELDS])
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
JSON_WHITESPACE = " \t\r\n"

# Reasons a decoded reading cannot be aggregated, checked in this order.
REJECT_REASONS = ("event_time", "temperature", "humidity")


def _one_object(text: Column, element: T.DataType, end: Callable[[Column], Column]) -> Column:
    """``text`` parsed as ``element`` when it is exactly one JSON object, else NULL.

    Spark's parser ignores what follows the first value.  So the text is parsed
    as the first of two array elements, the second of which holds a hash of the
    text under the key ``_end``: that one is only found, and found second, when
    nothing else stands before or after the object.
    """
    mark = F.xxhash64(text).cast("string")
    framed = F.concat(F.lit("["), text, F.lit(',{"_end":"'), mark, F.lit('"}]'))
    parsed = F.from_json(framed, T.ArrayType(element), JSON_OPTIONS)
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    whole = trimmed.startswith("{") & trimmed.endswith("}") & (F.size(parsed) == 2) & (end(F.get(parsed, F.lit(1))) == mark)
    return F.when(whole, F.get(parsed, F.lit(0)))


def one_json_object(text: Column, fields: T.StructType) -> Column:
    """The ``fields`` of a text that is exactly one JSON object, else NULL."""
    marked = T.StructType([*fields.fields, T.StructField("_end", T.StringType())])
    return _one_object(text, marked, lambda last: last["_end"])


def json_object_fields(text: Column) -> Column:
    """Every top-level key of a text that is exactly one JSON object, with the JSON type of its value; else NULL."""
    values = T.MapType(T.StringType(), T.VariantType())
    parsed = _one_object(text, values, lambda last: F.try_variant_get(last["_end"], "$", "string"))
    return F.transform(F.map_entries(parsed), lambda entry: F.struct(
        entry["key"].alias("field"), _json_type(F.schema_of_variant(entry["value"])).alias("json_type")))


def _json_type(schema: Column) -> Column:
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    found = F.when(schema.isNull(), F.lit("null"))
    for start, name in names.items():
        found = found.when(schema.startswith(start), F.lit(name))
    return found.otherwise(F.lit("number"))


def decode_payload_columns(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``decoded`` (payload is one JSON object) and the four typed reading fields.

    The result is emitted through a one-row ``inline`` generator.  Predicates of
    later steps (``decoded``, validity, reasons) cannot be pushed beneath a
    generator, so the JSON parser runs exactly once per message, after any
    repartitioning of the input, instead of once in a pushed-down filter (in
    the scan's tasks) and again in the projection.
    """
    # Only this tells a bare NaN from one in quotes within a text; it is evaluated for rows that hold either.
    special = F.from_json(F.col(payload), "temperature double, humidity double", JSON_OPTIONS)
    parsed = (
        df.withColumn("_raw", one_json_object(F.col(payload), RAW_PAYLOAD))
        .withColumn("decoded", F.col("_raw").isNotNull())
        .withColumn("type_id", parse_int_text(F.col("_raw.type_id")))
        .withColumn("event_time", parse_sql_timestamp(F.col("_raw.event_time")))
        .withColumn("temperature", parse_double_text(F.col("_raw.temperature"), special["temperature"]))
        .withColumn("humidity", parse_double_text(F.col("_raw.humidity"), special["humidity"]))
        .drop("_raw")
    )
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def valid_reading() -> Column:
    """A reading that can be aggregated: a time and two finite measures (type may be NULL)."""
    return F.col("event_time").isNotNull() & is_finite("temperature") & is_finite("humidity")


def reject_reason() -> Column:
    """First failing check of a decoded reading, or NULL when it is valid."""
    return (
        F.when(F.col("event_time").isNull(), F.lit("event_time"))
        .when(~F.coalesce(is_finite("temperature"), F.lit(False)), F.lit("temperature"))
        .when(~F.coalesce(is_finite("humidity"), F.lit(False)), F.lit("humidity"))
    )


def spread_for_decoding(messages: DataFrame) -> DataFrame:
    """Spread a batch scan over all cores before the CPU-heavy decode.

    A store with few large row groups yields fewer input partitions than the
    cluster has cores; those rows are then redistributed round-robin.  A scan
    of many files already has enough partitions and is left alone.
    """
    spark = messages.sparkSession
    if messages.isStreaming:
        return messages
    try:
        cores = spark.sparkContext.defaultParallelism
        partitions = messages.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's own splits.
        return messages
    if partitions < cores:
        return messages.repartition(cores)
    return messages


def decode_with_outcome(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every message once and classify it.

    Columns: topic_partition, msg_offset, the ``keep`` columns, the four reading
    fields, ``decoded``, ``reason`` (NULL for a valid reading) and ``payload``
    (kept only for messages that are not valid readings, so valid rows stay narrow).
    """
    cols = ("topic_partition", "msg_offset", *keep, "payload")
    narrow = decode_payload_columns(spread_for_decoding(messages.select(*cols)))
    reason = F.when(F.col("decoded"), reject_reason())
    ok = F.col("decoded") & reason.isNull()
    return narrow.select(
        "topic_partition",
        "msg_offset",
        *keep,
        *READING_FIELDS,
        "decoded",
        reason.alias("reason"),
        F.when(~ok, F.col("payload")).alias("payload"),
    )


def distinct_messages(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per (topic_partition, msg_offset); rows sharing that pair are copies.

    A live topic never repeats a (partition, offset), so readers of one can pass
    ``deduplicate=False`` and skip the shuffle; stored exports may hold copies.
    """
    return messages.dropDuplicates(["topic_partition", "msg_offset"]) if deduplicate else messages


def _outcomes(messages: DataFrame) -> DataFrame:
    return messages if "reason" in messages.columns else decode_with_outcome(messages)


def decode_messages(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Decoded readings, one per distinct message whose payload is a JSON object.

    Decoding happens before de-duplication so that only the narrow typed
    columns, not the payload text, cross the shuffle.  ``messages`` may be raw
    messages or the output of ``decode_with_outcome``.
    """
    out = _outcomes(messages)
    return distinct_messages(
        out.filter("decoded").select("topic_partition", "msg_offset", *READING_FIELDS), deduplicate
    )


def valid_readings(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct decoded messages that pass the validity checks."""
    out = _outcomes(messages)
    return distinct_messages(
        out.filter(F.col("decoded") & F.col("reason").isNull()).select(
            "topic_partition", "msg_offset", *READING_FIELDS
        ),
        deduplicate,
    )


def rejected_messages(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Decoded messages that fail a validity check, with the payload and the reason."""
    out = _outcomes(messages)
    bad = out.filter(F.col("reason").isNotNull())
    return distinct_messages(bad.select("topic_partition", "msg_offset", "payload", "reason"), deduplicate)


def unparsable_messages(messages: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Distinct messages whose payload yields no reading at all (tombstones included)."""
    out = _outcomes(messages)
    return distinct_messages(
        out.filter(~F.col("decoded")).select("topic_partition", "msg_offset", "payload"), deduplicate
    )
