"""Column expressions used across the library (all JVM-side, no Python UDFs)."""

from sensorlake.functions.scalars import (
    DOUBLE_MAX,
    clamp,
    epoch_millis,
    format_event_time,
    is_finite,
    json_number,
    json_string,
    message_key,
    parse_double_text,
    parse_int_text,
    parse_sql_timestamp,
    round_two_decimals,
    window_label,
)

__all__ = [
    "DOUBLE_MAX",
    "clamp",
    "epoch_millis",
    "format_event_time",
    "is_finite",
    "json_number",
    "json_string",
    "message_key",
    "parse_double_text",
    "parse_int_text",
    "parse_sql_timestamp",
    "round_two_decimals",
    "window_label",
]
