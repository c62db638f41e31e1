"""Call user code once for every closed window of a stream, with all its readings.

While a window is open, the stream's state keeps its readings in lists of
bounded length: one per topic partition and block of offsets.  New messages go
to new lists, so full ones are not written again, and a busy type is spread
over tasks.  Copies of a message meet in one list, which drops them when it
leaves, so no other state is needed to tell them.  When the watermark passes
the window's end, its lists leave the state together, and the function receives
the readings in batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.enrich import lookup_type_names, type_key
from sensorlake.operators.windows import (
    DEFAULT_WINDOW,
    STANDARD_OUTPUT,
    WindowFunction,
    apply_per_window,
    standard_window_function,
)
from sensorlake.plans.outputs import read_batches, write_batch_once
from sensorlake.session import fresh_dir, use_utc
from sensorlake.sources.payloads import READING_FIELDS
from sensorlake.sources.tables import read_table, stream_table, table_tasks
from sensorlake.streaming.runner import run_available
from sensorlake.streaming.summary import DEFAULT_DELAY, Lookup, windowed_valid_messages

#: A list holds the readings of at most this many consecutive offsets.
LIST_OFFSETS = 4096


def closed_window_readings(
    messages: DataFrame,
    dimension: DataFrame,
    window: str = DEFAULT_WINDOW,
    delay: str = DEFAULT_DELAY,
    spread: int | None = None,
    deduplicate: bool = True,
    lookup: Lookup = lookup_type_names,
) -> DataFrame:
    """Lists of named readings, one per message, emitted once when their window has closed."""
    named = lookup(windowed_valid_messages(messages, window, delay, spread, deduplicate=False), dimension)
    block = F.floor(F.col("msg_offset") / LIST_OFFSETS).alias("block")
    reading = F.struct("msg_offset", type_key().alias("type_name"), *READING_FIELDS)
    lists = named.groupBy("window", "topic_partition", block).agg(F.collect_list(reading).alias("readings"))
    if not deduplicate:
        return lists.select("readings")
    ordered = lists.select(F.sort_array("readings").alias("readings"))

    def first_copy(reading: Column, place: Column) -> Column:
        return ~F.get("readings", place - 1)["msg_offset"].eqNullSafe(reading["msg_offset"])

    return ordered.select(F.filter("readings", first_copy).alias("readings"))


def window_apply_writer(
    readings: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    func: WindowFunction = standard_window_function,
    schema: T.StructType | str = STANDARD_OUTPUT,
    window: str = DEFAULT_WINDOW,
    tasks: int | None = None,
):
    """Writer that calls ``func`` (see ``apply_per_window``) for the closed windows and appends its rows; not started."""

    def write(batch: DataFrame, batch_id: int) -> None:
        closed = batch.select(F.inline("readings"))
        write_batch_once(apply_per_window(closed, func, schema, window, tasks=tasks), out_dir, batch_id)

    return readings.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write)


def stream_window_apply(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    func: WindowFunction = standard_window_function,
    schema: T.StructType = STANDARD_OUTPUT,
) -> DataFrame:
    """Apply ``func`` to every closed minute and type name of the stored topic; by default the standard summary."""
    use_utc(spark)
    base = out_dir or fresh_dir(spark, "stream_window_apply")
    messages = stream_table(spark, tables_dir, "sensor_messages")
    dimension = read_table(spark, tables_dir, "device_types")
    tasks = table_tasks(spark, tables_dir, "sensor_messages")
    readings = closed_window_readings(messages, dimension, spread=tasks)
    run_available(window_apply_writer(readings, f"{base}/out", f"{base}/checkpoint", func, schema, tasks=tasks))
    return read_batches(spark, f"{base}/out", schema)
