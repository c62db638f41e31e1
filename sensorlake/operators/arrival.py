"""Record-at-a-time watermark semantics, computed in bulk.

A record-at-a-time engine reading the topic in arrival order (broker time,
then partition, then offset) holds a watermark equal to the largest event time
seen so far minus the delay, and drops a reading whose window has already
ended at or before that watermark.  This module reproduces that outcome for a
whole stored topic without replaying it row by row.

The readings are dealt over tasks by ranges of arrival order and sorted there.
A task carries the largest event time along as it goes; what earlier ranges
saw is added from one row per range.  Ranges are cut within a burst of
arrivals too, as no two messages share partition and offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.plans.outputs import write_parquet
from sensorlake.session import ship_library

ARRIVAL_ORDER = ("broker_time", "topic_partition", "msg_offset")


def _seconds(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))


def _with_earlier_maximum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append to each row the largest ``_event_us`` of those before it in the task, NULL for the first."""
    first = seen = np.iinfo(np.int64).min
    for batch in batches:
        running = np.maximum.accumulate(np.append(seen, batch.column("_event_us").to_numpy()))
        seen = running[-1]
        yield batch.append_column("_before_us", pa.array(running[:-1], mask=running[:-1] == first))


def prior_event_time(readings: DataFrame) -> DataFrame:
    """Add ``prior_max``: the largest event time among readings strictly earlier in arrival order.

    The readings are written once, in arrival order, to the shared work folder.
    """
    spark = readings.sparkSession
    ship_library(spark)
    ordered = readings.withColumn("_event_us", F.unix_micros("event_time")).repartitionByRange(*ARRIVAL_ORDER)
    ordered = ordered.sortWithinPartitions(*ARRIVAL_ORDER).withColumn("_range", F.spark_partition_id())
    schema = T.StructType([*ordered.schema, T.StructField("_before_us", T.LongType())])
    placed = write_parquet(ordered.mapInArrow(_with_earlier_maximum, schema), spark, None, "arrival_order")
    # One row per range, at most as many as there are shuffle partitions.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.max("_event_us").alias("_max_us"))
    ranges = ranges.select("_range", F.max("_max_us").over(earlier).alias("_ranges_us"))
    prior = F.timestamp_micros(F.greatest("_before_us", "_ranges_us"))
    return placed.join(F.broadcast(ranges), "_range").select(*readings.columns, prior.alias("prior_max"))


def arrival_watermarks(readings: DataFrame, delay_seconds: int = 5, window_seconds: int = 60) -> DataFrame:
    """Add ``window_start``, ``watermark`` (NULL for the first reading) and ``late``.

    ``readings`` holds valid readings with ``broker_time``, ``topic_partition``,
    ``msg_offset`` and ``event_time``, one row per message.
    """
    out = prior_event_time(readings)
    out = out.withColumn("watermark", F.col("prior_max") - _seconds(delay_seconds)).drop("prior_max")
    out = out.withColumn("window_start", F.window("event_time", f"{window_seconds} seconds").start)
    late = (F.col("window_start") + _seconds(window_seconds)) <= F.col("watermark")
    return out.withColumn("late", F.coalesce(late, F.lit(False)))


def needed_delays(readings: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Per watermark delay in whole seconds: how many readings need exactly that one to be in time, and how many more.

    A reading needs the smallest delay with which its window is still open when it arrives.
    """
    window_end = F.window("event_time", f"{window_seconds} seconds")["end"]
    behind = F.unix_micros("prior_max") - F.unix_micros(window_end)
    delay = F.when(behind >= 0, F.floor(behind / 1_000_000) + 1).otherwise(F.lit(0)).cast("long")
    counts = prior_event_time(readings.select(*ARRIVAL_ORDER, "event_time")).groupBy(delay.alias("delay_seconds")).agg(F.count("*").alias("n_readings"))
    # One row per delay that occurs; ordered by one task.
    longer = Window.orderBy("delay_seconds").rowsBetween(1, Window.unboundedFollowing)
    return counts.withColumn("late_readings", F.coalesce(F.sum("n_readings").over(longer), F.lit(0)))


def final_watermark(readings: DataFrame, delay_seconds: int = 5) -> DataFrame:
    """One row: the largest event time minus the delay (where open windows start)."""
    return readings.agg((F.max("event_time") - _seconds(delay_seconds)).alias("final_watermark"))
