"""Reproducible synthetic readings, generated in parallel.

Every random draw is a hash of (seed, row id, purpose), so a row's values do
not depend on which task produces it: the same parameters give the same rows
under any partitioning.  Types are picked uniformly from the profile table;
temperature and humidity are independent normals (Box-Muller from two hashed
uniforms); humidity is clamped to [0, 100]; both are rounded to 2 decimals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions import clamp, round_two_decimals
from sensorlake.operators.enrich import small_enough_to_broadcast

_MANTISSA = 2**53
PROFILE_COLUMNS = ("temp_mean", "temp_sd", "hum_mean", "hum_sd")


def hashed_uniform(seed: int, row_id: str, purpose: str) -> Column:
    """A uniform draw in (0, 1) from the row id, the seed and a purpose tag."""
    h = F.xxhash64(F.lit(seed), F.col(row_id), F.lit(purpose))
    return (F.pmod(h, F.lit(_MANTISSA)).cast("double") + F.lit(0.5)) / F.lit(float(_MANTISSA))


def normal_pair(seed: int, row_id: str) -> tuple[Column, Column]:
    """Two independent standard normal draws (Box-Muller) for a row."""
    u1 = hashed_uniform(seed, row_id, "normal-radius")
    u2 = hashed_uniform(seed, row_id, "normal-angle")
    radius = F.sqrt(F.lit(-2.0) * F.log(u1))
    angle = F.lit(2.0 * math.pi) * u2
    return radius * F.cos(angle), radius * F.sin(angle)


def numbered_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles numbered 0..k-1 in type_id order (the uniform pick indexes these).

    For a small, size-checked table: one window over the whole table.
    """
    order = Window.orderBy("type_id")
    return profiles.select(
        (F.row_number().over(order) - 1).alias("_slot"), "type_id", *PROFILE_COLUMNS
    )


def numbered_profiles_distributed(profiles: DataFrame) -> DataFrame:
    """The same numbering for a table of any size, without a single-task window.

    Rows are range-partitioned by type_id and the partitioning is cut from its
    lineage (``checkpoint``), so that positions within partitions and the
    per-partition counts describe the same layout; a running sum over the
    (few) partition counts gives each partition's first slot.
    """
    laid_out = profiles.repartitionByRange("type_id").withColumn("_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_part").orderBy("type_id")
    counts = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    numbered = laid_out.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_first") + F.row_number().over(within) - 1).alias("_slot"), "type_id", *PROFILE_COLUMNS
    )


def sample_device_types(
    spark: SparkSession, profiles: DataFrame, n: int, seed: int, max_broadcast_rows: int | None = None
) -> DataFrame:
    """Rows 0..n-1, each with a uniformly drawn type and that type's profile.

    The numbered profile table is broadcast when its row count is within the
    bound; otherwise it is numbered without a single-task window and joined by
    a shuffle join.
    """
    k = profiles.count()
    if k == 0:
        raise ValueError("the profile table is empty: there is no device type to draw")
    small = small_enough_to_broadcast(profiles) if max_broadcast_rows is None else k <= max_broadcast_rows
    slots = F.broadcast(numbered_profiles(profiles)) if small else numbered_profiles_distributed(profiles)
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("row_id"), F.lit("device-type")), F.lit(k))
    picked = rows.withColumn("_slot", pick).join(slots, "_slot")
    return picked.select("row_id", "type_id", *PROFILE_COLUMNS)


def sample_measurements(rows: DataFrame, seed: int, keep: tuple[str, ...] = ("row_id", "type_id")) -> DataFrame:
    """Draw temperature and humidity for rows carrying a profile (and a ``row_id``)."""
    z_temp, z_hum = normal_pair(seed, "row_id")
    return rows.select(
        *keep,
        round_two_decimals(F.col("temp_mean") + F.col("temp_sd") * z_temp).alias("temperature"),
        round_two_decimals(clamp(F.col("hum_mean") + F.col("hum_sd") * z_hum, 0.0, 100.0)).alias("humidity"),
    )


def generate_readings(
    spark: SparkSession,
    profiles: DataFrame,
    n: int,
    start: str,
    interval_seconds: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """n typed readings, one per time step: event_time = start + i * interval (UTC)."""
    sampled = sample_measurements(sample_device_types(spark, profiles, n, seed), seed)
    step_us = int(round(interval_seconds * 1_000_000))
    start_us = F.unix_micros(F.to_timestamp(F.lit(start)))
    event_time = F.timestamp_micros(start_us + F.col("row_id") * F.lit(step_us))
    return sampled.select(event_time.alias("event_time"), "type_id", "temperature", "humidity")
