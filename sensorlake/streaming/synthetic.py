"""An unbounded stream of synthetic readings at a set rate, stamped with the current time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.encode import encode_keyed_readings
from sensorlake.operators.enrich import small_enough_to_broadcast
from sensorlake.operators.synthetic import numbered_profiles, numbered_profiles_distributed, sample_measurements


def synthetic_reading_stream(spark: SparkSession, profiles: DataFrame, rows_per_second: int = 1, seed: int = 0) -> DataFrame:
    """Keyed JSON messages from Spark's rate source: one reading per generated row.

    The rate source's counter is the row id for the hashed draws, and its
    timestamp (the wall clock when the row was generated) is the event time.
    """
    k = profiles.count()
    if k == 0:
        raise ValueError("the profile table is empty: there is no device type to draw")
    if small_enough_to_broadcast(profiles):
        slots = F.broadcast(numbered_profiles(profiles))
    else:
        slots = numbered_profiles_distributed(profiles)
    ticks = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    rows = ticks.select(F.col("value").alias("row_id"), F.date_trunc("millisecond", "timestamp").alias("event_time"))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("row_id"), F.lit("device-type")), F.lit(k))
    with_profile = rows.withColumn("_slot", pick).join(slots, "_slot")
    readings = sample_measurements(with_profile, seed, keep=("type_id", "event_time"))
    return encode_keyed_readings(readings)
