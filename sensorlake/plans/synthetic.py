"""Synthetic reading jobs: a typed table of any size and its keyed message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.encode import encode_keyed_readings
from sensorlake.operators.synthetic import generate_readings, sample_device_types, sample_measurements
from sensorlake.plans.outputs import write_parquet
from sensorlake.plans.summaries import valid_archive_readings
from sensorlake.session import fresh_dir, use_utc
from sensorlake.sources.tables import read_table
from sensorlake.sources.topic import publish_to_folder

DEFAULT_START = "2026-03-02 00:00:00"
DEFAULT_SEED = 42


def archive_size(spark: SparkSession, tables_dir: str) -> int:
    """Row count of the reading archive: the default size of a synthetic twin."""
    return read_table(spark, tables_dir, "sensor_readings").count()


def sample_device_type(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows 0..n-1 with a uniformly drawn device type and its profile."""
    n = archive_size(spark, tables_dir) if n is None else n
    return sample_device_types(spark, read_table(spark, tables_dir, "device_profiles"), n, seed)


def sample_measurement(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Temperature and humidity drawn for the rows of ``sample_device_type``."""
    return sample_measurements(sample_device_type(spark, tables_dir, n, seed), seed)


def generate_events(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    start: str = DEFAULT_START,
    interval_seconds: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """A typed synthetic reading table (default: as many rows as the archive)."""
    use_utc(spark)
    n = archive_size(spark, tables_dir) if n is None else n
    profiles = read_table(spark, tables_dir, "device_profiles")
    return generate_readings(spark, profiles, n, start, interval_seconds, seed)


def synthetic_event_feed(
    spark: SparkSession,
    tables_dir: str,
    n: int | None = None,
    start: str = DEFAULT_START,
    interval_seconds: float = 1.0,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """The producer job: synthetic readings published as keyed JSON messages to a folder."""
    readings = generate_events(spark, tables_dir, n, start, interval_seconds, seed)
    path = out_dir or fresh_dir(spark, "synthetic_feed")
    publish_to_folder(encode_keyed_readings(readings), path)
    return spark.read.parquet(path)


def fit_device_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Measure each known device type's profile in the reading archive and write the profile table.

    Means and population standard deviations over the type's valid readings; a
    deviation below 1e-6 is only rounding noise and counts as 0.  Types without
    a valid reading get no profile.
    """
    use_utc(spark)
    known = read_table(spark, tables_dir, "device_types").select(F.col("id").alias("type_id"))
    measured = valid_archive_readings(spark, tables_dir).groupBy("type_id").agg(
        F.avg("temperature").alias("temp_mean"),
        F.stddev_pop("temperature").alias("temp_sd"),
        F.avg("humidity").alias("hum_mean"),
        F.stddev_pop("humidity").alias("hum_sd"),
    )
    steady = {c: F.when(F.col(c) < 1e-6, 0.0).otherwise(F.col(c)) for c in ("temp_sd", "hum_sd")}
    return write_parquet(measured.join(known, "type_id", "left_semi").withColumns(steady), spark, out_dir, "device_profiles")
