"""Synthetic readings: exact shape, reproducibility under any partitioning, and moments."""

import math
import os

from pyspark.sql import functions as F

from sensorlake.operators.synthetic import generate_readings, sample_device_types, sample_measurements
from sensorlake.sources.tables import read_table


def _profiles(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "device_profiles")


def test_same_rows_under_any_partitioning(spark, data_dir):
    profiles = _profiles(spark, data_dir)
    a = generate_readings(spark, profiles, 5000, "2026-03-02 00:00:00", 1.0, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = generate_readings(spark, profiles.repartition(5), 5000, "2026-03-02 00:00:00", 1.0, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    other = generate_readings(spark, profiles, 5000, "2026-03-02 00:00:00", 1.0, seed=8)
    assert a.exceptAll(other).count() > 0


def test_one_row_per_time_step(spark, data_dir):
    rows = generate_readings(spark, _profiles(spark, data_dir), 1000, "2026-03-02 00:00:00", 0.5, seed=1)
    stats = rows.agg(
        F.count("*").alias("n"),
        F.countDistinct("event_time").alias("times"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.sum(F.when(F.col("temperature").isNull() | F.col("humidity").isNull(), 1).otherwise(0)).alias("nulls"),
        F.min("humidity").alias("hmin"),
        F.max("humidity").alias("hmax"),
    ).first()
    assert stats.n == 1000 and stats.times == 1000 and stats.nulls == 0
    assert str(stats.first) == "2026-03-02 00:00:00"
    assert str(stats.last) == "2026-03-02 00:08:19.500000"
    assert 0.0 <= stats.hmin and stats.hmax <= 100.0


def test_type_counts_and_moments_within_bounds(spark, data_dir):
    profiles = _profiles(spark, data_dir)
    n = 200_000
    k = profiles.count()
    sampled = sample_measurements(sample_device_types(spark, profiles, n, seed=3), seed=3)
    per_type = (
        sampled.join(profiles, "type_id")
        .groupBy("type_id", "temp_mean", "temp_sd", "hum_mean", "hum_sd")
        .agg(
            F.count("*").alias("c"),
            F.avg("temperature").alias("t_avg"),
            F.stddev("temperature").alias("t_sd"),
            F.avg("humidity").alias("h_avg"),
            F.stddev("humidity").alias("h_sd"),
        )
        .collect()
    )
    assert len(per_type) == k
    p = 1.0 / k
    sigma = math.sqrt(n * p * (1 - p))
    for row in per_type:
        assert abs(row.c - n * p) <= 5 * sigma
        assert abs(row.t_avg - row.temp_mean) <= 5 * row.temp_sd / math.sqrt(row.c)
        assert abs(row.t_sd - row.temp_sd) <= 0.25 * row.temp_sd
        # Humidity moments hold only where clamping to [0, 100] rarely bites.
        if row.hum_mean - 3 * row.hum_sd > 0 and row.hum_mean + 3 * row.hum_sd < 100:
            assert abs(row.h_avg - row.hum_mean) <= 5 * row.hum_sd / math.sqrt(row.c)
            assert abs(row.h_sd - row.hum_sd) <= 0.25 * row.hum_sd


def test_large_profile_tables_take_the_shuffle_path_with_the_same_rows(spark, data_dir):
    from sensorlake.operators.synthetic import numbered_profiles, numbered_profiles_distributed

    profiles = _profiles(spark, data_dir).repartition(4)
    small = numbered_profiles(profiles)
    spread = numbered_profiles_distributed(profiles)
    assert sorted(small.collect()) == sorted(spread.collect())
    a = sample_device_types(spark, profiles, 3000, seed=5)
    b = sample_device_types(spark, profiles, 3000, seed=5, max_broadcast_rows=0)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fitted_profiles_cover_known_types_only(spark, tmp_path):
    import datetime as dt

    from sensorlake.plans.synthetic import fit_device_profiles

    t = dt.datetime(2026, 3, 2)
    rows = [(1, t, 20.0, 40.0), (1, t, 24.0, 40.0), (2, t, 5.5, 0.0), (3, t, float("nan"), 1.0), (9, t, 1.0, 1.0), (None, t, 1.0, 1.0)]
    schema = "type_id int, event_time timestamp, temperature double, humidity double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    types = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "id int, type_name string")
    types.write.parquet(str(tmp_path / "device_types.parquet"))
    got = sorted(map(tuple, fit_device_profiles(spark, str(tmp_path)).collect()))
    assert got == [(1, 22.0, 2.0, 40.0, 0.0), (2, 5.5, 0.0, 0.0, 0.0)]
