"""The approximate median stays within its rank-error bound and is exact for small groups."""

import os

from pyspark.sql import functions as F

from sensorlake.operators.windows import keyed_by_window
from sensorlake.plans.summaries import approx_window_median, enriched_archive


def test_rank_error_bound_against_brute_force(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    approx = approx_window_median(spark, tables)
    keyed = keyed_by_window(enriched_archive(spark, tables)).select(
        F.col("window.start").alias("window_start"), "type_name", "humidity"
    )
    checked = (
        keyed.join(approx, ["window_start", "type_name"])
        .groupBy("window_start", "type_name", "n_readings", "approx_median_humidity")
        .agg(
            F.count("*").alias("n"),
            F.sum((F.col("humidity") < F.col("approx_median_humidity")).cast("int")).alias("below"),
            F.sum((F.col("humidity") > F.col("approx_median_humidity")).cast("int")).alias("above"),
            F.sum((F.col("humidity") == F.col("approx_median_humidity")).cast("int")).alias("equal"),
        )
    )
    rows = checked.collect()
    assert rows
    for r in rows:
        assert r.n == r.n_readings
        assert r.equal >= 1
        assert r.below <= r.n / 2 + 0.01 * r.n and r.above <= r.n / 2 + 0.01 * r.n
        if r.n < 50:
            assert r.below <= r.n // 2 and r.above <= r.n // 2
