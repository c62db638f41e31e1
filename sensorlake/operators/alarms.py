"""Periods in which a device type's readings lie outside its normal range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.enrich import small_enough_to_broadcast

#: A reading is abnormal beyond this many standard deviations, and a margin for rounding.
DEVIATIONS = 3
MARGIN = 0.000001


def _change(*keys: str) -> Column:
    """1 where ``abnormal`` differs from the row before, or where there is none."""
    before = F.lag("abnormal").over(Window.partitionBy(*keys).orderBy("moment"))
    return F.when(before == F.col("abnormal"), 0).otherwise(1)


def abnormal_periods(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per type, measure and unbroken run of abnormal moments, as long as it can be.

    ``readings`` are valid ones; types without a profile are not judged.
    Moments of one hour are first joined into stretches of one kind, and only
    these meet in the task of their type, so a busy type costs no more than its
    changes and hours.
    """
    known = F.broadcast(profiles) if small_enough_to_broadcast(profiles) else profiles
    measures = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.abs(F.col(name) - F.col(f"{short}_mean")).alias("distance"),
                 (DEVIATIONS * F.col(f"{short}_sd") + MARGIN).alias("allowed"))
        for name, short in (("temperature", "temp"), ("humidity", "hum"))
    ])
    moment = F.date_trunc("millisecond", "event_time").alias("moment")
    each = readings.join(known, "type_id").select("type_id", moment, F.inline(measures))
    outside = F.when(F.col("distance") > F.col("allowed"), F.col("distance"))
    moments = each.groupBy("type_id", "measure", "moment").agg(F.count(outside).alias("n"), F.max(outside).alias("peak"))
    moments = moments.withColumn("abnormal", F.col("n") > 0).withColumn("hour", F.date_trunc("hour", "moment"))

    for keys in (["type_id", "measure", "hour"], ["type_id", "measure"]):
        nth = F.sum("change").over(Window.partitionBy(*keys).orderBy("moment"))
        stretches = moments.withColumn("change", _change(*keys)).withColumn("nth", nth).groupBy(*keys, "nth", "abnormal")
        moments = stretches.agg(F.min("moment").alias("moment"), F.sum("n").alias("n"), F.max("peak").alias("peak"))
    after = F.lead("moment").over(Window.partitionBy("type_id", "measure").orderBy("moment")).alias("normal_from")
    periods = moments.select("type_id", "measure", "abnormal", F.col("moment").alias("abnormal_from"), after,
                             F.col("n").alias("n_readings"), F.col("peak").alias("peak_deviation"))
    return periods.filter("abnormal").drop("abnormal")
