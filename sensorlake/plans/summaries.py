"""Window-summary jobs over the reading archive and over the stored topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.operators import alarms
from sensorlake.operators.enrich import lookup_type_names, type_key
from sensorlake.operators.windows import (
    DEFAULT_WINDOW,
    SUMMARY_COLUMNS,
    apply_per_window,
    approx_median_windows,
    summarize_hot_windows,
    summarize_windows,
)
from sensorlake.plans.outputs import write_parquet
from sensorlake.session import use_utc
from sensorlake.sources.payloads import (
    decode_with_outcome,
    rejected_messages,
    valid_reading,
    valid_readings,
)
from sensorlake.sources.tables import read_table


def valid_archive_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows with a time and finite measures; every repeated row counts."""
    readings = read_table(spark, tables_dir, "sensor_readings")
    return readings.filter(valid_reading())


def enriched_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid archive readings with their device-type name (NULL for misses)."""
    dim = read_table(spark, tables_dir, "device_types")
    return lookup_type_names(valid_archive_readings(spark, tables_dir), dim)


def window_summary(spark: SparkSession, tables_dir: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Unwritten summary of the archive: the plan shared by the archive jobs."""
    use_utc(spark)
    return summarize_windows(enriched_archive(spark, tables_dir), window=window)


def batch_window_summary(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, window: str = DEFAULT_WINDOW
) -> DataFrame:
    """Backfill: per UTC minute and type name, mean temperature and exact median humidity.

    Reads ``sensor_readings`` and ``device_types``, writes the aggregates as a
    Parquet table and returns it.
    """
    return write_parquet(window_summary(spark, tables_dir, window), spark, out_dir, "window_summary")


def hourly_window_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The archive summary over UTC hours instead of minutes."""
    return batch_window_summary(spark, tables_dir, out_dir, window="1 hour")


def hot_group_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None, window: str = DEFAULT_WINDOW) -> DataFrame:
    """The archive summary for groups of any size: exact medians without a group's values in one task's memory."""
    use_utc(spark)
    return write_parquet(summarize_hot_windows(enriched_archive(spark, tables_dir), window), spark, out_dir, "hot_group_summary")


def topic_valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of the stored topic, one per distinct message."""
    return valid_readings(read_table(spark, tables_dir, "sensor_messages"))


def replay_topic_summary(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    quarantine_dir: str | None = None,
    window: str = DEFAULT_WINDOW,
    deduplicate: bool = True,
) -> DataFrame:
    """Batch job over the whole stored topic, earliest to latest offset.

    Decodes every message, writes rejected ones with their reason to a
    quarantine folder, and summarises the valid readings per window and type
    name.  Arrival order plays no part: late rows and the last window count.
    Copies of a message (same partition and offset) count once; a caller
    reading a live topic, where offsets never repeat, may pass
    ``deduplicate=False`` to skip that shuffle.
    """
    use_utc(spark)
    # Decoded once and written to shared storage, where both outputs read the
    # columns they need: only the few rejects are de-duplicated with their text,
    # and a lost executor takes no decoded rows with it.
    decoded = decode_with_outcome(read_table(spark, tables_dir, "sensor_messages")).filter("decoded")
    outcomes = write_parquet(decoded, spark, None, "topic_outcomes")
    write_parquet(rejected_messages(outcomes, deduplicate), spark, quarantine_dir, "topic_rejects")
    dim = read_table(spark, tables_dir, "device_types")
    summary = summarize_windows(lookup_type_names(valid_readings(outcomes, deduplicate), dim), window=window)
    return write_parquet(summary, spark, out_dir, "topic_summary")


# SQL form of the per-minute summary, over views named ``readings`` and ``device_types``.
SUMMARY_SQL = """
WITH enriched AS (
    SELECT r.event_time, d.type_name, r.temperature, r.humidity,
           try_cast(r.temperature AS DECIMAL(18,10)) AS short_temperature
    FROM readings AS r
    LEFT JOIN device_types AS d ON r.type_id = d.id
    WHERE r.event_time IS NOT NULL
      AND r.temperature BETWEEN -1.7976931348623157E308D AND 1.7976931348623157E308D
      AND r.humidity BETWEEN -1.7976931348623157E308D AND 1.7976931348623157E308D
),
grouped AS (
    SELECT window(event_time, '1 minute') AS w,
           coalesce(type_name, 'UNKNOWN') AS type_name,
           CASE WHEN max(abs(temperature)) < 1E18D
                THEN (coalesce(CAST(sum(short_temperature) AS DOUBLE), 0D)
                      + coalesce(CAST(sum(try_cast(temperature AS DECIMAL(28,10)))
                                      FILTER (WHERE short_temperature IS NULL) AS DOUBLE), 0D)) / count(temperature)
                ELSE avg(temperature) END AS mean_temperature,
           median(humidity) AS median_humidity
    FROM enriched
    GROUP BY window(event_time, '1 minute'), coalesce(type_name, 'UNKNOWN')
)
SELECT w.start AS window_start,
       date_format(w.start, 'HH:mm') AS window_time,
       type_name,
       CAST(format_number(mean_temperature, '0.00') AS DOUBLE) AS avg_temperature,
       CAST(format_number(median_humidity, '0.00') AS DOUBLE) AS median_humidity
FROM grouped
"""


def sql_window_summary(
    spark: SparkSession,
    tables_dir: str,
    readings_view: str = "readings",
    dimension_view: str = "device_types",
    result_view: str = "window_summary",
) -> DataFrame:
    """The per-minute summary stated as SQL over named views.

    Registers the archive and the dimension under names, runs the enrichment
    and windowed aggregate as SQL text, registers the result under
    ``result_view`` so later SQL can read it, and returns that table.
    """
    use_utc(spark)
    read_table(spark, tables_dir, "sensor_readings").createOrReplaceTempView(readings_view)
    read_table(spark, tables_dir, "device_types").createOrReplaceTempView(dimension_view)
    sql = SUMMARY_SQL.replace("FROM readings AS r", f"FROM {readings_view} AS r").replace(
        "JOIN device_types AS d", f"JOIN {dimension_view} AS d"
    )
    spark.sql(sql).createOrReplaceTempView(result_view)
    return spark.table(result_view)


def window_apply_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive summary computed by the per-window user-function route."""
    use_utc(spark)
    out = apply_per_window(enriched_archive(spark, tables_dir))
    return out.select(*SUMMARY_COLUMNS)


def approx_window_median(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per minute and type name: exact reading count and approximate median humidity."""
    use_utc(spark)
    return approx_median_windows(enriched_archive(spark, tables_dir), accuracy=accuracy)


def silent_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each type name fell silent and for how long: whole minutes between two readings.

    Readings are reduced to distinct (name, minute) pairs before any name's
    minutes meet, so a busy type costs no more than a quiet one.
    """
    use_utc(spark)
    minute = F.window("event_time", DEFAULT_WINDOW)["start"].alias("minute")
    minutes = enriched_archive(spark, tables_dir).select(type_key().alias("type_name"), minute).distinct()
    silent_from = (F.col("minute") + F.expr("INTERVAL 1 MINUTE")).alias("silent_from")
    next_minute = F.lead("minute").over(Window.partitionBy("type_name").orderBy("minute")).alias("silent_until")
    length = F.timestamp_diff("MINUTE", F.col("silent_from"), F.col("silent_until")).alias("silent_minutes")
    return (
        minutes.select("type_name", silent_from, next_minute)
        .filter("silent_until > silent_from")
        .select("type_name", "silent_from", "silent_until", length)
    )


def abnormal_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each device type's temperature or humidity left its normal range, and when it came back."""
    use_utc(spark)
    return alarms.abnormal_periods(valid_archive_readings(spark, tables_dir), read_table(spark, tables_dir, "device_profiles"))


def enrich_lookup_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row (invalid ones too) with its type name; NULL for misses."""
    readings = read_table(spark, tables_dir, "sensor_readings")
    dim = read_table(spark, tables_dir, "device_types")
    return lookup_type_names(readings, dim).select(
        "event_time", "type_id", "type_name", "temperature", "humidity"
    )

