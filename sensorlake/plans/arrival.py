"""What a record-at-a-time replay of the stored topic would drop and emit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.scalars import round_two_decimals
from sensorlake.operators.arrival import arrival_watermarks, final_watermark, needed_delays
from sensorlake.operators.enrich import lookup_type_names, type_key
from sensorlake.operators.windows import SUMMARY_COLUMNS, exact_mean, exact_median, summarize_windows
from sensorlake.plans.messages import DECODED_MESSAGES_CTE
from sensorlake.plans.outputs import write_parquet
from sensorlake.session import use_utc
from sensorlake.sources.payloads import READING_FIELDS, decode_with_outcome, distinct_messages
from sensorlake.sources.tables import read_table


def valid_readings_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of the stored topic with their broker time, one per message."""
    out = decode_with_outcome(read_table(spark, tables_dir, "sensor_messages"), keep=("broker_time",))
    valid = out.filter(F.col("decoded") & F.col("reason").isNull())
    return distinct_messages(valid.select("topic_partition", "msg_offset", "broker_time", *READING_FIELDS))


def late_row_audit(spark: SparkSession, tables_dir: str, delay_seconds: int = 5) -> DataFrame:
    """Valid readings a record-at-a-time replay drops as late, with the watermark they met."""
    use_utc(spark)
    marked = arrival_watermarks(valid_readings_with_arrival(spark, tables_dir), delay_seconds)
    late = marked.filter("late").select("topic_partition", "msg_offset", "event_time", "window_start", "watermark")
    return write_parquet(late, spark, None, "late_row_audit")


def _closed(marked: DataFrame, delay_seconds: int) -> Column:
    """Whether a window is closed by the watermark after the last reading."""
    last_watermark = final_watermark(marked, delay_seconds).first()["final_watermark"]
    return F.col("window_start") + F.expr("INTERVAL 60 SECONDS") <= F.lit(last_watermark)


def arrival_order_summary(spark: SparkSession, tables_dir: str, delay_seconds: int = 5) -> DataFrame:
    """The per-minute summary a record-at-a-time replay of the whole topic emits.

    Late readings are left out, and so are windows that the final watermark
    (largest valid event time minus the delay) leaves open.
    """
    use_utc(spark)
    marked = arrival_watermarks(valid_readings_with_arrival(spark, tables_dir), delay_seconds)
    dim = read_table(spark, tables_dir, "device_types")
    summary = summarize_windows(lookup_type_names(marked.filter(~F.col("late")), dim))
    closed = summary.filter(_closed(marked, delay_seconds))
    return write_parquet(closed.select(*SUMMARY_COLUMNS), spark, None, "arrival_order_summary")


def watermark_delay_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every watermark delay that matters, how many readings a live run would still drop as late.

    Readings stamped after their arrival are left out: one clock that runs
    ahead would make all later readings late at any useful delay.
    """
    use_utc(spark)
    readings = valid_readings_with_arrival(spark, tables_dir).filter("event_time <= broker_time")
    return write_parquet(needed_delays(readings), spark, None, "watermark_delay_study")


def summary_corrections(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, delay_seconds: int = 5
) -> DataFrame:
    """What to put right in the summary that a live run published.

    One row per minute and type name for which the run dropped late readings
    or never closed the window, with the number of readings it missed, the
    values it published (NULL if none) and those over all readings.  Both sets
    of values come from one aggregation.
    """
    use_utc(spark)
    marked = arrival_watermarks(valid_readings_with_arrival(spark, tables_dir), delay_seconds)
    seen = _closed(marked, delay_seconds) & ~F.col("late")
    named = lookup_type_names(marked, read_table(spark, tables_dir, "device_types")).select(
        "window_start",
        type_key().alias("type_name"),
        "temperature",
        "humidity",
        F.when(seen, F.col("temperature")).alias("old_temperature"),
        F.when(seen, F.col("humidity")).alias("old_humidity"),
    )
    published = F.count("old_temperature")
    groups = named.groupBy("window_start", "type_name").agg(
        (F.count(F.lit(1)) - published).alias("missed_readings"),
        F.when(published > 0, round_two_decimals(exact_mean("old_temperature"))).alias("old_avg_temperature"),
        F.when(published > 0, round_two_decimals(exact_median("old_humidity"))).alias("old_median_humidity"),
        round_two_decimals(exact_mean("temperature")).alias("avg_temperature"),
        round_two_decimals(exact_median("humidity")).alias("median_humidity"),
    )
    return write_parquet(groups.filter("missed_readings > 0"), spark, out_dir, "summary_corrections")


# DuckDB statements of the same outcomes: a running maximum over the whole
# topic in arrival order, evaluated on one node.

ARRIVAL_CTE = DECODED_MESSAGES_CTE + """
, valid AS (
    SELECT topic_partition, msg_offset, broker_time, type_id, event_time, temperature, humidity,
           date_trunc('minute', event_time) AS window_start
    FROM outcome WHERE decoded AND reason IS NULL
),
marked AS (
    SELECT *,
           max(event_time) OVER (ORDER BY broker_time, topic_partition, msg_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
    FROM valid
)
"""

LATE_ROWS_SQL = ARRIVAL_CTE + """
SELECT topic_partition, msg_offset, event_time, window_start, watermark
FROM marked WHERE window_start + INTERVAL 60 SECOND <= watermark
"""

ARRIVAL_ORDER_SUMMARY_SQL = ARRIVAL_CTE + """
SELECT m.window_start AS window_start,
       strftime(m.window_start, '%H:%M') AS window_time,
       coalesce(d.type_name, 'UNKNOWN') AS type_name,
       CAST(printf('%.2f', CAST(sum(CAST(m.temperature AS DECIMAL(28, 10))) AS DOUBLE) / count(*)) AS DOUBLE) AS avg_temperature,
       CAST(printf('%.2f', median(m.humidity)) AS DOUBLE) AS median_humidity
FROM marked AS m
LEFT JOIN device_types AS d ON m.type_id = d.id
WHERE NOT coalesce(m.window_start + INTERVAL 60 SECOND <= m.watermark, false)
  AND m.window_start + INTERVAL 60 SECOND <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM valid)
GROUP BY m.window_start, coalesce(d.type_name, 'UNKNOWN')
"""

SUMMARY_CORRECTIONS_SQL = ARRIVAL_CTE + """
, judged AS (
    SELECT m.window_start, coalesce(d.type_name, 'UNKNOWN') AS type_name, m.temperature, m.humidity,
           NOT coalesce(m.window_start + INTERVAL 60 SECOND <= m.watermark, false)
           AND m.window_start + INTERVAL 60 SECOND <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM valid) AS published
    FROM marked AS m LEFT JOIN device_types AS d ON m.type_id = d.id
)
SELECT window_start, type_name, count(*) FILTER (NOT published) AS missed_readings,
       CASE WHEN count(*) FILTER (published) > 0 THEN CAST(printf('%.2f',
           CAST(sum(CAST(temperature AS DECIMAL(28, 10))) FILTER (published) AS DOUBLE) / count(*) FILTER (published)) AS DOUBLE) END,
       CASE WHEN count(*) FILTER (published) > 0 THEN CAST(printf('%.2f', median(humidity) FILTER (published)) AS DOUBLE) END,
       CAST(printf('%.2f', CAST(sum(CAST(temperature AS DECIMAL(28, 10))) AS DOUBLE) / count(*)) AS DOUBLE),
       CAST(printf('%.2f', median(humidity)) AS DOUBLE)
FROM judged GROUP BY window_start, type_name HAVING count(*) FILTER (NOT published) > 0
"""

WATERMARK_DELAYS_SQL = DECODED_MESSAGES_CTE + """
, counted AS (
    SELECT *, max(event_time) OVER (ORDER BY broker_time, topic_partition, msg_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM outcome WHERE decoded AND reason IS NULL AND event_time <= timezone('UTC', broker_time)
),
needed AS (
    SELECT epoch_us(seen) - epoch_us(date_trunc('minute', event_time) + INTERVAL 60 SECOND) AS behind FROM counted
),
delays AS (
    SELECT CASE WHEN behind >= 0 THEN behind // 1000000 + 1 ELSE 0 END AS delay_seconds, count(*) AS n_readings
    FROM needed GROUP BY 1
)
SELECT delay_seconds, n_readings, sum(n_readings) OVER () - sum(n_readings) OVER (ORDER BY delay_seconds) AS late_readings
FROM delays
"""
