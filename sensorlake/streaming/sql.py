"""SQL text over named streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.outputs import read_batches, write_batch_once
from sensorlake.plans.summaries import SUMMARY_SQL
from sensorlake.schemas import WINDOW_SUMMARY
from sensorlake.session import fresh_dir, use_utc
from sensorlake.sources.payloads import valid_reading
from sensorlake.sources.tables import read_table, stream_table
from sensorlake.streaming.runner import run_available
from sensorlake.streaming.summary import DEFAULT_DELAY


def register_readings(readings: DataFrame, view: str = "readings", delay: str = DEFAULT_DELAY) -> None:
    """Name a stream of typed readings for SQL.

    Only valid readings move the watermark, or one with a time but no measures
    could close windows early.
    """
    readings.filter(valid_reading()).withWatermark("event_time", delay).createOrReplaceTempView(view)


def named_query(spark: SparkSession, sql: str, view: str) -> DataFrame:
    """Name the result of a statement, so that later SQL can read it; it is a stream if any of its tables is."""
    spark.sql(sql).createOrReplaceTempView(view)
    return spark.table(view)


def append_writer(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    """Writer that appends the stream's rows to ``out_dir``, each once also after a restart; not started."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out_dir, batch_id)

    return stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write)


def stream_sql_summary(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, sql: str = SUMMARY_SQL, result_view: str = "live_summary"
) -> DataFrame:
    """The per-minute summary of the reading archive as a stream, stated as SQL over ``readings`` and ``device_types``.

    ``sql`` may be any statement with the summary's columns that Spark can run
    on a stream.  Its result stays registered as ``result_view``.
    """
    use_utc(spark)
    base = out_dir or fresh_dir(spark, "stream_sql_summary")
    register_readings(stream_table(spark, tables_dir, "sensor_readings"))
    read_table(spark, tables_dir, "device_types").createOrReplaceTempView("device_types")
    run_available(append_writer(named_query(spark, sql, result_view), f"{base}/out", f"{base}/checkpoint"))
    return read_batches(spark, f"{base}/out", WINDOW_SUMMARY)
