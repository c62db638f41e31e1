"""Jobs that encode and read back topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.encode import encode_aggregates, encode_keyed_readings
from sensorlake.plans.outputs import write_json
from sensorlake.plans.summaries import window_summary
from sensorlake.session import fresh_dir, use_utc
from sensorlake.sources.tables import read_table
from sensorlake.sources.topic import publish_to_folder, read_aggregate_folder


def encode_json_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive's window summary serialised as the output topic's JSON records."""
    return encode_aggregates(window_summary(spark, tables_dir))


def read_aggregate_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the archive summary as JSON records to a folder, then read them all back."""
    records = encode_json_aggregates(spark, tables_dir)
    path = write_json(records, spark, out_dir, "aggregate_records")
    return read_aggregate_folder(spark, path)


def encode_keyed_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The reading archive as keyed JSON messages, published to a folder and returned."""
    use_utc(spark)
    messages = encode_keyed_readings(read_table(spark, tables_dir, "sensor_readings"))
    path = out_dir or fresh_dir(spark, "keyed_events")
    publish_to_folder(messages, path)
    return spark.read.parquet(path)
