"""A status board of a stream: the newest reading of every device type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators.enrich import lookup_type_names, type_key
from sensorlake.plans.outputs import batch_folders, write_batch_once
from sensorlake.schemas import SENSOR_MESSAGES, SENSOR_READINGS
from sensorlake.session import fresh_dir, use_utc
from sensorlake.sources.tables import read_table, stream_table
from sensorlake.streaming.lookup import valid_message_readings
from sensorlake.streaming.runner import run_available

#: The later reading is the one that is greater in these columns, compared in this order.
AGE = ("event_time", "broker_time", "topic_partition", "msg_offset")
BOARD = T.StructType(
    [*(SENSOR_READINGS[f] for f in ("type_id", "temperature", "humidity", "event_time")), *(SENSOR_MESSAGES[f] for f in AGE[1:])]
)


def newest_readings(readings: DataFrame) -> DataFrame:
    """One row per ``type_id``: its newest reading."""
    newest = F.max(F.struct(*AGE, "temperature", "humidity")).alias("newest")
    return readings.groupBy("type_id").agg(newest).select("type_id", "newest.*").select(*BOARD.names)


def read_board(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The board after the last micro-batch, or after the last one ``before`` a given one."""
    found = {} if before is None else batch_folders(spark, root, before - 1)
    if not found:
        found = {b: path for b, path in batch_folders(spark, root).items() if before is None or b < before}
    return spark.read.schema(BOARD).parquet(found[max(found)]) if found else spark.createDataFrame([], BOARD)


def board_writer(messages: DataFrame, root: str, checkpoint_dir: str):
    """Writer that brings the board up to date with every micro-batch; not started.

    Each micro-batch writes a new board from the one before and its own
    messages, so one that is replayed gives the same board.  Readings without a
    type, or from a clock that runs ahead of the broker's, are left out.
    """
    readings = valid_message_readings(messages).filter("type_id IS NOT NULL AND event_time <= broker_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        before = read_board(batch.sparkSession, root, batch_id)
        write_batch_once(newest_readings(before.unionByName(batch.select(*BOARD.names))).coalesce(1), root, batch_id)

    return readings.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)


def stream_latest_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest reading of every device type in the stored topic, with the type's name."""
    use_utc(spark)
    base = out_dir or fresh_dir(spark, "stream_latest_readings")
    run_available(board_writer(stream_table(spark, tables_dir, "sensor_messages"), f"{base}/out", f"{base}/checkpoint"))
    named = lookup_type_names(read_board(spark, f"{base}/out"), read_table(spark, tables_dir, "device_types"))
    return named.select("type_id", type_key().alias("type_name"), "event_time", "temperature", "humidity")
