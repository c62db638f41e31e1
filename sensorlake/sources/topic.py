"""Topic connectors.

A topic is read or written through Spark's Kafka source and sink.  The option
builders below are what the jobs pass to ``format("kafka")``; the Kafka
connector package must be on the cluster's classpath.  Without a broker, the
same envelope (key and value text) is read from and written to a folder,
which is also how the stored topic export is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.outputs import batch_folders
from sensorlake.schemas import AGGREGATE_RECORD
from sensorlake.session import use_utc
from sensorlake.sources.payloads import one_json_object


def kafka_source_options(
    brokers: str, topic: str, group_id: str | None = None, starting: str = "earliest", ending: str | None = None
) -> dict[str, str]:
    """Options to scan a topic from its earliest offset (and, for batch, to its latest)."""
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic, "startingOffsets": starting}
    if group_id:
        opts["kafka.group.id"] = group_id
    if ending:
        opts["endingOffsets"] = ending
    return opts


def kafka_sink_options(brokers: str, topic: str, linger_ms: int = 50) -> dict[str, str]:
    """Options to publish with delivery acknowledged by all in-sync replicas."""
    return {
        "kafka.bootstrap.servers": brokers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.linger.ms": str(linger_ms),
        "kafka.enable.idempotence": "true",
    }


def _envelope(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def read_topic(spark: SparkSession, brokers: str, topic: str) -> DataFrame:
    """Batch read of a whole topic as (topic_partition, msg_offset, broker_time, msg_key, payload)."""
    raw = spark.read.format("kafka").options(**kafka_source_options(brokers, topic, ending="latest")).load()
    return _envelope(raw)


def stream_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    group_id: str | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream of message envelopes, from the earliest offset.

    ``min_partitions`` splits topic partitions into more Spark tasks (decoding
    is CPU-bound); ``max_offsets_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.format("kafka").options(**kafka_source_options(brokers, topic, group_id))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _envelope(reader.load())


def publish_to_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Batch-publish (msg_key, payload) rows; the sink waits for all replicas."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("payload").alias("value"))
        .write.format("kafka")
        .options(**kafka_sink_options(brokers, topic))
        .save()
    )


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write (msg_key, payload) rows as a new Parquet folder.

    A committed Spark write is all-or-nothing: the folder appears only after
    every task's output is durably stored, which stands in for all-replica acks.
    """
    messages.select("msg_key", "payload").write.mode("errorifexists").parquet(path)


def decode_aggregate_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Decode JSON aggregate records into their four columns.

    Strings are kept exactly as written; a missing or null field gives NULL; a
    record that is not a JSON object gives no row.
    """
    parsed = records.select(one_json_object(F.col(value), AGGREGATE_RECORD).alias("r")).filter(F.col("r").isNotNull())
    return parsed.select("r.window_time", "r.type_name", "r.avg_temperature", "r.median_humidity")


def read_aggregate_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read an aggregate output folder (JSON lines; a stream's committed batches) back into columns."""
    use_utc(spark)
    return decode_aggregate_records(spark.read.text(list(batch_folders(spark, path).values()) or path))
