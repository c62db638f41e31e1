"""Streaming lookup joins against a dimension that changes while the stream runs.

Two freshness modes, both run as a ``foreachBatch`` stage that writes enriched
readings (the window aggregation then reads them as its own stream, because
windows span micro-batches):

* **current**: every micro-batch loads the newest dimension snapshot, so a
  reading gets the name the dimension holds when the reading is processed;
* **refresh**: the loaded snapshot is reused until it is older than a time to
  live (10 minutes by default) on a caller-supplied clock, which bounds
  staleness while sparing the dimension store a read per batch.

Earlier output is never revised.  Snapshots live in versioned folders
(``<root>/version=<n>``) written by the dimension upsert job; the newest
complete version is the current dimension.
"""

from __future__ import annotations

import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.enrich import lookup_type_names, with_processing_time
from sensorlake.plans.outputs import batch_folders
from sensorlake.schemas import DEVICE_TYPES
from sensorlake.sources.payloads import READING_FIELDS, decode_payload_columns, valid_reading
from sensorlake.streaming.written import write_new_messages

DEFAULT_TTL_SECONDS = 600.0
ENRICHED_COLUMNS = (
    "topic_partition",
    "msg_offset",
    "event_time",
    "type_id",
    "type_name",
    "temperature",
    "humidity",
    "dimension_version",
    "proc_time",
)


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete snapshot versions under ``root`` (a folder counts once its write committed).

    Listed through the Hadoop file system of ``root``, so the snapshots may live
    on any store the cluster can read (HDFS, object stores, local disk).
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def load_snapshot(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.schema(DEVICE_TYPES).parquet(f"{root}/version={version}")


def valid_message_readings(messages: DataFrame, spread: int | None = None) -> DataFrame:
    """Valid readings decoded from a message stream, over ``spread`` tasks; ``lookup_writer`` drops copies of a message."""
    src = messages.select("topic_partition", "msg_offset", "broker_time", "payload")
    decoded = decode_payload_columns(src.repartition(spread) if spread else src)
    return decoded.filter(F.col("decoded") & valid_reading()).select(
        "topic_partition", "msg_offset", "broker_time", *READING_FIELDS
    )


class SnapshotCache:
    """The dimension snapshot a lookup stage uses, reloaded by freshness policy.

    ``ttl_seconds=0`` reloads on every micro-batch (the current mode).  The
    clock is injectable so replays of stored data can use their own time.
    """

    def __init__(self, spark: SparkSession, root: str, ttl_seconds: float = 0.0,
                 clock: Callable[[DataFrame], float] | None = None):
        self.spark = spark
        self.root = root
        self.ttl = ttl_seconds
        self.clock = clock or (lambda batch: time.time())
        self.version: int | None = None
        self.loaded_at: float | None = None

    def current(self, batch: DataFrame) -> tuple[int, DataFrame]:
        now = self.clock(batch)
        stale = self.loaded_at is None or now - self.loaded_at >= self.ttl
        if stale:
            versions = snapshot_versions(self.spark, self.root)
            if not versions:
                raise FileNotFoundError(f"no dimension snapshot under {self.root}")
            self.version = versions[-1]
            self.loaded_at = now
        return self.version, load_snapshot(self.spark, self.root, self.version)


def lookup_writer(readings: DataFrame, cache: SnapshotCache, out_dir: str, checkpoint_dir: str):
    """foreachBatch stage: enrich each micro-batch with the cache's snapshot and append it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            version, dim = cache.current(batch)

            def enriched(new: DataFrame) -> DataFrame:
                named = with_processing_time(lookup_type_names(new, dim))
                return named.withColumn("dimension_version", F.lit(version)).select(*ENRICHED_COLUMNS)

            write_new_messages(batch, batch_id, out_dir, enriched)
        finally:
            batch.unpersist()

    return readings.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)


def batch_broker_clock(batch: DataFrame) -> float:
    """Clock for replays: the newest broker time in the micro-batch, in epoch seconds."""
    value = batch.agg(F.max(F.unix_micros("broker_time"))).first()[0]
    return (value or 0) / 1_000_000


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(*batch_folders(spark, out_dir).values()).select(*ENRICHED_COLUMNS)
