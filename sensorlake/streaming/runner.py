"""Running a streaming query to completion over the data available now."""

from __future__ import annotations

import contextlib

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


#: Setting for the number of state partitions that new streaming queries get.
STATE_PARTITIONS = "spark.sensorlake.statePartitions"
DEFAULT_STATE_PARTITIONS = 16


@contextlib.contextmanager
def state_partitions(spark: SparkSession):
    """Start queries with the number of state partitions that the session names.

    A checkpoint keeps that number for good, so it must suit the stream, not
    the executors that happen to run when the query first starts.  Every
    partition of every stateful operator commits once per micro-batch, which
    is why it is set apart from the batch jobs' shuffle partitions.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, spark.conf.get(STATE_PARTITIONS, str(DEFAULT_STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` and process everything the source holds, then stop.

    A processing-time trigger is used rather than ``availableNow`` because it
    keeps running the empty batches that advance the watermark, which is what
    closes (and emits) the last complete windows.
    """
    spark = SparkSession.active()
    with state_partitions(spark):
        query = writer.trigger(processingTime="0 seconds").start()
    try:
        query.processAllAvailable()
        # One more round lets a batch that only moved the watermark emit its windows.
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_all_available(writers: list[DataStreamWriter]) -> list[StreamingQuery]:
    """Start several queries over the same source together and run them to completion.

    The queries share the cluster while each waits on its own state commits,
    instead of running one after another.
    """
    with state_partitions(SparkSession.active()):
        queries = [w.trigger(processingTime="0 seconds").start() for w in writers]
    try:
        for _ in range(2):
            for q in queries:
                q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
    return queries
