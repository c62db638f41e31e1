"""Per-micro-batch counts of readings dropped as late by the streaming summary."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from sensorlake.streaming.runner import run_available
from sensorlake.streaming.summary import summarize_message_stream


class LateDropLog(StreamingQueryListener):
    """Keeps, for every micro-batch of the queries it hears of, input rows and rows dropped by the watermark.

    Spark's stateful operators count the rows they discard because their window
    was already closed.  A query's own progress history holds only its newest
    batches; a listener hears of all.
    """

    def __init__(self):
        self.batches: dict[tuple[str, int], tuple[int, int]] = {}
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        self.ended.clear()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        batch = (str(progress.id), progress.batchId)
        rows, before = self.batches.get(batch, (0, 0))
        self.batches[batch] = (max(rows, progress.numInputRows), max(before, dropped))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.set()

    def counts(self, spark: SparkSession, query_id: str) -> DataFrame:
        """One row per micro-batch of a query that has ended."""
        self.ended.wait(timeout=60)
        rows = [(batch, *found) for (query, batch), found in sorted(self.batches.items()) if query == query_id]
        return spark.createDataFrame(rows, "batch_id long, input_rows long, dropped_rows long")


def run_summary(messages: DataFrame, dimension: DataFrame, base: str, spread: int | None = None) -> str:
    """Run the streaming summary over the messages available now, into folders under ``base``; the query's id.

    Messages are decoded over ``spread`` tasks.  A later call with the same
    ``base`` goes on where this one stopped, with the same id.
    """
    summary = summarize_message_stream(messages, dimension, spread=spread).drop("value")
    writer = summary.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out")
    return str(run_available(writer.option("checkpointLocation", f"{base}/checkpoint")).id)
