"""Read the stored telemetry tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import TABLE_SCHEMAS
from sensorlake.session import table_path

#: Stored bytes that one task takes on; messages take up several times as much once they are read.
TASK_BYTES = 16 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table by name, read with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_tasks(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Over how many tasks to spread a stored table: one per core, and more once their shares would exceed ``TASK_BYTES``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max(spark.sparkContext.defaultParallelism, -(-files.getContentSummary(path).getLength() // TASK_BYTES))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream, in table order, with its declared schema.

    The table may be one file or a folder of files; new files dropped into that
    folder arrive as new micro-batches.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file source takes a single file only through a pattern, here one that matches nothing else.
    return reader.parquet(table_path(tables_dir, f"{{{name}}}"))
