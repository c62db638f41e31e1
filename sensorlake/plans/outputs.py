"""Writing job results: every job writes a new folder and returns it read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake.schemas import SENSOR_MESSAGES
from sensorlake.session import fresh_dir

MESSAGE_KEY = StructType([SENSOR_MESSAGES["topic_partition"], SENSOR_MESSAGES["msg_offset"]])


def write_parquet(df: DataFrame, spark: SparkSession, out_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder and return the stored table.

    The folder must not exist yet ("errorifexists"), so a job never writes over
    its own input or an earlier result.  Reading the stored copy back cuts the
    lineage: callers work from files on the shared work root, not from a
    recomputation.
    """
    path = out_dir or fresh_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_json(df: DataFrame, spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Write ``df`` (one ``value`` text column) as JSON-lines text files; return the folder."""
    path = out_dir or fresh_dir(spark, name)
    df.select("value").write.mode("errorifexists").text(path)
    return path


def batch_folders(spark: SparkSession, root: str, batch: int | str = "*") -> dict[int, str]:
    """The committed folder of each micro-batch written under ``root``, by batch id."""
    jvm = spark.sparkContext._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{root}/batch={batch}/attempt=*/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    folders = [status.getPath().getParent() for status in found or []]
    return {int(f.getParent().getName().removeprefix("batch=")): f.toString() for f in folders}


def write_batch_once(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under ``root``, once.

    Each attempt writes a folder of its own, which counts when its write has
    committed.  A batch replayed after a failure finds such a folder and writes
    nothing, or finds none and writes all rows anew beside the interrupted
    attempt, which readers skip.  Nothing is ever deleted.
    """
    if not batch_folders(df.sparkSession, root, batch_id):
        df.write.format(fmt).save(f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}")


def read_batches(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The rows of all committed micro-batches under ``root``, or of those with ids below ``before``."""
    folders = [path for batch, path in batch_folders(spark, root).items() if before is None or batch < before]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
