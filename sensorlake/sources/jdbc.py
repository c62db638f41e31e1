"""Read the device-type dimension from a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_dimension(
    spark: SparkSession, url: str, table: str, user: str, password: str, driver: str | None = None
) -> DataFrame:
    """The dimension as stored: ``id`` and ``type_name`` exactly as in the table.

    Credentials come from the caller.  The table is small and read whole in one
    query; it is re-read whenever the returned DataFrame is evaluated, which is
    what a per-micro-batch lookup of the current dimension relies on.
    """
    props = {"user": user, "password": password}
    if driver:
        props["driver"] = driver
    df = spark.read.jdbc(url, table, properties=props)
    return df.select(F.col("id").cast("int").alias("id"), F.col("type_name").cast("string").alias("type_name"))

