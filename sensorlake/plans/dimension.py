"""Jobs that inspect and maintain the device-type dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.dimension import (
    DIMENSION_DDL,
    apply_change_sets,
    change_violations,
    listing,
    name_periods,
    rejected_change_sets,
    shared_names,
)
from sensorlake.plans.outputs import write_parquet
from sensorlake.session import fresh_dir, use_utc
from sensorlake.sources.tables import read_table


def dimension_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension in ascending id order, as an operator inspects it."""
    return listing(read_table(spark, tables_dir, "device_types"))


def shared_type_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type names carried by more than one id (those ids merge in every summary)."""
    return shared_names(read_table(spark, tables_dir, "device_types"))


def dimension_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every constraint violation among the change rows, before anything is written."""
    use_utc(spark)
    return change_violations(read_table(spark, tables_dir, "device_type_changes"))


def dimension_upsert(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Apply the change sets to the dimension and write the new snapshot.

    Each set is validated first; rejected sets are written with their
    violations to ``report_dir``.  The new snapshot goes to a new folder, never
    over its input, and is returned.
    """
    use_utc(spark)
    dim = read_table(spark, tables_dir, "device_types")
    changes = read_table(spark, tables_dir, "device_type_changes")
    violations = write_parquet(change_violations(changes), spark, None, "change_violations")
    write_parquet(rejected_change_sets(violations), spark, report_dir, "rejected_change_sets")
    return write_parquet(apply_change_sets(dim, changes, violations), spark, out_dir, "device_types")


def dimension_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write which name each id carried from when to when, to re-label summaries as of any time."""
    use_utc(spark)
    changes = read_table(spark, tables_dir, "device_type_changes")
    violations = write_parquet(change_violations(changes), spark, None, "change_violations")
    periods = name_periods(read_table(spark, tables_dir, "device_types"), changes, violations)
    return write_parquet(periods, spark, out_dir, "dimension_history")


def create_dimension_table(spark: SparkSession, table: str, location: str | None = None, replace: bool = False) -> None:
    """(Re)create the stored dimension table, empty, with its comments.

    The table is external (it has a ``LOCATION``), so replacing it drops only
    the catalog definition; files are never removed.  Without a location it
    gets a new folder.  A given one must hold no files yet, as their rows would
    show in the new table.
    """
    location = location or fresh_dir(spark, "dimension_table")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(folder) and files.listStatus(folder):
        raise ValueError(f"{location} already holds files; a new dimension table needs an empty folder")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(DIMENSION_DDL.format(table=table, location=location))


def create_and_seed_dimension(spark: SparkSession, seed: DataFrame, table: str) -> DataFrame:
    """Replace the stored dimension ``table`` by a new one that holds exactly the ``seed`` rows.

    The seed is checked before the earlier table is dropped: ids are unique and
    not NULL, names are not NULL and have at most 100 characters.
    """
    as_one_set = seed.select(
        F.monotonically_increasing_id().alias("change_id"), F.lit(0).alias("batch_id"), "id", "type_name"
    )
    broken = change_violations(as_one_set).groupBy("violation").count().collect()
    if broken:
        raise ValueError("seed rows break the table's rules: " + ", ".join(f"{v} ({n})" for v, n in sorted(broken)))
    # Stored first, as the seed may come from the table that is about to go.
    rows = write_parquet(seed.select("id", "type_name"), spark, None, "dimension_seed")
    create_dimension_table(spark, table, replace=True)
    rows.write.insertInto(table)
    return spark.table(table)
