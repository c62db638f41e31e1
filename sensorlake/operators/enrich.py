"""Attach device-type names to readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FALLBACK_NAME = "UNKNOWN"

# The dimension is broadcast to every task only while its row count stays under
# this bound; beyond it the join is planned as a shuffle join (with adaptive
# skew handling), so a growing dimension never overloads executors.
MAX_BROADCAST_ROWS = 1_000_000


_CHECKED: dict[tuple, bool] = {}


def small_enough_to_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check a side's size before broadcasting it: at most ``max_rows`` rows.

    A stored table is counted once per set of files (a new snapshot has new
    files and is counted again); derived frames are counted every time.
    """
    try:
        files = tuple(sorted(df.inputFiles()))
        plan_key = df.semanticHash()
    except Exception:
        files, plan_key = (), None
    key = (files, plan_key, max_rows) if files else None
    if key is not None and key in _CHECKED:
        return _CHECKED[key]
    small = df.limit(max_rows + 1).count() <= max_rows
    if key is not None:
        _CHECKED[key] = small
    return small


def lookup_type_names(
    readings: DataFrame,
    dimension: DataFrame,
    type_id: str = "type_id",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left lookup of ``type_name`` by ``type_id = id``.

    Every reading is kept; a NULL or unmatched id gets a NULL name.  The
    dimension's primary key rules out fan-out, so the row count is unchanged.
    """
    dim = dimension.select(F.col("id").alias("_dim_id"), F.col("type_name"))
    if small_enough_to_broadcast(dimension, max_broadcast_rows):
        dim = F.broadcast(dim)
    joined = readings.join(dim, readings[type_id] == dim["_dim_id"], "left")
    return joined.drop("_dim_id")


def type_key(name: str = "type_name", fallback: str = FALLBACK_NAME) -> Column:
    """Grouping key: the type name, or the fallback label when there is none.

    Names compare exactly, so ids sharing a name merge, and a type really named
    like the fallback merges with the misses.  An empty name stays empty.
    """
    return F.coalesce(F.col(name), F.lit(fallback))


def with_processing_time(readings: DataFrame, name: str = "proc_time") -> DataFrame:
    """Add the wall-clock time at which each row is processed (for lookup freshness)."""
    return readings.withColumn(name, F.current_timestamp())
