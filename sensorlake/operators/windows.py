"""Event-time window summaries: mean temperature and exact median humidity.

Rows are grouped by (tumbling UTC window, type name).  The aggregation is a
plain ``groupBy().agg()`` that works unchanged on batch and streaming frames:
both measures are partial aggregates, so each task combines its rows before
the shuffle and a hot type costs one small buffer per window, not its rows.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import groupby
from operator import itemgetter
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import round_two_decimals, window_label
from sensorlake.operators.enrich import FALLBACK_NAME, type_key
from sensorlake.session import ship_library

DEFAULT_WINDOW = "1 minute"
SUMMARY_COLUMNS = ("window_start", "window_time", "type_name", "avg_temperature", "median_humidity")

# Values below this are summed as exact decimals, so that the mean does not depend
# on row order or partitioning; a group with a larger one has the floating-point mean.
EXACT_BELOW = 1e18


def exact_mean(c: str) -> Column:
    """Mean of a double column to ten decimals, in any row order while values stay below ``EXACT_BELOW``."""
    # Values below 1e8 fit the decimal that Spark adds up as a long; the rare others take a wide one.
    short = F.col(c).try_cast("decimal(18,10)")
    wide = F.when(short.isNull(), F.col(c).try_cast("decimal(28,10)"))
    total = sum((F.coalesce(F.sum(part).cast("double"), F.lit(0.0)) for part in (short, wide)), F.lit(0.0))
    return F.when(F.max(F.abs(c)) < EXACT_BELOW, total / F.count(c)).otherwise(F.avg(c))


def exact_median(c: str) -> Column:
    """Exact median; the mean of the two middle values for an even count."""
    return F.median(c)


def keyed_by_window(
    enriched: DataFrame,
    window: str = DEFAULT_WINDOW,
    time_col: str = "event_time",
    name_col: str = "type_name",
    fallback: str = FALLBACK_NAME,
) -> DataFrame:
    """Assign each reading its tumbling window and grouping key."""
    return enriched.select(
        F.window(time_col, window).alias("window"),
        type_key(name_col, fallback).alias("type_name"),
        "type_id",
        F.col(time_col).alias("event_time"),
        "temperature",
        "humidity",
    )


def summarize_keyed(keyed: DataFrame) -> DataFrame:
    """Aggregate rows already carrying ``window`` and ``type_name``."""
    agg = keyed.groupBy("window", "type_name").agg(
        exact_mean("temperature").alias("_avg"), exact_median("humidity").alias("_median")
    )
    return rounded_summary(agg)


def rounded_summary(groups: DataFrame) -> DataFrame:
    """The summary's columns from each group's ``_avg`` and ``_median``."""
    return groups.select(
        F.col("window.start").alias("window_start"),
        window_label("window.start").alias("window_time"),
        "type_name",
        round_two_decimals("_avg").alias("avg_temperature"),
        round_two_decimals("_median").alias("median_humidity"),
    )


def summarize_windows(
    enriched: DataFrame,
    window: str = DEFAULT_WINDOW,
    time_col: str = "event_time",
    name_col: str = "type_name",
    fallback: str = FALLBACK_NAME,
) -> DataFrame:
    """One row per non-empty (window, type name): label, mean and median, rounded.

    ``enriched`` holds valid readings with ``type_name`` (NULL for misses).
    Empty windows produce no rows; gaps are not filled.
    """
    return summarize_keyed(keyed_by_window(enriched, window, time_col, name_col, fallback))


def approx_median_windows(
    enriched: DataFrame,
    window: str = DEFAULT_WINDOW,
    accuracy: int = 10_000,
    time_col: str = "event_time",
    name_col: str = "type_name",
) -> DataFrame:
    """Per window and type name: exact count and an approximate median humidity.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a hot
    group costs O(accuracy) memory whatever its size.  The returned value is one
    of the group's humidities with rank error at most n / accuracy; small groups
    (kept whole by the summary) give a true middle value.
    """
    keyed = keyed_by_window(enriched, window, time_col, name_col)
    agg = keyed.groupBy("window", "type_name").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("humidity", 0.5, accuracy).alias("approx_median_humidity"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"), "type_name", "n_readings", "approx_median_humidity"
    )


def summarize_hot_windows(
    enriched: DataFrame, window: str = DEFAULT_WINDOW, accuracy: int = 10_000, time_col: str = "event_time", name_col: str = "type_name"
) -> DataFrame:
    """The rows of ``summarize_windows``, with bounded memory for groups of any size.

    A first pass finds, from a quantile summary of bounded size, two values
    around each group's median.  A second one counts the humidities below them
    and gathers, by value, only those in between: about four in ``accuracy`` of
    a group's readings.  Running counts over these values give the exact median.
    """
    keyed = keyed_by_window(enriched, window, time_col, name_col)
    groups = ["window", "type_name"]
    # Ranks are off by one in ``accuracy`` at most, so two of them aside lies beyond the middle.
    around = F.percentile_approx("humidity", [0.5 - 2 / accuracy, 0.5 + 2 / accuracy], accuracy)
    totals = keyed.groupBy(*groups).agg(
        around.alias("around"), F.count("humidity").alias("n"), exact_mean("temperature").alias("_avg")
    )
    bounds = totals.select(*groups, F.col("around")[0].alias("low"), F.col("around")[1].alias("high"))
    near = keyed.select(*groups, "humidity").join(bounds, groups).filter("humidity <= high")
    # All values below the lower bound count as one that comes before it.
    value = F.when(F.col("humidity") >= F.col("low"), F.col("humidity"))
    counts = near.groupBy(*groups, value.alias("value")).agg(F.count("*").alias("same"))
    ordered = Window.partitionBy(*groups).orderBy(F.col("value").asc_nulls_first())
    reached = counts.select(*groups, "value", F.sum("same").over(ordered).alias("reached")).join(totals.select(*groups, "n", "_avg"), groups)
    middle = [F.min(F.when(F.col("reached") >= rank, F.col("value"))) for rank in (F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)]
    medians = reached.groupBy(*groups).agg(F.first("_avg").alias("_avg"), ((middle[0] + middle[1]) / 2).alias("_median"))
    return rounded_summary(medians)


# -- user function per window -------------------------------------------------

# A per-window function receives the group key and the group's readings as an
# iterator of Arrow record batches, and yields record batches of its output.
WindowFunction = Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

STANDARD_OUTPUT = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_time", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("median_humidity", T.DoubleType()),
    ]
)

_STANDARD_ROW = pa.struct(
    [
        ("window_start", pa.timestamp("us", tz="UTC")),
        ("window_time", pa.string()),
        ("type_name", pa.string()),
        ("avg_temperature", pa.float64()),
        ("median_humidity", pa.float64()),
    ]
)


def _median_from_counts(counts: dict[float, int]) -> float:
    n = sum(counts.values())
    lo_rank, hi_rank = (n - 1) // 2, n // 2
    lo = hi = None
    seen = 0
    for value in sorted(counts):
        seen += counts[value]
        if lo is None and seen > lo_rank:
            lo = value
        if seen > hi_rank:
            hi = value
            break
    return lo if lo == hi else (lo + hi) / 2


def standard_window_function(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The project's per-window function: label, key, mean and median, rounded.

    ``key`` is ``(window, type_name)`` with ``window`` a mapping of ``start`` and
    ``end``.  The readings stream in as record batches; the function keeps an
    exact decimal sum and a count per distinct humidity, so its memory follows
    the number of distinct humidity values, not the number of readings.  The
    arithmetic matches ``summarize_windows``: the mean sums 10-decimal values
    exactly, the median averages the two middle values, and Python's ``round``
    rounds the binary value with exact ties to even.
    """
    window, name = key
    start = window["start"]
    total, rough, largest = Decimal(0), 0.0, 0.0
    n = 0
    counts: Counter[float] = Counter()
    for batch in batches:
        if batch.num_rows == 0:
            continue
        temperatures = batch.column("temperature")
        n += batch.num_rows
        values = temperatures.to_numpy(zero_copy_only=False)
        rough += float(values.sum())
        largest = max(largest, float(np.abs(values).max()))
        if largest < EXACT_BELOW:
            total += pc.sum(temperatures.cast(pa.decimal128(38, 10))).as_py()
        counts.update(batch.column("humidity").to_numpy(zero_copy_only=False).tolist())
    if n == 0:
        return
    mean = (float(total) if largest < EXACT_BELOW else rough) / n
    median = _median_from_counts(counts)
    row = (start, start.strftime("%H:%M"), name, round(mean, 2), round(median, 2))
    yield pa.RecordBatch.from_struct_array(pa.array([row], _STANDARD_ROW))


#: Rows that the results of small groups are put together to, before they leave Python.
RESULT_ROWS = 10_000


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Sorted readings, cut where the window or the type name changes, each piece with its key."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        windows, names = batch.column("window"), batch.column("type_name")
        changes = pc.or_(*(pc.not_equal(c[1:], c[:-1]) for c in (windows.field("start"), names)))
        cuts = [0, *(np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield (windows[start].as_py(), names[start].as_py()), batch.slice(start, end - start)


def _call_per_group(func: WindowFunction, columns: list[str]):
    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, runs in groupby(_runs(batches), itemgetter(0)):
            yield from func(key, (rows for _, rows in runs))

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for rows in results(batches):
            held.append(rows.select(columns))
            n += rows.num_rows
            if n >= RESULT_ROWS:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return call


def apply_per_window(
    enriched: DataFrame,
    func: WindowFunction = standard_window_function,
    schema: T.StructType | str = STANDARD_OUTPUT,
    window: str = DEFAULT_WINDOW,
    time_col: str = "event_time",
    name_col: str = "type_name",
    fallback: str = FALLBACK_NAME,
    tasks: int | None = None,
) -> DataFrame:
    """Call ``func(key, batches)`` once per non-empty (window, type name) group.

    ``key`` is ``(window, type_name)`` where ``window`` maps ``start`` and ``end``
    to UTC datetimes; ``batches`` iterates over Arrow record batches holding the
    group's readings (``type_id``, ``event_time``, ``temperature``, ``humidity``),
    repeats included, in no promised order.  ``func`` yields record batches of zero or more rows of ``schema``.

    Spark shuffles the rows by key over ``tasks`` (by default as many as the
    session's shuffles have), sorts them there and streams them to Python in
    Arrow batches that hold many small groups each.  A group is passed on as it
    arrives, so a function that folds the batches (as the standard one does)
    never holds a whole group in memory.
    """
    spark = enriched.sparkSession
    ship_library(spark)
    keyed = keyed_by_window(enriched, window, time_col, name_col, fallback)
    # With an explicit partition count, adaptive execution does not fold a
    # Python-heavy stage into a handful of tasks.
    keyed = keyed.repartition(tasks or int(spark.conf.get("spark.sql.shuffle.partitions")), "window", "type_name")
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return keyed.sortWithinPartitions("window", "type_name").mapInArrow(_call_per_group(func, schema.names), schema)
