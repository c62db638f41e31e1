"""Whole texts as NumPy byte arrays: words, rolling hashes, and Arrow batches cut to bounded size.

A *word* is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  All functions treat null as empty text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.plans.outputs import write_parquet
from sensorlake.session import ship_library

#: Text bytes handled at once in a task; temporary arrays take about 40 times as much.
SLICE_BYTES = 1 << 20
#: Bytes that Spark hands to a Python worker in one Arrow batch, long rows aside.  Both sides hold several batches.
BATCH_BYTES = 4 << 20

IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

_BASE = 0x9E3779B97F4A7C15 | 2  # odd, 3 modulo 4
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text (one row at least)."""
    if batch.num_rows == 0:
        return
    _, offsets = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def give_back_memory() -> None:
    """Return freed memory to the system; a Python worker lives on after its task and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def map_texts(
    docs: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text"
) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``docs`` that hold a bounded amount of text."""
    ship_library(docs.sparkSession)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield function(part)
        give_back_memory()

    return docs.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back, which cuts its lineage."""
    return write_parquet(df, df.sparkSession, None, name)


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str], most: int) -> Iterator[dict[str, np.ndarray]]:
    """From batches sorted by ``keys``, the columns of each run of rows with equal keys, cut to ``most`` rows."""
    waiting: dict[str, np.ndarray] | None = None

    def cut(part: dict[str, np.ndarray], final: bool) -> Iterator[dict[str, np.ndarray]]:
        nonlocal waiting
        rows = len(part[keys[0]])
        new = np.zeros(rows, bool)
        for key in keys:
            new[1:] |= part[key][1:] != part[key][:-1]
        starts = np.append(np.flatnonzero(new), rows)
        begin = 0
        for end in starts.tolist():
            while end - begin >= most or (end - begin and (end < rows or final)):
                stop = min(end, begin + most)
                yield {c: x[begin:stop] for c, x in part.items()}
                begin = stop
        waiting = {c: x[begin:] for c, x in part.items()} if begin < rows else None

    for batch in batches:
        part = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
        yield from cut({c: np.concatenate([waiting[c], x]) for c, x in part.items()} if waiting else part, False)
    if waiting:
        yield from cut(waiting, True)


def bounded_sample(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """Of each group the ``most`` rows with the smallest hashes of ``key``, with their ``rank`` from 1.

    Reruns agree.  Hashes far above those are left out before rows of a group
    meet, so a group of any size sends a bounded number to its task.  There must
    be few groups, as their sizes are sent to all tasks.
    """
    sizes = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_rows"))
    share = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / F.lit(1 << 40)
    near = rows.join(F.broadcast(sizes), F.col(group) == F.col("_group")).filter(share * F.col("_rows") <= 2 * most + 100)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(share, key))
    return near.withColumn("rank", rank).filter(F.col("rank") <= most).drop("_group", "_rows")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, concatenated, and where each row starts (one more at the end)."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more at the end).

    ``in_word`` tells for each byte value whether it belongs to words.
    """
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < len(data)]
    last = offsets[1:][offsets[1:] > 0] - 1
    begins[first], ends[last] = inside[first], inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_array(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[pa.Array, np.ndarray]:
    """All words as an array of bytes, and the index of each row's first word (one more at the end)."""
    starts, ends, first = word_spans(data, offsets, in_word)
    bounds = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data[in_word[data]])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers), first


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; 0 for empty rows."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _power(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        grown = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown, dtype=np.uint64)
    return _powers[base][:count]


class RollingHash:
    """64-bit polynomial hashes of any byte span, from one prefix sum."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=self._sums[1:])
        self._inverse = _power(_INVERSE, len(data) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position that has as many left."""
        sums = self._sums
        return mixed((sums[size:] - sums[:-size]) * self._inverse[: len(sums) - size])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xA0761D6478BD642F)
    values ^= values >> np.uint64(32)
    return values
