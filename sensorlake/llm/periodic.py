"""Find stretches of words that repeat with a fixed period, and collapse them to one period.

Every stretch of 1, 2, 4, ... words gets a number, equal stretches of a text
the same one (a dictionary of basic factors).  Where a stretch comes again
within twice its length, the distance is proposed as a period.  Places in a row
with equal distances give one proposal.  It is extended both ways by comparing
ever shorter stretches by their numbers, and proposals that grow into the same
run are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.text import map_texts, text_bytes, word_array

#: A run has at least this many words, and at least this many periods.
MIN_WORDS = 6
MIN_PERIODS = 4

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _dictionary(words: np.ndarray, row: np.ndarray) -> list[np.ndarray]:
    """For stretches of 1, 2, 4, ... words: the number of the one from each place, negative where it never repeats.

    Only places whose stretch repeats within its text go on to the next length,
    so ordinary texts need few of them.
    """
    places, names = np.arange(len(words)), row * (words.max(initial=0) + 1) + words
    levels, size = [], 1
    while True:
        _, names, counts = np.unique(names, return_inverse=True, return_counts=True)
        again = counts[names] > 1
        places, names = places[again], names[again]
        if not len(places):
            return levels
        level = -1 - np.arange(len(words))
        level[places] = names
        levels.append(level)
        # A longer stretch ends in the same text and has a repeated second half too.
        inside = places + 2 * size <= len(words)
        places, names = places[inside], names[inside]
        second = level[places + size]
        inside = (second >= 0) & (row[places] == row[places + 2 * size - 1])
        places, names = places[inside], names[inside] * len(words) + second[inside]
        size *= 2


def _proposals(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances at which a stretch comes again within twice its length; one for places in a row."""
    starts, periods = [], []
    for k, level in enumerate(levels):
        places = np.flatnonzero(level >= 0)
        places = places[np.argsort(level[places], kind="stable")]
        near = (level[places[1:]] == level[places[:-1]]) & (np.diff(places) <= 2 << k)
        found, distance = places[:-1][near], np.diff(places)[near]
        order = np.argsort(found)
        found, distance = found[order], distance[order]
        first = np.ones(len(found), bool)
        first[1:] = (np.diff(found) != 1) | (np.diff(distance) != 0)
        starts.append(found[first])
        periods.append(distance[first])
    return np.concatenate([np.empty(0, int), *starts]), np.concatenate([np.empty(0, int), *periods])


def word_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of each run, ordered by start and period.

    ``words`` numbers the words of several texts, ``first`` says where each text starts (one more at the end).
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    levels = _dictionary(words, row)
    start, period = _proposals(levels)
    end = start + period
    for k in range(len(levels) - 1, -1, -1):
        # Numbers past the last word differ from all others.
        level, size = np.append(levels[k], -1 - len(words)), 1 << k
        ahead = np.minimum(end, len(words))
        end = np.where(level[ahead - period] == level[ahead], end + size, end)
        back = start - size
        start = np.where((back >= 0) & (level[back] == level[back + period]), back, start)
    long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    # A multiple of the smallest period spans the same words.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapsed(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, first = word_array(*text_bytes(batch.column("text")))
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    start, end, period = word_runs(codes, first)
    # Words after a run's first period go: add one where they begin, take one off where they end.
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = np.cumsum(depth[:-1]) == 0
    left = np.zeros(len(words) + 1, np.int64)
    np.cumsum(kept, out=left[1:])
    lists = pa.LargeListArray.from_arrays(left[first], words.filter(pa.array(kept)))
    text = pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())

    rows = np.searchsorted(first, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[rows], end - start, period)], ["start", "length", "period"])
    bounds = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)), pa.int32())
    return pa.record_batch(
        [*batch.columns[:-1], pa.array(np.diff(first)), pa.ListArray.from_arrays(bounds, runs), text],
        ["document", "n_words", "runs", "collapsed"],
    )


def periodic_runs(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``document`` (its ``keep`` columns, or all), n_words, runs and the collapsed text.

    A run is a longest stretch of words in which words one period apart are
    equal, of ``MIN_WORDS`` words and ``MIN_PERIODS`` periods at least.  It has
    a start (a word's place, from 0), a length and its smallest period, in
    words.  The collapsed text keeps each run's first period only, with single
    spaces between words.  Null and empty texts have no runs and collapse to
    empty text; repeated rows each get a row.  A text is handled whole, by one
    task.
    """
    kept = F.struct(*[F.col(f"`{name}`") for name in (documents.columns if keep is None else keep)])
    rows = documents.select(kept.alias("document"), "text")
    schema = f"document {rows.schema['document'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string"
    return map_texts(rows, _collapsed, schema)
