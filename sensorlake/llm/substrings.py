"""Repeated passages: remove every byte covered by a ``WINDOW``-byte string that also starts elsewhere.

The suffixes of all texts are ordered by a most-significant-digit radix sort
that stops at the window's length.  Each pass deals suffixes out by a longer
digit, and a suffix that is alone in its group drops out, so that after the
last pass the groups are exactly the repeated windows.  The digits are 64-bit
hashes of

1. an anchor: the ``ANCHOR`` bytes with the smallest hash inside the window
   (equal windows have equal anchors, and about 85 neighbouring windows share
   one, so they travel as one row),
2. the bytes common to ``BLOCK`` neighbouring windows,
3. the whole window.

Windows that travel together are settled together when the bytes they span
occur twice; only the others go on to the next pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.text import RollingHash, map_texts, mixed, stored, text_bytes
from sensorlake.session import ship_library, table_path, use_utc

WINDOW = 200
ANCHOR = 32
BLOCK = 16
#: Rows of one digit that a task holds at once; a larger group is settled in parts.
GROUP_ROWS = 1 << 20

#: Windows that start at ``start`` and the next ``windows`` - 1 bytes of a document.  ``key`` is their common
#: digit, ``region`` the hash of all bytes they span, ``place`` what the next pass needs to find them again.
_ROWS = "key long, region long, doc_id long, start int, windows int, place int, weight int"
_SETTLED = "doc_id long, start int, windows int, place int, repeated boolean"


def _rows(key, region, doc_id, start, windows, place, weight) -> pa.RecordBatch:
    columns = [key.view(np.int64), region.view(np.int64), doc_id]
    columns += [np.asarray(x).astype(np.int32) for x in (start, windows, place, weight)]
    return pa.record_batch([pa.array(x) for x in columns], [c.split()[0] for c in _ROWS.split(", ")])


def anchored(data: np.ndarray, offsets: np.ndarray, hashes: RollingHash) -> tuple[np.ndarray, ...]:
    """Start, number and anchor of all runs of neighbouring windows with one anchor, and the anchors' hashes."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),)
    grams, width = hashes.windows(ANCHOR), WINDOW - ANCHOR + 1
    place_mask = np.uint64((1 << len(grams).bit_length()) - 1)
    order = (grams & ~place_mask) | np.arange(len(grams), dtype=np.uint64)
    count = len(grams) - width + 1
    blocks = np.concatenate([order, np.full(-len(order) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    behind = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 : width - 1 + count]
    least = np.minimum(ahead, behind)

    long = np.diff(offsets) >= WINDOW
    inside = np.zeros(count + 1, np.int8)
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - WINDOW + 1] -= 1
    inside = np.cumsum(inside[:count], dtype=np.int8).astype(bool)
    new = np.append(True, (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]))
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], count)
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    anchors = (least[starts] & place_mask).astype(np.int64)
    return starts, ends - starts, anchors, grams[anchors]


def _first_digits(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows for the first pass.  Regions that occur twice in the batch are settled here: of each, one row goes on
    with its weight, the others are marked by weight 0."""
    data, offsets = text_bytes(batch.column("text"))
    hashes = RollingHash(data)
    starts, windows, anchors, keys = anchored(data, offsets, hashes)
    regions = hashes.spans(starts, starts + windows + WINDOW - 1)
    _, first, which, counts = np.unique(regions, return_index=True, return_inverse=True, return_counts=True)
    weight = np.zeros(len(regions), np.int64)
    weight[first] = counts
    rows = np.searchsorted(offsets, starts, side="right") - 1
    ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[rows].astype(np.int64)
    local = starts - offsets[rows]
    settled = weight == 0
    # Neighbouring settled runs become one row, and any digit will do for them.
    joined = settled & np.append(False, settled[:-1] & (rows[1:] == rows[:-1]) & (starts[1:] == (starts + windows)[:-1]))
    group = np.cumsum(~joined) - 1
    kept = ~joined
    windows = np.bincount(group, windows, kept.sum()).astype(np.int64) if len(group) else windows
    keys = np.where(settled, mixed(starts.astype(np.uint64) + regions), keys)
    return _rows(keys[kept], regions[kept], ids[kept], local[kept], windows, (anchors - starts)[kept], weight[kept])


def settle(rows: DataFrame) -> DataFrame:
    """One pass: drop windows whose digit is unique, and tell which of the others surely repeat.

    Rows with ``repeated`` are settled.  The rest go on to the next pass, along
    with one settled row of each region they may partly equal.  Groups stream
    through a task in order of their digit, large ones in parts.
    """
    ship_library(rows.sparkSession)

    def judged(part: dict[str, np.ndarray], broken: set[int]) -> pa.RecordBatch:
        done = part["weight"] == 0
        out = [np.flatnonzero(done)], [np.ones(done.sum(), bool)]
        live = np.flatnonzero(~done)
        live = live[np.lexsort((part["region"][live], part["key"][live]))]
        key, region, weight = (part[c][live] for c in ("key", "region", "weight"))
        if len(live):
            new_key = np.append(True, key[1:] != key[:-1])
            new_region = new_key | np.append(True, region[1:] != region[:-1])
            by_key, by_region = np.cumsum(new_key) - 1, np.cumsum(new_region) - 1
            twice = (np.bincount(by_region, weight) > 1)[by_region]
            shared, open_group = (np.bincount(by_key, weight) > 1)[by_key], np.isin(key, list(broken))
            unsure = (np.bincount(by_key, ~twice) > 0)[by_key] | open_group
            further = (~twice & (shared | open_group)) | (twice & new_region & unsure)
            for chosen, sure in ((twice, True), (further, False)):
                out[0].append(live[chosen])
                out[1].append(np.full(chosen.sum(), sure))
        index = np.concatenate(out[0])
        columns = [pa.array(part[c][index]) for c in ("doc_id", "start", "windows", "place")]
        return pa.record_batch([*columns, pa.array(np.concatenate(out[1]))], [c.split()[0] for c in _SETTLED.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict[str, np.ndarray]] = []
        held, broken = 0, set()
        for batch in batches:
            waiting.append({c: batch.column(c).to_numpy() for c in batch.schema.names})
            held += batch.num_rows
            if held < GROUP_ROWS:
                continue
            part = {c: np.concatenate([w[c] for w in waiting]) for c in waiting[0]}
            last = part["key"][-1]
            cut = int(np.flatnonzero(part["key"] == last)[0])
            if cut == 0:
                broken, cut = {int(last)}, held
            yield judged({c: x[:cut] for c, x in part.items()}, broken)
            waiting, held = [{c: x[cut:] for c, x in part.items()}], held - cut
        if held:
            yield judged({c: np.concatenate([w[c] for w in waiting]) for c in waiting[0]}, broken)

    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(run, _SETTLED)


def _contexts(documents: DataFrame, open_runs: DataFrame) -> DataFrame:
    """The bytes that unsettled runs of windows span, taken from the texts."""
    runs = open_runs.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("start", "windows", "place")).alias("runs"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        runs = batch.column("runs")
        per_doc, flat = np.diff(runs.offsets.to_numpy()), runs.flatten()
        start, windows, place = (flat.field(i).to_numpy() for i in range(3))
        row = np.repeat(np.arange(batch.num_rows), per_doc)
        begin, raw = offsets[row] + start, data.tobytes()
        spans = [raw[a:b] for a, b in zip(begin.tolist(), (begin + windows + WINDOW - 1).tolist(), strict=True)]
        ids = batch.column("doc_id").to_numpy()[row]
        return pa.record_batch([pa.array(x) for x in (ids, start, windows, place)] + [pa.array(spans, pa.binary())],
                               ["doc_id", "start", "windows", "place", "bytes"])

    joined = documents.join(runs.hint("shuffle_hash"), F.col("doc_id") == F.col("id")).select("doc_id", "text", "runs")
    return map_texts(joined, cut, "doc_id long, start int, windows int, place int, bytes binary")


def _block_digits(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows for the second pass: runs cut into blocks of windows at equal distances from their anchor."""
    data, offsets = text_bytes(batch.column("bytes"))
    hashes = RollingHash(data)
    ids, start, windows, anchor = (batch.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start", "windows", "place"))
    low, high = anchor - windows + 1, anchor  # distances from a window's start to the anchor
    blocks = high // BLOCK - low // BLOCK + 1
    row = np.repeat(np.arange(len(ids)), blocks)
    block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks) + (low // BLOCK)[row]
    near, far = np.maximum(block * BLOCK, low[row]), np.minimum(block * BLOCK + BLOCK - 1, high[row])
    at = offsets[row] + anchor[row]
    keys = hashes.spans(at - block * BLOCK, at - (block * BLOCK + BLOCK - 1) + WINDOW)
    regions = hashes.spans(at - far, at - near + WINDOW)
    return _rows(keys, regions, ids[row], start[row] + anchor[row] - far, far - near + 1, start[row], np.ones(len(row)))


def _window_digits(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows for the last pass: single windows."""
    data, offsets = text_bytes(batch.column("bytes"))
    ids, start, windows, place = (batch.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start", "windows", "place"))
    row = np.repeat(np.arange(len(ids)), windows)
    step = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    at = offsets[row] + start[row] - place[row] + step
    keys = RollingHash(data).spans(at, at + WINDOW)
    return _rows(keys, keys, ids[row], start[row] + step, np.ones(len(row)), place[row], np.ones(len(row)))


def repeated_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, runs): for each document with repeated windows, where runs of them start and how many there are.

    Ids must differ; documents without one are not compared.
    """
    documents = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    first = stored(settle(map_texts(documents, _first_digits, _ROWS)), "anchored_windows")
    contexts = stored(_contexts(documents, first.filter("not repeated")), "window_contexts")
    second = stored(settle(map_texts(contexts, _block_digits, _ROWS, "bytes")), "window_blocks")
    blocks = second.filter("not repeated").select("doc_id", "start", "windows", "place").distinct()
    spanned = contexts.select(F.col("doc_id").alias("id"), F.col("start").alias("from"), "bytes")
    single = blocks.join(spanned, (F.col("doc_id") == F.col("id")) & (F.col("place") == F.col("from")))
    third = settle(map_texts(single.drop("id", "from"), _window_digits, _ROWS, "bytes"))
    found = first.union(second).union(third).filter("repeated")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def covered(runs: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Which bytes of the concatenated texts lie in a repeated window."""
    sizes = np.diff(runs.offsets.to_numpy())
    flat, edge = runs.flatten(), np.zeros(offsets[-1] + 1, np.int32)
    begin = np.repeat(offsets[:-1], sizes) + flat.field(0).to_numpy()
    end = np.minimum(begin + flat.field(1).to_numpy() + WINDOW - 1, np.repeat(offsets[1:], sizes))
    np.add.at(edge, np.minimum(begin, end), 1)
    np.add.at(edge, end, -1)
    return np.cumsum(edge[:-1]) > 0


def _with_runs(documents: DataFrame) -> DataFrame:
    """(document, text, repeated_runs): the other columns, the text and its runs, empty where nothing repeats.

    Rows are numbered and written first, so that texts which share an id stay apart.
    """
    others = F.struct(*[F.col(f"`{name}`") for name in documents.columns if name != "text"])
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    rows = stored(documents.select(number.alias("row"), "text", others.alias("document")), "numbered_documents")
    runs = repeated_windows(rows.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("of_row"), "runs")
    joined = rows.join(runs.hint("shuffle_hash"), F.col("row") == F.col("of_row"), "left")
    none = F.array().cast("array<struct<start:int,windows:int>>")
    return joined.select("document", "text", F.coalesce("runs", none).alias("repeated_runs"))


def _cut_texts(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """What is left of each text, its size, and how many bytes and spans were removed."""
    data, offsets = text_bytes(batch.column("text"))
    gone = covered(batch.column("repeated_runs"), offsets)
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = gone[heads]
    totals = np.concatenate([[0], np.cumsum(gone)])
    removed = totals[offsets[1:]] - totals[offsets[:-1]]
    spans = np.concatenate([[0], np.cumsum(begins)])
    spans = spans[offsets[1:]] - spans[offsets[:-1]]
    left, at = data[~gone].tobytes(), (offsets - totals[offsets]).tolist()
    return [left[a:b] for a, b in zip(at, at[1:], strict=False)], np.diff(offsets), removed, spans


def removal_report(documents: DataFrame) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans (maximal removed runs) and the SHA-256 of what is left.

    Null texts count as empty; texts shorter than a window stay whole.
    """

    def report(batch: pa.RecordBatch) -> pa.RecordBatch:
        left, sizes, removed, spans = _cut_texts(batch)
        digests = pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string())
        columns = [batch.column("document").field("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), digests]
        return pa.record_batch(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return map_texts(_with_runs(documents.select(F.col("doc_id").cast("long"), "text")), report, schema)


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of their texts, all other columns as they were.

    Characters that a cut left incomplete are dropped.  Null texts stay null.
    Documents without an id stay whole.
    """

    def shortened(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, was = [x.decode("utf-8", "ignore") for x in _cut_texts(batch)[0]], batch.column("text")
        texts = pa.array(texts, pa.string(), mask=was.is_null().to_numpy(zero_copy_only=False))
        return pa.record_batch([batch.column("document"), texts], ["document", "text"])

    rows = _with_runs(documents)
    cut = map_texts(rows, shortened, rows.select("document", "text").schema)
    return cut.select(*["text" if name == "text" else F.col(f"document.`{name}`") for name in documents.columns])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the bytes that passage removal takes from each text of the ``documents`` table."""
    use_utc(spark)
    return removal_report(spark.read.parquet(table_path(tables_dir, "documents")))
