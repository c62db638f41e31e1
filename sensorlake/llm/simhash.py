"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Equal fingerprints collapse first, so copies cost one row each.  The distinct
fingerprints form a binary trie that is joined with itself: pairs of nodes are
walked down together, their differing bits add up, and a pair that exceeds the
error budget is dropped with everything below it.  To share the walk among
tasks, the trie is built ``BLOCKS`` times with another block of bits leading;
two fingerprints within the budget agree on a whole block at least, so each
task walks the subtrie below one leading block and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components, local_roots
from sensorlake.llm.text import IN_WORD, map_texts, stored, text_bytes, word_spans
from sensorlake.session import ship_library, table_path, use_utc

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
#: Node pairs with at most this many fingerprint pairs below them are compared outright.
LEAF_PAIRS = 16
#: Node pairs that are walked at once; more wait on a stack.
FRONTIER = 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[~IN_WORD] = 32


def fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle_words`` words with A-Z in lower case, joined
    by a space, repeats included.  A text with fewer words has one shingle, one
    without words has fingerprint 0.
    """
    starts, ends, first = word_spans(data, offsets)
    inside = IN_WORD[data]
    kept = inside.copy()
    kept[:-1] |= inside[1:]
    place = np.zeros(len(data) + 1, np.int64)
    np.cumsum(kept, out=place[1:])
    joined = _LOWER[data][kept].tobytes()
    counts = np.diff(first)
    shingles = np.where(counts >= shingle_words, counts - shingle_words + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(shingles)])
    begin = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first[:-1], shingles)
    last = begin + np.repeat(np.minimum(counts, shingle_words) - 1, shingles)
    digest = xxhash.xxh64_intdigest
    spans = zip(place[starts[begin]].tolist(), place[ends[last]].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, bounds[-1])

    result = np.zeros(len(counts), np.uint64)
    rows = np.flatnonzero(shingles)
    if len(rows):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        set_bits = np.add.reduceat(bits, bounds[rows], axis=0, dtype=np.int32)
        majority = set_bits * 2 > shingles[rows][:, None]
        result[rows] = np.packbits(majority, axis=1).view(">u8").ravel()
    return result


def document_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for every document; ``bits`` holds the fingerprint as a signed long."""

    def marked(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = fingerprints(*text_bytes(batch.column("text")), shingle_words)
        return pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), marked, "doc_id long, bits long")


def close_pairs(keys: np.ndarray, budget: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join a trie with itself: index pairs of ``keys`` that differ in at most ``budget`` bits.

    ``keys`` are sorted and distinct.  Only pairs that agree above the lowest
    ``bits`` bits are found.  Of nodes whose keys all lie within the budget
    only a chain of pairs is returned, which keeps them connected.
    """
    if len(keys) < 2:
        return
    top = keys >> np.uint64(bits)
    edges = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1], [True]]))
    low, high = edges[:-1], edges[1:]
    many = high - low > 1
    low, high = low[many], high[many]
    stack = [(bits, low, high, low, high, np.zeros(len(low), np.int8))]
    while stack:
        level, a0, a1, b0, b1, spent = stack.pop()
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            stack.append((level, *(x[half:] for x in (a0, a1, b0, b1, spent))))
            stack.append((level, *(x[:half] for x in (a0, a1, b0, b1, spent))))
            continue
        within = spent + level <= budget
        if within.any():
            x0, x1, y0 = a0[within], a1[within], b0[within]
            yield x0, y0
            for p0, p1 in ((x0, x1), (y0, b1[within])):
                size = p1 - p0 - 1
                chain = np.repeat(p0, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                yield chain, chain + 1
        leaf = ~within & ((a1 - a0) * (b1 - b0) <= LEAF_PAIRS)
        if leaf.any():
            x0, y0, width = a0[leaf], b0[leaf], (b1 - b0)[leaf]
            size = (a1 - a0)[leaf] * width
            k = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            width = np.repeat(width, size)
            i, j = np.repeat(x0, size) + k // width, np.repeat(y0, size) + k % width
            near = (i < j) & (np.bitwise_count(keys[i] ^ keys[j]) <= budget)
            yield i[near], j[near]
        rest = ~within & ~leaf
        if not rest.any():
            continue
        a0, a1, b0, b1, spent = (x[rest] for x in (a0, a1, b0, b1, spent))
        level -= 1
        bit = np.uint64(1 << level)
        cut_a = np.clip(np.searchsorted(keys, (keys[a0] & ~np.uint64(2 * int(bit) - 1)) | bit), a0, a1)
        cut_b = np.clip(np.searchsorted(keys, (keys[b0] & ~np.uint64(2 * int(bit) - 1)) | bit), b0, b1)
        same = a0 == b0
        children = [
            (a0, cut_a, b0, cut_b, spent),
            (cut_a, a1, cut_b, b1, spent),
            (a0, cut_a, cut_b, b1, spent + 1),
            tuple(x[~same] for x in (cut_a, a1, b0, cut_b, spent + 1)),
        ]
        nodes = [np.concatenate(x) for x in zip(*children, strict=True)]
        alive = (nodes[1] > nodes[0]) & (nodes[3] > nodes[2]) & (nodes[4] <= budget)
        alive &= (nodes[0] != nodes[2]) | (nodes[1] - nodes[0] > 1)
        stack.append((level, *(x[alive] for x in nodes)))


def linked_fingerprints(distinct: DataFrame, budget: int = MAX_DISTANCE) -> DataFrame:
    """Edges (node, other) that connect all fingerprints (column ``bits``) within ``budget`` bits.

    Each task returns one edge per fingerprint at most, however dense its links.
    """
    if budget >= BLOCKS:
        raise ValueError(f"links of {budget} bits need more than {BLOCKS} blocks")
    ship_library(distinct.sparkSession)
    turned = distinct.select(F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"), "bits")
    by_block = [F.shiftrightunsigned("bits", 64 - BLOCK_BITS * (k + 1)).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
                for k in range(BLOCKS)]
    dealt = turned.withColumn("lead", F.element_at(F.array(*by_block), F.col("block") + 1))

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("block").to_numpy(), b.column("bits").to_numpy().view(np.uint64)) for b in batches]
        if not parts:
            return
        block, bits = (np.concatenate(x) for x in zip(*parts, strict=True))
        for k in range(BLOCKS):
            own = bits[block == k]
            left, right = np.uint64(BLOCK_BITS * k), np.uint64((64 - BLOCK_BITS * k) % 64)
            keys = np.sort((own << left) | (own >> right) if k else own)
            root = np.arange(len(keys))
            for i, j in close_pairs(keys, budget, 64 - BLOCK_BITS):
                root = local_roots(len(keys), i, j, root)
            leaf = np.flatnonzero(root != np.arange(len(keys)))
            keys = ((keys >> left) | (keys << right) if k else keys).view(np.int64)
            yield pa.record_batch([pa.array(keys[leaf]), pa.array(keys[root[leaf]])], ["node", "other"])

    return dealt.repartition("block", "lead").select("block", "bits").mapInArrow(walked, "node long, other long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, budget: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id and kept.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``budget`` bits, ``kept`` tells whether that is the document itself.  Texts
    without words have fingerprint zero and link like any other.  Null ids
    never lead a component; repeated rows each get a row.
    """
    marks = stored(document_fingerprints(documents, shingle_words), "fingerprints")
    classes = marks.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(linked_fingerprints(classes.select("bits")))
    classes = classes.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
    classes = classes.withColumn("root", F.coalesce("root", "bits"))
    leaders = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(classes.join(leaders, "root").select("bits", "component_id"), "fingerprint_classes")
    return marks.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, budget: int = MAX_DISTANCE) -> DataFrame:
    """The documents, all columns unchanged, less those that another of their group stands for; null ids all stay."""
    groups = near_duplicates(documents, shingle_words, budget)
    gone = groups.filter("not kept and doc_id is not null").select(F.col("doc_id").alias("_id"))
    return documents.join(gone.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left_anti")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicates of the whole ``documents`` table."""
    use_utc(spark)
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
