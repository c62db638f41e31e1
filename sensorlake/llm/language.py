"""Language identification by prediction with partial matching (PPM) over bytes.

Each language has a tree of byte contexts up to ``ORDER`` long.  A byte is
coded in the longest context the tree holds; if it never followed there, an
escape is paid and the next shorter context is tried.  The language whose
frozen tree gives a text the shortest code wins.  All trees are laid out as one
table, so scoring is two array look-ups per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.text import bounded_sample, map_texts, per_row, text_bytes
from sensorlake.session import table_path, use_utc

ORDER = 3
#: A language is learned from at most this many whole documents.
TRAINING_ROWS_PER_LANGUAGE = 400
#: Longest contexts that were seen less often, over all languages, are left out of the trees.
MIN_CONTEXT_COUNT = 12
UNKNOWN = "und"
#: Documents whose id's checksum leaves this remainder modulo 4 are never learned from.
HELD_OUT_REMAINDER = 2

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training (false for null ids)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte with the ``ORDER`` bytes before it in the lowest places; zeros stand before a text."""
    folded = _FOLDED[data].astype(np.uint32)
    grams = folded.copy()
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER + 1):
        grams[back:] |= np.where(place[back:] >= back, folded[:-back], 0).astype(np.uint32) << np.uint32(8 * back)
    return grams


@dataclass(frozen=True)
class LanguageTrees:
    """``symbols`` numbers the bytes, ``nodes`` the contexts, ``bits`` has a code length per node, byte and language."""

    languages: list[str]
    size: int
    symbols: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language's tree needs for each text."""
        size = self.size
        symbol = self.symbols[_FOLDED[data]].astype(np.int64)
        place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        context = np.zeros(len(data), np.int64)
        for back in range(1, ORDER + 1):
            context[back:] += np.where(place[back:] >= back, symbol[:-back], 0) * size ** (back - 1)
        spent = self.bits[self.nodes[context].astype(np.int64) * size + symbol]
        return np.stack([per_row(spent[:, k], offsets) for k in range(len(self.languages))], axis=1)


def train(documents: DataFrame, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE) -> LanguageTrees:
    """Learn the trees from texts with a language, outside the held-out part.

    Of each language the documents with the smallest hashes of their ids are
    taken, so reruns agree.
    """
    labelled = documents.filter(~held_out() & F.col("lang").isNotNull())
    labelled = labelled.select(F.col("doc_id").alias("_id"), F.col("lang").alias("language"))
    chosen = bounded_sample(labelled, "language", "_id", rows_per_language).drop("rank")
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("language", "text")

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        names = batch.column("language").dictionary_encode()
        code = np.repeat(names.indices.to_numpy().astype(np.uint64), np.diff(offsets))
        found, counts = np.unique(code << np.uint64(32) | _grams(data, offsets), return_counts=True)
        language = names.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int64)))
        grams = pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64))
        return pa.record_batch([language, grams, pa.array(counts)], ["language", "gram", "n"])

    counts = map_texts(sample, counted, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    names = sorted(set(table["language"].to_pylist()))
    if not names:
        return LanguageTrees([], 1, np.zeros(256, np.int16), np.zeros(1, np.int32), np.zeros((1, 0), np.float32))
    which = np.array([names.index(x) for x in table["language"].to_pylist()], np.int64)
    return _trees(names, which, table["gram"].to_numpy().astype(np.int64), table["n"].to_numpy().astype(np.float64))


def _trees(names: list[str], which: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageTrees:
    """Turn counts of a byte after ``ORDER`` others into code lengths, with escapes by the number of distinct bytes."""
    seen = np.unique(grams & 0xFF)
    size = len(seen) + 2
    symbols = np.full(256, size - 1, np.int16)  # the last stands for all bytes that training had not, 0 for a text's start
    symbols[seen] = np.arange(1, len(seen) + 1)
    digits = [symbols[grams >> 8 * back & 0xFF].astype(np.int64) for back in range(ORDER + 1)]
    for back in range(1, ORDER + 1):
        digits[back][grams >> 8 * back == 0] = 0
    levels = [np.full((1, size, len(names)), -np.log2(1 / 256), np.float64)]  # below all contexts bytes are equally likely
    total = 1
    parent = np.zeros(1, np.int64)
    for length in range(ORDER + 1):
        context = sum((digits[back] * size ** (back - 1) for back in range(1, length + 1)), np.zeros(len(grams), np.int64))
        own, at = np.unique(context, return_inverse=True)
        if length == ORDER:
            often = np.bincount(at, counts) >= MIN_CONTEXT_COUNT
            keep, own = often[at], own[often]
            at = (np.cumsum(often) - 1)[at]
        else:
            keep = np.ones(len(grams), bool)
        table = np.zeros((len(own), size, len(names)))
        np.add.at(table, (at[keep], digits[0][keep], which[keep]), counts[keep])
        kinds, sums = (table > 0).sum(1, keepdims=True), table.sum(1, keepdims=True)
        shorter = np.concatenate(levels)[parent[own % max(size ** (length - 1), 1)] if length else np.zeros(len(own), np.int64)]
        with np.errstate(divide="ignore", invalid="ignore"):
            escaped = shorter + np.where(sums > 0, -np.log2(kinds / (sums + kinds)), 0)
            levels.append(np.where(table > 0, -np.log2(table / (sums + kinds)), escaped))
        # Contexts of this length without a node of their own use the next shorter one's.
        reach = size**length
        grown = parent[np.arange(reach) % max(size ** (length - 1), 1)] if length else np.zeros(1, np.int64)
        grown[own] = total + np.arange(len(own))
        parent, total = grown, total + len(own)
    return LanguageTrees(names, size, symbols, parent.astype(np.int32), np.concatenate(levels).reshape(-1, len(names)).astype(np.float32))


def identify(documents: DataFrame, trees: LanguageTrees) -> DataFrame:
    """Per document: doc_id, held_out, lang_pred and score, the winner's share of the probability of the text.

    Texts that are null or have no letter get ``und`` and 0.  Ties go to the
    first language by name.  Repeated rows each get a row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def named(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        known = shared.value
        letters = per_row(_LETTER[data], offsets) > 0
        for row in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
            letters[row] = any(map(str.isalpha, data[offsets[row] : offsets[row + 1]].tobytes().decode()))
        names, score = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
        if known.languages:
            bits = known.code_lengths(data, offsets)
            best = bits.argmin(1)
            share = 1 / np.exp2(np.clip(bits.min(1)[:, None] - bits, -1000, 0)).sum(1)
            names = np.where(letters, np.array(known.languages, object)[best], UNKNOWN)
            score = np.where(letters, share, 0.0)
        columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(score)]
        return pa.record_batch(columns, ["doc_id", "held_out", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
    return map_texts(rows, named, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every text of the ``documents`` table."""
    use_utc(spark)
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return identify(documents, train(documents))
