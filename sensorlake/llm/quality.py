"""Quality rules: counted text measures, then a trained classifier over hashed n-grams.

Documents that fail a counted rule go.  The rest are scored by a logistic
regression over hashed word and character n-grams, trained on labelled rows
and calibrated to a probability, against a fixed threshold.  Scoring is one
pass over the texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.text import RollingHash, bounded_sample, map_texts, mixed, per_row, text_bytes, word_spans
from sensorlake.session import table_path, use_utc

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document is rejected only when the classifier is this sure: its probability of being good is below.
MIN_GOOD_PROBABILITY = 0.1
#: Labelled documents per class that the classifier is fitted on, at most.
TRAINING_ROWS_PER_CLASS = 1500
#: Hash buckets for words and pairs of words, and as many again for character n-grams.
BUCKETS = 1 << 15
CHAR_GRAMS = (2, 3)

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES_SCHEMA = ", ".join(f"{name} long" for name in _MEASURES)


def measures(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each text.

    ``word_chars``: code points inside words.  ``n_symbols``: characters of
    ``SYMBOLS``.  ``n_dup_lines``: lines that hold a word and equal an earlier
    line.  ``n_repeat_words``: words inside a run of three words that occurs
    twice or more in the text, its first occurrence included.
    """
    starts, ends, first = word_spans(data, offsets)
    rows, hashes = len(offsets) - 1, RollingHash(data)
    n_words = np.diff(first)
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[starts] = 1
    in_word[ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.concatenate([offsets[:-1], breaks + 1])
    line_rows = np.concatenate([np.arange(rows), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((line_starts, line_rows))
    line_starts, line_rows = line_starts[order], line_rows[order]
    line_ends = np.append(line_starts[1:] - 1, len(data))
    last_of_row = np.append(line_rows[1:] != line_rows[:-1], True)
    line_ends[last_of_row] = offsets[line_rows[last_of_row] + 1]
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_rows = line_starts[has_word], line_ends[has_word], line_rows[has_word]
    keys = hashes.spans(line_starts, line_ends) ^ mixed(line_rows.astype(np.uint64) + np.uint64(1))
    _, firsts = np.unique(keys, return_index=True)

    words = hashes.spans(starts, ends)
    word_rows = np.repeat(np.arange(rows), n_words)
    repeated = np.zeros(len(words), bool)
    if len(words) >= 3:
        runs = mixed(words[:-2] + mixed(words[1:-1] + mixed(words[2:])))
        runs = np.flatnonzero(word_rows[:-2] == word_rows[2:]), runs
        keys = runs[1][runs[0]] ^ mixed(word_rows[runs[0]].astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        at = runs[0][twice]
        for k in range(3):
            repeated[at + k] = True
    return {
        "n_words": n_words,
        "word_chars": per_row(in_word & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_row(_IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_rows, minlength=rows) - np.bincount(line_rows[firsts], minlength=rows),
        "n_repeat_words": per_row(repeated, first),
    }


def fails_counts(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or more than half of them inside repeated runs."""
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams, as (bucket of each, index of each text's first) for every kind of n-gram."""
    starts, ends, first = word_spans(data, offsets)
    words = RollingHash(data).spans(starts, ends)
    pairs = mixed(words[:-1] + mixed(words[1:]))[np.diff(np.repeat(np.arange(len(offsets) - 1), np.diff(first))) == 0]
    found = [((words % np.uint64(BUCKETS)).astype(np.int32), first), ((pairs % np.uint64(BUCKETS)).astype(np.int32), _grams_first(first, 2))]
    for size in CHAR_GRAMS:
        gram = np.zeros(len(data), np.uint32)
        for k in range(size):
            gram[: len(data) - k] = gram[: len(data) - k] * np.uint32(257) + data[k:]
        gram *= np.uint32(2654435761)
        gram >>= np.uint32(32 - BUCKETS.bit_length() + 1)
        whole = np.ones(len(data), bool)
        for k in range(1, size):
            last = offsets[1:] - k
            whole[last[last >= offsets[:-1]]] = False
        found.append((gram[whole].astype(np.int32) + BUCKETS, _grams_first(offsets, size)))
    return found


def _grams_first(first: np.ndarray, size: int) -> np.ndarray:
    """Where each text's n-grams start, given where its words or bytes do; none reaches into the next text."""
    return np.append(0, np.cumsum(np.maximum(np.diff(first) - size + 1, 0)))


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket, and the line that turns a score into a calibrated probability."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that each text is good; texts without n-grams get the intercept's."""
        score = np.zeros(len(offsets) - 1)
        for buckets, first in features(data, offsets):
            score += per_row(self.weights[buckets], first) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.intercept, -500, 500)))


def train(documents: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS_PER_CLASS) -> QualityModel:
    """Fit the classifier on at most ``rows_per_class`` labelled documents of either quality.

    The rows are those with the smallest hashes of their ids, so reruns agree.
    Every fifth calibrates the probability and is not fitted on; there a class
    weighs as much as it does among all labels, so that the probability means
    the same however many there are.  Without both classes every document
    counts as good.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int"))
    known = known.filter("quality in (0, 1) and labelled_id is not null")
    totals = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    chosen = bounded_sample(known, "quality", "labelled_id", rows_per_class)
    sample = documents.select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")
    ).select("labelled_id", "quality", "rank", "text")

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        kinds = features(*text_bytes(batch.column("text")))
        buckets, shares = [], []
        for row in range(batch.num_rows):
            own = [np.unique(b[f[row] : f[row + 1]], return_counts=True) for b, f in kinds]
            buckets.append(np.concatenate([b for b, _ in own]))
            shares.append(np.concatenate([c / max(c.sum(), 1) for _, c in own]).astype(np.float32))
        return pa.record_batch(
            [*(batch.column(c) for c in ("labelled_id", "quality", "rank")),
             pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            ["labelled_id", "quality", "rank", "buckets", "shares"],
        )

    schema = "labelled_id long, quality int, rank int, buckets array<int>, shares array<float>"
    rows = map_texts(sample, counted, schema).toArrow().sort_by([("quality", "ascending"), ("rank", "ascending")])
    target = rows["quality"].to_numpy().astype(float)
    if len(set(target)) < 2:
        return QualityModel(np.zeros(2 * BUCKETS), 0.0, 30.0)
    held_out = rows["rank"].to_numpy() % 5 == 0
    stands_for = np.array([max(1.0, totals.get(quality, 0) / rows_per_class) for quality in (0, 1)])[target.astype(int)]
    buckets, shares = rows["buckets"].combine_chunks(), rows["shares"].combine_chunks()
    sizes = np.diff(buckets.offsets.to_numpy())
    return _fitted(np.repeat(np.arange(len(sizes)), sizes), buckets.values.to_numpy(), shares.values.to_numpy(),
                   target, held_out, stands_for)


def _fitted(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, target: np.ndarray,
            held_out: np.ndarray, stands_for: np.ndarray, steps: int = 60) -> QualityModel:
    """Logistic regression with a step size per weight, then a calibration line on the held-out rows.

    ``stands_for``: how many labelled documents each row represents.
    """
    balance = np.where(target > 0, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1)) * ~held_out
    balance /= balance.sum()
    weights, seen, bias = np.zeros(2 * BUCKETS), np.full(2 * BUCKETS, 1e-12), 0.0
    for _ in range(steps):
        score = np.bincount(rows, values * weights[columns], len(target)) + bias
        error = (1 / (1 + np.exp(-score)) - target) * balance
        slope = np.bincount(columns, values * error[rows], 2 * BUCKETS) + 1e-7 * weights
        seen += slope**2
        weights -= 2.0 * slope / np.sqrt(seen)
        bias -= 2.0 * error.sum()
    score = np.bincount(rows, values * weights[columns], len(target))
    fold = held_out if len(set(target[held_out])) == 2 else ~held_out
    a, b = _calibrated(score[fold], target[fold], stands_for[fold])
    return QualityModel(weights, a, b)


def _calibrated(score: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability's log-odds, by Newton steps on smoothed targets."""
    good, bad = target.sum(), (1 - target).sum()
    aim = np.where(target > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    weight = weight / weight.mean()
    centre, scale = score.mean(), score.std() or 1.0
    x = np.stack([(score - centre) / scale, np.ones_like(score)], 1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, x.T @ (weight * (p - aim)) + 1e-3 * line), -2, 2)
    return line[0] / scale, line[1] - line[0] * centre / scale


def verdicts(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: its id, the measures, ``base_failed``, ``good_probability`` and ``kept``.

    Null and empty texts have no words and fail.  Repeated rows each get a row.
    """

    def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        counts = measures(data, offsets)
        failed, good = fails_counts(counts), model.probability(data, offsets)
        columns = {"doc_id": batch.column("doc_id")} | {k: pa.array(v, pa.int64()) for k, v in counts.items()}
        columns |= {"base_failed": pa.array(failed), "good_probability": pa.array(good)}
        return pa.record_batch(columns | {"kept": pa.array(~failed & (good >= MIN_GOOD_PROBABILITY))})

    schema = f"doc_id long, {MEASURES_SCHEMA}, base_failed boolean, good_probability double, kept boolean"
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), judged, schema)


def kept_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that pass every rule, with all their columns."""

    def passing(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        kept = ~fails_counts(measures(data, offsets))
        return batch.filter(pa.array(kept & (model.probability(data, offsets) >= MIN_GOOD_PROBABILITY)))

    return map_texts(documents, passing, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the quality rules, with a classifier trained on the ``labels`` table."""
    use_utc(spark)
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return verdicts(documents, train(documents, spark.read.parquet(table_path(tables_dir, "labels"))))
