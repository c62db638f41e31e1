"""Rank documents for the terms of given items.

Documents are first reduced to how often they hold each term of any item.  The
collection's counts then give every term its weight.  Each task arranges its
documents in a tree: their terms, most common first, lead from the root to the
document, so that documents with the same common terms share a branch.  A
branch knows the highest count of each term and the shortest document below it,
which bound every score there.  Items search the tree depth-first, best branch
first, and leave out branches that cannot reach the scores they already have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.text import map_texts, stored, text_bytes, word_array
from sensorlake.session import table_path, use_utc

#: Terms are made of ASCII letters and digits and of everything beyond ASCII; A to Z count as lower case.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
LOWER_BYTES = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IN_TERM = np.array([b > 127 or chr(b).isalnum() for b in range(256)])

TOP = 10
#: Share of a document's length, in hundredths, in how much it damps the counts of terms.
LENGTH_SHARE = 90
#: Neighbouring documents of the tree that are scored together.
LEAF = 64
#: Characters of item texts that are searched for at once; more items take another pass over the documents.
ITEM_CHARS = 8 << 20
NO_ID = np.iinfo(np.int64).max


def count_terms(documents: DataFrame, terms: list[str]) -> DataFrame:
    """Per document with any term at all: doc_id, n_terms (repeats included), and which of ``terms`` it holds how often."""
    wanted = documents.sparkSession.sparkContext.broadcast(terms)

    def counted(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(batch.column("text"))
        words, first = word_array(LOWER_BYTES[data], offsets, IN_TERM)
        known = pc.index_in(words, pa.array([t.encode() for t in wanted.value], pa.large_binary()))
        held = pc.is_valid(known).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(batch.num_rows), np.diff(first))[held]
        pairs, counts = np.unique(row * len(wanted.value) + known.drop_null().to_numpy(), return_counts=True)
        bounds = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(wanted.value)), pa.int32())
        found = [pa.ListArray.from_arrays(bounds, x) for x in (pa.array(pairs % max(len(wanted.value), 1), pa.int32()), pa.array(counts))]
        return pa.record_batch([batch.column("doc_id"), pa.array(np.diff(first)), *found], ["doc_id", "n_terms", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return map_texts(rows, counted, "doc_id long, n_terms long, terms array<int>, counts array<long>").filter("n_terms > 0")


@dataclass
class Branches:
    """Sibling branches: documents ``begin`` to ``end`` each, and what each one's terms can add to a score at most."""

    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    most: np.ndarray


def damped(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How much a term adds for each point of its weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


class TermTree:
    """Documents ordered by their terms, most common first; a branch holds documents that begin alike."""

    def __init__(self, ids: np.ndarray, length: np.ndarray, first: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        """``terms`` are numbered from the most common one, ascending within each document."""
        keys = terms.astype(">u4").tobytes()
        bounds = (4 * first).tolist()
        paths = [keys[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        order = sorted(range(len(paths)), key=paths.__getitem__)
        self.ids, self.length = ids[order], length[order]
        sizes = np.diff(first)[order]
        self.first = np.append(0, np.cumsum(sizes))
        at = np.repeat(first[order] - self.first[:-1], sizes) + np.arange(len(terms))
        self.terms, self.counts = terms[at], counts[at]
        self.adds = damped(self.counts, np.repeat(self.length, sizes))
        self.shared = np.array([_common(paths[a], paths[b]) for a, b in zip(order, order[1:], strict=False)], np.int64)
        self.below: dict[tuple[int, int], Branches] = {}

    def branches(self, begin: int, end: int) -> Branches:
        """The branches below the one that holds these documents; made when first asked for."""
        if (begin, end) not in self.below:
            inner = self.shared[begin : end - 1]
            cuts = [begin, *(np.flatnonzero(inner == inner.min()) + begin + 1).tolist(), end]
            # Small neighbours form one leaf.
            joined = [begin]
            for cut, after in zip(cuts[1:], [*cuts[2:], None], strict=True):
                if after is None or after - joined[-1] > LEAF:
                    joined.append(cut)
            self.below[begin, end] = self._bounded(np.array(joined[:-1]), np.array(joined[1:]))
        return self.below[begin, end]

    def _bounded(self, begin: np.ndarray, end: np.ndarray) -> Branches:
        first, terms, most = [0], [], []
        for a, b in zip(begin.tolist(), end.tolist(), strict=True):
            part = slice(self.first[a], self.first[b])
            held, which = np.unique(self.terms[part], return_inverse=True)
            highest = np.zeros(len(held), np.int64)
            np.maximum.at(highest, which, self.counts[part])
            terms.append(held)
            most.append(damped(highest, self.length[a:b].min()))
            first.append(first[-1] + len(held))
        return Branches(begin, end, np.array(first[:-1]), np.concatenate(terms), np.concatenate(most))

    def search(self, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` highest scores, and their documents, among ``best`` and those of this tree."""
        waiting = [(None, 0, len(self.ids))]
        while waiting:
            bound, begin, end = waiting.pop()
            least = best[0][-1] if len(best[0]) == top else 1
            if bound is not None and bound < least:
                continue
            if end - begin <= LEAF:
                part = slice(self.first[begin], self.first[end])
                scores = np.add.reduceat(weights[self.terms[part]] * self.adds[part], self.first[begin:end] - self.first[begin])
                good = scores >= least
                if good.any():
                    best = highest(np.append(best[0], scores[good]), np.append(best[1], self.ids[begin:end][good]), top)
                continue
            below = self.branches(begin, end)
            bounds = np.add.reduceat(weights[below.terms] * below.most, below.first)
            for i in np.argsort(bounds, kind="stable").tolist():
                if bounds[i] >= least:
                    waiting.append((bounds[i], int(below.begin[i]), int(below.end[i])))
        return best


def _common(a: bytes, b: bytes) -> int:
    """How many terms two paths have in common at their start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // 4
    apart = np.frombuffer(a, np.uint32, size // 4) != np.frombuffer(b, np.uint32, size // 4)
    return int(apart.argmax())


def highest(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores with their documents, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def _ranked(rows: DataFrame, group: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _best_documents(documents: DataFrame, items: list[tuple], id_type: str, top: int) -> DataFrame:
    texts = [sorted({t for text in texts for t in TERM.findall(text.translate(LOWER))}) for _, texts in items]
    terms = sorted({t for own in texts for t in own})
    counted = stored(count_terms(documents, terms), "term_counts")
    totals = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    df = np.array([held.get(i, 0) for i in range(len(terms))], np.int64)
    place = np.empty(len(terms), np.int64)
    place[np.argsort(-df, kind="stable")] = np.arange(len(terms))
    weights = np.floor(1000 * np.log((2 * totals[0] + 2) / (2 * df + 1))).astype(np.int64)
    number = {t: i for i, t in enumerate(terms)}
    numbered = [np.array([number[t] for t in own], np.int64) for own in texts]
    shared = documents.sparkSession.sparkContext.broadcast(([i for i, _ in items], numbered, place, weights, totals))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, numbered, place, weights, (n_documents, n_terms) = shared.value
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        best = [nothing] * len(names)
        own = np.zeros(len(place), np.int64)
        for batch in batches:
            lists = batch.column("terms")
            found, row = place[lists.flatten().to_numpy()], pc.list_parent_indices(lists).to_numpy()
            order = np.lexsort((found, row))
            sizes = np.diff(np.searchsorted(row, np.arange(batch.num_rows + 1)))
            some = sizes > 0
            if not some.any():
                continue
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column("n_terms").to_numpy() * n_documents // n_terms
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            counts = batch.column("counts").flatten().to_numpy()
            tree = TermTree(ids[some], length[some], np.append(0, np.cumsum(sizes[some])), found[order], counts[order])
            for i, held in enumerate(numbered):
                own[place[held]] = weights[held]
                best[i] = tree.search(own, best[i], top)
                own[place[held]] = 0
        sizes = [len(scores) for scores, _ in best]
        scores, ids = (np.concatenate([nothing[0], *(b[k] for b in best)]) for k in (0, 1))
        item = pa.array(np.repeat(np.arange(len(names)), sizes), pa.int32())
        yield pa.record_batch([item, pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    found = counted.mapInArrow(searched, "item int, doc_id long, score long")
    # Tasks first meet in groups, so that no single one reads what all of them found for an item.
    near = _ranked(found.withColumn("part", F.spark_partition_id() % 200), ["item", "part"], top).drop("rank", "part")
    ids = documents.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(items)], f"item int, item_id {id_type}")
    return _ranked(near, ["item"], top).join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Equal scores are ranked by ascending doc_id, null last.  Documents that
    share no term with an item are left out, so null and empty texts are never
    found.  Repeated documents each take a rank.  Items that share an id are
    one item with the terms of all.
    """
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // ITEM_CHARS
    texts = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    result = None
    for block in range(blocks):
        own = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found = _best_documents(documents, [tuple(row) for row in own], items.schema["item_id"].dataType.simpleString(), top)
        result = found if result is None else result.unionByName(found)
    return result


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best ``documents`` for every ``benchmark`` item."""
    use_utc(spark)
    documents, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return best_documents(documents, items)
