"""Token files: the ids of all documents in ascending order, compressed by Re-Pair grammars.

A shard holds the ids of neighbouring documents.  Frequent pairs of ids are
replaced by new symbols, again and again; the shard stores the rules, the
number of ids each symbol expands to, and the shortened sequence.  With the
lengths any stretch of ids is found and expanded without the rest.

A shard is a Parquet row, so Spark's own writer commits it to any store.  Its
``payload`` has little-endian unsigned integers: of 32 bits the number of ids
in the vocabulary, of rounds, of rules and of symbols in the sequence; the
first rule of each round; both sides and the length of each rule; then of 16
bits each the symbols.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.encoding import encoder, read_tokenizer
from sensorlake.llm.text import slices, text_bytes
from sensorlake.session import fresh_dir, ship_library, table_path, use_utc

END_ID = 0
#: A shard is closed when it has this many ids; a longer document has one to itself.
SHARD_IDS = 1 << 20
#: A pair is replaced when it occurs this often; a rule takes the room of eight symbols.
MIN_PAIR_COUNT = 24
#: Each round replaces many pairs at once, and each takes one look at the sequence.
MAX_ROUNDS = 3
SYMBOLS = 1 << 16
#: Memory for the chunks that a task remembers; most of its time goes into encoding those it has not met.
REMEMBERED_BYTES = 64 << 20


def compress(ids: np.ndarray, starts: np.ndarray, vocabulary: int) -> bytes:
    """The payload for ``ids``; no pair reaches over a document's start."""
    sequence, firsts = ids.astype(np.uint32), np.zeros(len(ids) + 1, bool)
    firsts[starts] = True
    firsts = firsts[:-1]
    left, right, lengths, rounds = [], [], [np.ones(vocabulary, np.int64)], []
    known = vocabulary
    for turn in range(MAX_ROUNDS):
        room = (SYMBOLS - known) // (MAX_ROUNDS - turn)
        pairs = sequence[:-1].astype(np.uint32) << np.uint32(16) | sequence[1:]
        inner = ~firsts[1:]
        # Pairs in a rare bucket are rare themselves; only the others are sorted and counted.
        bucket = (pairs * np.uint32(2654435761)) >> np.uint32(14)
        often = inner & (np.bincount(bucket, minlength=1 << 18) >= MIN_PAIR_COUNT)[bucket]
        at = np.flatnonzero(often)
        found = pa.array(pairs[at]).dictionary_encode()
        which, found = found.indices.to_numpy(), found.dictionary.to_numpy()
        counts = np.bincount(which, minlength=len(found))
        best = np.lexsort((found, -counts))[:room]
        best = best[counts[best] >= MIN_PAIR_COUNT]
        if not len(best):
            break
        rank = np.full(len(found), len(found), np.int32)
        rank[best] = np.arange(len(best))
        chosen = rank[which] < len(best)
        at, rank = at[chosen], rank[which[chosen]]
        # Of overlapping pairs the more frequent one wins, the first among equals.
        order = np.full(len(sequence) + 1, len(found), np.int32)
        order[at + 1] = rank
        wins = (rank < order[at]) & (rank <= order[at + 2])
        at, rank = at[wins], rank[wins]
        wanted = np.bincount(rank, minlength=len(best)) > 0
        used, rank = np.flatnonzero(wanted), (np.cumsum(wanted) - 1)[rank]
        rules = found[best[used]]
        rounds.append(known)
        left.append(rules >> np.uint32(16))
        right.append(rules & np.uint32(0xFFFF))
        sizes = np.concatenate(lengths)
        lengths.append(sizes[left[-1]] + sizes[right[-1]])
        sequence[at] = known + rank
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence, firsts = sequence[keep], firsts[keep]
        known += len(rules)
    head = np.array([vocabulary, len(rounds), known - vocabulary, len(sequence), *rounds], "<u4")
    rules = [np.concatenate(x).astype("<u4") for x in (left, right, lengths[1:]) if x]
    return b"".join(x.tobytes() for x in (head, *rules, sequence.astype("<u2")))


def expand(payload: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids of a payload from ``start`` up to ``stop``; only symbols that reach into the stretch are expanded."""
    vocabulary, turns, rules, size = np.frombuffer(payload, "<u4", 4).tolist()
    rounds = np.frombuffer(payload, "<u4", turns, 16)
    left, right, lengths = np.frombuffer(payload, "<u4", 3 * rules, 16 + 4 * turns).reshape(3, -1)
    sequence = np.frombuffer(payload, "<u2", size, 16 + 4 * turns + 12 * rules).astype(np.uint32)
    if start or stop is not None:
        sizes = np.concatenate([np.ones(vocabulary, np.int64), lengths])[sequence]
        ends = np.cumsum(sizes)
        first = int(np.searchsorted(ends, start, side="right"))
        last = size if stop is None else int(np.searchsorted(ends, stop)) + 1
        before = int(ends[first - 1]) if first else 0
        sequence = sequence[first:last]
        start, stop = start - before, None if stop is None else stop - before
    for base in rounds[::-1]:
        made = sequence >= base
        at = np.flatnonzero(made) + np.arange(np.count_nonzero(made))
        rule = sequence[made] - vocabulary
        sequence = np.repeat(sequence, made + 1)
        sequence[at], sequence[at + 1] = left[rule], right[rule]
    return sequence[start:stop]


_SHARDS = "part int, shard int, doc_ids array<long>, sizes array<long>, n_ids long, payload binary"


def write_token_files(documents: DataFrame, tokenizer_json: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text, end it with ``end_id`` and write all ids, in ascending order of doc_id, to a new folder.

    Null counts as empty text.  Rows that share an id follow each other, ordered
    by text; null ids come first.
    """
    spark = documents.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder, part, shard = encoder(shared.value, decodes=False, remembered=REMEMBERED_BYTES), TaskContext.get().partitionId(), 0
        vocabulary, end = coder.tokenizer.get_vocab_size(), np.array([end_id], "<u4").tobytes()
        if vocabulary > SYMBOLS:
            raise ValueError(f"token files hold vocabularies of up to {SYMBOLS} ids")
        doc_ids, texts, held = [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            sizes = [len(t) // 4 for t in texts]
            payload = compress(ids, np.cumsum([0, *sizes[:-1]]), vocabulary)
            kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            values = (part, shard, doc_ids, sizes, len(ids), payload)
            return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], [c.split()[0] for c in _SHARDS.split(", ")])

        for batch in batches:
            for piece in slices(batch, "text"):
                encoded = coder.encode(*text_bytes(piece.column("text")))
                for doc_id, (ids, _) in zip(piece.column("doc_id").to_pylist(), encoded, strict=True):
                    if held and held + len(ids) // 4 >= SHARD_IDS:
                        yield closed()
                        doc_ids, texts, held, shard = [], [], 0, shard + 1
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    held += len(ids) // 4 + 1
        if doc_ids:
            yield closed()

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    rows = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(run, _SHARDS).write.mode("errorifexists").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and the CRC-32 of its ids."""
    ship_library(spark)
    shards = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard, doc_ids, sizes, payload in zip(
                *(batch.column(c) for c in ("part", "shard", "doc_ids", "sizes", "payload")), strict=True):
                raw = memoryview(expand(payload.as_py()).astype("<u4").tobytes())
                sizes = sizes.values.to_numpy()
                starts = np.cumsum(sizes) - sizes
                sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]
                same = [pa.array(np.full(len(sizes), x.as_py(), np.int32)) for x in (part, shard)]
                yield pa.record_batch([*same, doc_ids.values, pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())],
                                      ["in_part", "in_shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    docs = shards.select("part", "shard", "doc_ids", "sizes", "payload").mapInArrow(
        run, "in_part int, in_shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    sizes = shards.select("part", "shard", "n_ids")
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(F.lit(0)).orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy(F.col("part").alias("whole")).agg(F.sum("n_ids").alias("ids"))
    parts = parts.select("whole", F.coalesce(F.sum("ids").over(across), F.lit(0)).alias("earlier"))
    begins = sizes.withColumn("begin", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
    begins = begins.join(parts, F.col("part") == F.col("whole")).select("part", "shard", (F.col("begin") + F.col("earlier")).alias("begin"))
    located = docs.join(begins, (F.col("in_part") == F.col("part")) & (F.col("in_shard") == F.col("shard")))
    return located.select("doc_id", (F.col("begin") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of the whole ``documents`` table as token files and read them back."""
    use_utc(spark)
    path = fresh_dir(spark, "token_files")
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), read_tokenizer("byte_bpe_50k.json"), path)
    return read_token_files(spark, path)
