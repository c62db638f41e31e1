"""BPE encoding and decoding with reuse of content-defined chunks.

Texts are cut where a rolling hash of the bytes before a word has its low
bits clear, so equal passages are cut alike in all documents.  A task encodes
every distinct chunk once.  Tokens at the join of two chunks may differ from
those of the joined text, so each kind of join is encoded whole once; where it
disagrees, a growing stretch around the join is encoded again until its outer
chunks come out as before.  So is every join inside a run of white space, as
its tokens depend on the whole run.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.text import IN_WORD, RollingHash, map_texts, text_bytes, word_spans
from sensorlake.session import table_path, use_utc

#: A cut needs this many low bits of the rolling hash clear.  0 cuts at every place: longer chunks repeat
#: too rarely to pay, as encoding takes far longer than looking a chunk up.
CUT_BITS = 0
HASHED_BYTES = 8
#: Memory for the chunks that a task remembers; beyond it, it keeps those of the texts it is at.
REMEMBERED_BYTES = 16 << 20
#: Kinds of joins that a task remembers.
REMEMBERED_JOINS = 100_000
#: Chunks given to the tokenizer at once; its results take some hundred times their text, and few of them stay in the
#: processor's cache.
ENCODED_AT_ONCE = 64

_ASCII_WORD = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_ASCII_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
_STOP = np.array([chr(b) in ",.;:!?" for b in range(256)])
#: The first byte of À to ÿ, which are all visible.
_LATIN = 0xC3
#: All letters as one, all digits as another, and other bytes as they are.
_ALIKE = np.array([b if b < 128 and not chr(b).isalnum() else ord("0" if chr(b) in "0123456789" else "a") for b in range(256)], np.uint64)


@dataclass
class Parts:
    """Byte strings of a list, one after the other, and where each one starts (one more at the end)."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, parts: list[bytes]) -> Parts:
        return cls(np.frombuffer(b"".join(parts), np.uint8), np.append(0, np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))))

    @property
    def size(self) -> int:
        return len(self.data) + 8 * len(self.bounds)

    def followed_by(self, other: Parts) -> Parts:
        return Parts(np.concatenate([self.data, other.data]), np.concatenate([self.bounds, self.bounds[-1] + other.bounds[1:]]))

    def taken(self, which: np.ndarray) -> Parts:
        """The parts that ``which`` numbers, in that order."""
        sizes = np.diff(self.bounds)[which]
        bounds = np.append(0, np.cumsum(sizes))
        return Parts(self.data[np.repeat(self.bounds[which] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds)

    def joined(self, first: np.ndarray) -> list[bytes]:
        """One string of the parts from each of ``first`` to the next."""
        raw, at = self.data.tobytes(), self.bounds[first].tolist()
        return [raw[a:b] for a, b in pairwise(at)]


class ChunkEncoder:
    """Encodes and, unless told not to, decodes texts exactly as the tokenizer does, chunk by chunk."""

    def __init__(self, tokenizer_json: str, cut_bits: int = CUT_BITS, decodes: bool = True, remembered: int = REMEMBERED_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut_bits, self.decodes, self.remembered = cut_bits, decodes, remembered
        self.glue = b" " if self.tokenizer.decoder is None else b""
        #: The bytes that each id stands for, if the tokenizer splits texts before every blank and letter and leaves bytes as they are.
        self.id_bytes = None
        splitter = self.tokenizer.pre_tokenizer
        if not decodes and self.tokenizer.normalizer is None and isinstance(splitter, ByteLevel) and splitter.use_regex:
            vocabulary = self.tokenizer.get_vocab()
            self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.id_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.forget()
        self.joins: dict[int, bool] = {}

    def forget(self) -> None:
        """Start with no remembered chunks."""
        self.chunks = pa.array([], pa.large_binary())
        self.ids, self.texts = Parts.of([]), Parts.of([])
        #: Hashes of the chunks in ascending order, and the number of the chunk that each belongs to.
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int32)

    @property
    def held(self) -> int:
        """Bytes of the remembered chunks, their tokens and texts."""
        return self.chunks.nbytes + self.ids.size + self.texts.size + self.hashes.nbytes + self.numbers.nbytes

    def whole(self, text: str) -> tuple[bytes, bytes]:
        return self._encoded([text])[0]

    def _decoded(self, ids: list[list[int]]) -> list[bytes]:
        if not self.decodes:
            return [b""] * len(ids)
        return [text.encode() for text in self.tokenizer.decode_batch(ids, skip_special_tokens=False)]

    def _encoded(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        found = []
        for at in range(0, len(texts), ENCODED_AT_ONCE):
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts[at : at + ENCODED_AT_ONCE], add_special_tokens=False)]
            ends = [0, *accumulate(4 * len(i) for i in ids)]
            flat = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1] // 4).tobytes()
            found += zip([flat[a:b] for a, b in pairwise(ends)], self._decoded(ids), strict=True)
        return found

    def _encoded_chunks(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Like ``_encoded``, but a blank and letters are given to the tokenizer as one text with others, if it splits them."""
        if self.id_bytes is None:
            return self._encoded(texts)
        words = [i for i, text in enumerate(texts) if text[0] == " " and text[1:].isalpha()]
        ids = []
        for at in range(0, len(words), ENCODED_AT_ONCE):
            joined = "".join([texts[i] for i in words[at : at + ENCODED_AT_ONCE]])
            ids += self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids
        ids = np.array(ids, "<u4")
        ends = np.cumsum([len(texts[i].encode()) for i in words])
        ends = np.flatnonzero(np.isin(np.cumsum(self.id_bytes[ids]), ends, kind="table")) * 4 + 4 if words else ends
        raw, found = ids.tobytes(), dict.fromkeys(range(len(texts)))
        found.update(zip(words, [(raw[a:b], b"") for a, b in pairwise([0, *ends.tolist()])], strict=True))
        others = [i for i, pair in found.items() if pair is None]
        found.update(zip(others, self._encoded([texts[i] for i in others]), strict=True))
        return list(found.values())

    def _cuts(self, data: np.ndarray, offsets: np.ndarray, hashes: RollingHash) -> np.ndarray:
        """Where chunks begin: at texts, at the blank before a word, and at a mark after a letter or digit."""
        starts = word_spans(data, offsets)[0]
        heads = np.zeros(len(data), bool)
        heads[offsets[:-1][offsets[:-1] < len(data)]] = True
        cuts = np.concatenate([starts[~heads[starts]] - 1, np.flatnonzero(_ASCII_WORD[data[:-1]] & _ASCII_MARK[data[1:]]) + 1])
        if self.cut_bits:
            marks = hashes.spans(np.maximum(cuts - HASHED_BYTES, 0), cuts)
            cuts = cuts[marks & np.uint64((1 << self.cut_bits) - 1) == 0]
        heads[cuts] = True
        return np.flatnonzero(heads)

    def _joined_alike(self, pairs: list[tuple[str, str]]) -> list[bool]:
        """Whether each two pieces have the tokens of both encoded as one."""
        found = self._encoded([text for left, right in pairs for text in (left, right, left + right)])
        parts = zip(found[::3], found[1::3], found[2::3], strict=True)
        return [both == (a + b, self.glue.join(t for t, i in ((x, a), (y, b)) if i)) for (a, x), (b, y), both in parts]

    def _remembered(self, pieces: pa.Array) -> np.ndarray:
        """The numbers of distinct pieces among the remembered chunks; new ones are encoded."""
        if self.held > self.remembered:
            self.forget()
        data, bounds = text_bytes(pieces)
        hashes = RollingHash(data).spans(bounds[:-1], bounds[1:])
        # In ascending order, as neighbours are then found in the same part of memory.
        order = np.argsort(hashes)
        places = np.empty(len(hashes), np.int64)
        places[order] = np.searchsorted(self.hashes, hashes[order])
        known = np.full(len(pieces), -1, np.int64)
        met = np.flatnonzero(np.append(self.hashes, np.uint64(0))[places] == hashes)
        met = met[places[met] < len(self.hashes)]
        numbers = self.numbers[places[met]]
        # Different chunks may have equal hashes.
        same = pc.equal(self.chunks.take(pa.array(numbers)), pieces.take(pa.array(met))).to_numpy(zero_copy_only=False)
        known[met[same]] = numbers[same]
        new = np.flatnonzero(known < 0)
        if len(new):
            added = pieces.take(pa.array(new))
            found = self._encoded_chunks([piece.decode() for piece in added.to_pylist()])
            self.ids = self.ids.followed_by(Parts.of([ids for ids, _ in found]))
            self.texts = self.texts.followed_by(Parts.of([text + self.glue if ids else b"" for ids, text in found]))
            known[new] = np.arange(len(self.chunks), len(self.chunks) + len(new))
            self.chunks = pa.concat_arrays([self.chunks, added])
            new = order[known[order] >= len(self.chunks) - len(new)]
            self.hashes = np.insert(self.hashes, places[new], hashes[new])
            self.numbers = np.insert(self.numbers, places[new], known[new])
        return known

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[bytes, bytes]]:
        """For each text its ids as little-endian unsigned 32-bit integers, and their decoded text in UTF-8."""
        hashes = RollingHash(data)
        cuts = self._cuts(data, offsets, hashes)
        ends = np.append(cuts, len(data))
        chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        chunks = chunks.dictionary_encode()
        which = self._remembered(chunks.dictionary)[chunks.indices.to_numpy()]
        rows = np.searchsorted(cuts, offsets)
        repaired = self._repaired(data, cuts, ends[1:], rows, hashes)
        ids = self.ids.taken(which).joined(rows)
        texts = self.texts.taken(which).joined(rows) if self.decodes else [b""] * len(ids)
        if self.glue:
            texts = [text[: -len(self.glue)] for text in texts]
        return [repaired.get(row) or own for row, own in enumerate(zip(ids, texts, strict=True))]

    def _repaired(self, data: np.ndarray, cuts: np.ndarray, ends: np.ndarray, rows: np.ndarray,
                  hashes: RollingHash) -> dict[int, tuple[bytes, bytes]]:
        """Encodings of the rows with a join that changes tokens."""
        join = np.ones(len(cuts), bool)
        join[rows[:-1][rows[:-1] < len(cuts)]] = False
        join = np.flatnonzero(join)
        if not len(join):
            return {}
        # A blank between visible ASCII or Latin characters, or a stop between one and white space, has its kind from the
        # classes of its neighbours.
        at = cuts[join]
        before, first, after = data[at - 1], data[at], data[np.minimum(at + 1, len(data) - 1)]
        visible = _ASCII_WORD | _ASCII_MARK
        plain = visible[before] | (before > 127) & (data[at - 2] == _LATIN)
        plain &= np.where(first == 32, visible[after] | (after == _LATIN), _STOP[first] & ~IN_WORD[after])
        kinds = _ALIKE[before] << np.uint64(16) | _ALIKE[first] << np.uint64(8) | _ALIKE[after]
        # For others the characters next to the join tell: those of the three bytes before it, the first one after, and the next.
        at = at[~plain]
        low, high = np.maximum(at - 3, 0), np.minimum(at + 2, len(data))
        inner = np.append((data & 0xC0) == 0x80, False)
        for _ in range(3):
            low, high = low - inner[low], high + inner[high]
        kinds[~plain] = hashes.spans(low, high)
        kinds = pa.array(kinds).dictionary_encode()
        which, kinds = kinds.indices.to_numpy(), kinds.dictionary.to_pylist()
        first = np.empty(len(kinds), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        if len(self.joins) > REMEMBERED_JOINS:
            self.joins.clear()
        raw = data.tobytes()
        asked, pairs = [], []
        for kind, i in zip(kinds, join[first].tolist(), strict=True):
            if kind not in self.joins:
                left, right = raw[cuts[i - 1] : ends[i - 1]].decode(), raw[cuts[i] : ends[i]].decode()
                if left[-1].isspace() and right[:2][-1].isspace():
                    self.joins[kind] = False
                else:
                    asked.append(kind)
                    pairs.append((left, right))
        self.joins.update(zip(asked, self._joined_alike(pairs), strict=True))
        apart = join[~np.array([self.joins[k] for k in kinds], bool)[which]]
        found = {}
        for row in np.unique(np.searchsorted(rows, apart, side="right") - 1).tolist():
            low, high = int(rows[row]), int(rows[row + 1])
            pieces = [raw[a:b].decode() for a, b in zip(cuts[low:high].tolist(), ends[low:high].tolist(), strict=True)]
            found[row] = self._stitched(pieces, {int(i) - low for i in apart[(apart >= low) & (apart < high)]})
        return found

    def _stitched(self, pieces: list[str], apart: set[int]) -> tuple[bytes, bytes]:
        """Encode pieces one by one, but those on both sides of the joins ``apart`` together.

        Neighbours that encode differently together are merged, again and again, until all joins agree.
        """
        stretches: list[str] = []
        for at, piece in enumerate(pieces):
            if at in apart:
                stretches[-1] += piece
            else:
                stretches.append(piece)
        while True:
            alike = self._joined_alike(list(pairwise(stretches)))
            merged = stretches[:1]
            for piece, same in zip(stretches[1:], alike, strict=True):
                if same:
                    merged.append(piece)
                else:
                    merged[-1] += piece
            if len(merged) == len(stretches):
                break
            stretches = merged
        joined = b"".join(ids for ids, _ in self._encoded(stretches))
        return joined, self._decoded([np.frombuffer(joined, "<u4").tolist()])[0]


_ENCODERS: dict[tuple, ChunkEncoder] = {}


def encoder(
    tokenizer_json: str, cut_bits: int = CUT_BITS, decodes: bool = True, remembered: int = REMEMBERED_BYTES
) -> ChunkEncoder:
    """This process's encoder for a tokenizer, with what it remembers; the last one used, so that memory stays bounded."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest(), cut_bits, decodes, remembered
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = ChunkEncoder(tokenizer_json, cut_bits, decodes, remembered)
    return _ENCODERS[key]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` from ``folder``, or else from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_texts(
    documents: DataFrame, tokenizer_json: str, cut_bits: int = CUT_BITS, remembered: int = REMEMBERED_BYTES
) -> DataFrame:
    """Per document its doc_id, n_tokens, and the SHA-256 of its ids and of the text decoded from them.

    Ids are hashed as little-endian unsigned 32-bit integers.  Null counts as
    empty text, which has no tokens.  Repeated rows each get a row.  Each task
    remembers chunks in ``remembered`` bytes; more of them save encoding time.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def digested(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = encoder(shared.value, cut_bits, remembered=remembered).encode(*text_bytes(batch.column("text")))
        digests = [pa.array([hashlib.sha256(x[i]).hexdigest() for x in found], pa.string()) for i in (0, 1)]
        sizes = pa.array([len(x) // 4 for x, _ in found], pa.int64())
        return pa.record_batch([batch.column("doc_id"), sizes, *digests], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), digested, schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table with the lower-case word tokenizer."""
    use_utc(spark)
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return encoded_texts(documents, read_tokenizer("word_bpe_49k.json"), remembered=64 << 20)
