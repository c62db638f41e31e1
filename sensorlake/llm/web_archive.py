"""WARC archives: write page captures with revisits for equal payloads, read them back, and index them.

Archives are gzip files of WARC 1.1 records, written and read by Spark's own
sources, so they can lie in any store.  A reader holds one record at a time,
however long its archive is.  The index orders all captures by URL key and
time: every archive gives one sorted run, key ranges of all runs go to one task
each, and there a loser tree merges them.  There are as many ranges as keep
each within a bounded number of captures.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.text import BATCH_BYTES, map_texts, stored, text_bytes
from sensorlake.session import fresh_dir, ship_library, table_path, use_utc

#: Records with equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 0
#: Records that an archive holds at most.
ARCHIVE_RECORDS = 50_000
#: Captures that a key range of the index holds, about.
RANGE_CAPTURES = 100_000
#: What ends a record's headers, and a record.
END = "\r\n\r\n"
#: The capture time of pages that come without ``captured_at``.
UNKNOWN_TIME = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
             "record_type string, refers_to long, archive string")
_NAMES = [c.split()[0] for c in _CAPTURES.split(", ")]
_ORDER = ["url_key", "captured_at", "page_id"]


def _sha1(payload: bytes | memoryview) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digested(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(batch.column("html"))
    raw, at = memoryview(data.tobytes()), offsets.tolist()
    payloads = [raw[a:b] for a, b in zip(at, at[1:], strict=False)]
    digests = [_sha1(p) for p in payloads]
    targets = [None if u is None else quote(u, safe="!#$%&'()*+,/:;=?@[]~") for u in batch.column("url").to_pylist()]
    columns = [pa.array(targets, pa.string()), pa.array(list(map(len, payloads)), pa.int64()), pa.array(digests, pa.string())]
    return pa.record_batch([*(batch.column(c) for c in ("page_id", "html", "captured_at")), *columns],
                           ["page_id", "html", "captured_at", "target", "size", "digest"])


def _record_id(page_id: Column) -> Column:
    """A record name that holds the page's id."""
    digits = F.lpad(F.lower(F.hex(page_id)), 16, "0")
    return F.concat(F.lit("<urn:uuid:00000000-0000-8000-"), F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 12), F.lit(">"))


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, archive_records: int = ARCHIVE_RECORDS
) -> None:
    """Write one record per page (page_id, url, html and, if there is one, captured_at) to a new folder.

    Of pages with equal html, that with the largest page_id is the response and
    holds the payload; the others are revisits of it.  Null html is empty.
    """
    time = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured_at" in pages.columns else F.lit(None)
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"),
                        F.coalesce(time.cast("string"), F.lit(UNKNOWN_TIME)).alias("captured_at"))
    rows = map_texts(rows, _digested, "page_id long, html string, captured_at string, target string, size long, digest string", "html")
    first = rows.filter(F.col("size") >= min_revisit_bytes).groupBy(F.col("digest").alias("of")).agg(F.max("page_id").alias("response"))
    rows = rows.join(first, F.col("digest") == F.col("of"), "left")
    revisit = F.coalesce((F.col("size") >= min_revisit_bytes) & (F.col("page_id") != F.col("response")), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))), F.concat(F.lit("WARC-Date: "), "captured_at"),
        F.concat(F.lit("WARC-Target-URI: "), "target"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("response")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")), F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    # Two line ends close a record, so they are what separates the writer's rows.
    records = rows.withColumn("block", block).select(F.concat(header, F.lit(END), "block").alias("value"))
    writer = records.write.mode("errorifexists").option("maxRecordsPerFile", archive_records)
    writer.option("lineSep", END).option("compression", "gzip").text(path)


def records(parts: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, by the lengths that the headers give; an archive's bytes come in parts of any size.

    Of a last record that is cut short, the block is what is left of it.
    """
    data, headers, size, end = bytearray(), None, 0, END.encode()
    for part in parts:
        data += part
        while True:
            if headers is None:
                at = data.find(end)
                if at < 0:
                    break
                lines = data[:at].decode().split("\r\n")[1:]
                del data[: at + len(end)]
                if at == 0:  # only an empty line
                    continue
                headers = dict(line.split(": ", 1) for line in lines)
                size = int(headers["Content-Length"])
            if len(data) < size + len(end):
                break
            yield headers, bytes(data[:size])
            del data[: size + len(end)]
            headers = None
    if headers is not None:
        yield headers, bytes(data[:size])


def _page_of(record_id: str | None) -> int | None:
    if record_id is None:
        return None
    number = int(record_id[-18:-1].replace("-", ""), 16)
    return number - (number >> 63 << 64)


def url_key(url: str | None) -> str:
    """Host parts from the last to the first, then path and query, all in lower case: captures of a site sort together."""
    try:
        parts = urlsplit((url or "").lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return (url or "").lower()
    host = re.sub(r"^www\d*\.", "", host)
    port = "" if port in (None, 80, 443) else f":{port}"
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives in a folder; each archive's rows come as one run, sorted by URL key and time.

    Size and digest of a response are those of the payload read, and an error
    is raised if its headers differ.  A revisit has no payload, only headers.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def capture(archive: str, headers: dict[str, str], block: bytes) -> tuple:
        head, _, payload = block.partition(END.encode())
        http = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        size, digest = int(http["Content-Length"]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if headers["WARC-Type"] == "response" and (size, digest) != (len(payload), _sha1(payload)):
            raise ValueError(f"the payload of record {headers.get('WARC-Record-ID')} differs from its headers")
        return (url_key(headers.get("WARC-Target-URI")), headers["WARC-Date"], _page_of(headers.get("WARC-Record-ID")),
                size, digest, headers["WARC-Type"], _page_of(headers.get("WARC-Refers-To")), archive)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column("archive").to_pylist(), b.column("part").to_pylist(), strict=True))
        for archive, parts in groupby(rows, itemgetter(0)):
            yield from _batches(capture(archive, *record) for record in records(part + END.encode() for _, part in parts))

    # Spark reads a gzip file from its start to its end in one task, here in parts that end where a record may end.
    files = spark.read.option("pathGlobFilter", "*.gz").option("lineSep", END).text(path)
    parts = files.select(F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("part"))
    return parts.mapInArrow(run, _CAPTURES).sortWithinPartitions("archive", *_ORDER)


_SCHEMA = pa.schema([(n, pa.int64() if " long" in c else pa.string()) for n, c in zip(_NAMES, _CAPTURES.split(", "), strict=True)])


def _batch(captures: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([c[i] for c in captures], f.type) for i, f in enumerate(_SCHEMA)], schema=_SCHEMA)


def _batches(captures: Iterable[tuple], rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    captures = iter(captures)
    while part := list(islice(captures, rows)):
        yield _batch(part)


def capture_order(capture: tuple) -> tuple:
    """URL key, time, page id; null ids first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


class LoserTree:
    """Merges sorted runs; each step replays the matches on one path from a leaf to the root.

    Inner nodes keep the loser of their match, so the next winner is found with
    one comparison per level.
    """

    def __init__(self, runs: Iterable[Iterable[tuple]], order=capture_order):
        self.runs = [iter(r) for r in runs]
        self.order = order
        self.heads = [next(r, None) for r in self.runs]
        self.keys = [None if h is None else order(h) for h in self.heads]
        self.losers = [0] * max(1, len(self.runs))
        winners = [0] * len(self.runs) + list(range(len(self.runs)))
        for node in range(len(self.runs) - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if len(self.runs) > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        return self.keys[b] is None or (self.keys[a] is not None and (self.keys[a], a) < (self.keys[b], b))

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = head = next(self.runs[run], None)
            self.keys[run] = None if head is None else self.order(head)
            node = (run + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def capture_histories(captures: DataFrame, range_captures: int = RANGE_CAPTURES) -> DataFrame:
    """All captures in order of URL key, time and page id, over partitions as within them.

    Ranges are cut within a URL's history too, and their number follows from
    that of the captures, so none is too long for a task.  ``captures`` is read
    more than once and should be stored.
    """
    ship_library(captures.sparkSession)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in _NAMES), strict=True):
                runs.setdefault(row[-1], []).append(row)
        yield from _batches(LoserTree(runs[name] for name in sorted(runs)))

    spark = captures.sparkSession
    ranges = max(spark.sparkContext.defaultParallelism, -(-captures.count() // range_captures))
    # The sort by run restores each run's order, which the shuffle does not promise to keep.
    cut = captures.repartitionByRange(ranges, *_ORDER, "archive")
    return cut.sortWithinPartitions("archive", *_ORDER).mapInArrow(merged, _CAPTURES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table, read the archives back and return their ordered index."""
    use_utc(spark)
    path = fresh_dir(spark, "web_archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    index = capture_histories(stored(read_captures(spark, path), "capture_runs"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
