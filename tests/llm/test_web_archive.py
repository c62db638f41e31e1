"""Archives round trip, and the merged index is in order."""

import base64
import gzip
import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.llm import web_archive

# Pages made up for the test; some payloads look like records.
HTML = ["<p>a</p>", "", None, "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "é\r\n\r\n", "x" * 70_000]


@pytest.mark.parametrize("least", [0, 5])
def test_archives_read_back(spark, tmp_path, least):
    rng = random.Random(6)
    rows = [(i, rng.choice(["http://www.b.example/x y", "https://a.example:8080/É?q=1\n", None, "HTTP://B.example/X", "http://[bad"]), rng.choice(HTML), "z") for i in range(80)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    web_archive.write_archives(pages.repartition(5), f"{tmp_path}/archives", least)
    index = web_archive.capture_histories(web_archive.read_captures(spark, f"{tmp_path}/archives"))
    found = index.collect()
    order = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert order == sorted(order) and len(found) == len(rows)
    payloads = {i: (html or "").encode() for i, _, html, _ in rows}
    for r in found:
        payload = payloads[r.page_id]
        last = max(i for i, p in payloads.items() if p == payload)
        revisit = len(payload) >= least and last != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", last) if revisit else ("response", None))


@pytest.mark.parametrize("damaged", [b"<p>b</p>", b"<p>a</p"])
def test_damaged_payloads_are_refused(spark, tmp_path, damaged):
    """The page and its damage are made up for the test."""
    web_archive.write_archives(spark.createDataFrame([(1, "http://a.example/", "<p>a</p>")], "page_id long, url string, html string"), f"{tmp_path}/whole")
    (archive,) = (tmp_path / "whole").glob("*.gz")
    content = gzip.decompress(archive.read_bytes())
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part.gz").write_bytes(gzip.compress(content.replace(b"<p>a</p>", damaged)))
    with pytest.raises(Exception, match="payload of record .* differs from its headers"):
        web_archive.read_captures(spark, f"{tmp_path}/damaged").collect()


def test_small_bounds_give_the_same_index(spark, tmp_path):
    """Many archives and key ranges; one page was captured often.  The pages are made up for the test."""
    rows = [(i, "http://a.example/" if i % 3 else f"http://b.example/{i}", HTML[i % len(HTML)]) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    indexes = []
    for archive_records, range_captures in [(1000, 1000), (7, 20)]:
        path = f"{tmp_path}/{archive_records}"
        web_archive.write_archives(pages, path, archive_records=archive_records)
        captures = web_archive.read_captures(spark, path)
        assert max(r["count"] for r in captures.groupBy("archive").count().collect()) <= archive_records
        index = web_archive.capture_histories(captures, range_captures)
        ranges = index.groupBy(F.spark_partition_id()).count().collect()
        indexes.append(index.drop("archive").collect())
    assert len(ranges) > 5 and max(r["count"] for r in ranges) < 60
    assert indexes[0] == indexes[1]


@given(st.lists(st.binary(max_size=9) | st.sampled_from([b"\r\n", b"\r\n\r\n", b"x\r\n"])), st.integers(1, 40))
def test_records_are_found_in_parts_of_any_size(blocks, size):
    archive = b"".join(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in blocks)
    parts = [archive[i : i + size] for i in range(0, len(archive), size)]
    assert [block for _, block in web_archive.records(parts)] == blocks


def test_empty_table(spark, tmp_path):
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert web_archive.capture_histories(web_archive.read_captures(spark, f"{tmp_path}/none")).count() == 0


@given(st.lists(st.lists(st.integers(0, 20)), max_size=9))
def test_loser_tree_merges_like_a_sort(runs):
    merged = list(web_archive.LoserTree([[(x,) for x in sorted(r)] for r in runs], order=lambda x: x))
    assert merged == sorted((x,) for r in runs for x in r)
